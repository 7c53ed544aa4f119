"""itemflow: item-based collaborative filtering and news read-log preparation on Spark.

Every public function is a DataFrame -> DataFrame transformation (or a job that
reads, transforms and writes) built from native Spark SQL expressions, so that
Catalyst and adaptive execution choose the physical plan.
"""

__version__ = "0.1.0"
