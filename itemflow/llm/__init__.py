"""Jobs that prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface; ``queries``
applies them to the tables of a data folder. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Executors get these functions with their tasks, so they need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
