"""Where jobs put the tables and folders they write for themselves.

Intermediate and result folders go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so any
executor can read them and they survive the loss of an executor. When the
session names no checkpoint folder, the session's warehouse folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints, or its warehouse."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of a job step."""
    return f"{shared_dir(spark)}/itemflow/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: later stages restart from the written files rather
    than recomputing the whole plan after an executor is lost.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder: ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
