"""Folders for job output, intermediate tables and streaming checkpoints.

Everything that a job must find again lies in the shared folder the cluster names in
``spark.checkpoint.dir``, so it survives the loss of any executor. Where that is unset, the
folder lies in the session's warehouse, which all executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set here if it isn't yet."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The frame's rows, computed now and kept in the shared folder; for small rows."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def saved(df: DataFrame, name: str) -> DataFrame:
    """The frame's rows, computed now and kept as a compressed table in the shared folder."""
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a table folder; none if no row was ever written to it."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
