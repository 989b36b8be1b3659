"""Appending to a table's files, each micro-batch or run of a job exactly once.

A micro-batch is first written to a hidden folder inside the table's own location. Once it is
whole, its files are moved into the table, one atomic rename each. A replayed micro-batch finds
the files that an earlier attempt left, and moves those that haven't arrived yet. So neither a
failure while writing nor one while moving loses or doubles a row.
"""

from __future__ import annotations

import logging
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("ferryline")


class NamedTable(NamedTuple):
    name: str
    location: str
    file_format: str
    schema: T.StructType


def named_table(spark: SparkSession, name: str) -> NamedTable:
    """Where and how an existing table keeps its files. Only tables of plain files without
    partitions can take moved files; others raise."""
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    provider = facts.get("Provider", "").lower()
    if provider not in ("parquet", "orc", "json", "csv", "avro") or "# Partition Information" in facts:
        raise ValueError(f"{name} is not an unpartitioned table of plain files")
    return NamedTable(name, facts["Location"].rstrip("/"), provider, spark.table(name).schema)


def _names(fs, folder) -> list[str]:
    """What a folder holds, but for hidden files; nothing if it doesn't exist."""
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(n for n in names if n[0] not in "._")


def append_batch(batch: DataFrame, table: NamedTable, stream: str, batch_id: int) -> int:
    """Append one micro-batch by column position, with the table's column types; returns its rows.

    ``stream`` names the stream that numbers its batches, and stays the same over restarts. A batch
    without rows leaves no file. Readers may see some files of a batch before the others, and a session
    that has read the table must refresh it to see new ones. The file system must rename files atomically, which object stores don't.
    """
    spark = batch.sparkSession
    if len(batch.columns) != len(table.schema):
        raise ValueError(f"{len(batch.columns)} columns do not fit a table of {len(table.schema)}")
    if batch.isEmpty():
        return 0
    path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_class(table.location).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    attempts = f"{table.location}/_appends/{stream}/{int(batch_id)}"
    whole = [a for a in _names(fs, path_class(attempts)) if fs.exists(path_class(f"{attempts}/{a}/_SUCCESS"))]
    attempt = f"{attempts}/{whole[0] if whole else uuid.uuid4().hex}"
    if whole:
        rows = batch.count()
    else:
        obs = Observation("append_batch")
        typed = [F.col(f"`{a}`").cast(f.dataType).alias(f.name) for a, f in zip(batch.columns, table.schema)]
        (batch.select(*typed).observe(obs, F.count(F.lit(1)).alias("rows")).write.format(table.file_format)
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(attempt))
        rows = int(obs.get["rows"])
    for name in _names(fs, path_class(attempt)):
        if not fs.rename(path_class(f"{attempt}/{name}"), path_class(f"{table.location}/{stream}-{int(batch_id)}-{name}")):
            raise OSError(f"could not move {attempt}/{name} into {table.name}")
    log.info("batch %d: appended %d rows to table %s", batch_id, rows, table.name)
    return rows


def append_once(rows: DataFrame, folder: str, run: str | None = None) -> int:
    """Append rows to a table folder once for each name of a run; returns the rows.

    A job that adds to several tables calls this for each. If it fails between them, starting it
    again under the same name adds only what is missing. Without a name every call adds its rows.
    """
    table = NamedTable(folder, folder.rstrip("/"), "parquet", rows.schema)
    return append_batch(rows, table, run or uuid.uuid4().hex, 0)
