"""The ingest job as a stream: subscription envelopes to warehouse rows.

Three sinks are offered. The Parquet file sink commits each micro-batch exactly once
through its own metadata log. The batch-folder sink writes every micro-batch to its
own ``batch_id`` folder inside ``foreachBatch``, so a batch replayed after a crash
replaces its own output instead of adding to it; it also allows several outputs per
batch. The named-table sink adds every micro-batch to an existing catalog table once. The load time is taken on the streaming frame, before the sink, so all rows of
a micro-batch share it and a replay keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions import times
from ferryline.operators import ingest as ops
from ferryline.sources.named_tables import append_batch, named_table
from ferryline.sources.sinks import write_batch
from ferryline.streaming.runtime import await_done, log_batch_counts, with_trigger

BATCH_METRIC = "ingest_batch"


def warehouse_stream(envelopes: DataFrame, pattern: str = times.WIRE_TIME_PATTERN,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Warehouse rows of a streaming envelope frame, with a per-batch row count."""
    rows = ops.ingest_envelopes(envelopes, F.current_timestamp(), keep=keep) if pattern == times.WIRE_TIME_PATTERN \
        else ops.to_warehouse_rows(ops.decode_payloads(envelopes, keep=keep), F.current_timestamp(), pattern, keep=keep)
    return rows.observe(BATCH_METRIC, F.count(F.lit(1)).alias("rows"))


def start_file_sink(rows: DataFrame, table: str, checkpoint: str, trigger: str | None = None,
                    name: str | None = None, partition_by: list[str] | None = None):
    w = (rows.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", table))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return with_trigger(w, trigger).start()


def ingest_to_files(envelopes: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> None:
    """Run the ingest stream into a Parquet table until the input is done (or forever
    with a processing-time trigger). Each batch's row count is logged."""
    log_batch_counts(envelopes.sparkSession)
    await_done(start_file_sink(warehouse_stream(envelopes), table, checkpoint, trigger, name="ingest"))


def start_batch_sink(rows: DataFrame, table: str, checkpoint: str, trigger: str | None = None,
                     after_write: Callable[[int], None] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
        if after_write is not None:
            after_write(batch_id)

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(w, trigger).start()


def ingest_to_batches(envelopes: DataFrame, table: str, checkpoint: str, trigger: str | None = None,
                      after_write: Callable[[int], None] | None = None) -> None:
    """Run the ingest stream with replay-safe per-batch folders. ``after_write`` runs
    once a batch's rows are written, before the batch is recorded as done."""
    await_done(start_batch_sink(warehouse_stream(envelopes), table, checkpoint, trigger, after_write))


def ingest_to_named_table(envelopes: DataFrame, table: str, checkpoint: str, trigger: str | None = None,
                          after_write: Callable[[int, int], None] | None = None) -> None:
    """Append the ingest stream to an existing catalog table by column position, whatever its
    columns are called. Started again on its checkpoint, it adds no row twice. ``after_write`` gets
    each batch's id and row count once its rows are in the table."""
    spark = envelopes.sparkSession
    target, stream = named_table(spark, table), hashlib.md5(checkpoint.encode()).hexdigest()

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = append_batch(batch, target, stream, batch_id)
        # A micro-batch has a session of its own, with its own list of the table's files.
        spark.catalog.refreshTable(table)
        if after_write is not None:
            after_write(batch_id, rows)

    w = warehouse_stream(envelopes).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    await_done(with_trigger(w, trigger).start())


def quarantine_split_stream(envelopes: DataFrame, warehouse: str, quarantine: str, checkpoint: str,
                            trigger: str | None = None) -> None:
    """One streaming query writing usable messages to the warehouse and the rest to a
    quarantine table, both from the same micro-batch, both replay-safe."""
    classified = ops.classify_payloads(envelopes).withColumn("_loaded_at", F.current_timestamp())

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where(F.col("reason").isNull())
            bad = batch.where(F.col("reason").isNotNull())
            write_batch(good.select("messageId", F.col("name").alias("recordName"),
                                    F.col("eventId").alias("recordEvent"), F.col("ingestionTs").alias("recordTs"),
                                    times.format_utc(F.col("_loaded_at"), times.WIRE_TIME_PATTERN).alias("loadTs")),
                        warehouse, batch_id)
            write_batch(bad.select("messageId", "publishTime", "recordData", "reason",
                                   F.col("name").alias("recordName"), F.col("eventId").alias("recordEvent"),
                                   F.col("ingestionTs").alias("recordTs")), quarantine, batch_id)
        finally:
            batch.unpersist()

    w = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    await_done(with_trigger(w, trigger).start())


def observed_batch_counts(envelopes: DataFrame, table: str, counts_table: str, checkpoint: str,
                          trigger: str | None = None) -> None:
    """Ingest that records, next to each micro-batch's rows, the batch's input row
    count as measured during the one write action of the batch."""
    rows = ops.ingest_envelopes(envelopes, F.current_timestamp())
    spark = envelopes.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        n = write_batch(batch, table, batch_id)
        write_batch(spark.range(1).select(F.lit(int(batch_id)).cast("bigint").alias("batch"),
                                          F.lit(n).cast("bigint").alias("input_rows")), counts_table, batch_id)

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    await_done(with_trigger(w, trigger).start())
