"""Named entry points of the two jobs, and the table-writing steps around them.

``publish`` turns rows of any table into keyed JSON message records on a topic (or a
folder in its place). ``ingest`` decodes subscription envelopes and appends one
warehouse row per message, by column position, in one write action, reporting the row
count. Run either from the command line::

    python -m ferryline.jobs publish --source outbox.parquet --key outbox_id \
        --time created_at --sink /data/topics/quick-messages
    python -m ferryline.jobs ingest --source /data/subscriptions/quick-messages \
        --table /data/warehouse/quick_messages [--stream --checkpoint /shared/ckpt]
"""

from __future__ import annotations

import argparse
import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.operators import consumers
from ferryline.operators import ingest as ingest_ops
from ferryline.operators import publish as publish_ops
from ferryline.sources import sinks, tables
from ferryline.sources.named_tables import append_once
from ferryline.sources.workspace import path_exists, saved

log = logging.getLogger("ferryline")


def publish(rows: DataFrame, row_key: str, event_time: str, sink: str, *, topic: str | None = None,
            wall_time: bool = False, fmt: str = "parquet", options: dict[str, str] | None = None) -> int:
    """Publish every row as one message; returns the number of records written."""
    stamped = publish_ops.stamp_messages(rows, event_time, row_key, wall_time=wall_time)
    keep = ["topic"] if "topic" in rows.columns and topic is None else []
    records = publish_ops.to_topic_records(stamped, row_key, keep=keep)
    if topic is not None:
        records = records.withColumn("topic", F.lit(topic))
    elif "topic" in records.columns:
        records = records.withColumn("topic", publish_ops.route_topic(F.col("topic")))
    return sinks.write_topic(records, sink, fmt=fmt, options=options)


def ingest(envelopes: DataFrame, table: str, *, load_time: datetime | str | None = None,
           fmt: str = "parquet", options: dict[str, str] | None = None,
           partition_by: list[str] | None = None, extra: dict | None = None) -> int:
    """Append one warehouse row per envelope; returns the rows written. With no envelope
    nothing is written. ``fmt="table"`` takes ``table`` as the name of an existing catalog table
    and fills its columns by position."""
    if envelopes.isEmpty():
        return 0
    rows = ingest_ops.ingest_envelopes(envelopes, ingest_ops.load_time(load_time))
    for name, col in (extra or {}).items():
        rows = rows.withColumn(name, col)
    if fmt == "table":
        return sinks.insert_into(rows, table)
    if partition_by:
        # Few files per partition: rows are gathered by it, and large partitions are split again.
        rows = rows.hint("rebalance", *[F.col(c) for c in partition_by])
    columns = list(ingest_ops.WAREHOUSE_COLUMNS) + list((extra or {}).keys())
    return sinks.append_by_position(rows, table, columns, fmt=fmt, options=options, partition_by=partition_by)


def ingest_with_quarantine(envelopes: DataFrame, table: str, quarantine: str, *,
                           load_time: datetime | str | None = None, run: str | None = None) -> tuple[int, int]:
    """Load usable messages and divert the rest, with a reason, to a quarantine table. After a
    failure, a repeat under the same name ``run`` doubles no row in either table."""
    classified = ingest_ops.classify_payloads(envelopes)
    bad = ingest_ops.quarantined(classified)
    good = classified.where(F.col("reason").isNull())
    loaded = ingest_ops.to_warehouse_rows(good, ingest_ops.load_time(load_time))
    return (append_once(sinks.by_position(loaded, ingest_ops.WAREHOUSE_COLUMNS), table, run),
            append_once(bad, quarantine, run))


def merge_new_keys(spark: SparkSession, rows: DataFrame, table: str, key: str) -> int:
    """Insert the rows whose key the table does not hold yet (one per key); rerunning
    any load, whole or partial, adds nothing already present."""
    new = rows.dropDuplicates([key])
    if path_exists(spark, table):
        existing = spark.read.schema(rows.schema).parquet(table).select(key)
        new = new.join(existing, on=key, how="left_anti")
    return sinks.append(new, table)


def curate(spark: SparkSession, envelopes: DataFrame, messages: str, quarantine: str) -> tuple[int, int]:
    """Merge envelopes into a table of event messages, one row per message id, and set those
    without a valid event id aside; returns the rows added to each. A rerun adds none."""
    found = ingest_ops.event_messages(envelopes)
    good = found.where("valid").select("messageId", "publishTime", "eventId", "name")
    bad = found.where("NOT valid").select("messageId", "publishTime", "recordData")
    return merge_new_keys(spark, good, messages, "messageId"), merge_new_keys(spark, bad, quarantine, "messageId")


def curate_events(spark: SparkSession, envelopes: DataFrame, folder: str, events: DataFrame | None = None) -> DataFrame:
    """Merge envelopes into the table that analysts read, one typed row per event, and return its new
    version. ``events`` is the version before; the messages behind it and the quarantine lie in
    ``folder``. Merging the same envelopes again changes nothing."""
    curate(spark, envelopes, f"{folder}/messages", f"{folder}/quarantine")
    arrived = ingest_ops.event_messages(envelopes).where("valid")
    return saved(ingest_ops.merged_events(events, spark.read.parquet(f"{folder}/messages"), arrived), "curated_events")


def consume(log_records: DataFrame, commits: str, group_id: str, table: str) -> int:
    """Append what a consumer group has not read yet to a table, then commit its new positions.

    ``commits`` is the folder of the group's commits. They are added only after the records are
    written, so a failure in between makes the next run read these records again (at least once).
    """
    spark = log_records.sparkSession
    committed = spark.read.schema(tables.COMMIT_SCHEMA).parquet(commits)
    columns = ["topic", "partition", "offset", "key", "value", "timestamp"]
    batch = f"{table.rstrip('/')}/batch={uuid.uuid4().hex[:12]}"
    rows = sinks.append(consumers.resume_positions(committed, log_records, group_id, columns), batch)
    if rows:
        done = spark.read.parquet(batch)
        sinks.append(consumers.next_commits(done, group_id), commits)
    return rows


def publish_checked_outbox(outbox: DataFrame, sink: str, quarantine: str, *, fmt: str = "parquet",
                           options: dict[str, str] | None = None, run: str | None = None) -> tuple[int, int]:
    """Hold back outbox rows with impossible times in a quarantine table, with the
    reason, and publish only the rows that pass. After a failure, a repeat under the same name
    ``run`` doubles no row; brokers may get a record again, with the same key and event id."""
    checked = publish_ops.check_outbox_times(outbox)
    held = append_once(checked.where(F.col("reason").isNotNull())
                       .select("outbox_id", "id_time", "created_at", "reason"), quarantine, run)
    passing = checked.where(F.col("reason").isNull()).select(*outbox.columns)
    records = publish_ops.publish_outbox(passing).select("key", "value", "topic")
    if fmt == "parquet" and not options:
        return append_once(sinks.topic_record_frame(records), sink, run), held
    return sinks.write_topic(records, sink, fmt=fmt, options=options), held


def republish_missing(outbox: DataFrame, headers: DataFrame, routes: DataFrame, sink: str, *, fmt: str = "parquet",
                      options: dict[str, str] | None = None) -> int:
    """Publish the outbox rows that never reached the topic. Each record carries its outbox_id
    as a header, so that the next run finds it."""
    records = publish_ops.publish_outbox(publish_ops.missing_outbox(outbox, headers, routes))
    header = F.struct(F.lit("outbox_id").alias("key"), F.col("outbox_id").cast("string").cast("binary").alias("value"))
    return sinks.write_topic(records.withColumn("headers", F.array(header)), sink, fmt=fmt, options=options)


def write_review(rows: DataFrame, table: str, failing: F.Column | None = None, run: str | None = None) -> int:
    """Append the rows that need a person's attention (all rows when ``failing`` is
    None) to a review table, once for each name ``run``."""
    return append_once(rows if failing is None else rows.where(failing), table, run)


def backfill_unloaded(unloaded: DataFrame, table: str, *, load_time: datetime | str | None = None) -> int:
    """Append messages that never reached the warehouse, as warehouse rows."""
    rows = ingest_ops.to_warehouse_rows(unloaded, ingest_ops.load_time(load_time))
    return sinks.append_by_position(rows, table, ingest_ops.WAREHOUSE_COLUMNS)


def replace_table(spark: SparkSession, name: str, rows: DataFrame, location: str) -> str:
    """Replace the contents of catalog table ``name`` in one atomic step.

    The new contents are written to a fresh folder under ``location``; only then is the
    table pointed at it, so readers see either the old table or the new one, and the
    rewrite can read the table it replaces. The old folder is left as it was.
    """
    target = f"{location.rstrip('/')}/{name.replace('.', '_')}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(target)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{target}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=target, source="parquet")
    return target


def compact(spark: SparkSession, table: str, target: str, file_bytes: int = 512 << 20) -> DataFrame:
    """Rewrite a table folder of many small files as a new folder with files of about
    ``file_bytes``, without a shuffle; partition folders become plain columns.

    Spark packs the files by their size, so a task reads about ``file_bytes`` at most however large
    the table is, also where large files lie beside many small ones. The old folder stays as it is, so
    a failure midway loses and doubles nothing. Readers move to the new one when this returns.
    """
    schema = spark.read.parquet(table).schema
    packing = _same_settings(spark)
    packing.conf.set("spark.sql.files.maxPartitionBytes", str(int(file_bytes)))
    packing.conf.set("spark.sql.files.openCostInBytes", "0")
    packing.conf.set("spark.sql.files.minPartitionNum", "1")
    packing.read.schema(schema).parquet(table).write.parquet(target)
    return spark.read.schema(schema).parquet(target)


def _same_settings(spark: SparkSession) -> SparkSession:
    """A session of its own with the settings of another, to change some for one job only."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    return own


def _session() -> SparkSession:
    return SparkSession.builder.appName("ferryline").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO)
    p = argparse.ArgumentParser(prog="ferryline.jobs")
    sub = p.add_subparsers(dest="job", required=True)
    pub = sub.add_parser("publish", help="publish table rows as keyed JSON messages")
    pub.add_argument("--source", required=True, help="Parquet table of rows to publish")
    pub.add_argument("--key", required=True, help="stable row key column")
    pub.add_argument("--time", required=True, help="event time column")
    pub.add_argument("--sink", required=True, help="topic folder, or topic name with --format kafka")
    pub.add_argument("--format", default="parquet")
    pub.add_argument("--bootstrap-servers")
    ing = sub.add_parser("ingest", help="decode subscription envelopes into the warehouse table")
    ing.add_argument("--source", required=True, help="Parquet folder of envelopes")
    ing.add_argument("--table", required=True, help="warehouse table folder, or a table's name with --named")
    ing.add_argument("--named", action="store_true", help="append to an existing catalog table by column position")
    ing.add_argument("--stream", action="store_true", help="run as a checkpointed stream")
    ing.add_argument("--checkpoint", help="checkpoint folder for --stream")
    ing.add_argument("--trigger", default="10 seconds", help="micro-batch interval, or available-now")
    a = p.parse_args(argv)
    spark = _session()
    if a.job == "publish":
        rows = spark.read.parquet(a.source)
        topic = None if "topic" in rows.columns else a.sink
        opts = sinks.kafka_options(a.bootstrap_servers, topic) if a.format == "kafka" else None
        n = publish(rows, a.key, a.time, a.sink, fmt=a.format, options=opts)
        log.info("published %d records", n)
    elif a.stream:
        from ferryline.streaming import ingest as stream_ingest
        from ferryline.streaming.runtime import read_stream
        if not a.checkpoint:
            p.error("--stream needs --checkpoint")
        run = stream_ingest.ingest_to_named_table if a.named else stream_ingest.ingest_to_files
        run(read_stream(spark, a.source, tables.ENVELOPE_SCHEMA), a.table, a.checkpoint, a.trigger)
    else:
        n = ingest(spark.read.schema(tables.ENVELOPE_SCHEMA).parquet(a.source), a.table, fmt="table" if a.named else "parquet")
        log.info("ingested %d rows", n)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
