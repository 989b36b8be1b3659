"""Consumer-group positions: lag, resume points, resets and stalls, from the commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.functions import times
from ferryline.operators.ranking import nearest_rank
from ferryline.operators.sequence import with_previous, with_running_max

_GROUP = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per group and partition: greatest commit_time, then offset."""
    return (commits.groupBy(*_GROUP).agg(F.max(F.struct("commit_time", "committed_offset")).alias("_l"))
            .select(*_GROUP, "_l.committed_offset", "_l.commit_time"))


def log_end_offsets(log: DataFrame) -> DataFrame:
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    j = latest_commits(commits).join(log_end_offsets(log), on=["topic", "partition"], how="left")
    return j.select(*_GROUP, "committed_offset", "commit_time", "log_end_offset",
                    (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"))


def next_commits(records: DataFrame, group_id: str) -> DataFrame:
    """The commits that follow from having read some records: per partition, the offset after them."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata"))


def resume_positions(commits: DataFrame, log: DataFrame, group_id: str,
                     columns: tuple[str, ...] | list[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Log records a consumer group still has to read: at or after its latest committed
    offset per partition, and every record of its topics' partitions it never committed."""
    latest = latest_commits(commits.where(F.col("group_id") == F.lit(group_id)))
    topics = latest.select("topic").distinct()
    rows = log.select(*columns).join(topics, on="topic", how="left_semi")
    j = rows.join(latest.select("topic", "partition", "committed_offset"), on=["topic", "partition"], how="left")
    return (j.where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
            .select(*columns))


def offset_resets(commits: DataFrame, bucket_micros: int = times.MICROS_PER_DAY) -> DataFrame:
    """Commits that moved a group backwards from the commit just before them."""
    d = commits.select(*_GROUP, "commit_time", "committed_offset").distinct()
    bucket = times.floor_div(F.unix_micros("commit_time"), bucket_micros)
    prev = with_previous(d, _GROUP, ["commit_time", "committed_offset"], bucket, ["committed_offset"])
    resets = prev.where(F.col("prev_exists") & (F.col("committed_offset") < F.col("prev_committed_offset")))
    return resets.select(*_GROUP, "commit_time", "committed_offset",
                         F.col("prev_committed_offset").alias("previous_offset"),
                         (F.col("prev_committed_offset") - F.col("committed_offset")).alias("rewind"))


def commit_stalls(commits: DataFrame, threshold_seconds: int = 3 * 3600,
                  bucket_micros: int = times.MICROS_PER_DAY) -> DataFrame:
    """Gaps longer than the threshold between consecutive distinct commit times."""
    d = commits.select(*_GROUP, "commit_time").distinct()
    bucket = times.floor_div(F.unix_micros("commit_time"), bucket_micros)
    prev = with_previous(d, _GROUP, ["commit_time"], bucket, ["commit_time"])
    gap_us = F.unix_micros("commit_time") - F.unix_micros("prev_commit_time")
    stalls = prev.where(F.col("prev_exists") & (gap_us > F.lit(threshold_seconds * times.MICROS_PER_SECOND)))
    return stalls.select(*_GROUP, F.col("prev_commit_time").alias("stall_start"),
                         F.col("commit_time").alias("stall_end"),
                         times.floor_div(gap_us, times.MICROS_PER_SECOND).alias("stall_seconds"))


def catch_up_eta(commits: DataFrame, log: DataFrame, window_seconds: int = 3 * 3600) -> DataFrame:
    """When each group will have worked off its lag, at the rate of its recent commits.

    The rate runs from the latest commit that is at least ``window_seconds`` old (or else the
    earliest one) to the newest commit time of all groups, so silence lowers it. The estimate is
    null for a group that will not catch up.
    """
    now = commits.agg(F.unix_micros(F.max("commit_time"))).first()[0]
    seconds_ago = (F.lit(now).cast("bigint") - F.unix_micros("commit_time")) / F.lit(1e6)
    at = F.struct("commit_time", "committed_offset")
    start = (commits.withColumn("_ago", seconds_ago).groupBy(*_GROUP)
             .agg(F.max(F.when(F.col("_ago") >= window_seconds, at)).alias("_old"),
                  F.min(F.struct("commit_time", (-F.col("committed_offset")).alias("o"))).alias("_first"))
             .select(*_GROUP, F.coalesce("_old.commit_time", "_first.commit_time").alias("commit_time"),
                     F.coalesce(F.col("_old.committed_offset"), -F.col("_first.o")).alias("_from"))
             .select(*_GROUP, "_from", seconds_ago.alias("_seconds")))
    rate = F.when(F.col("_seconds") > 0, (F.col("committed_offset") - F.col("_from")) / F.col("_seconds"))
    eta = F.when(F.col("lag") <= 0, F.lit(0.0)).when(F.col("commit_rate") > 0, F.col("lag") / F.col("commit_rate"))
    return (consumer_lag(commits, log).join(start, _GROUP).withColumn("commit_rate", rate)
            .select(*_GROUP, "lag", "commit_rate", eta.alias("eta_seconds")))


def processing_waits(commits: DataFrame, log: DataFrame, bucket_offsets: int = 100_000) -> DataFrame:
    """For each group and record of its topics, the microseconds from the record's timestamp to the
    first commit beyond its offset (``wait_us``); null if there is none yet.

    Records and commits are merged into one sequence from the highest offset down, in which the
    earliest commit so far is the one that a record waited for. So no record meets all commits.
    """
    records = (log.select("topic", "partition", "offset", "timestamp")
               .join(commits.select("group_id", "topic").distinct(), "topic")
               .select(*_GROUP, (-F.col("offset")).alias("_back"), F.lit(0).alias("_commit"),
                       "timestamp", F.lit(None).cast("bigint").alias("_ago")))
    marks = (commits.groupBy(*_GROUP, "committed_offset").agg(F.min("commit_time").alias("commit_time"))
             .select(*_GROUP, (-F.col("committed_offset")).alias("_back"), F.lit(1).alias("_commit"),
                     F.lit(None).cast("timestamp").alias("timestamp"), (-F.unix_micros("commit_time")).alias("_ago")))
    both = with_running_max(records.unionByName(marks), _GROUP, ["_back", "_commit"],
                            times.floor_div(F.col("_back"), bucket_offsets), "_ago", "_earliest")
    return (both.where("_commit = 0")
            .select(*_GROUP, (-F.col("_back")).alias("offset"), "timestamp",
                    (-F.col("_earliest") - F.unix_micros("timestamp")).alias("wait_us")))


def delay_hourly(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Per group, topic and UTC hour of record time: records, how many of them were processed, and
    exact nearest-rank percentiles of how long these waited."""
    group = ["group_id", "topic", "hour"]
    waits = processing_waits(commits, log).select("group_id", "topic", times.utc_hour(F.col("timestamp")).alias("hour"), "wait_us")
    totals = waits.groupBy(*group).agg(F.count("*").alias("records"), F.count("wait_us").alias("processed"))
    ranks = nearest_rank(waits, group, "wait_us", {"p50_us": 50, "p99_us": 99})
    return totals.join(ranks, group, "left").select(*group, "records", "processed", "p50_us", "p99_us", F.col("max").alias("max_us"))
