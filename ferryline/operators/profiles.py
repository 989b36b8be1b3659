"""Profile updates: a topic carrying full images of customer profiles keyed by id.

A null value is a delete. Merging keeps, per profile, the record that is latest by
(timestamp, offset, partition); a later record may bring a deleted profile back. Merges are
aggregations with map-side combine, so a profile with very many updates is reduced in
every task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryline.functions import payloads, times
from ferryline.operators.sequence import with_next, with_previous

PROFILE_TOPIC = "profile-updates"
PROFILE_FIELDS = ("email", "first", "last", "company", "created_at", "country")
_DIGITS = r"^[0-9]+\z"


def profile_records(log: DataFrame, topic: str = PROFILE_TOPIC) -> DataFrame:
    return log.where(F.col("topic") == F.lit(topic))


def key_id(key: Column) -> Column:
    """Profile id from a record key of decimal digits, else null."""
    text = key.cast("string")
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def decode_value(value: Column, schema: T.StructType) -> Column:
    return payloads.decode_declared(payloads.payload_text(value), schema)


def decode_profiles(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Every profile record with its declared fields decoded; tombstones included."""
    msg = decode_value(F.col("value"), schema)
    return records.select("partition", "offset", F.col("value").isNull().alias("is_delete"),
                          *[msg[f.name].alias(f.name) for f in schema.fields])


def with_profile_id(records: DataFrame) -> DataFrame:
    """Records whose key is a profile id, with that ``id``; '0123' and '123' are one profile."""
    return records.withColumn("id", key_id(F.col("key"))).where(F.col("id").isNotNull())


def latest_per_profile(records: DataFrame) -> DataFrame:
    """The latest record per ``id``, tombstones included.

    The input may be a whole log, one micro-batch, or earlier merge state unioned with
    new records: the result only depends on the set of records, which makes merges
    repeatable and order-free.
    """
    return (records.groupBy("id").agg(F.max(F.struct("timestamp", "offset", "partition", "value")).alias("_l"))
            .select("id", "_l.timestamp", "_l.offset", "_l.partition", "_l.value"))


def profiles_from_latest(latest: DataFrame, schema: T.StructType) -> DataFrame:
    """Current profiles from the latest record of each: deletes dropped, values decoded."""
    msg = decode_value(F.col("value"), schema)
    return latest.where(F.col("value").isNotNull()).select("id", "offset", *[msg[f].alias(f) for f in PROFILE_FIELDS])


def profile_upsert(records: DataFrame, schema: T.StructType) -> DataFrame:
    return profiles_from_latest(latest_per_profile(with_profile_id(records)), schema)


def net_changes(records: DataFrame, schema: T.StructType, since: datetime) -> DataFrame:
    """How each profile differs from what it was at ``since``: ``op`` is insert, update or delete, and
    ``changed`` names the fields of an update. Changes that were undone since then give no row.

    Both states come from one aggregation, and only profiles with a newer record are decoded.
    """
    start = F.timestamp_micros(F.lit(round(since.timestamp() * times.MICROS_PER_SECOND)))
    record = F.struct("timestamp", "offset", "partition", "value")
    latest = (with_profile_id(records).groupBy("id")
              .agg(F.max(record).alias("new"), F.max(F.when(F.col("timestamp") < start, record)).alias("old"))
              .where(F.col("new.timestamp") >= start)
              .select("id", F.col("new.value").isNotNull().alias("_is"), F.col("old.value").isNotNull().alias("_was"),
                      decode_value(F.col("new.value"), schema).alias("_new"), decode_value(F.col("old.value"), schema).alias("_old")))
    names = F.array(*[F.when(~F.col("_new")[f].eqNullSafe(F.col("_old")[f]), F.lit(f)) for f in PROFILE_FIELDS])
    op = (F.when(F.col("_is") & ~F.col("_was"), "insert").when(~F.col("_is") & F.col("_was"), "delete")
          .when(F.col("_is") & (F.size("_names") > 0), "update"))
    return (latest.withColumn("_names", F.array_compact(names)).withColumn("op", op).where(F.col("op").isNotNull())
            .select("id", "op", F.when(F.col("op") == "update", F.col("_names")).alias("changed"),
                    *[F.when(F.col("_is"), F.col("_new")[f]).alias(f) for f in PROFILE_FIELDS]))


def change_records(changes: DataFrame, topic: str) -> DataFrame:
    """Net changes as topic records keyed by profile id: the full profile, or a tombstone for a delete."""
    image = F.to_json(F.struct("id", *PROFILE_FIELDS), {"ignoreNullFields": "false"})
    return changes.select(F.col("id").cast("string").alias("key"), F.when(F.col("op") != "delete", image).alias("value"),
                          F.lit(topic).alias("topic"))


_POSITION = ["timestamp", "offset", "partition"]


def extended_history(history: DataFrame | None, records: DataFrame,
                     bucket_micros: int = times.MICROS_PER_HOUR) -> DataFrame:
    """A history with more records merged in: every record, deletes included, with ``valid_to``,
    the time of the key's next record.

    Only what a key did from its first new record on is put in order again; everything before
    stays as it is. Records may come late, and records that the history has already change nothing.
    """
    columns = ["id", "key", *_POSITION, "value"]
    rows = with_profile_id(records).select(*columns)
    kept = None
    if history is not None:
        since = rows.groupBy("key").agg(F.min("timestamp").alias("_since"))
        marked = history.join(since, "key", "left").withColumn("_again", F.coalesce(
            F.col("_since").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_since"))), F.lit(False)))
        kept = marked.where("NOT _again").select(*columns, "valid_to")
        rows = marked.where("_again").select(*columns).unionByName(rows)
    rows = rows.dropDuplicates(["key", *_POSITION])
    bucket = times.floor_div(F.unix_micros("timestamp"), bucket_micros)
    ordered = (with_next(rows, ["key"], _POSITION, bucket, ["timestamp"])
               .select(*columns, F.col("next_timestamp").alias("valid_to")))
    return ordered if kept is None else kept.unionByName(ordered)


def profile_versions(history: DataFrame, schema: T.StructType) -> DataFrame:
    """Every version of every profile with the interval it was valid for; a version is
    closed by the key's next record, update or delete."""
    msg = decode_value(F.col("value"), schema)
    return history.where(F.col("value").isNotNull()).select(
        "id", "offset", F.col("timestamp").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        msg["email"].alias("email"), msg["company"].alias("company"), msg["country"].alias("country"))


def profile_change_counts(records: DataFrame, schema: T.StructType,
                          bucket_micros: int = times.MICROS_PER_HOUR) -> DataFrame:
    """Per profile, how often email, company and country changed between consecutive
    decodable updates (tombstones skipped)."""
    text = payloads.payload_text(F.col("value"))
    msg = payloads.decode_declared(text, schema)
    rows = (records.where(F.col("value").isNotNull())
            .withColumn("id", key_id(F.col("key"))).where(F.col("id").isNotNull())
            .where(payloads.is_json_object(text))
            .select("id", "key", "timestamp", "offset", msg["email"].alias("email"),
                    msg["company"].alias("company"), msg["country"].alias("country")))
    bucket = times.floor_div(F.unix_micros("timestamp"), bucket_micros)
    prev = with_previous(rows, ["key"], ["timestamp", "offset"], bucket, ["email", "company", "country"])

    def changed(c: str) -> Column:
        return F.when(F.col("prev_exists") & ~F.col(c).eqNullSafe(F.col("prev_" + c)), 1)

    return prev.groupBy("id").agg(
        (F.count(F.lit(1)) - 1).alias("updates"),
        F.count(changed("email")).alias("email_changes"),
        F.count(changed("company")).alias("company_changes"),
        F.count(changed("country")).alias("country_changes"))


_WS = r"(?U)\s"


def email_checks(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Normalised e-mail of each profile record and whether it is usable."""
    msg = decode_value(F.col("value"), schema)
    d = records.where(F.col("value").isNotNull()).select("partition", "offset", msg["email"].alias("email")) \
        .where(F.col("email").isNotNull())
    norm = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+\z", ""))
    d = d.withColumn("email_norm", norm)
    parts = F.split(F.col("email_norm"), "@", -1)
    domain = F.get(parts, F.lit(1))
    valid = ((F.size(parts) == 2) & ~F.col("email_norm").rlike(_WS) & (F.length(parts[0]) >= 1)
             & domain.contains(".") & ~domain.startswith(".") & ~domain.endswith("."))
    return d.select("partition", "offset", "email_norm", F.coalesce(valid, F.lit(False)).alias("valid"))
