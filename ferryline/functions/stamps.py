"""Message stamping: the name, event id, record key and JSON text of a published message.

The producer names each message ``FastMessage_<epoch ms>`` and gives it a UUID event id
and a random 31-bit record key. Random values change when a batch is recomputed, so
these expressions derive the id and the key from a stable row key instead (an MD5 of
the key text), which keeps a replayed publish byte-identical.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferryline.functions import times

# Prefix of every message name the producer writes.
MESSAGE_PREFIX = "FastMessage_"
# Record keys are non-negative 31-bit numbers.
KEY_MODULUS = 2_147_483_648


def md5_hex(key: Column) -> Column:
    """Lower-case MD5 hex digest of the key's decimal or string text."""
    return F.md5(key.cast("string"))


def uuid_from_digest(h: Column) -> Column:
    """A version-4-shaped UUID made from a 32-digit hex digest: the third group starts
    with '4' and the fourth with '8'."""
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-8"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def key_from_digest(h: Column) -> Column:
    """Record key: the first 8 hex digits as an unsigned number modulo 2^31, as text."""
    return (F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") % F.lit(KEY_MODULUS)).cast("string")


def stored_row_key() -> Column:
    """A key for the rows of a Parquet table that has none: the row's file and its place there. It
    never repeats, and stays the same as long as the stored files do. Use it right on the scan."""
    return F.concat_ws("#", F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def message_name(epoch_ms: Column, prefix: str = MESSAGE_PREFIX) -> Column:
    return F.concat(F.lit(prefix), epoch_ms.cast("string"))


def stamp_columns(event_time: Column, row_key: Column, *, wall_time: bool = False,
                  pattern: str = times.WIRE_TIME_PATTERN, prefix: str = MESSAGE_PREFIX) -> dict[str, Column]:
    """The three message fields for a row.

    ``event_time`` is an instant, or with ``wall_time=True`` a TIMESTAMP_NTZ read as a
    UTC wall time. ``row_key`` is the stable key the event id is derived from.
    """
    if wall_time:
        ms = times.wall_epoch_millis(event_time)
        text = times.format_wall(event_time, pattern)
    else:
        ms = times.epoch_millis(event_time)
        text = times.format_utc(event_time, pattern)
    return {
        "name": F.when(event_time.isNotNull(), message_name(ms, prefix)),
        "eventId": uuid_from_digest(md5_hex(row_key)),
        "ingestionTs": text,
    }


def encode_message(name: Column, event_id: Column, ingestion_ts: Column) -> Column:
    """Compact JSON object with keys in the order name, eventId, ingestionTs; null
    fields are left out."""
    return F.to_json(
        F.struct(name.alias("name"), event_id.alias("eventId"), ingestion_ts.alias("ingestionTs")),
        {"ignoreNullFields": "true"},
    )


def encode_row(*cols: Column | str) -> Column:
    """JSON object of whole rows: every column under its own name, nulls left out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
