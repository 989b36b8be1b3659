"""Time expressions that never depend on the session time zone.

Instants (``TIMESTAMP``) are bucketed through their epoch microseconds, and text is
formatted from a ``TIMESTAMP_NTZ`` holding the UTC wall time, so a job gives the same
answer whatever ``spark.sql.session.timeZone`` the cluster runs with.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The message wire format: date, time, then '.', the unpadded minute and the unpadded
# second. The suffix is not a fraction of a second.
WIRE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.ms"
# Publish time of a subscription envelope: RFC 3339 in UTC with milliseconds.
PUBLISH_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def floor_div(x: Column, n: int) -> Column:
    """Integer division rounding towards minus infinity, exact for any BIGINT: subtract
    the non-negative remainder, then divide exactly."""
    d = F.lit(n).cast("bigint")
    return F.call_function("div", x.cast("bigint") - F.pmod(x.cast("bigint"), d), d)


def floor_to(x: Column, n: int) -> Column:
    """Round an integer down to a multiple of ``n``."""
    return x - F.pmod(x, F.lit(n).cast("bigint"))


def wall_micros(ntz: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall time (TIMESTAMP_NTZ), built from
    its date and time fields in UTC so that no daylight-saving rule of the session zone
    can shift it."""
    return F.unix_micros(instant_of_utc_wall(ntz))


def utc_wall(ts: Column) -> Column:
    """The UTC wall time (TIMESTAMP_NTZ) of an instant (TIMESTAMP)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def instant_of_utc_wall(ntz: Column) -> Column:
    """Read a wall time (TIMESTAMP_NTZ) as a UTC instant (TIMESTAMP)."""
    return F.make_timestamp(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
                            F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of an instant, rounded down."""
    return floor_div(F.unix_micros(ts), MICROS_PER_MILLI)


def wall_epoch_millis(ntz: Column) -> Column:
    """Epoch milliseconds of a wall time read as UTC, rounded down."""
    return floor_div(wall_micros(ntz), MICROS_PER_MILLI)


def format_utc(ts: Column, pattern: str) -> Column:
    """Format an instant in UTC with a Spark datetime pattern."""
    return format_wall(utc_wall(ts), pattern)


def format_wall(ntz: Column, pattern: str) -> Column:
    """Format a wall time (TIMESTAMP_NTZ) with a Spark datetime pattern.

    Numeric fields are written from the time's parts, since ``date_format`` moves hours that the
    session's zone skips. Patterns with other letters go to ``date_format``."""
    pieces = [m[0] for m in re.finditer(r"'(?:[^']|'')*'|([A-Za-z])\1*|[^A-Za-z']+", pattern)]
    fields = {"yyyy": F.year, "MM": F.month, "dd": F.dayofmonth, "HH": F.hour, "mm": F.minute, "ss": F.second,
              "M": F.month, "d": F.dayofmonth, "H": F.hour, "m": F.minute, "s": F.second}
    fraction = (F.date_part(F.lit("SECOND"), ntz) * MICROS_PER_SECOND).cast("bigint") % MICROS_PER_SECOND
    for digits in range(1, 7):
        fields["S" * digits] = lambda _, n=digits: F.substring(F.lpad(fraction.cast("string"), 6, "0"), 1, n)
    if any(p[0].isalpha() and p not in fields for p in pieces):
        return F.date_format(ntz, pattern)
    text = []
    for p in pieces:
        if p in fields:
            number = fields[p](ntz).cast("string")
            text.append(F.lpad(number, len(p), "0") if len(p) > 1 else number)
        else:
            text.append(F.lit(p[1:-1].replace("''", "'") or "'" if p[0] == "'" else p))
    return F.concat(*text)


def utc_floor(ts: Column, unit_micros: int) -> Column:
    """Round an instant down to a multiple of ``unit_micros`` since the epoch."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), unit_micros))


def utc_hour(ts: Column) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def parse_rfc3339(text: Column) -> Column:
    """Read RFC 3339 text (any number of fraction digits) as an instant; digits beyond
    microseconds are dropped and unreadable text gives null."""
    return F.try_to_timestamp(text)


def parse_utc_wall_prefix(text: Column) -> Column:
    """Read the first 19 characters of ``text`` as 'yyyy-MM-dd HH:mm:ss' in UTC.

    Null when the text is shorter or not a valid time. Whatever follows the 19
    characters is ignored: in the wire format it is minute and second, not a fraction.
    """
    head = F.substring(text, 1, 19)
    parsed = F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(F.length(text) >= 19, parsed)


def timestamp_from_epoch_millis(ms: Column) -> Column:
    """Instant from epoch milliseconds; null when the value is outside the range of a
    timestamp instead of raising."""
    limit = 9_223_372_036_854  # largest millisecond count whose microseconds fit a BIGINT
    return F.when(ms.between(-limit, limit), F.timestamp_micros(ms * F.lit(MICROS_PER_MILLI)))
