"""Time text that doesn't depend on the session's zone, and e-mail checks of odd addresses."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferryline.functions.times import format_utc
from ferryline.operators.profiles import email_checks
from ferryline.sources.tables import TOPIC_RECORD_SCHEMA


def test_an_hour_that_the_session_zone_skips_keeps_its_text(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.timestamp_micros(F.lit(1_772_937_000_000_000))
        row = spark.range(1).select(format_utc(ts, "yyyy-MM-dd HH:mm:ss.ms")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == "2026-03-08 02:30:00.300"


def test_an_address_without_at_sign_is_not_valid(spark):
    # Addresses made up for the test.
    values = [b'{"id":1,"email":" Ann@Example.org "}', b'{"id":2,"email":"nobody"}', b'{"id":3,"email":"a@b@c.org"}']
    rows = [(b"k", v, "profile-updates", 0, i, None, 1) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    got = email_checks(records, StructType.fromDDL("id INT, email STRING")).orderBy("offset").collect()
    assert [(r.email_norm, r.valid) for r in got] == [("ann@example.org", True), ("nobody", False), ("a@b@c.org", False)]
