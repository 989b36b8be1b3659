"""Column functions on small rows built here, including odd and broken payloads."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferryline.functions import payloads, stamps, times
from ferryline.functions.patterns import utc_pattern
from ferryline.operators import ingest
from ferryline.sources.tables import ENVELOPE_SCHEMA

# Payload, then expected name, eventId, ingestionTs.
DECODE_CASES = [
    (b'{"name":"a","eventId":"e","ingestionTs":"t"}', ("a", "e", "t")),
    (b'{"name":"a"}', ("a", None, None)),
    (b'{"name":"a","x":1}', ("a", None, None)),
    (b'{"name":"a","eventid":"e"}', ("a", None, None)),
    (b'{"name":null,"eventId":"e"}', (None, "e", None)),
    (b'{"name":12,"eventId":true,"ingestionTs":{"k": [1, 2]}}', ("12", "true", '{"k":[1,2]}')),
    (b'{"name":"a","name":"b"}', ("b", None, None)),
    (b'{"name":"it\'s"}', ("it's", None, None)),
    (b"{'name':'a'}", ("a", None, None)),
    (b'{"name":"a"} junk', ("a", None, None)),
    (b'{"name":"a"}{"name":"b"}', ("a", None, None)),
    (b"{}", (None, None, None)),
    (b'{"schema":{},"payload":"x"}', (None, None, None)),
    (b'{"name":"a","eventId":', (None, None, None)),
    (b"not json", (None, None, None)),
    (b"null", (None, None, None)),
    (b'[{"name":"a"}]', (None, None, None)),
    (b"", (None, None, None)),
    (b"   ", (None, None, None)),
    (b'\n {\n  "name" : "pretty"\n }\n', ("pretty", None, None)),
    (b'{"name":"caf\xc3\xa9 \xff x"}', ("café � x", None, None)),
    (None, (None, None, None)),
]


def _envelopes(spark, datas):
    return spark.createDataFrame([(d, str(i), "2026-03-02T00:00:00Z") for i, d in enumerate(datas)], ENVELOPE_SCHEMA)


def test_decode_keeps_every_row_with_the_right_fields(spark):
    env = _envelopes(spark, [c[0] for c in DECODE_CASES])
    rows = {r["messageId"]: (r["name"], r["eventId"], r["ingestionTs"]) for r in ingest.decode_payloads(env).collect()}
    assert len(rows) == len(DECODE_CASES)
    for i, (_, want) in enumerate(DECODE_CASES):
        assert rows[str(i)] == want, DECODE_CASES[i][0]


QUARANTINE_CASES = [
    (b'{"name":"a","eventId":"e","ingestionTs":"t"}', None),
    (b'{"name":"a"}', None),
    (b"", "empty"),
    (b" \n\t", "empty"),
    (None, "empty"),
    (b'{"name":"\xff"}', "invalid_utf8"),
    (b"not json", "not_json"),
    (b'{"name":"a",', "not_json"),
    (b"null", "not_object"),
    (b'[{"name":"a"}]', "not_object"),
    (b'"text"', "not_object"),
    (b"{}", "no_fields"),
    (b'{"schema":{},"payload":"{}"}', "no_fields"),
    (b'{"name":null}', "no_fields"),
]


def test_quarantine_reasons(spark):
    env = _envelopes(spark, [c[0] for c in QUARANTINE_CASES])
    got = {r["messageId"]: r["reason"] for r in ingest.classify_payloads(env).collect()}
    for i, (data, want) in enumerate(QUARANTINE_CASES):
        assert got[str(i)] == want, data


def test_unwrap_reads_the_inner_message(spark):
    inner = '{"name":"n","eventId":"e","ingestionTs":"t"}'
    wrapped = ('{"schema":{"type":"string"},"payload":' + F_json(inner) + "}").encode()
    env = _envelopes(spark, [wrapped, inner.encode(), b'{"schema":{},"payload":{"name":"x"}}'])
    got = {r["messageId"]: r for r in ingest.unwrap_payloads(env).collect()}
    assert got["0"]["wrapped"] and (got["0"]["name"], got["0"]["eventId"]) == ("n", "e")
    assert not got["1"]["wrapped"] and got["1"]["name"] == "n"
    assert not got["2"]["wrapped"] and got["2"]["name"] is None


def F_json(text):
    import json
    return json.dumps(text)


def test_payload_text_replaces_invalid_bytes_like_python(spark):
    datas = [b"ok", b"\xff\xfe", b"a\xc3(b", b"\xed\xa0\x80", b"\xf0\x9f\x98", b"", b"\xef\xbb\xbfbom"]
    env = _envelopes(spark, datas)
    got = {r["messageId"]: (r["text"], r["valid_utf8"]) for r in ingest.payload_inspection(env).collect()}
    for i, d in enumerate(datas):
        try:
            d.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert got[str(i)] == (d.decode("utf-8", errors="replace"), valid), d


@pytest.mark.parametrize("wall,want", [
    ("2022-05-01 10:07:09.123", "2022-05-01 10:07:09.79"),
    ("2022-05-01 10:45:30.999", "2022-05-01 10:45:30.4530"),
    ("2022-05-01 10:00:00.500", "2022-05-01 10:00:00.00"),
    ("2022-05-01 10:01:11.000", "2022-05-01 10:01:11.111"),
    ("2022-05-01 10:11:01.000", "2022-05-01 10:11:01.111"),
])
def test_wire_time_pattern(spark, wall, want):
    df = spark.createDataFrame([(wall,)], "w STRING").select(F.to_timestamp_ntz("w").alias("w"))
    assert df.select(times.format_wall(F.col("w"), times.WIRE_TIME_PATTERN)).first()[0] == want


def test_time_functions_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = spark.createDataFrame([("2026-03-02T23:59:59.999Z",)], "p STRING")
            t = times.parse_rfc3339(F.col("p"))
            r = df.select(F.unix_micros(times.utc_hour(t)), times.utc_date(t).cast("string"),
                          times.format_utc(t, times.WIRE_TIME_PATTERN),
                          F.unix_micros(times.parse_utc_wall_prefix(F.lit("2026-03-02 10:07:09.79")))).first()
            results.append(tuple(r))
        assert len(set(results)) == 1
        assert results[0][1] == "2026-03-02" and results[0][2] == "2026-03-02 23:59:59.5959"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_wall_prefix_rejects_invalid_times(spark):
    df = spark.createDataFrame([(s,) for s in ["2026-02-30 10:00:00.00", "2026-2-03 10:00:00", "short", None,
                                               "2026-03-02 10:07:09"]], "s STRING")
    got = [r[0] for r in df.select(F.unix_seconds(times.parse_utc_wall_prefix(F.col("s")))).collect()]
    assert got == [None, None, None, None, datetime(2026, 3, 2, 10, 7, 9, tzinfo=timezone.utc).timestamp()]


def test_stamps_of_a_known_event(spark):
    df = spark.createDataFrame([(0,)], "k BIGINT")
    h = stamps.md5_hex(F.col("k"))
    r = df.select(stamps.uuid_from_digest(h), stamps.key_from_digest(h)).first()
    assert r[0] == "cfcd2084-95d5-45ef-86e7-dff9f98764da"
    assert r[1] == "1338843268"


def test_encode_then_decode_returns_the_message(spark):
    # Made-up message fields with quotes, backslashes, newlines and non-ASCII text.
    rows = [("FastMessage_1", "e\"1", "t\\1"), ("n\n2", "ümlaut ✓", None), (None, "e3", "t'3")]
    df = spark.createDataFrame(rows, "name STRING, eventId STRING, ingestionTs STRING")
    enc = df.select(stamps.encode_message(F.col("name"), F.col("eventId"), F.col("ingestionTs")).alias("v"))
    dec = enc.select(payloads.decode_message(F.col("v")).alias("m")).select("m.*")
    assert sorted(map(tuple, dec.collect()), key=repr) == sorted(rows, key=repr)


def test_declared_schema_decodes_integer_ids(spark):
    schema = payloads.declared_schema("id BIGINT, email STRING")
    vals = ['{"id":123,"email":"a"}', '{"id":"124","email":5}', '{"id":"x1"}', '{"id":1.5}', '{"id":-7}',
            '{"id":99999999999999999999}', "not json"]
    df = spark.createDataFrame([(v,) for v in vals], "v STRING")
    got = [tuple(r) for r in df.select(payloads.decode_declared(F.col("v"), schema).alias("m")).select("m.*").collect()]
    assert got == [(123, "a"), (124, "5"), (None, None), (None, None), (-7, None), (None, None), (None, None)]


def test_route_pattern_translation():
    assert utc_pattern("yyyy-MM-dd HH:mm:ss.ms") == "yyyy'-'MM'-'dd' 'HH':'mm':'ss'.'ms"
    assert utc_pattern("yyyy-MM-dd'T'HH:mm:ss.SSSX") == "yyyy'-'MM'-'dd'T'HH':'mm':'ss'.'SSS'Z'"


def test_route_pattern_formats(spark):
    df = spark.createDataFrame([("2026-03-02T10:07:09.123Z",)], "p STRING").select(times.parse_rfc3339(F.col("p")).alias("t"))
    wall = times.utc_wall(F.col("t"))
    got = df.select(F.date_format(wall, utc_pattern("yyyy-MM-dd HH:mm:ss.ms")),
                    F.date_format(wall, utc_pattern("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
                    F.date_format(wall, utc_pattern("dd/MM/yyyy at HH"))).first()
    assert tuple(got) == ("2026-03-02 10:07:09.79", "2026-03-02T10:07:09.123Z", "02/03/2026 at 10")


def test_schema_types_parse():
    assert isinstance(payloads.declared_schema("a STRING"), T.StructType)


def test_wall_epoch_is_exact_in_a_daylight_saving_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2024-07-01 12:00:00.123456",)], "w STRING").select(F.to_timestamp_ntz("w").alias("w"))
        assert df.select(times.wall_micros(F.col("w"))).first()[0] == 1719835200123456
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
