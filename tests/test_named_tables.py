"""Streams into named tables, stored-row ids, time text with fractions, and wrapped payloads.

All messages are made up for the tests.
"""

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferryline.functions.payloads import decode_unwrapping
from ferryline.functions.times import format_utc
from ferryline.operators.publish import publish_stored_rows, stamp_by_route_pattern
from ferryline.operators.relay import relay_envelopes
from ferryline.sources import named_tables, tables
from ferryline.streaming.ingest import ingest_to_named_table
from ferryline.streaming.runtime import StreamFailed, read_stream

ROWS = [(bytearray(b'{"name":"n%d","eventId":"e%d"}' % (k, k)), str(k), "2026-03-02T00:00:00Z") for k in range(40)]


@pytest.fixture
def target(spark, tmp_path):
    """An existing table with one row and names of its own."""
    name = f"default.events_{abs(hash(str(tmp_path)))}"
    spark.sql(f"CREATE TABLE {name} (a STRING, b STRING, c STRING, d STRING) USING parquet LOCATION '{tmp_path}/target'")
    spark.sql(f"INSERT INTO {name} VALUES ('old', 'o', 'o', 'o')")
    yield name
    spark.sql(f"DROP TABLE {name}")


def _arrive(spark, rows, folder):
    spark.createDataFrame(rows, tables.ENVELOPE_SCHEMA).repartition(4).write.mode("append").parquet(folder)


def _ingest(spark, tmp_path, target, **kw):
    ingest_to_named_table(read_stream(spark, f"{tmp_path}/in", tables.ENVELOPE_SCHEMA), target, f"{tmp_path}/checkpoint", **kw)


def test_a_stream_appends_to_a_named_table_once(spark, tmp_path, target):
    counts = []
    for part in (ROWS[:15], ROWS[15:]):
        _arrive(spark, part, f"{tmp_path}/in")
        for _ in range(2):
            _ingest(spark, tmp_path, target, after_write=lambda batch, rows: counts.append((batch, rows)))
    assert counts == [(0, 15), (1, 25)]
    got = Counter((r.a, r.b) for r in spark.table(target).collect())
    assert got == Counter([("old", "o")] + [(f"n{k}", f"e{k}") for k in range(40)])


@pytest.mark.parametrize("moved", [0, 1, 3])
def test_a_failure_while_files_are_moved_doubles_no_row(spark, tmp_path, target, monkeypatch, moved):
    _arrive(spark, ROWS, f"{tmp_path}/in")
    names = named_tables._names

    def some_names(fs, folder):
        found = names(fs, folder)
        if any(n.startswith("part-") for n in found):
            yield from found[:moved]
            raise RuntimeError("stopped while moving")
        yield from found

    monkeypatch.setattr(named_tables, "_names", some_names)
    with pytest.raises(StreamFailed):
        _ingest(spark, tmp_path, target)
    monkeypatch.setattr(named_tables, "_names", names)
    _ingest(spark, tmp_path, target)
    assert Counter(r.a for r in spark.table(target).collect()) == Counter(["old"] + [f"n{k}" for k in range(40)])


def test_a_failure_after_the_append_doubles_no_row(spark, tmp_path, target):
    def fail(batch, rows):
        raise RuntimeError("stopped after the append")

    _arrive(spark, ROWS, f"{tmp_path}/in")
    with pytest.raises(StreamFailed):
        _ingest(spark, tmp_path, target, after_write=fail)
    _ingest(spark, tmp_path, target)
    assert spark.table(target).count() == 41


def test_an_empty_batch_writes_nothing_and_odd_tables_are_refused(spark, tmp_path, target):
    table = named_tables.named_table(spark, target)
    none = spark.createDataFrame([], "w string, x string, y string, z string")
    assert named_tables.append_batch(none, table, "s", 0) == 0 and not (tmp_path / "target" / "_appends").exists()
    with pytest.raises(ValueError):
        named_tables.append_batch(none.drop("z"), table, "s", 0)
    spark.sql(f"CREATE TABLE {target}_p (a STRING, b INT) USING parquet PARTITIONED BY (b) LOCATION '{tmp_path}/p'")
    with pytest.raises(ValueError):
        named_tables.named_table(spark, f"{target}_p")
    spark.sql(f"DROP TABLE {target}_p")


def test_equal_rows_get_ids_of_their_own_that_a_replay_repeats(spark, tmp_path):
    rows = [(k % 3, "same", None) for k in range(60)]
    frame = spark.createDataFrame(rows, "k int, text string, at timestamp_ntz").repartition(3)
    frame.write.partitionBy("k").parquet(f"{tmp_path}/rows")
    read = lambda: spark.read.parquet(f"{tmp_path}/rows")
    got = publish_stored_rows(read(), keep=("k",)).collect()
    assert len({r.eventId for r in got}) == 60 and all(0 <= int(r.key) < 2**31 for r in got)
    assert all(re.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r.eventId) for r in got)
    assert Counter(json.loads(r.value)["k"] for r in got) == {0: 20, 1: 20, 2: 20}
    assert all(json.loads(r.value) == {"eventId": r.eventId, "text": "same", "k": r.k} for r in got)
    assert sorted(publish_stored_rows(read(), keep=("k",)).collect()) == sorted(got)
    stream = publish_stored_rows(read_stream(spark, f"{tmp_path}/rows", read().schema), keep=("k",))
    query = stream.writeStream.trigger(availableNow=True).option("checkpointLocation", f"{tmp_path}/ck").start(f"{tmp_path}/out")
    query.awaitTermination()
    assert sorted(spark.read.schema(stream.schema).parquet(f"{tmp_path}/out").collect()) == sorted(got)


@pytest.mark.parametrize("schema,wrapped", [('{"a":1,"a":2}', True), ("null", True), ('"s"', True), (None, False)])
def test_wrapped_payloads_are_known_by_their_keys(spark, schema, wrapped):
    text = '{%s"payload":"{\\"name\\":\\"n\\"}"}' % (f'"schema":{schema},' if schema else "")
    got = spark.range(1).select(decode_unwrapping(F.lit(text)).alias("m")).first().m
    assert (got.wrapped, got.name) == (wrapped, "n" if wrapped else None)
