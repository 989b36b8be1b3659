"""Round-trip laws: a published message decodes to itself, and a whole-row message
parses back to the row's non-null values."""

import json

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferryline.functions import payloads, stamps
from ferryline.plans import outbox

# Made-up field text: any Unicode except lone surrogates, which UTF-8 cannot carry.
TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=20))
def test_encoded_message_decodes_to_itself(spark, rows):
    df = spark.createDataFrame(rows, "name STRING, eventId STRING, ingestionTs STRING")
    enc = df.select(F.encode(stamps.encode_message(F.col("name"), F.col("eventId"), F.col("ingestionTs")),
                             "UTF-8").alias("data"))
    dec = enc.select(payloads.decode_message(payloads.payload_text(F.col("data"))).alias("m")).select("m.*")
    assert sorted(map(tuple, dec.collect()), key=repr) == sorted(rows, key=repr)


def test_whole_row_messages_keep_every_field(spark, sf001):
    docs = {r["doc_id"]: r for r in pq.read_table(f"{sf001}/documents.parquet").to_pylist()}
    got = outbox.publish_table_rows(spark, sf001).collect()
    assert len(got) == len(docs)
    for r in got:
        row = docs[r["doc_id"]]
        assert r["key"] == str(r["doc_id"])
        assert json.loads(r["value"]) == {k: v for k, v in row.items() if v is not None}
