"""Decoding message payloads.

A payload is bytes, normally UTF-8 JSON. Decoding keeps every row: bad input gives
null fields, never an error and never a dropped row. Spark's JSON reader in its default
PERMISSIVE mode already has the rules the subscription needs: it reads the first JSON
value after leading white space and ignores what follows, accepts single-quoted
strings, keeps the last of repeated keys, matches keys case-sensitively and renders a
non-string value in a STRING field as compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The three fields of a published message, in wire order.
MESSAGE_FIELDS = ("name", "eventId", "ingestionTs")
MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in MESSAGE_FIELDS])

# Type names ``schema_of_variant`` gives for a JSON integer.
_INTEGER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\([0-9]+,0\))$"
_DIGITS = r"^[0-9]+\z"
_BLANK = r"^\s*\z"


def payload_text(data: Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_valid_utf8(data: Column) -> Column:
    return F.is_valid_utf8(data.cast("string"))


def decode_message(text: Column, schema: T.StructType = MESSAGE_SCHEMA) -> Column:
    """Struct of the message fields; null for empty or blank text, nulls inside for
    text that is not a JSON object."""
    return F.from_json(text, schema)


def object_keys(text: Column) -> Column:
    """Keys of the JSON object the text starts with, repeats included; null when the
    text does not start with an object."""
    return F.json_object_keys(text)


def is_json_object(text: Column) -> Column:
    return object_keys(text).isNotNull()


def starts_with_json_value(text: Column) -> Column:
    """True when the text starts with one complete JSON value of any kind."""
    return F.get_json_object(text, "$").isNotNull()


def is_blank(text: Column) -> Column:
    return text.rlike(_BLANK)


# Wrapped payloads: a misconfigured relay sends {"schema": {...}, "payload": "<text>"}.
_WRAPPER_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in MESSAGE_FIELDS]
    + [T.StructField("schema", T.StringType(), True), T.StructField("payload", T.VariantType(), True)]
)


def without_mark(text: Column) -> Column:
    """Text without the byte-order mark it may begin with."""
    return F.regexp_replace(text, "^\\uFEFF", "")


def decode_unwrapping(text: Column) -> Column:
    """Decode a payload that may be wrapped by the relay.

    Returns a struct of ``wrapped`` (the text is an object with keys ``schema`` and
    ``payload`` whose payload is a JSON string), ``inner`` (that string) and the three
    message fields, taken from the inner text when wrapped and from the payload itself
    otherwise. One JSON parse per row, a second only for wrapped rows. A byte-order mark
    before the inner text is ignored.
    """
    outer = F.from_json(text, _WRAPPER_SCHEMA)
    payload = outer["payload"]
    # The schema is read as text, since a VARIANT takes no repeated keys. A JSON null in it gives a null.
    has_schema = outer["schema"].isNotNull() | F.array_contains(object_keys(text), "schema")
    wrapped = payload.isNotNull() & (F.schema_of_variant(payload) == F.lit("STRING")) & has_schema
    wrapped = F.coalesce(wrapped, F.lit(False))
    inner = F.when(wrapped, F.variant_get(payload, "$", "string"))
    inner_msg = F.from_json(without_mark(inner), MESSAGE_SCHEMA)
    fields = {f: F.when(wrapped, inner_msg[f]).otherwise(outer[f]) for f in MESSAGE_FIELDS}
    return F.struct(wrapped.alias("wrapped"), inner.alias("inner"),
                    *[c.alias(f) for f, c in fields.items()])


def relay_match_payload(data: Column) -> Column:
    """The payload bytes a subscription message stands for: the inner text's UTF-8
    bytes when the relay wrapped it, else the data itself. Null for empty data."""
    text = payload_text(data)
    u = decode_unwrapping(text)
    return (F.when(data.isNull() | (F.octet_length(data) == 0), F.lit(None).cast("binary"))
            .when(u["wrapped"], F.encode(u["inner"], "UTF-8"))
            .otherwise(data))


def declared_schema(ddl: str) -> T.StructType:
    """Parse a message schema given as Spark DDL, e.g. 'id BIGINT, email STRING'."""
    dt = T.DataType.fromDDL(ddl)
    if not isinstance(dt, T.StructType):
        raise ValueError(f"message schema must be a list of fields, got {ddl!r}")
    return dt


def _parse_schema_for(declared: T.StructType) -> T.StructType:
    """STRING fields are read as text; every other field as VARIANT so the decoder can
    see what JSON type it held."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.StringType) else T.VariantType(), True)
        for f in declared.fields
    ])


def _typed_value(v: Column, dt: T.DataType) -> Column:
    """Convert a VARIANT field to its declared type. An integral type takes a JSON
    integer, or a string of decimal digits; anything else gives null."""
    if isinstance(dt, T.IntegralType):
        kind = F.schema_of_variant(v)
        as_text = F.variant_get(v, "$", "string")
        return (F.when(kind.rlike(_INTEGER_KIND), F.try_variant_get(v, "$", dt.simpleString()))
                .when((kind == F.lit("STRING")) & as_text.rlike(_DIGITS), as_text.try_cast(dt)))
    return F.try_variant_get(v, "$", dt.simpleString())


def decode_declared(text: Column, declared: T.StructType) -> Column:
    """Decode text by a declared message schema into a struct of typed fields."""
    parsed = F.from_json(text, _parse_schema_for(declared))
    out = []
    for f in declared.fields:
        col = parsed[f.name]
        if not isinstance(f.dataType, T.StringType):
            col = _typed_value(col, f.dataType)
        out.append(col.alias(f.name))
    return F.when(parsed.isNotNull(), F.struct(*out))


def matches_declared_type(v: Column, dt: T.DataType) -> Column:
    """True when a present, non-null VARIANT field holds the JSON type the declared
    type wants: a string for STRING, an integer for integral types."""
    kind = F.schema_of_variant(v)
    if isinstance(dt, T.StringType):
        return kind == F.lit("STRING")
    if isinstance(dt, T.IntegralType):
        return kind.rlike(_INTEGER_KIND)
    if isinstance(dt, T.BooleanType):
        return kind == F.lit("BOOLEAN")
    return F.try_variant_get(v, "$", dt.simpleString()).isNotNull()


def quarantine_reason(data: Column, text: Column, message: Column) -> Column:
    """Why a payload carries no usable message, or null when it does.

    The first that applies: 'empty' (no bytes or only white space), 'invalid_utf8',
    'not_json' (does not start with a complete JSON value), 'not_object' (the value is
    not an object), 'no_fields' (an object without any of the message fields).
    """
    return (F.when(data.isNull() | (F.octet_length(data) == 0) | is_blank(text), F.lit("empty"))
            .when(~is_valid_utf8(data), F.lit("invalid_utf8"))
            .when(~starts_with_json_value(text), F.lit("not_json"))
            .when(~is_json_object(text), F.lit("not_object"))
            .when(message.isNull() | (message["name"].isNull() & message["eventId"].isNull()
                                      & message["ingestionTs"].isNull()), F.lit("no_fields")))
