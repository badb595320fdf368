"""Typed reading of raw topic records, with rejected records set aside.

A topic record carries one JSON object per value. It is typed with the
declared schema of its topic: absent fields are NULL, unknown fields are
ignored, JSON null is NULL and times must be ISO-8601 with 'T' and a zone.
A record is rejected, never fatal, when its value is empty, is not a JSON
object (``malformed``), or has a present field that does not fit its type
(``mistyped``: a number given as text, a word for a number, a fractional or
out-of-range integer, another time form, an object or a number for a text). What
objects inside the record hold doesn't matter.

Parsing is one native ``from_json`` per record; the second, loose parse that
tells malformed from mistyped runs only for the few records the first one
flags. Works unchanged on batch and streaming DataFrames.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainhunt import schemas

CORRUPT = "_corrupt_record"

# Accepted time form: ISO-8601 date, 'T', time with an optional fraction of up
# to nine digits, of which six are kept, and a zone ('Z' or an offset such as +01:00).
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "timestampFormat": ISO_TIMESTAMP_FORMAT,
    "allowSingleQuotes": "false",
}

MALFORMED = "malformed"
MISTYPED = "mistyped"
UNKNOWN_TOPIC = "unknown_topic"


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])


def _loose(schema: T.StructType) -> T.StructType:
    """Same field names, every field read as text: only JSON structure can fail."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields] + [T.StructField(CORRUPT, T.StringType(), True)])


def _not_text(value: Column, schema: T.StructType) -> Column:
    """True when a field of the record itself that takes a quoted value, text or time, has another one.

    The JSON reader turns such values into text. Only records that look so are parsed again.
    """
    names = [f.name for f in schema.fields if isinstance(f.dataType, (T.StringType, T.TimestampType))]
    if not names:
        return F.lit(False)
    record = F.try_parse_json(value)
    kinds = [F.schema_of_variant(F.try_variant_get(record, f"$.{name}", "variant")) for name in names]
    wrong = reduce(or_, [F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False)) for kind in kinds])
    return F.when(value.rlike(rf'"(?:{"|".join(names)})"\s*:\s*[^"\sn]'), wrong).otherwise(F.lit(False))


def no_object(value: Column) -> Column:
    """True unless the text is braces around something, and a single value where text follows a closing brace.

    The JSON reader ignores what follows an object, so it can't tell.
    """
    items = F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))), F.lit(0))
    return value.isNull() | ~value.rlike(r"^\s*\{[\s\S]*\}\s*$") | (value.rlike(r"\}\s*\S") & (items != 1))


def parse_value(value: Column, schema: T.StructType, typed: Column | None = None) -> tuple[Column, Column]:
    """Return (typed struct, rejection reason or NULL) for a JSON text column, which may be ``typed`` already."""
    typed = F.from_json(value, _with_corrupt(schema), JSON_OPTIONS) if typed is None else typed
    loose = F.from_json(value, _loose(schema), JSON_OPTIONS)
    reason = (
        F.when(no_object(value), F.lit(MALFORMED))
        .when(typed.isNull(), F.lit(MALFORMED))
        .when(typed[CORRUPT].isNotNull(), F.when(loose[CORRUPT].isNull() & loose.isNotNull(), F.lit(MISTYPED)).otherwise(F.lit(MALFORMED)))
        .when(_not_text(value, schema), F.lit(MISTYPED))
    )
    return typed, reason


def classify(messages: DataFrame, schema: T.StructType) -> DataFrame:
    """Messages with ``_rec`` (typed record) and ``_reason`` (NULL when accepted).

    The typed record comes out of an ``explode``, through which Spark moves no filter,
    so that filters on it don't parse the value again.
    """
    typed, _ = parse_value(F.col("value"), schema)
    parsed = messages.select("*", F.explode(F.array(typed)).alias("_rec"))
    return parsed.withColumn("_reason", parse_value(F.col("value"), schema, F.col("_rec"))[1])


def scan_topic(messages: DataFrame, topic: str, schema: T.StructType | None = None, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Accepted records of ``topic`` typed with its schema, with their topic position.

    Re-deliveries are kept: each stored record gives one row.
    """
    schema = schema or schemas.TOPIC_SCHEMAS[topic]
    c = classify(messages.where(F.col("topic") == topic), schema)
    return c.where(F.col("_reason").isNull()).select(*keep, *[F.col("_rec")[f.name].alias(f.name) for f in schema.fields])


def scan_topics(messages: DataFrame, names: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records of several topics from one read, as rows of ``topic`` and all their fields.

    Each record is parsed once, with its own topic's schema; fields of other topics are
    NULL. Fields of the same name must have the same type.
    """
    schemas_ = {name: schemas.TOPIC_SCHEMAS[name] for name in names}
    own = F.struct(*[F.when(F.col("topic") == name, F.from_json("value", _with_corrupt(schema), JSON_OPTIONS)).alias(name) for name, schema in schemas_.items()])
    parsed = messages.where(F.col("topic").isin(*names)).select("*", F.explode(F.array(own)).alias("_recs"))
    reason = F.lit(UNKNOWN_TOPIC)
    holders: dict[str, list[Column]] = {}
    for name, schema in schemas_.items():
        record = F.col("_recs")[name]
        reason = F.when(F.col("topic") == name, parse_value(F.col("value"), schema, record)[1]).otherwise(reason)
        for f in schema.fields:
            holders.setdefault(f.name, []).append(record[f.name])
    return parsed.where(reason.isNull()).select("topic", *keep, *[F.coalesce(*found).alias(name) for name, found in holders.items()])


def rejection_reason(messages: DataFrame) -> DataFrame:
    """All records with ``reason``: NULL when accepted, else why they were set aside.

    One pass: each record is parsed only with its own topic's schema.
    """
    reason = F.lit(UNKNOWN_TOPIC)
    for topic, schema in reversed(list(schemas.TOPIC_SCHEMAS.items())):
        _, r = parse_value(F.col("value"), schema)
        reason = F.when(F.col("topic") == topic, r).otherwise(reason)
    return messages.withColumn("reason", reason)


def rejected_records(messages: DataFrame) -> DataFrame:
    """Every record that cannot be typed with its topic's schema, with the reason."""
    return rejection_reason(messages).where(F.col("reason").isNotNull()).select(
        "topic", "msg_partition", "msg_offset", "value", "reason"
    )


def event_times(messages: DataFrame, topics: tuple[str, ...] = tuple(schemas.TABLE_TOPICS.values())) -> DataFrame:
    """Records of the log topics with ``reason`` and their parsed ``timestamp``, in one pass."""
    ev = F.lit(None).cast("struct<reason:string,timestamp:timestamp>")
    for topic in reversed(topics):
        typed, r = parse_value(F.col("value"), schemas.TOPIC_SCHEMAS[topic])
        ev = F.when(F.col("topic") == topic, F.struct(r.alias("reason"), typed["timestamp"].alias("timestamp"))).otherwise(ev)
    return messages.where(F.col("topic").isin(*topics)).withColumn("_ev", ev).select(
        *messages.columns, F.col("_ev.reason").alias("reason"), F.col("_ev.timestamp").alias("timestamp")
    )
