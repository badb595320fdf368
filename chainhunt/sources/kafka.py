"""Kafka's columns to topic records and back, and topic records from JSON-lines files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhunt import schemas


def from_kafka(rows: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source, batch or streaming, as topic records."""
    return rows.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def to_kafka(records: DataFrame, topic: str, key: str | Column = "hostname") -> DataFrame:
    """Encoded sink records (see :mod:`chainhunt.sources.sinks`) as rows for Spark's Kafka sink.

    Records with the same ``key`` go to the same partition and stay in order.
    """
    return records.select(F.lit(topic).alias("topic"), (F.col(key) if isinstance(key, str) else key).cast("string").alias("key"), "value")


def json_lines(spark: SparkSession, path: str, topic: str, streaming: bool = False) -> DataFrame:
    """Lines of text files as records of one topic, with the ``file`` each came from; they have no position, time or key.

    Every line is one record, so a blank line, or one that isn't JSON, is rejected like
    any other bad record. Only a line feed ends a line.
    """
    lines = (spark.readStream if streaming else spark.read).option("lineSep", "\n").text(path)
    given = {"topic": F.lit(topic), "value": F.col("value")}
    columns = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.LOG_MESSAGES.fields]
    return lines.select(*columns, F.col("_metadata.file_path").alias("file"))
