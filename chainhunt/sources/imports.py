"""Loading stored log files into typed tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhunt import schemas
from chainhunt.sources import kafka, topics


class Imported(NamedTuple):
    """The two outcomes of an import; together they hold every line once."""

    accepted: DataFrame  # typed rows
    rejected: DataFrame  # line (raw text), file and reason


def import_json_lines(spark: SparkSession, path: str, out: str, topic: str) -> Imported:
    """Load JSON-lines files with records of ``topic`` into a table in the new folder ``out``.

    Lines are read and parsed once, under the rules for records of the topic, and written
    in two parts: ``accepted=true`` holds the typed rows, ``accepted=false`` the lines that
    can't be read, with their file and the reason. None stops the import.
    """
    schema = schemas.TOPIC_SCHEMAS[topic]
    names = schemas.column_names(schema)
    parsed = topics.classify(kafka.json_lines(spark, path, topic), schema)
    good = F.col("_reason").isNull()
    rows = parsed.select(good.alias("accepted"), *[F.when(good, F.col("_rec")[n]).alias(n) for n in names],
                         *[F.when(~good, F.col(c)).alias(n) for c, n in (("value", "line"), ("file", "file"), ("_reason", "reason"))])
    rows.write.partitionBy("accepted").parquet(out)
    table = spark.read.schema(rows.schema).parquet(out)
    return Imported(table.where("accepted").select(*names), table.where("not accepted").select("line", "file", "reason"))
