"""A sweep of all text fields of the logs for known indicators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _words(text: Column) -> Column:
    """ASCII words in lower case. Two other letters would turn into ASCII ones, and so are taken out first."""
    for letter in ("\u212a", "\u0130"):
        text = F.replace(text, F.lit(letter), F.lit(" "))
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))


def indicators(intel: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    """Distinct attacker addresses, file hashes and page names, as ``kind`` and ``indicator``."""
    parts = [table.select(F.lit(kind).alias("kind"), F.col(column).alias("indicator")) for kind, table, column in (
        ("address", intel, "source_ip"), ("hash", ioc_hashes, "file_hash"), ("page", ioc_hashes, "webshell_name"))]
    return reduce(DataFrame.unionByName, parts).where(F.col("indicator") != "").distinct()


def indicator_sweep(logs: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """How often, where and when each indicator stands in each text field of each log.

    ``logs`` maps names to tables with a ``timestamp`` and a ``hostname`` (or
    ``destination_hostname``). A field holds an indicator if no ASCII letter or digit touches
    it on either side; ASCII case doesn't matter. Every word of an indicator is then a whole
    word of the field, so rows meet indicators in a join on the last of its longest words, and
    only those that meet are searched. Indicators without any ASCII word meet every row.
    """
    by_length = F.array_sort(F.transform(_words(F.col("indicator")), lambda w, i: F.struct((-F.length(w)).alias("n"), (-i).alias("i"), w.alias("word"))))
    pattern = F.concat(F.lit(r"(?i)(?<![a-z0-9])\Q"), F.replace(F.col("indicator"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![a-z0-9])"))
    keyed = known.select("kind", "indicator", F.coalesce(F.get(by_length, F.lit(0))["word"], F.lit("")).alias("_word"), pattern.alias("_pattern"))
    return reduce(DataFrame.unionByName, [_sweep_log(name, log, keyed) for name, log in logs.items()])


def _sweep_log(name: str, log: DataFrame, keyed: DataFrame) -> DataFrame:
    fields = [f.name for f in log.schema.fields if isinstance(f.dataType, T.StringType)]
    host = "destination_hostname" if "destination_hostname" in log.columns else "hostname"
    texts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_{i}").alias("text")) for i, f in enumerate(fields)])
    words = F.array_distinct(F.concat(F.array(F.lit("")), _words(F.concat_ws("\n", *fields))))
    met = log.select("timestamp", F.col(host).alias("_host"), *[F.col(f).alias(f"_{i}") for i, f in enumerate(fields)], F.explode(words).alias("_word")).join(keyed, "_word")
    # The pattern is built anew for each text, so only fields with the word get to it.
    held = met.select("kind", "indicator", "timestamp", "_host", "_word", "_pattern", F.inline(texts)).where(
        F.contains(F.lower("text"), F.col("_word")) & F.expr("text rlike _pattern"))
    # Counted by host first, so that no task holds the hosts of a common indicator.
    key = ("kind", "indicator", "field")
    by_host = held.groupBy(*key, "_host").agg(F.count("*").alias("events"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return by_host.groupBy(*key).agg(
        F.sum("events").alias("events"), F.count("_host").alias("hosts"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
    ).select("kind", "indicator", F.lit(name).alias("log"), "field", "events", "hosts", "first_seen", "last_seen")
