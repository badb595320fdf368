"""Removes long lines that many documents repeat, keeping each in one document.

Lines are known by 128-bit hashes. Documents come in batches, largest key first, and each
batch leaves a run: a table of hashes, sorted and bucketed by hash, with the number of
documents and the largest key that hold the line. A new batch is merged against the runs
before it, which drops the lines already known to be repeated, and adds its own run. When
a level holds a few runs, they become one run of the next level. So old runs are never
shuffled for a new batch, and the lines of a boilerplate don't pile up.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.session import stored, work_dir

BLANKS = " \t\n\x0b\x0c\r"
# A line is heavy if more than one in so many long lines of a batch equals it.
HEAVY = 1000
# Runs of one level that are merged into one of the next.
FAN = 3


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave other letters alone."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def long_lines(text: Column, min_length: int) -> Column:
    """Place (from 0) and hash of each line that has ``min_length`` characters without blanks around it."""
    lines = F.transform(F.split(lower_ascii(text), "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))
    hashed = F.transform(lines, lambda line, at: F.when(F.length(line) >= min_length, F.struct(
        at.alias("line"), F.xxhash64(F.lit(1), line).alias("a"), F.xxhash64(F.lit(2), line).alias("b"))))
    return F.filter(hashed, lambda h: h.isNotNull())


class Run(NamedTuple):
    """One sorted run, read by its buckets or as plain files."""

    sorted: DataFrame
    plain: DataFrame


def _write_run(lines: DataFrame, buckets: int) -> Run:
    """Write hashes as a sorted run, whose buckets merge joins read without a shuffle."""
    spark, name, path = lines.sparkSession, f"run_{uuid.uuid4().hex}", work_dir(lines.sparkSession, "line-run")
    lines.write.bucketBy(buckets, "a", "b").sortBy("a", "b").option("path", path).saveAsTable(name)
    run = Run(spark.table(name), spark.read.schema(lines.schema).parquet(path))
    spark.sql(f"DROP TABLE {name}")  # only the name goes, the files stay
    return run


def _merged(runs: list[Run]) -> DataFrame:
    """The runs as one. They are read as plain files, since Spark 4.1 doesn't group a union of bucketed tables rightly."""
    return reduce(DataFrame.unionByName, [run.plain for run in runs]).groupBy("a", "b").agg(
        F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"), F.bool_or("heavy").alias("heavy"))


def line_index(lines: DataFrame, min_docs: int, batches: int) -> DataFrame:
    """Lines that at least ``min_docs`` documents hold: a, b, keeper (largest key) and heavy.

    ``lines`` has one row for each document: id and lines (see ``long_lines``). Fewer than
    ``HEAVY`` lines of each batch are heavy, and every line that makes up more than one
    part in ``HEAVY`` of all is.
    """
    buckets = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = set(lines.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 10_000)).first()[0] or [])
    batch = reduce(lambda n, cut: n + F.coalesce(F.col("id") < cut, F.lit(True)).cast("int"), cuts, F.lit(0))
    levels: list[list[Run]] = [[]]
    for i in range(len(cuts) + 1):
        own = lines.where(batch == i).select("id", F.explode(F.array_distinct(F.transform("lines", lambda h: F.struct(h["a"], h["b"])))).alias("h"))
        own = own.groupBy("h.a", "h.b").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
        size = lines.where(batch == i).agg(F.sum(F.size("lines"))).first()[0] or 0
        own = own.withColumn("heavy", F.col("docs") * HEAVY > size)
        for run in (run for level in levels for run in level):
            known = run.sorted.where(F.col("docs") >= min_docs).select(F.col("a").alias("_a"), F.col("b").alias("_b"))
            own = own.join(known, (own["a"] == known["_a"]) & (own["b"] == known["_b"]) & ~own["heavy"], "left_anti")
        levels[0].append(_write_run(own, buckets))
        for at, level in enumerate(levels):
            if len(level) == FAN:
                levels[at + 1:at + 2] = [[*(levels[at + 1] if at + 1 < len(levels) else []), _write_run(_merged(level), buckets)]]
                level.clear()
    return _merged([run for level in levels for run in level]).where(F.col("docs") >= min_docs).drop("docs")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = 40, min_docs: int = 5,
                        batches: int = 4) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` (before dropping) and ``n_dropped`` to every document.

    Lines are compared without blanks at both ends and without regard to the case of A to
    Z. One of at least ``min_length`` characters that stands in at least ``min_docs``
    documents stays only in the document with the largest key, there as often as it did;
    all other lines stay as they are. A null or empty text is one empty line. Rows that
    share a key count as documents of their own and keep or lose a line together; a null
    key is smaller than any other. An empty table gives an empty result. Existing columns
    of the new names are replaced.
    """
    digest = F.xxhash64(F.lit(3), F.col(text))
    lines = docs.select(F.col(key).alias("id"), digest.alias("digest"), long_lines(F.col(text), min_length).alias("lines"))
    lines = stored(lines.where(F.size("lines") > 0), "document-lines")
    index = stored(line_index(lines, min_docs, batches), "repeated-lines")
    held = lines.select("id", "digest", F.inline("lines"))
    heavy = F.broadcast(index.where("heavy").drop("heavy"))
    found = held.join(heavy, ["a", "b"]).unionByName(held.join(heavy, ["a", "b"], "left_anti").join(index.where("not heavy").drop("heavy"), ["a", "b"]))
    places = found.where(~F.col("id").eqNullSafe(F.col("keeper"))).groupBy("id", "digest").agg(F.sort_array(F.collect_set("line")).alias("_dropped"))

    kept = docs.drop("kept_text", "n_lines", "n_dropped")
    every = kept.join(places, kept[key].eqNullSafe(places["id"]) & (digest == places["digest"]), "left")
    whole = F.coalesce(F.col(text), F.lit(""))
    split, dropped = F.split(whole, "\n", -1), F.col("_dropped")
    # The stretches between dropped lines, so that the work stays in proportion to the text.
    first = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    end = F.concat(dropped, F.array(F.size(split)))
    stretches = F.transform(F.arrays_zip(first.alias("first"), end.alias("end")), lambda s: F.slice(split, s["first"] + 1, s["end"] - s["first"]))
    return every.select(*[kept[c] for c in kept.columns],
                        F.when(dropped.isNull(), whole).otherwise(F.array_join(F.flatten(stretches), "\n")).alias("kept_text"),
                        F.size(split).cast("long").alias("n_lines"), F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped"))
