"""Mixing sources to target weights by capped water-filling.

Sources share a word budget by weight, but none may be repeated more often than a
cap allows. What capped sources cannot take flows to the others, by weight, until
every share fits. Documents then get whole repetitions, and a seeded choice of
them one more, so that each source's words meet its share.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.session import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float], source: str = "source") -> DataFrame:
    """Give sources, one a row, the weights in turn: by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1))


def water_fill(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Add ``target``: each source's share of ``budget`` words.

    ``sources`` has one row for each source with ``source_size`` and ``weight``.
    With sources in order of cap by weight, the share of one unit of weight rises
    as long as sources are clamped and falls afterwards, so its highest value is
    the final level and each target is the smaller of cap and level x weight. If the
    budget exceeds all caps, every source gets its cap. The windows hold one row
    for each source.
    """
    cap = F.col("source_size") * float(max_epochs)
    by_fill = Window.orderBy(cap / F.col("weight"), "weight")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (budget - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    everything = Window.partitionBy()
    return (sources.withColumn("_level", level)
            .withColumn("target", F.least(cap, F.greatest(F.max("_level").over(everything), F.lit(0.0)) * F.col("weight")))
            .drop("_level"))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
                runs: int = 4096) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row for each document: key, source, ``size`` (words),
    ``source_size``, ``target`` (words its source shall give) and ``repeats``.
    All documents of a source are taken as often as its target allows whole
    repetitions; in an order seeded by ``seed``, documents are taken once more until
    the target is met, to within half a document. The order is cut into ``runs``
    parts, so a source that holds most rows is still ordered by many tasks.

    Null sources form a source of their own. Documents without words are repeated
    like others and take none. Keys should be unique; rows that share one share
    their place in the order. An empty table gives an empty result.
    """
    sizes = stored(docs.select(F.col(key), F.col(source), word_count(text).alias("size"))
                   .withColumn("_order", F.xxhash64(F.lit(seed), F.col(key)))
                   .withColumn("_run", F.pmod("_order", F.lit(runs)).cast("int")), "mix-sizes")
    parts = sizes.groupBy(source, "_run").agg(F.sum("size").alias("_part"))
    totals = cycled_weights(parts.groupBy(source).agg(F.sum("_part").alias("source_size")), weights, source)
    totals = water_fill(totals.withColumn("_all", F.sum("source_size").over(Window.partitionBy())), F.col("_all") * share, max_epochs)
    totals = totals.select(F.struct(F.col(source)).alias("_key"), "source_size", "target")
    earlier = Window.partitionBy(source).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.struct(F.col(source), F.col("_run")).alias("_place"), F.struct(F.col(source)).alias("_key"),
                         F.coalesce(F.sum("_part").over(earlier), F.lit(0)).alias("_before"))
    # Structs compare null sources as equal, which a plain join on the column would not.
    places = parts.join(totals, "_key").drop("_key")
    placed = sizes.withColumn("_place", F.struct(F.col(source), F.col("_run"))).join(places, "_place")
    within = Window.partitionBy(source, "_run").orderBy("_order", key).rowsBetween(Window.unboundedPreceding, -1)
    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0)))
    reached = F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    missing = F.col("target") - whole * F.col("source_size")
    repeats = F.least(whole + (reached <= missing).cast("int"), F.lit(ceil(max_epochs)))  # documents without words would fit once more
    return placed.select(key, source, "size", "source_size", "target", repeats.cast("int").alias("repeats"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as ``mix_sources`` takes it, with its own columns."""
    repeats = mix_sources(docs, key, **options).select(F.col(key).alias("_mixed"), F.col("repeats").alias("_repeats")).distinct()
    many = docs.join(repeats, docs[key].eqNullSafe(F.col("_mixed"))).where("_repeats > 0")
    return many.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats")))).select(*[docs[c] for c in docs.columns])
