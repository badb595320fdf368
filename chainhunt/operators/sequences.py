"""Ordered per-key computations that stay distributed when one key is huge.

A window partitioned by host puts every row of a host into one task. These
helpers split the work by time instead, so a host holding a third
of all rows is spread over many tasks while results stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within(df: DataFrame, key: str, ts: str, order: Sequence[Column], out_col: str = "seq", bucket_seconds: int = 3600) -> DataFrame:
    """Exact 1-based position of each row within its ``key``, by ``ts`` and then ``order``.

    Rows are numbered inside time buckets, so a busy key is spread over many
    tasks; the total of a key's earlier buckets gives the offset. Which bucket a
    row belongs to follows from its time alone, so the result doesn't depend on
    how Spark runs the plan. ``ts`` must not be NULL.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        bucketed.groupBy(F.col(key).alias("_key"), "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .select("_key", F.col("_bucket").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(F.col(ts).asc(), *order))
    placed = bucketed.withColumn("_local", inside).join(offsets, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_bucket") == F.col("_of")))
    return placed.select(*df.columns, (F.col("_offset") + F.col("_local")).cast("long").alias(out_col))


def sessionize(
    hits: DataFrame, key: str, gap_seconds: int, measures: dict[str, Column], ts: str = "timestamp", bucket_seconds: int = 3600
) -> DataFrame:
    """Gap-based sessions per ``key``: a hit at least ``gap_seconds`` after the
    previous one starts a new session.

    Hits are first sessionized inside fixed time buckets (partitioned by key
    and bucket, so a busy key is split across tasks); the bucket pieces, far
    fewer than hits, are then chained per key, merging a piece into the one
    before when the gap between them is under ``gap_seconds``.
    ``measures`` are sum-able per-hit columns (e.g. hit counts by kind).
    """
    gap = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(ts))
    b = hits.withColumn("_t", t).withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    w = Window.partitionBy(key, "_bucket").orderBy("_t")
    starts = b.withColumn("_new", F.when(F.col("_t") - F.lag("_t").over(w) < gap, 0).otherwise(1))
    pieces = starts.withColumn("_piece", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    agg = pieces.groupBy(key, "_bucket", "_piece").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), *[F.sum(c).alias(n) for n, c in measures.items()]
    )
    w2 = Window.partitionBy(key).orderBy("_start")
    chained = agg.withColumn(
        "_new", F.when(F.col("_start") - F.max("_end").over(w2.rowsBetween(Window.unboundedPreceding, -1)) < gap, 0).otherwise(1)
    ).withColumn("_session", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    out = chained.groupBy(key, "_session").agg(
        F.timestamp_micros(F.min("_start")).alias("session_start"),
        F.timestamp_micros(F.max("_end")).alias("session_end"),
        *[F.sum(n).cast("long").alias(n) for n in measures],
    )
    return out.drop("_session")


def with_session_start(df: DataFrame, key: str, gap_seconds: int, ts: str = "timestamp", bucket_seconds: int = 3600) -> DataFrame:
    """Each row with the ``session_start`` of its session, as :func:`sessionize` cuts them.

    Works in time buckets in the same way. ``key`` and ``ts`` must not be NULL.
    """
    gap = gap_seconds * 1_000_000
    timed = df.withColumn("_t", F.unix_micros(ts)).withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    inside = Window.partitionBy(key, "_bucket").orderBy("_t")
    begins = F.when(F.coalesce(F.col("_t") - F.lag("_t").over(inside) >= gap, F.lit(True)), F.col("_t"))
    pieces = timed.withColumn("_begins", begins).withColumn("_piece", F.last("_begins", ignorenulls=True).over(inside))
    ends = pieces.groupBy(key, "_piece").agg(F.max("_t").alias("_end"))
    along = Window.partitionBy(key).orderBy("_piece")
    begins = F.when(F.coalesce(F.col("_piece") - F.lag("_end").over(along) >= gap, F.lit(True)), F.col("_piece"))
    starts = ends.withColumn("_begins", begins).select(
        key, "_piece", F.timestamp_micros(F.last("_begins", ignorenulls=True).over(along)).alias("session_start"))
    return pieces.join(starts, [key, "_piece"]).select(*df.columns, "session_start")
