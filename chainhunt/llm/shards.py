"""Nearest-vector searches over shards: every query against every shard, in blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Answers a block of queries: (ids, vectors) -> (position of query, id found, score).
Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: str, zero: bool) -> Column:
    """Whether a vector has components, all of them finite, and, unless ``zero``, one that isn't 0."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    some = F.lit(True) if zero else F.exists(vector, lambda x: x != 0)
    return F.coalesce((F.size(vector) > 0) & finite & some, F.lit(False))


def search_shards(vectors: DataFrame, queries: DataFrame, key: str, vector: str, k: int, shard_rows: int,
                  build: Callable[[np.ndarray, np.ndarray], Search], largest: bool, score: str) -> DataFrame:
    """The k best vectors of each query: query_id, rank, vec_id, score.

    Vectors are dealt into shards of about ``shard_rows`` by a hash of their key, so that
    no value gathers in one. Each shard's rows reach a task first; ``build`` turns them
    into an index. The queries follow and are answered a batch at a time, so a task holds
    one shard and one batch of queries, however many there are. Rows that repeat a key
    count once, with the smallest vector if they differ.
    """
    shards = max(1, -(-vectors.count() // shard_rows))
    columns = [F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector")]
    rows = vectors.select(*columns, F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("kind"))
    asked = queries.select(*columns, F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("kind"))
    dealt = rows.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "kind", "key", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, search, last = -1, [], None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, shard, kind = (batch.column(i).to_numpy() for i in (0, 2, 3))
            matrix = batch.column(1).flatten().to_numpy().reshape(len(keys), -1)
            # Rows are sorted, so copies follow each other.
            fresh = np.append((shard[0], kind[0], keys[0]) != last, (np.diff(shard) != 0) | (np.diff(kind) != 0) | (np.diff(keys) != 0))
            last = shard[-1], kind[-1], keys[-1]
            keys, shard, kind, matrix = keys[fresh], shard[fresh], kind[fresh], matrix[fresh]
            if not len(keys):
                continue
            cuts = np.flatnonzero(np.append(True, (np.diff(shard) != 0) | (np.diff(kind) != 0)))
            for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
                if shard[a] != current:
                    current, held, search = shard[a], [], None
                if kind[a] == 0:
                    held.append((keys[a:b], matrix[a:b]))
                elif held:
                    if search is None:
                        search = build(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))
                    query, found, value = search(keys[a:b], matrix[a:b])
                    yield pa.RecordBatch.from_arrays([pa.array(keys[a:b][query]), pa.array(found), pa.array(value)], ["query_id", "vec_id", score])

    kind = "long" if score == "product" else "double"
    found = dealt.mapInArrow(run, f"query_id long, vec_id long, {score} {kind}")
    best = F.col(score).desc() if largest else F.col(score).asc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col(score).alias("score"))
