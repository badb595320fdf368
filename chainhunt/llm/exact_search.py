"""Exact top-k inner products by branch and bound over columns.

Vectors are stored by dimension. Products are summed a block of dimensions at a time;
the lengths of what remains of both vectors bound the rest (Cauchy-Schwarz), and only
candidates that can still reach the k best are carried on.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from chainhunt.llm.shards import Search, search_shards, usable

SHARD_ROWS = 8_192
DIMENSIONS = 8


def _columns(k: int, scale: float):
    def build(keys: np.ndarray, vectors: np.ndarray) -> Search:
        columns = np.ascontiguousarray(np.floor(vectors * scale).T)
        cuts = range(0, len(columns), DIMENSIONS)
        rest = [np.sqrt((columns[c + DIMENSIONS:]**2).sum(axis=0)) for c in cuts]
        largest = np.abs(columns).max(initial=0.0)

        def search(asked: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            points = np.floor(points * scale)
            found = []
            for i, (own, point) in enumerate(zip(asked, points)):
                left = np.flatnonzero(keys != own)
                total = np.zeros(len(left))
                for c, remaining in zip(cuts, rest):
                    block = columns[c:c + DIMENSIONS]
                    total += point[c:c + DIMENSIONS] @ (block if len(left) == len(keys) else block[:, left])
                    bound = np.sqrt((point[c + DIMENSIONS:]**2).sum()) * remaining[left] * (1 + 1e-9)
                    if len(left) > k:
                        least = np.partition(total - bound, len(left) - k)[len(left) - k]
                        keep = total + bound >= least - 1e-9 * abs(least)
                        left, total = left[keep], total[keep]
                # Sums of whole numbers below 2**53 are exact; larger ones are summed as integers.
                if largest * np.abs(point).max(initial=0.0) * len(point) >= 2**53:
                    total = np.array([sum(int(a) * int(b) for a, b in zip(point, columns[:, j])) for j in left], dtype=object)
                best = np.array(sorted(range(len(left)), key=lambda j: (-total[j], keys[left[j]]))[:k], dtype=np.int64)
                found.append((np.full(len(best), i), keys[left[best]], total[best].astype(np.int64)))
            return tuple(np.concatenate(x) for x in zip(*found))

        return search

    return build


def top_products(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5,
                 scale: float = 256.0, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k vectors with the largest inner product with each query, itself left out by key.

    Components count as floor(``scale`` x component), so scores are exact whole numbers;
    one beyond 64 bits raises an error. Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller key. Null vectors and those with a null or non-finite component
    take no part. Rows that repeat a key count once. All vectors must have the same length. Without vectors or queries the
    result is empty.
    """
    vectors, queries = vectors.where(usable(vector, zero=True)), queries.where(usable(vector, zero=True))
    return search_shards(vectors, queries, key, vector, k, shard_rows, _columns(k, scale), True, "product")
