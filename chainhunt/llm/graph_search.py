"""Approximate nearest neighbours with a robust-pruned directed graph in each shard.

Points join the graph in growing batches. A greedy search from the entry point
proposes neighbours for each, and relaxed distance pruning keeps those that lead in
different directions. Queries walk every shard's graph with a beam.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from chainhunt.llm.shards import Search, search_shards, usable

SHARD_ROWS = 4_096
DEGREE = 32
BEAM = 64
# A neighbour is dropped if a kept one is this much closer to it than the point itself.
RELAXATION = 1.2
BATCH = 512


class NeighbourGraph:
    """Graph over distinct vectors, searched by Euclidean distance."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.norms = (self.vectors**2).sum(axis=1)
        self.links = np.full((len(vectors), DEGREE), -1, np.int64)
        order = np.random.default_rng(seed).permutation(len(vectors))
        self.entry = order[0]
        done = 1
        while done < len(order):
            new = order[done:done + min(max(done, 8), BATCH)]
            near, far = self.search(self.vectors[new], BEAM)
            # Points of one batch don't find each other by search; some are proposed to each.
            peers = np.broadcast_to(new[:DEGREE], (len(new), min(len(new), DEGREE)))
            self.links[new] = self.prune(new, np.hstack([near, peers]))
            self.link_back(new)
            done += len(new)

    def distances(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances from each point to its row of ids; infinite for id -1."""
        found = (points**2).sum(axis=1)[:, None] + self.norms[ids] - 2 * np.matmul(self.vectors[ids], points[:, :, None])[:, :, 0]
        return np.where(ids >= 0, np.maximum(found, 0), np.inf)

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest ids that a greedy search meets for each point, and their squared distances."""
        points = np.asarray(points, np.float32)
        rows = np.arange(len(points))
        ids = np.full((len(points), beam), -1, np.int64)
        ids[:, 0] = self.entry
        far = self.distances(points, ids)
        opened = np.zeros(ids.shape, bool)
        seen = np.zeros((len(points), len(self.vectors) + 1), bool)  # the last column is for id -1
        seen[:, self.entry] = seen[:, -1] = True
        while True:
            waiting = np.where(opened, np.inf, far)
            pick = waiting.argmin(axis=1)
            active = np.flatnonzero(np.isfinite(waiting[rows, pick]))
            if not len(active):
                return ids, far
            opened[active, pick[active]] = True
            new = self.links[ids[active, pick[active]]]
            new = np.where(seen[active[:, None], new], -1, new)
            seen[active[:, None], new] = True
            all_far = np.hstack([far[active], self.distances(points[active], new)])
            keep = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            far[active] = np.take_along_axis(all_far, keep, 1)
            ids[active] = np.take_along_axis(np.hstack([ids[active], new]), keep, 1)
            opened[active] = np.take_along_axis(np.hstack([opened[active], np.zeros(new.shape, bool)]), keep, 1)

    def prune(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Choose up to DEGREE diverse neighbours for each point among its row of ids."""
        ids = np.where(ids == points[:, None], -1, ids)
        ids = np.sort(ids, axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        far = self.distances(self.vectors[points], ids)
        order = np.argsort(far, axis=1)
        ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
        own = self.vectors[ids]
        apart = self.norms[ids][:, :, None] + self.norms[ids][:, None, :] - 2 * np.matmul(own, own.transpose(0, 2, 1))
        open_, kept = np.isfinite(far), np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            take = open_[:, j] & (kept.sum(axis=1) < DEGREE)
            kept[take, j] = True
            open_[take] &= RELAXATION**2 * apart[take, j] > far[take]
        width = np.argsort(~kept, axis=1, kind="stable")[:, :DEGREE]
        out = np.full((len(points), DEGREE), -1, np.int64)
        out[:, :width.shape[1]] = np.where(np.take_along_axis(kept, width, 1), np.take_along_axis(ids, width, 1), -1)
        return out

    def link_back(self, new: np.ndarray) -> None:
        """Link the chosen neighbours of new points to them, pruning where a list is full."""
        target, source = self.links[new].ravel(), np.repeat(new, DEGREE)
        target, source = target[target >= 0], source[target >= 0]
        order = np.lexsort((((self.vectors[target] - self.vectors[source])**2).sum(axis=1), target))
        target, source = target[order], source[order]
        points, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        added = np.full((len(points), DEGREE), -1, np.int64)
        near = place < DEGREE
        added[np.searchsorted(points, target[near]), place[near]] = source[near]
        for a in range(0, len(points), BATCH):
            some = points[a:a + BATCH]
            self.links[some] = self.prune(some, np.hstack([self.links[some], added[a:a + BATCH]]))


def _graph_index(k: int, beam: int):
    def build(keys: np.ndarray, vectors: np.ndarray) -> Search:
        # Equal vectors are one node, which stands for all its keys in order.
        order = np.argsort(keys, kind="stable")
        distinct, node = np.unique(vectors[order], axis=0, return_inverse=True)
        node = node.ravel()
        members = keys[order][np.argsort(node, kind="stable")]
        first = np.searchsorted(np.sort(node), np.arange(len(distinct) + 1))
        graph = NeighbourGraph(distinct)

        def search(asked: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, _ = graph.search(points, beam)
            query, place = np.nonzero(ids >= 0)
            ids = ids[query, place]
            score = np.sqrt(((points[query] - distinct[ids])**2).sum(axis=1))
            size = np.minimum(first[ids + 1] - first[ids], k + 1)  # itself may be among them
            at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[ids], size)
            query, score, found = np.repeat(query, size), np.repeat(score, size), members[at]
            other = found != asked[query]
            query, score, found = query[other], score[other], found[other]
            best = np.lexsort((found, score, query))
            query, score, found = query[best], score[best], found[best]
            near = np.arange(len(query)) - np.searchsorted(query, query) < k
            return query[near], found[near], score[near]

        return search

    return build


def nearest_vectors(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                    shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """About the k nearest vectors of each query by Euclidean distance, itself left out by key.

    Returns query_id, rank (from 1), vec_id and score, the exact distance; ties go to the
    smaller key. All vectors are indexed. Null and zero vectors and those with a null or
    non-finite component take no part. A wider ``beam`` finds more of the true neighbours.
    Rows that repeat a key count once. All vectors must have the same length. Without vectors or queries the result is empty.
    """
    vectors, queries = vectors.where(usable(vector, zero=False)), queries.where(usable(vector, zero=False))
    return search_shards(vectors, queries, key, vector, k, shard_rows, _graph_index(k, beam), False, "distance")
