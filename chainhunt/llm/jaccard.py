"""Near-duplicate documents: a set-similarity join on word n-grams.

A document is the set of its n-word shingles, and two documents are linked when the
Jaccard similarity of their sets reaches a threshold. The join works on counts:

1. Shingles are hashed into groups. Linked sets differ in few shingles, so with more
   groups than that, at least one group has the same content in both. Documents meet
   where they agree on a whole group, which common passages alone rarely bring about.
2. Those that meet are indexed in an R-tree, each as the point of its group counts.
   The summed minima of two points bound the overlap of their sets from above, and so
   does the upper corner of a tree node for all points below it.
3. Pairs that pass the bound are verified on the sets themselves.

Documents with equal sets count as one throughout. No link between different sets is
lost, whatever their number; hash collisions aside, the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.operators.components import connected_components
from chainhunt.session import stored
from chainhunt.llm.words import mix64, shingles, word_slices

# Sizes of sets in one class of sizes differ by less than this factor.
SIZE_STEP = 1.6
# Points or nodes below a node of the tree.
FANOUT = 16
# Shingles compared in one task at a time; documents that meet in larger numbers are split.
ROOM_SHINGLES = 2_000_000
# Bits of the map that tells which documents met any other.
MAP_BITS = 1 << 25


class GroupPlan:
    """How many groups sets of a size need, for a threshold of ``percent``."""

    def __init__(self, percent: int, largest: int = 1 << 31):
        lows = [1]
        while lows[-1] <= largest:
            lows.append(max(lows[-1] + 1, int(np.ceil(lows[-1] * SIZE_STEP))))
        self.low = np.array(lows)  # smallest size of each class
        high = self.low[1:] - 1
        # A set of n shingles and a larger linked one differ in at most this many.
        differ = (100 - percent) * high // percent
        # Groups can be empty by chance, and agree for that; more groups make up for them.
        groups = differ + 1
        empty = groups * np.exp(-self.low[:-1] / groups)
        self.spare = np.where(differ > 0, np.ceil(empty + 4 * np.sqrt(empty) + 1), 0).astype(np.int64)
        self.groups = groups + self.spare
        self.percent = percent

    def classes(self, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class of each size, and whether a linked smaller set can be in the class below."""
        own = np.searchsorted(self.low, n, "right") - 1
        return own, (own > 0) & (self.percent * n <= 100 * (self.low[own] - 1))


def group_contents(hashes: np.ndarray, first: np.ndarray, level: np.ndarray, plan: GroupPlan) -> tuple[np.ndarray, np.ndarray]:
    """One hash for the content of each group of each set, when cut for size class ``level``.

    Returns (set, hash). Empty groups are left out unless a set has so many that a
    linked one might agree with it on those alone; that one then has as many too.
    """
    groups = plan.groups[level]
    base = np.concatenate([[0], np.cumsum(groups)])
    owner = np.repeat(np.arange(len(level)), np.diff(first))
    slot = base[owner] + (hashes % groups[owner].astype(np.uint64)).astype(np.int64)
    value = mix64(hashes)
    low = np.bincount(slot, value & np.uint64(0xFFFFFFFF), minlength=base[-1]).astype(np.uint64)
    high = np.bincount(slot, value >> np.uint64(32), minlength=base[-1]).astype(np.uint64)
    content = low + (high << np.uint64(32))
    holder = np.repeat(np.arange(len(level)), groups)
    full = np.bincount(slot, minlength=base[-1]) > 0
    empty = np.bincount(holder[~full], minlength=len(level))
    keep = full | (empty > plan.spare[level])[holder]
    place = (np.arange(base[-1]) - base[holder]).astype(np.uint64)
    name = mix64(content ^ mix64((level[holder].astype(np.uint64) << np.uint64(40)) + place))
    return holder[keep], name[keep]


def coordinates(n: np.ndarray) -> np.ndarray:
    """Number of coordinates for the counts of a set: a power of two that leaves 6 to 12 shingles for each."""
    return 1 << np.clip(np.log2(np.maximum(n, 1) / 6).astype(np.int64), 3, 12)


def count_points(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
    """The point of each set: how many of its shingles fall into each group, as packed 16-bit numbers."""
    n = np.diff(first)
    size = coordinates(n)
    base = np.concatenate([[0], np.cumsum(size)])
    slot = np.repeat(base[:-1], n) + (hashes & (np.repeat(size, n) - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(slot, minlength=base[-1]), 65535).astype("<u2")
    return [counts[a:b].tobytes() for a, b in zip(base[:-1], base[1:])]


def same_coordinates(points: list[bytes]) -> np.ndarray:
    """Points as one matrix; those with more coordinates are folded to the fewest."""
    width = min(map(len, points)) // 2
    return np.stack([np.frombuffer(p, "<u2").reshape(-1, width).sum(axis=0, dtype=np.int32) for p in points])


class CountTree:
    """R-tree over points of group counts, which are indexed in order of set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]  # upper corners and smallest set sizes, from the points up
        while len(self.levels[-1][0]) > FANOUT:
            corners, least = self.levels[-1]
            cuts = np.arange(0, len(corners), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, cuts), np.minimum.reduceat(least, cuts)))

    def reach(self, i: int, percent: int) -> np.ndarray:
        """Points after point i whose bound on the overlap allows a link with it."""
        point, size = self.levels[0][0][i], self.levels[0][1][i]
        found = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            found = found[found >= i // FANOUT**depth]
            bound = np.minimum(corners[found], point).sum(axis=1, dtype=np.int64)
            # Overlap o links if 100 o >= percent (a + b - o); b is at least the smallest size below the node.
            found = found[(100 + percent) * bound >= percent * (size + np.maximum(least[found], size))]
            if depth:
                found = (found[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                found = found[found < len(self.levels[depth - 1][0])]
        return found[found > i]


def with_partner(names: np.ndarray, sizes: np.ndarray, points: list[bytes], side: np.ndarray, percent: int) -> np.ndarray:
    """Whether the bound on counts leaves each set a possible partner (on the other side, if there are two)."""
    order = np.lexsort((names, sizes))
    side, split = side[order], side.min() != side.max()
    tree = CountTree(same_coordinates([points[i] for i in order]), sizes[order])
    kept = np.zeros(len(order), bool)
    for i in range(len(order) - 1):
        near = tree.reach(i, percent)
        near = near[side[near] != side[i]] if split else near
        if len(near):
            kept[i] = kept[near] = True
    out = np.empty(len(order), bool)
    out[order] = kept
    return out


def link_sets(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the smallest id of those it is linked with, directly or through others.

    Pairs already connected aren't verified again. Where ``side`` has two values, only
    sets on different sides are compared.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((ids, sizes))
    ids, sizes, side, sets = ids[order], sizes[order], side[order], [sets[i] for i in order]
    flat = np.concatenate(sets)
    tree = CountTree(same_coordinates(count_points(flat, np.concatenate([[0], np.cumsum(sizes)]))), sizes)
    names, number = np.unique(flat, return_inverse=True)
    first, mark = np.cumsum(sizes) - sizes, np.zeros(len(names), bool)
    part, split = np.arange(len(sets)), side.min() != side.max()
    for i in range(len(sets) - 1):
        near = tree.reach(i, percent)
        near = near[(part[near] != part[i]) & ~(split & (side[near] == side[i]))]
        if not len(near):
            continue
        own = number[first[i]:first[i] + sizes[i]]
        mark[own] = True
        ends = np.cumsum(sizes[near])
        at = np.arange(ends[-1]) + np.repeat(first[near] - ends + sizes[near], sizes[near])
        both = np.add.reduceat(mark[number[at]].astype(np.int64), ends - sizes[near])
        mark[own] = False
        joined = np.unique(part[near[100 * both >= percent * (sizes[i] + sizes[near] - both)]])
        if len(joined):
            part[np.isin(part, joined)] = part[i]
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, part, ids)
    out = np.empty(len(sets), np.int64)
    out[order] = least[part]
    return out


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents connected by a shingle similarity of ``percent`` or more.

    Returns one row for each document: key, ``n_shingles`` and ``component_id``, the
    smallest key that links lead to. A text with fewer words than a shingle is one
    shingle. Null texts and texts without words are empty sets, linked with nothing. Keys
    are integers and should be unique; rows that share a key count as one document
    with several texts. An empty table gives an empty result.
    """
    plan = GroupPlan(percent)

    def sets_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for at, _, found in word_slices(texts):
            yield at, *shingles(found, words)

    def names(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """A hash for each whole set."""
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(hashes + np.uint64(1)))])
        return mix64((total[first[1:]] - total[first[:-1]]) ^ np.diff(first).astype(np.uint64)).view(np.int64)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a task give their groups once
        for batch in batches:
            for at, hashes, first in sets_of(batch.column(1)):
                name, n = names(hashes, first), np.diff(first)
                new = np.zeros(len(n), bool)
                for i, x in enumerate(name.tolist()):
                    new[i] = n[i] > 0 and x not in seen
                    seen.add(x)
                own, below = plan.classes(np.maximum(n, 1))
                holders, groups = [], []
                for chosen, level in ((new, own), (new & below, own - 1)):
                    which = np.flatnonzero(chosen)
                    if len(which):
                        inside = np.repeat(chosen, n)
                        holder, group = group_contents(hashes[inside], np.concatenate([[0], np.cumsum(n[which])]), level[which], plan)
                        holders.append(which[holder])
                        groups.append(group)
                holder = np.concatenate(holders) if holders else np.zeros(0, np.int64)
                group = np.concatenate(groups) if groups else np.zeros(0, np.uint64)
                order = np.argsort(holder, kind="stable")
                cuts = np.searchsorted(holder[order], np.arange(len(n) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(group[order].view(np.int64)))
                inside = np.repeat(new, n)
                points = np.full(len(n), None, object)
                points[new] = count_points(hashes[inside], np.concatenate([[0], np.cumsum(n[new])]))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(n)).cast(pa.int64()), pa.array(name), pa.array(n.astype(np.int64)), lists,
                                                  pa.array(points, pa.binary())], ["key", "name", "n", "groups", "point"])

    sets = stored(docs.select(F.col(key).cast("long").alias("key"), text).mapInArrow(meet, "key long, name long, n long, groups array<bigint>, point binary"), "sets")
    by_group = Window.partitionBy("grp")
    met = (sets.select("name", F.explode("groups").alias("grp")).withColumn("host", F.min("name").over(by_group))
           .where("host <> name").select("host", "name").distinct())
    met = stored(met, "met")
    first_of = sets.where("n > 0").groupBy("name").agg(F.min("key").alias("key"), F.first("n").alias("n"))

    # Everything that met the same host shares a room; a room with too many shingles is
    # split into parts, and each pair of parts gets a room.
    some = met.select("name").union(met.select("host")).distinct()
    points = sets.where(F.col("point").isNotNull()).select("name", "n", "point").join(some, "name").dropDuplicates(["name"])
    members = met.union(met.select("host", F.col("host").alias("name")).distinct()).join(points, "name")
    parts = members.groupBy("host").agg(F.ceil(F.sum("n") / ROOM_SHINGLES).cast("int").alias("parts"))
    rooms = members.join(parts, "host").withColumn("part", F.pmod(F.xxhash64("name"), F.col("parts")).cast("int"))
    rooms = rooms.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "name", "n", "point", "part", F.concat_ws(":", "host", F.least("part", "other"), F.greatest("part", "other")).alias("room"))

    def bound(table: pa.Table) -> pa.Table:
        name, n, part = (table.column(c).to_numpy() for c in ("name", "n", "part"))
        return table.select(["room", "name", "part"]).filter(pa.array(with_partner(name, n, table.column("point").to_pylist(), part, percent)))

    rooms = stored(rooms.groupBy("room").applyInArrow(bound, "room string, name long, part int"), "rooms")

    # The sets left are taken from their first documents.
    chosen = stored(rooms.select("name").distinct().join(first_of, "name"), "chosen")
    bit = F.pmod(F.xxhash64("key"), F.lit(MAP_BITS))
    parts = chosen.select(F.bitmap_bucket_number(bit + 1).alias("part"), F.bitmap_bit_position(bit + 1).alias("bit")).groupBy("part").agg(
        F.bitmap_construct_agg("bit").alias("bits")).collect()
    bits = np.zeros(MAP_BITS // 8 + 4096, np.uint8)
    for part in parts:  # a fixed number of bits, however many documents there are
        bits[(part["part"] - 1) * 4096:part["part"] * 4096] = np.frombuffer(part["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1))
            for at, hashes, first in sets_of(batch.column(1)):
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(lists)), pa.array(names(hashes, first)), lists], ["key", "name", "shingles"])

    full = docs.select(F.col(key).cast("long").alias("key"), text).withColumn("bit", bit).mapInArrow(fetch, "key long, name long, shingles array<bigint>")
    full = full.join(chosen.select("name", "key"), ["name", "key"]).dropDuplicates(["name"])

    def compare(table: pa.Table) -> pa.Table:
        lists = table.column("shingles").combine_chunks()
        flat, cuts = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
        keys = table.column("key").to_numpy()
        least = link_sets(keys, [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])], table.column("part").to_numpy(), percent)
        linked = least != keys
        return pa.table({"a": keys[linked], "b": least[linked]})

    links = rooms.join(full, "name").select("room", "part", "key", "shingles").groupBy("room").applyInArrow(compare, "a long, b long")
    tied = connected_components(links)
    found = first_of.join(tied, first_of["key"] == tied["node"], "left").select("name", F.coalesce("component", "key").alias("component"))
    return sets.join(found, "name", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))
