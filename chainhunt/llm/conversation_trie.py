"""The trie of conversations: which beginnings they share and how many words sharing saves.

Turns are known by 128-bit hashes and a beginning by those of its turns, joined by
exclusive or with their places. Equal conversations collapse into one weighted sequence
first, so that only distinct ones are unrolled into their beginnings. A sequence that
begins no longer one is a leaf. All steps work on stretches of a conversation, so none
needs a whole one in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.llm.mixing import word_count
from chainhunt.session import stored

# Turns of a conversation that are handled together.
STRETCH = 1024
# Ids that are joined into one text before the texts are hashed in turn.
ID_BLOCK = 4096
# A beginning that one in so many others continues is a heavy parent.
HEAVY = 1000

NODE = ["depth", "a", "b"]


def turn_hashes(conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn as conv_id, position (from 1), two hashes of role and text (turn_a, turn_b) and its number of words.

    Turns are in the order of ``turn``, null first; ties go by role, then text. A null
    role or text is empty. Rows without a conversation's key are left out. One sort of all
    turns gives the order, so that a conversation of any length is spread over tasks.
    """
    said = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).alias("conv_id"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = stored(said.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "text").select(
        "conv_id", F.monotonically_increasing_id().alias("row"),
        *[F.xxhash64(F.lit(i), "role", "text").alias(name) for i, name in enumerate(("turn_a", "turn_b"))], word_count("text").alias("words")), "ordered-turns")
    rows = rows.withColumn("part", F.shiftright("row", 33))  # the task that wrote a row: its rows are numbered without gaps
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(parts, ["conv_id", "part"]).select("conv_id", (F.col("row") + F.col("shift")).alias("position"), "turn_a", "turn_b", "words")


def _ends(whole: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in ascending order with commas between them.

    Ids are joined in blocks, and a node's blocks are hashed one after another as they
    come, so a list of any length needs no memory.
    """
    blocks = whole.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, done = None, None, []
        for batch in batches:
            for *at, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if at == node:
                    running.update(b"," + ids.encode())
                else:
                    if node is not None:
                        done.append((*node, running.hexdigest()))
                    node, running = at, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends"], d)) for d in done], schema)
            done = []
        if node is not None:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends"], (*node, running.hexdigest())))], schema)

    schema = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends", pa.string())])
    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInArrow(digest, "depth long, a long, b long, ends string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the smallest conversation of each node's parent.

    Fewer than HEAVY nodes have more than one part in HEAVY of all nodes as children;
    these are broadcast, and only the children of the others are shuffled to their parents.
    """
    heavy = F.col("n_children") * HEAVY > nodes.count()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"), heavy.alias("heavy"))
    up = ["depth", "up_a", "up_b"]
    known = nodes.join(F.broadcast(parents.where("heavy").drop("heavy")), up, "left")
    near = known.where("parent_conv_id is not null or depth = 0")
    return near.unionByName(known.where("parent_conv_id is null and depth > 0").drop("parent_conv_id").join(parents.where("not heavy").drop("heavy"), up))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one.

    ``turns`` is what ``turn_hashes`` gives, with positions from 1 without gaps.
    ``conversations`` may name all conversations in conv_id, for those without turns.
    Returns for each node: conv_id (smallest conversation that begins so), depth (turns),
    parent_conv_id (that of the beginning one turn shorter), n_convs (conversations that
    begin so), n_children, n_leaves (childless nodes from here on), saved_tokens (words of
    last turns that need not be repeated from here on) and ends_sha256 (digest of the
    ids of conversations that end here). Without conversations there are no nodes.
    """
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id").where("conv_id is not null"))).distinct()
    zero = F.lit(0).cast("long")
    steps = turns.select("conv_id", F.col("position").cast("long").alias("depth"), "words",
                         *[F.xxhash64(F.lit(i), "position", "turn_a", "turn_b").alias(c) for i, c in enumerate("ab")])
    steps = steps.union(ids.select("conv_id", zero, zero, zero, zero)).withColumn("stretch", F.floor(F.col("depth") / STRETCH))
    steps = stored(steps, "conversation-steps")

    # Equal conversations collapse into the one with the smallest id, with their number as its weight.
    by_stretch = Window.partitionBy("conv_id").orderBy("stretch")
    earlier = by_stretch.rowsBetween(Window.unboundedPreceding, -1)
    stretches = steps.groupBy("conv_id", "stretch").agg(*[F.bit_xor(c).alias(c) for c in "ab"], F.max("depth").alias("depth"))
    whole = stored(stretches.groupBy("conv_id").agg(F.max("depth").alias("depth"), *[F.bit_xor(c).alias(c) for c in "ab"]), "whole-conversations")
    sequences = stored(whole.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "distinct-conversations")
    before = stretches.select("conv_id", "stretch", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "ab"])
    before = before.join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id")

    # Unroll each sequence into its beginnings.
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    run = {c: F.bit_xor(c).over(within).bitwiseXOR(F.col(f"before_{c}")) for c in "ab"}
    prefixes = stored(steps.join(before, ["conv_id", "stretch"]).select(
        "conv_id", "stretch", "depth", "words", "weight", "length", *[x.alias(c) for c, x in run.items()],
        *[x.bitwiseXOR(F.col(c)).alias(f"up_{c}") for c, x in run.items()]), "conversation-beginnings")
    leaves = sequences.join(prefixes.where("depth < length").select(*NODE).distinct(), NODE, "left_anti")

    nodes = stored(prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), *[
        F.max(c).alias(c) for c in ("words", "up_a", "up_b")]).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "conversation-nodes")

    # A node's saving counts for all its beginnings. It is entered once, in the sequence of
    # its smallest conversation, and summed from the end of that sequence to its start.
    own = nodes.select("conv_id", F.floor(F.col("depth") / STRETCH).alias("stretch"), "depth", "saved")
    later = Window.partitionBy("conv_id").orderBy(F.col("stretch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rest = before.select("conv_id", "stretch").join(own.groupBy("conv_id", "stretch").agg(F.sum("saved").alias("saved")), ["conv_id", "stretch"], "left")
    rest = rest.select("conv_id", "stretch", F.coalesce(F.sum("saved").over(later), F.lit(0)).alias("later"))
    rest = rest.join(leaves.select("conv_id", F.lit(1).alias("leaf")), "conv_id", "left")
    from_end = Window.partitionBy("conv_id", "stretch").orderBy(F.col("depth").desc())  # with all rows of the same depth
    entered = prefixes.select("conv_id", "stretch", *NODE, zero.alias("saved"), F.lit(True).alias("beginning")).unionByName(own, allowMissingColumns=True)
    summed = entered.join(rest, ["conv_id", "stretch"]).withColumn("saved", F.sum("saved").over(from_end) + F.col("later")).where("beginning")
    totals = summed.groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"))

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    full = nodes.drop("saved").join(totals, NODE).join(children, NODE, "left").join(_ends(whole), NODE, "left")
    full = stored(full.fillna({"n_children": 0, "ends": hashlib.sha256().hexdigest()}), "conversation-trie")
    return _with_parents(full).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                                      F.col("ends").alias("ends_sha256"))
