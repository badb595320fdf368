"""Process ancestry: descendants of the web server worker, through any generations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.session import checkpoint_root

WEB_WORKER = "w3wp.exe"
MAX_DEPTH = 10
# Time bucket (microseconds, one day) of the as-of parent lookup.
BUCKET_MICROS = 86_400_000_000


def resolve_parents(process: DataFrame) -> DataFrame:
    """Each launch with the row id of its parent launch.

    The parent is the latest other launch on the same host whose process id is
    this launch's parent id, at or before its time; among launches at the same
    time the smallest process name, then command line (NULL first). Computed as
    an as-of merge: parent candidates and children are merged per (host, id) in
    time order and each child takes the last candidate before it, or the one
    before that where the last is the launch itself, so no pairs of launches are
    formed. The rows are checkpointed with their ids, which three branches share.
    """
    rows = process.where(
        F.col("timestamp").isNotNull() & F.col("hostname").isNotNull() & F.col("process_id").isNotNull()
    ).withColumn("_id", F.monotonically_increasing_id())
    checkpoint_root(process.sparkSession)
    rows = rows.checkpoint(eager=True)
    cand = rows.select(
        "hostname", F.col("process_id").alias("_key"), F.unix_micros("timestamp").alias("_t"), F.lit(0).alias("_role"),
        "process_name", "command_line", F.col("_id").alias("_cand"), F.lit(None).cast("long").alias("_child"),
    )
    child = rows.where(F.col("parent_process_id").isNotNull()).select(
        "hostname", F.col("parent_process_id").alias("_key"), F.unix_micros("timestamp").alias("_t"), F.lit(1).alias("_role"),
        F.lit(None).cast("string").alias("process_name"), F.lit(None).cast("string").alias("command_line"),
        F.lit(None).cast("long").alias("_cand"), F.col("_id").alias("_child"),
    )
    order = [
        F.col("_t").asc(), F.col("_role").asc(),
        F.col("process_name").desc_nulls_last(), F.col("command_line").desc_nulls_last(),
    ]
    # Resolve inside day buckets so a busy (host, id) pair is split across
    # tasks, then carry each bucket's last candidate into the buckets after it.
    merged = cand.unionByName(child).withColumn("_bucket", F.floor(F.col("_t") / F.lit(BUCKET_MICROS)))
    part = ["hostname", "_key", "_bucket"]
    by_time = Window.partitionBy(*part).orderBy(*order)
    running = by_time.rowsBetween(Window.unboundedPreceding, 0)
    before = F.last("_cand", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    pair = F.when(F.col("_cand").isNotNull(), F.struct(F.col("_cand").alias("last"), F.col("_before").alias("before")))
    local = merged.withColumn("_before", before).withColumn("_pair", pair).withColumn("_local", F.last("_pair", ignorenulls=True).over(running))
    whole = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summaries = local.withColumn("_bucket_last", F.last("_cand", ignorenulls=True).over(whole)).select(*part, "_bucket_last").distinct()
    carry_w = Window.partitionBy("hostname", "_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.withColumn("_carry", F.last("_bucket_last", ignorenulls=True).over(carry_w)).select(*part, "_carry")
    children = local.where(F.col("_role") == 1).join(carried, part, "left")
    other = F.when(F.col("_local.last") == F.col("_child"), F.col("_local.before")).otherwise(F.col("_local.last"))
    links = children.select(F.col("_child").alias("_id"), F.coalesce(other, "_carry").alias("_parent")).where(F.col("_parent").isNotNull())
    return rows.join(links, "_id", "left")


def process_ancestry(process: DataFrame, worker: str = WEB_WORKER, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Launches with an ancestor named ``worker`` within ``max_depth`` generations,
    with the depth of the nearest one (1 for the parent).

    The walk runs downwards from the worker launches, one generation per
    join, so the frontier only ever holds their descendants rather than every
    launch. Each launch has one parent, so a walk can only loop back through
    its own starting launch, which is where it stops. The resolved parent
    table is checkpointed once, cutting its lineage for the repeated joins.
    """
    nodes = resolve_parents(process).checkpoint(eager=True)
    links = nodes.where(F.col("_parent").isNotNull()).select(F.col("_parent").alias("_node"), F.col("_id").alias("_child"))
    frontier = nodes.where(F.col("process_name") == worker).select(F.col("_id").alias("_origin"), F.col("_id").alias("_node"))
    reached = None
    for depth in range(1, max_depth + 1):
        step = frontier.join(links, "_node", "inner").where(F.col("_child") != F.col("_origin"))
        level = step.select("_origin", F.col("_child").alias("_node"), F.lit(depth).alias("depth"))
        reached = level if reached is None else reached.unionByName(level)
        frontier = level.select("_origin", "_node")
    nearest = reached.groupBy(F.col("_node").alias("_id")).agg(F.min("depth").alias("depth"))
    return nodes.join(nearest, "_id", "inner").select(
        "timestamp", "hostname", "process_id", "process_name", "command_line", F.col("depth").cast("int").alias("depth")
    )
