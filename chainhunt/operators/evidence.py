"""The process behind each piece of evidence: an as-of lookup over reused process ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.operators.filters import filter_c2, filter_webshells

HOUR_MICROS = 3_600_000_000


def evidence_processes(files: DataFrame, network: DataFrame, process: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    """Every webshell drop and C2 connection with the launch of the process that made it.

    That is the latest launch with the same host and process id, at or before the evidence;
    of several at one time, the smallest by name, command line and user (NULL first).
    Evidence without a logged launch keeps NULLs; rows without time, host or id are left out.

    Launches and evidence are merged in time order inside hours, so that a busy process id
    is not one task's work. Each hour also gets the last launch of the hours before it.
    """
    key = ("hostname", "process_id")
    shared = ("timestamp", *key, "process_name")
    drops = filter_webshells(files, ioc_hashes).select(F.lit("webshell").alias("kind"), *shared, F.col("file_path").alias("detail"))
    calls = filter_c2(network).select(F.lit("c2").alias("kind"), *shared, F.col("remote_address").alias("detail"))
    usable = F.col("timestamp").isNotNull() & F.col("hostname").isNotNull() & F.col("process_id").isNotNull()
    hour = F.floor(F.unix_micros("timestamp") / F.lit(HOUR_MICROS)).alias("_hour")
    evidence = drops.unionByName(calls).where(usable).select("*", hour)

    details = F.struct(F.col("process_name").alias("launched_name"), "command_line", "user_name")
    launches = process.where(usable).groupBy(*key, "timestamp").agg(F.min(details).alias("_details"))
    launches = launches.select(*key, "timestamp", hour, F.struct(F.col("timestamp").alias("launched_at"), "_details.*").alias("_launch"))

    # Launches have no kind, and so come before evidence of the same time.
    merged = evidence.unionByName(launches, allowMissingColumns=True)
    so_far = Window.partitionBy(*key, "_hour").orderBy("timestamp", F.col("kind").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = merged.withColumn("_own", F.last("_launch", ignorenulls=True).over(so_far)).where(F.col("kind").isNotNull())

    hours = evidence.select(*key, "_hour").distinct().unionByName(
        launches.groupBy(*key, "_hour").agg(F.max_by("_launch", "timestamp").alias("_last")), allowMissingColumns=True)
    hours = hours.groupBy(*key, "_hour").agg(F.max("_last").alias("_last"))
    before = Window.partitionBy(*key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("_carried", F.last("_last", ignorenulls=True).over(before)).where(F.col("_carried").isNotNull()).drop("_last")
    return found.join(carried, [*key, "_hour"], "left").withColumn("_launch", F.coalesce("_own", "_carried")).select(
        "kind", *shared, "detail", "_launch.launched_at", "_launch.launched_name", "_launch.command_line", "_launch.user_name")
