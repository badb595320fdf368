"""Feed health: re-deliveries, rejected records and lateness of the topics and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhunt.functions import rules
from chainhunt.sources.topics import event_times, rejection_reason


def _value_key():
    # 32-byte digest of the record text: copies are found by shuffling the
    # digest rather than the full text, and equal digests mean equal text.
    return F.unhex(F.sha2(F.col("value"), 256))


def row_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, ``a`` and ``b``, that together tell rows apart (NULL is a value)."""
    marked = [part for c in columns for part in (F.col(c), F.col(c).isNull())]  # a hash alone passes over nulls
    return [F.xxhash64(F.lit(i), *marked).alias(name) for i, name in enumerate("ab")]


def dedup_rows(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct row (all columns equal, NULL equal to NULL).

    Rows are dealt out first, by the columns ``by`` or else by all, and copies collapse
    where they meet. Collapsing them before as well would hold nearly all rows of an
    input split in memory, since few rows of a log have copies.
    """
    return df.repartition(*(by or df.columns)).dropDuplicates()


def duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: total rows, distinct rows and exact repeats.

    One aggregation per table: rows are grouped by their hashes, so that no text is
    shuffled (copies merge map-side), then the groups are counted and their sizes summed.
    """
    parts = []
    for name, df in tables.items():
        groups = df.select(*row_hashes(df.columns)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "total_rows", "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Topic records delivered more than once (same topic and value text)."""
    g = messages.groupBy("topic", _value_key().alias("_k")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_time").alias("first_msg_time"),
        F.max("msg_time").alias("last_msg_time"),
        F.any_value("value").alias("value"),
    )
    return g.where(F.col("copies") >= 2).select("topic", "value", "copies", "first_msg_time", "last_msg_time")


def ingest_quality_report(messages: DataFrame) -> DataFrame:
    """Per topic and hour of arrival: records, rejected, re-delivered, distinct keys.

    A record is re-delivered when an earlier record (by time, partition,
    offset) of the same topic has the same value. The earliest copy of each
    value is found with one aggregation; repeats are the rest.
    """
    hour = rules.utc_hour_start("msg_time")
    base = rejection_reason(messages).groupBy("topic", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_distinct("msg_key").alias("distinct_keys"),
    )
    first = messages.groupBy("topic", _value_key().alias("_k")).agg(
        F.min(F.struct("msg_time", "msg_partition", "msg_offset")).alias("_first")
    )
    firsts = first.groupBy("topic", rules.utc_hour_start(F.col("_first.msg_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("_firsts")
    )
    out = base.join(firsts, ["topic", "hour_start"], "left")
    return out.select(
        "topic", "hour_start", "records", "rejected",
        (F.col("records") - F.coalesce("_firsts", F.lit(0))).alias("repeats"),
        "distinct_keys",
    )


def late_message_report(messages: DataFrame, threshold_seconds: float = 60.0) -> DataFrame:
    """Per log topic: how far records trail their own event time (seconds)."""
    ev = event_times(messages).where(F.col("reason").isNull() & F.col("timestamp").isNotNull())
    lag = (F.unix_micros("msg_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return ev.withColumn("_lag", lag).groupBy("topic").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count_if(F.col("_lag") > threshold_seconds).alias("late"),
        F.max("_lag").alias("max_lag_seconds"),
        F.avg("_lag").alias("mean_lag_seconds"),
    )
