"""Alerting over detection records: priority, status, title, feeds and digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhunt.functions import rules


def with_alert_priority(chains: DataFrame) -> DataFrame:
    return chains.withColumn("priority", rules.alert_priority())


def with_chain_status(chains: DataFrame) -> DataFrame:
    return chains.withColumn("chain_status", rules.chain_status())


def with_alert_title(chains: DataFrame) -> DataFrame:
    return chains.withColumn("alert_title", rules.alert_title())


def critical_alerts(chains: DataFrame, now: Column | None = None, min_score: int = rules.MIN_ALERT_SCORE) -> DataFrame:
    """Every chain scoring at least ``min_score`` as a prioritised, titled alert.

    No deduplication or throttling: one alert per chain record.
    """
    now = F.current_timestamp() if now is None else now
    return chains.where(F.col("risk_score") >= min_score).select(
        F.col("window_time").alias("detection_window"),
        "hostname",
        "threat_actor",
        "risk_score",
        rules.alert_priority().alias("priority"),
        rules.chain_status().alias("chain_status"),
        rules.alert_title().alias("alert_title"),
        F.col("exploit_count").alias("exploit_attempts"),
        F.col("webshell_count").alias("webshells_deployed"),
        F.col("key_theft_count").alias("key_theft_attempts"),
        F.col("c2_count").alias("c2_connections"),
        F.col("ioc_context").alias("ioc_details"),
        now.alias("alert_generated_at"),
    )


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Alert counts by priority and status, with per-priority subtotals and a total."""
    g = alerts.rollup("priority", "chain_status").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.max("risk_score").alias("max_risk_score"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "priority").otherwise("total")
    return g.select(level.alias("level"), "priority", "chain_status", "alerts", "max_risk_score")


def alert_digest(alerts: DataFrame) -> DataFrame:
    """One digest per host and hour instead of one alert per minute window.

    An alert belongs to the hour holding its window end minus one microsecond,
    so a window closing at 11:00 counts toward 10:00-11:00.
    """
    hour = F.window(rules.minus_one_microsecond("detection_window"), "1 hour")
    g = alerts.where(F.col("detection_window").isNotNull()).groupBy(hour.alias("hour"), "hostname").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("priority").alias("top_priority"),
        F.max("risk_score").alias("max_risk_score"),
        F.array_sort(F.collect_set("chain_status")).alias("statuses"),
        F.array_sort(F.collect_set(F.when(rules.is_known_actor(), F.col("threat_actor")))).alias("actors"),
        F.min("detection_window").alias("first_window"),
        F.max("detection_window").alias("last_window"),
    )
    return g.select(
        F.col("hour.start").alias("hour_start"), "hostname", "alerts", "top_priority", "max_risk_score",
        "statuses", "actors", "first_window", "last_window",
    )
