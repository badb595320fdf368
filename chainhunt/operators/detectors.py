"""Windowed per-host detectors: the four built-in ones and analyst-defined rules.

Each detector filters its stream and groups by a tumbling event-time window
and host. Spark aggregates partially on the map side, so only one partial
row per (window, host) and input partition crosses the shuffle, whatever the
skew of hosts. Given a ``watermark`` delay the same function runs on a stream:
the watermark is set first and the hit test is written so that it stays above
the watermark, which keeps benign rows advancing event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhunt.functions import rules
from chainhunt.functions.lookup import attribute
from chainhunt.operators.filters import with_known_hash_flag

MINUTE = "1 minute"


def keep_hits(df: DataFrame, hit: Column, watermark: str | None = None, ts: str = "timestamp") -> DataFrame:
    """Keep rows where ``hit`` holds and the event time is set.

    On a stream the watermark (if given) is declared first, and the predicate
    names the event-time column so Catalyst cannot push it below the
    watermark: benign rows keep advancing event time and windows close
    without waiting for the next hit.
    """
    if watermark is not None:
        df = df.withWatermark(ts, watermark)
    if df.isStreaming:
        return df.where(F.coalesce(hit, F.lit(False)) | F.col(ts).isNull()).where(F.col(ts).isNotNull())
    return df.where(F.coalesce(hit, F.lit(False)) & F.col(ts).isNotNull())


def _window(duration: str, ts: str = "timestamp") -> Column:
    return F.window(F.col(ts), duration).alias("window")


def _sorted_set(col: str | Column) -> Column:
    return F.array_sort(F.collect_set(col))


def exploit_windows(web: DataFrame, intel: DataFrame, duration: str = MINUTE, watermark: str | None = None) -> DataFrame:
    """Exploit requests per window and destination host, with attributed actors."""
    hits = keep_hits(attribute(web, intel), rules.is_exploit(), watermark)
    return hits.groupBy(_window(duration), F.col("destination_hostname").alias("hostname")).agg(
        F.count(F.lit(1)).alias("exploit_attempts"),
        _sorted_set("source_ip").alias("exploit_source_ips"),
        _sorted_set("threat_actor").alias("threat_actors"),
        F.min(F.when(rules.is_known_actor(), F.col("threat_actor"))).alias("known_actor"),
    )


def exploit_detections(web: DataFrame, intel: DataFrame, duration: str = MINUTE, watermark: str | None = None) -> DataFrame:
    """Per host and minute: exploit attempts, their distinct sources and actors."""
    w = exploit_windows(web, intel, duration, watermark)
    return w.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "hostname",
        "exploit_attempts",
        F.size("exploit_source_ips").cast("long").alias("unique_exploit_ips"),
        "exploit_source_ips",
        "threat_actors",
    )


def webshell_detections(files: DataFrame, ioc_hashes: DataFrame, duration: str = MINUTE, watermark: str | None = None) -> DataFrame:
    """Per host and minute: webshell drops, distinct file names and hashes."""
    flagged = with_known_hash_flag(files, ioc_hashes)
    hits = keep_hits(flagged, rules.is_webshell_drop(F.col("_known_hash")), watermark)
    w = hits.groupBy(_window(duration), "hostname").agg(
        F.count(F.lit(1)).alias("webshell_file_count"),
        _sorted_set("file_name").alias("webshell_files"),
        _sorted_set("file_hash").alias("file_hashes"),
    )
    return w.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "hostname",
        "webshell_file_count", "webshell_files", "file_hashes",
    )


def key_theft_detections(process: DataFrame, duration: str = MINUTE, watermark: str | None = None) -> DataFrame:
    """Per host and minute: key-theft commands, distinct processes and command lines."""
    hits = keep_hits(process, rules.is_key_theft(), watermark)
    w = hits.groupBy(_window(duration), "hostname").agg(
        F.count(F.lit(1)).alias("key_theft_attempts"),
        _sorted_set("process_name").alias("suspicious_processes"),
        _sorted_set("command_line").alias("suspicious_commands"),
    )
    return w.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "hostname",
        "key_theft_attempts", "suspicious_processes", "suspicious_commands",
    )


def c2_detections(network: DataFrame, duration: str = MINUTE, watermark: str | None = None) -> DataFrame:
    """Per host and minute: C2 connections, distinct remote ends, bytes moved.

    A connection adds to ``total_bytes`` only when both byte counts are known.
    """
    hits = keep_hits(network, rules.is_c2(), watermark)
    w = hits.groupBy(_window(duration), "hostname").agg(
        F.count(F.lit(1)).alias("c2_connections"),
        _sorted_set("remote_address").alias("c2_servers"),
        F.sum(F.col("bytes_sent") + F.col("bytes_received")).alias("total_bytes"),
    )
    return w.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "hostname",
        "c2_connections", "c2_servers", "total_bytes",
    )


def traffic_mix(web: DataFrame, duration: str = MINUTE, watermark: str | None = None) -> DataFrame:
    """Per minute over all hosts: total, exploit and normal requests."""
    df = web.where(F.col("timestamp").isNotNull()) if watermark is None else web.withWatermark("timestamp", watermark)
    w = df.groupBy(_window(duration)).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(rules.is_exploit()).alias("exploit_events"),
    )
    return w.select(
        F.col("window.end").alias("window_time"),
        "total_events",
        "exploit_events",
        (F.col("total_events") - F.col("exploit_events")).alias("normal_events"),
    )


def custom_detector(
    df: DataFrame,
    rule: Column,
    keys: Sequence[str],
    evidence: str,
    duration: str = MINUTE,
    watermark: str | None = None,
    ts: str = "timestamp",
) -> DataFrame:
    """Run any boolean rule as a windowed detector, the way the built-in ones run.

    ``rule`` may be any Column: a native expression, a SQL expression via
    ``F.expr`` or a vectorised ``pandas_udf``. One row per window and key values
    with a hit: window end, the keys, matching rows and the sorted distinct
    non-NULL evidence values.
    """
    hits = keep_hits(df, rule, watermark, ts)
    w = hits.groupBy(_window(duration, ts), *keys).agg(
        F.count(F.lit(1)).alias("events"),
        _sorted_set(evidence).alias("evidence"),
    )
    return w.select(F.col("window.end").alias("window_time"), *keys, "events", "evidence")
