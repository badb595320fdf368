"""Threat-hunting views: sessions, timelines, exploit-to-drop links, bursts, signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.functions import rules
from chainhunt.operators.chains import evidence_stream, hits_of
from chainhunt.operators.filters import filter_exploits, filter_webshells
from chainhunt.operators.sequences import sequence_within, sessionize


def attack_hits(web: DataFrame, files: DataFrame, process: DataFrame, network: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    """Every exploit, webshell, key-theft and C2 hit with non-NULL time: kind,
    timestamp, hostname and the detail of the hit (source, file path, command, remote end)."""
    ev = evidence_stream(web, files, process, network, ioc_hashes)
    hits = hits_of(ev)
    detail = (
        F.when(F.col("kind") == "exploit", F.col("source_ip"))
        .when(F.col("kind") == "key_theft", F.col("command"))
        .when(F.col("kind") == "c2", F.col("url"))
    )
    return hits.select("kind", "timestamp", "hostname", detail.alias("detail"), "path")


def _webshell_paths(files: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    return filter_webshells(files, ioc_hashes).where(F.col("timestamp").isNotNull()).select(
        F.lit("webshell").alias("kind"), "timestamp", "hostname", F.col("file_path").alias("detail")
    )


def timeline_hits(web: DataFrame, files: DataFrame, process: DataFrame, network: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    """Hits with the detail a responder reads: source, file path, command, remote end."""
    others = attack_hits(web, files, process, network, ioc_hashes).where(F.col("kind") != "webshell").select(
        "kind", "timestamp", "hostname", "detail"
    )
    return others.unionByName(_webshell_paths(files, ioc_hashes))


def attack_sessions(
    web: DataFrame, files: DataFrame, process: DataFrame, network: DataFrame, ioc_hashes: DataFrame, gap_seconds: int = 300
) -> DataFrame:
    """Each host's hits grouped into sessions separated by quiet gaps of ``gap_seconds``."""
    hits = attack_hits(web, files, process, network, ioc_hashes).where(F.col("hostname").isNotNull())
    kind = F.col("kind")
    measures = {
        "exploits": F.when(kind == "exploit", 1).otherwise(0),
        "webshells": F.when(kind == "webshell", 1).otherwise(0),
        "key_thefts": F.when(kind == "key_theft", 1).otherwise(0),
        "c2s": F.when(kind == "c2", 1).otherwise(0),
    }
    s = sessionize(hits.select("hostname", "timestamp", *[c.alias(n) for n, c in measures.items()]), "hostname", gap_seconds,
                   {n: F.col(n) for n in measures})
    return s.select(
        "hostname", "session_start", "session_end", "exploits", "webshells", "key_thefts", "c2s",
        rules.chain_status("exploits", "webshells", "key_thefts").alias("status"),
    )


def host_timeline(web: DataFrame, files: DataFrame, process: DataFrame, network: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    """One ordered incident timeline per host: every hit with its position."""
    hits = timeline_hits(web, files, process, network, ioc_hashes).where(F.col("hostname").isNotNull())
    seq = sequence_within(hits, "hostname", "timestamp", [F.col("kind").asc(), F.col("detail").asc_nulls_first()])
    return seq.select("hostname", "seq", "timestamp", "kind", "detail")


def exploit_to_webshell(web: DataFrame, files: DataFrame, ioc_hashes: DataFrame, lookback_seconds: int = 600) -> DataFrame:
    """Link each webshell drop to the latest exploit on the same host shortly before it.

    An as-of range join without pairing rows: exploits are pre-aggregated per
    (host, instant) and merged with the drops in time order. Each adds its count
    at its time and takes it away just after ``lookback_seconds``, so a running
    sum gives a drop's candidates, and the last exploit seen is its link. Rows
    are partitioned by host and hour, with the last ``lookback_seconds`` of each
    hour's exploits copied into the next hour, so no task holds a whole host.
    """
    span = lookback_seconds * 1_000_000
    hour = 3_600_000_000
    exploits = (
        filter_exploits(web)
        .where(F.col("timestamp").isNotNull() & F.col("destination_hostname").isNotNull())
        .groupBy(F.col("destination_hostname").alias("hostname"), "timestamp")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("source_ip").alias("_src"))
    )
    t = F.unix_micros("timestamp")
    own = F.floor(t / F.lit(hour))
    copies = F.when(t >= (own + 1) * hour - span, F.array(own, own + 1)).otherwise(F.array(own))
    begins = F.struct(t.alias("_t"), F.col("_n"), F.struct(t.alias("_t"), F.col("_src")).alias("_seen"))
    expires = F.struct((t + span + 1).alias("_t"), (-F.col("_n")).alias("_n"), F.lit(None).cast("struct<_t:bigint,_src:string>").alias("_seen"))
    ex = exploits.select("hostname", F.explode(copies).alias("_bucket"), F.array(begins, expires).alias("_events")).select(
        "hostname", F.lit(None).cast("timestamp").alias("timestamp"), "_bucket", F.inline("_events")
    ).withColumns({"file_name": F.lit(None).cast("string"), "_drop": F.lit(False)})
    drops = (
        filter_webshells(files, ioc_hashes)
        .where(F.col("timestamp").isNotNull() & F.col("hostname").isNotNull())
        .select("hostname", "timestamp", F.floor(F.unix_micros("timestamp") / F.lit(hour)).alias("_bucket"),
                t.alias("_t"), F.lit(0).cast("long").alias("_n"), F.lit(None).cast("struct<_t:bigint,_src:string>").alias("_seen"),
                "file_name", F.lit(True).alias("_drop"))
    )
    so_far = Window.partitionBy("hostname", "_bucket").orderBy("_t", "_drop").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    linked = ex.unionByName(drops).withColumn("_cands", F.sum("_n").over(so_far)).withColumn(
        "_latest", F.last("_seen", ignorenulls=True).over(so_far))
    out = linked.where(F.col("_drop") & (F.col("_cands") > 0))
    exploit_time = F.timestamp_micros(F.col("_latest._t"))
    return out.select(
        F.col("timestamp").alias("drop_time"),
        "hostname",
        "file_name",
        exploit_time.alias("exploit_time"),
        F.col("_latest._src").alias("source_ip"),
        ((F.col("_t") - F.col("_latest._t")) / F.lit(1_000_000.0)).alias("delay_seconds"),
        F.col("_cands").cast("long").alias("candidates"),
    )


def sliding_exploit_bursts(web: DataFrame, threshold: int = 10, size_minutes: int = 5) -> DataFrame:
    """Exploit bursts in overlapping windows of ``size_minutes`` advancing each minute.

    Requests are first counted per host, minute and source, and only those rows
    are copied into the windows covering them, so each request is not replicated
    ``size_minutes`` times and no set of sources is held in memory.
    """
    minute = 60_000_000
    per_minute = (
        filter_exploits(web)
        .where(F.col("timestamp").isNotNull())
        .groupBy(F.col("destination_hostname").alias("hostname"), F.floor(F.unix_micros("timestamp") / F.lit(minute)).alias("_m"), "source_ip")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    starts = F.sequence(F.col("_m") - (size_minutes - 1), F.col("_m"))
    by_source = per_minute.select("hostname", F.explode(starts).alias("_start"), "source_ip", "_n").groupBy("_start", "hostname", "source_ip").agg(
        F.sum("_n").alias("_n")
    )
    g = by_source.groupBy("_start", "hostname").agg(F.sum("_n").alias("requests"), F.count("source_ip").alias("sources"))
    return g.where(F.col("requests") >= threshold).select(
        F.timestamp_micros(F.col("_start") * minute).alias("window_start"),
        F.timestamp_micros((F.col("_start") + size_minutes) * minute).alias("window_end"),
        "hostname",
        F.col("requests").cast("long").alias("requests"),
        "sources",
    )


def hourly_host_signals(web: DataFrame, files: DataFrame, process: DataFrame, network: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    """Hourly hit counts per host and kind, plus an all-hosts row per hour."""
    hits = attack_hits(web, files, process, network, ioc_hashes)
    kind = F.col("kind")
    g = hits.rollup(rules.utc_hour_start("timestamp").alias("hour_start"), "hostname").agg(
        F.count_if(kind == "exploit").alias("exploits"),
        F.count_if(kind == "webshell").alias("webshells"),
        F.count_if(kind == "key_theft").alias("key_thefts"),
        F.count_if(kind == "c2").alias("c2s"),
        F.grouping_id().alias("_gid"),
    )
    g = g.where(F.col("_gid") < 3)
    level = F.when(F.col("_gid") == 0, "host").otherwise("all")
    return g.select(level.alias("level"), "hour_start", "hostname", "exploits", "webshells", "key_thefts", "c2s")


def anomalous_host_minutes(web: DataFrame, sigmas: float = 3.0, min_minutes: int = 30) -> DataFrame:
    """Minutes whose request count is far above the host's usual per-minute rate."""
    per_minute = (
        web.where(F.col("timestamp").isNotNull() & F.col("destination_hostname").isNotNull())
        .groupBy(F.col("destination_hostname").alias("hostname"), F.window("timestamp", "1 minute").start.alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    model = per_minute.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("_minutes"), F.avg("requests").alias("mean"), F.stddev_pop("requests").alias("stddev")
    ).where((F.col("_minutes") >= min_minutes) & (F.col("stddev") > 0))
    scored = per_minute.join(model, "hostname").where(F.col("requests") > F.col("mean") + sigmas * F.col("stddev"))
    return scored.select(
        "hostname", "minute_start", "requests", "mean", "stddev",
        ((F.col("requests") - F.col("mean")) / F.col("stddev")).alias("z"),
    )
