"""Actor, host and source reports over detections and raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.functions import rules
from chainhunt.functions.lookup import actor_lookup, attribute
from chainhunt.operators.chains import evidence_stream, hits_of
from chainhunt.operators.filters import filter_c2, filter_exploits, filter_webshells


def threat_actor_analytics(chains: DataFrame, watermark: str | None = None) -> DataFrame:
    """Hourly activity per known actor over chain rows.

    A chain belongs to the hour holding its window end minus one microsecond.
    """
    src = chains.where(F.col("threat_actor") != rules.UNKNOWN_ACTOR).withColumn(
        "_bucket_time", rules.minus_one_microsecond("window_time")
    )
    if watermark is not None:
        src = src.withWatermark("_bucket_time", watermark)
    g = src.where(F.col("_bucket_time").isNotNull()).groupBy(
        F.window("_bucket_time", "1 hour").alias("hour"), "threat_actor"
    ).agg(
        F.count(F.lit(1)).alias("attack_count"),
        F.array_sort(F.collect_set("hostname")).alias("targeted_hosts"),
        F.sum("exploit_count").alias("total_exploits"),
        F.sum("webshell_count").alias("total_webshells"),
        F.max("risk_score").alias("max_risk_score"),
    )
    return g.select(
        F.col("hour.start").alias("hour_start"),
        F.col("hour.end").alias("hour_end"),
        "threat_actor",
        "attack_count",
        F.size("targeted_hosts").cast("long").alias("unique_targets"),
        F.col("total_exploits").cast("long").alias("total_exploits"),
        F.col("total_webshells").cast("long").alias("total_webshells"),
        "max_risk_score",
        "targeted_hosts",
    )


def metric_details(unique_targets, max_risk_score):
    """'Targets: {n}, Max Risk: {score}' with numbers in plain decimal."""
    return F.concat_ws(
        "",
        F.lit("Targets: "),
        unique_targets.cast("string"),
        F.lit(", Max Risk: "),
        max_risk_score.cast("string"),
    )


def analytics_output(activity: DataFrame) -> DataFrame:
    """Hourly actor activity as published metric rows."""
    return activity.select(
        F.col("hour_end").alias("window_time"),
        F.lit("threat_actor_activity").alias("analysis_type"),
        "threat_actor",
        F.try_element_at("targeted_hosts", F.lit(1)).alias("hostname"),
        F.lit("attack_count").alias("metric_name"),
        F.col("attack_count").cast("double").alias("metric_value"),
        metric_details(F.col("unique_targets"), F.col("max_risk_score")).alias("details"),
    )


def actor_campaigns(web: DataFrame, intel: DataFrame) -> DataFrame:
    """Per known actor over the whole log: requests, hosts, addresses, active span."""
    lookup = actor_lookup(intel)
    hits = filter_exploits(web).join(lookup, "source_ip", "inner")
    return hits.groupBy("threat_actor").agg(
        F.count(F.lit(1)).alias("exploit_requests"),
        F.count_distinct("destination_hostname").alias("hosts"),
        F.count_distinct("source_ip").alias("addresses"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def source_ip_summary(web: DataFrame, intel: DataFrame) -> DataFrame:
    """Every client address: requests, exploit requests, hosts reached, span, actor."""
    g = web.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(rules.is_exploit()).alias("exploit_requests"),
        F.count_distinct("destination_hostname").alias("hosts"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return attribute(g, intel).select(
        "source_ip", "requests", "exploit_requests", "hosts", "first_seen", "last_seen", "threat_actor"
    )


def unattributed_exploit_sources(web: DataFrame, intel: DataFrame) -> DataFrame:
    """Exploit sources missing from the intel list: candidates for new entries."""
    lookup = actor_lookup(intel).select("source_ip")
    hits = filter_exploits(web).where(F.col("source_ip").isNotNull()).join(lookup, "source_ip", "left_anti")
    return hits.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("exploit_requests"),
        F.count_distinct("destination_hostname").alias("hosts"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def intel_coverage(web: DataFrame, intel: DataFrame) -> DataFrame:
    """Every intel address and how it showed up in the logs, unseen ones included."""
    lookup = actor_lookup(intel)
    seen = web.join(lookup.select("source_ip"), "source_ip", "left_semi").groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(rules.is_exploit()).alias("exploit_requests"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    out = lookup.join(seen, "source_ip", "left")
    return out.select(
        "source_ip",
        "threat_actor",
        F.coalesce("requests", F.lit(0).cast("long")).alias("requests"),
        F.coalesce("exploit_requests", F.lit(0).cast("long")).alias("exploit_requests"),
        "first_seen",
        "last_seen",
    )


def webshell_inventory(files: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    """Dropped webshell files per host and path across the whole span."""
    return filter_webshells(files, ioc_hashes).groupBy("hostname", "file_path").agg(
        F.count(F.lit(1)).alias("creations"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.array_sort(F.collect_set("file_hash")).alias("file_hashes"),
    )


def c2_destinations(network: DataFrame) -> DataFrame:
    """Every remote end of C2-like connections: reach, volume and active span."""
    return filter_c2(network).groupBy("remote_address").agg(
        F.count(F.lit(1)).alias("connections"),
        F.count_distinct("hostname").alias("hosts"),
        F.sum("bytes_sent").alias("bytes_sent"),
        F.sum("bytes_received").alias("bytes_received"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def host_risk_ranking(chains: DataFrame) -> DataFrame:
    """Hosts ranked by their worst chain, then by total hits (dense rank, 1 is worst).

    The ranking window sees one pre-aggregated row per host, so the single
    ordered partition it needs grows with the number of hosts, not events.
    """
    per_host = chains.where(F.col("hostname").isNotNull()).groupBy("hostname").agg(
        F.max("risk_score").alias("max_risk_score"),
        F.count(F.lit(1)).alias("chains"),
        F.sum(F.col("exploit_count") + F.col("webshell_count") + F.col("key_theft_count") + F.col("c2_count")).alias("hits"),
    )
    order = Window.orderBy(F.col("max_risk_score").desc(), F.col("hits").desc())
    return per_host.withColumn("rank", F.dense_rank().over(order).cast("int"))


def top_sources_per_host(web: DataFrame, k: int = 5, salt_buckets: int = 16) -> DataFrame:
    """The ``k`` busiest client addresses of each web server.

    Counts are aggregated per (host, address) first. The top ``k`` are then
    found in two rounds so that a host with millions of clients is not ranked
    in one task: each host is split into ``salt_buckets`` address buckets, each
    bucket keeps its own top ``k``, and the final rank runs over at most
    ``k * salt_buckets`` candidates per host. The global top ``k`` is always
    among the bucket winners, so the result is exact.
    """
    counts = (
        web.where(F.col("destination_hostname").isNotNull() & F.col("source_ip").isNotNull())
        .groupBy(F.col("destination_hostname").alias("hostname"), "source_ip")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    order = [F.col("requests").desc(), F.col("source_ip").asc()]
    bucket = F.pmod(F.xxhash64("source_ip"), F.lit(salt_buckets))
    local = counts.withColumn("_bucket", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("hostname", "_bucket").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("position", F.row_number().over(Window.partitionBy("hostname").orderBy(*order)).cast("int"))
    return ranked.where(F.col("position") <= k).select("hostname", "source_ip", "requests", "position")


def exploit_response_outcomes(web: DataFrame) -> DataFrame:
    """How servers answered exploit attempts: succeeded, redirected, denied, failed, other."""
    code = F.col("response_code")

    def between(lo: int, hi: int):
        return F.count_if((code >= lo) & (code <= hi))

    g = filter_exploits(web).groupBy(F.col("destination_hostname").alias("hostname")).agg(
        F.count(F.lit(1)).alias("attempts"),
        between(200, 299).alias("succeeded"),
        between(300, 399).alias("redirected"),
        between(400, 499).alias("denied"),
        between(500, 599).alias("failed"),
    )
    return g.withColumn(
        "other", F.col("attempts") - F.col("succeeded") - F.col("redirected") - F.col("denied") - F.col("failed")
    )


def actor_host_matrix(web: DataFrame, intel: DataFrame) -> DataFrame:
    """Which actor (or 'Unknown') hit which host, how often and when."""
    hits = attribute(filter_exploits(web), intel)
    return hits.groupBy("threat_actor", F.col("destination_hostname").alias("hostname")).agg(
        F.count(F.lit(1)).alias("exploit_requests"),
        F.count_distinct("source_ip").alias("sources"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def host_day_risk(
    web: DataFrame, files: DataFrame, process: DataFrame, network: DataFrame, intel: DataFrame, ioc_hashes: DataFrame
) -> DataFrame:
    """Per host and UTC day, which of the five signals showed, and the 0-100 score."""
    hits = hits_of(evidence_stream(web, files, process, network, ioc_hashes)).where(F.col("hostname").isNotNull())
    hits = attribute(hits, intel)
    kind = F.col("kind")
    g = hits.groupBy(rules.utc_day("timestamp").alias("day"), "hostname").agg(
        F.bool_or((kind == "exploit") & rules.is_known_actor()).alias("known"),
        F.bool_or(kind == "exploit").alias("exploit"),
        F.bool_or(kind == "webshell").alias("webshell"),
        F.bool_or(kind == "key_theft").alias("key_theft"),
        F.bool_or(kind == "c2").alias("c2"),
    )
    return g.withColumn(
        "risk_score",
        rules.risk_score(F.col("known"), F.col("exploit"), F.col("webshell"), F.col("key_theft"), F.col("c2")),
    )


def chain_iocs_by_host(chains: DataFrame) -> DataFrame:
    """All indicators seen on each host, merged from its chains' documents.

    Every indicator is a row of its own before the aggregation, so each task and
    host hold distinct indicators only, not the lists of all chains.
    """
    doc = F.from_json(
        "ioc_context", "webshells ARRAY<STRING>, suspicious_paths ARRAY<STRING>, c2_indicators ARRAY<STRING>, key_theft BOOLEAN"
    )
    parsed = chains.select("hostname", "risk_score", doc.alias("doc"))

    def entries(kind: str):
        values = F.coalesce(F.col(f"doc.{kind}"), F.array().cast("array<string>"))
        return F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    # A chain without indicators keeps one row, without a position.
    listed = parsed.select("hostname", "risk_score", "doc.key_theft", F.posexplode_outer(
        F.concat(entries("webshells"), entries("c2_indicators"))).alias("place", "ioc"))

    def merged(kind: str):
        return F.array_sort(F.collect_set(F.when(F.col("ioc.kind") == kind, F.col("ioc.value"))))

    return listed.groupBy("hostname").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("chains"),
        merged("webshells").alias("webshells"),
        merged("c2_indicators").alias("c2_indicators"),
        F.coalesce(F.bool_or("key_theft"), F.lit(False)).alias("key_theft"),
        F.max("risk_score").alias("max_risk_score"),
    )
