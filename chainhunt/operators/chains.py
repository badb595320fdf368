"""Detections and attack chains: per request, per window, and four-signal correlation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.functions import iocs, rules
from chainhunt.functions.lookup import attribute
from chainhunt.operators.detectors import MINUTE, keep_hits
from chainhunt.operators.filters import with_known_hash_flag


def _now(now: Column | None) -> Column:
    return F.current_timestamp() if now is None else now


def instant_detections(web: DataFrame, intel: DataFrame, now: Column | None = None) -> DataFrame:
    """One scored, attributed detection per exploit request (no window, no state)."""
    hits = attribute(web.where(rules.is_exploit()), intel)
    known = rules.is_known_actor()
    f = F.lit(False)
    return hits.select(
        _now(now).alias("detection_time"),
        F.col("destination_hostname").alias("hostname"),
        "source_ip",
        "threat_actor",
        rules.risk_score(known, F.lit(True), f, f, f).alias("risk_score"),
        "url_path",
        "query_string",
        "referer",
        F.lit(rules.EMPTY_IOC_CONTEXT).alias("ioc_context"),
    )


def _with_two_sources(hits: DataFrame, duration: str, keys: tuple[str, ...], source: str,
                      results: dict[str, tuple[Column, Callable[[str], Column]]]) -> DataFrame:
    """Aggregate hits by window and keys, with ``sources``: the two smallest addresses, however many attack.

    ``results`` gives for each column how to aggregate hits, and how to merge such results.
    Stored hits are first aggregated for each source. A window's task then gets one row for
    each and keeps two addresses. A stream keeps all addresses of its open windows.
    """
    window = F.window("timestamp", duration).alias("window")
    first = [column.alias(name) for name, (column, _) in results.items()]
    if hits.isStreaming:
        return hits.groupBy(window, *keys).agg(*first, F.array_sort(F.collect_set(source)).alias("sources"))
    order = Window.partitionBy("window", *keys).orderBy(F.col(source).asc_nulls_last())
    by_source = hits.groupBy(window, *keys, source).agg(*first).withColumn("_place", F.row_number().over(order))
    return by_source.groupBy("window", *keys).agg(*[merge(name).alias(name) for name, (_, merge) in results.items()],
                                                  F.array_sort(F.collect_list(F.when(F.col("_place") <= 2, F.col(source)))).alias("sources"))


def attack_chains(
    web: DataFrame, intel: DataFrame, now: Column | None = None, duration: str = MINUTE, watermark: str | None = None
) -> DataFrame:
    """One chain per host-window with exploit requests, scored from the exploit
    signal and actor alone (the other three counts are zero)."""
    hits = keep_hits(attribute(web, intel), rules.is_exploit(), watermark).withColumnRenamed("destination_hostname", "hostname")
    w = _with_two_sources(hits, duration, ("hostname",), "source_ip", {
        "exploit_attempts": (F.count(F.lit(1)), F.sum),
        "known_actor": (F.min(F.when(rules.is_known_actor(), F.col("threat_actor"))), F.min)})
    known = F.col("known_actor").isNotNull()
    f = F.lit(False)
    zero = F.lit(0).cast("long")
    return w.select(
        F.col("window.end").alias("window_time"),
        "hostname",
        F.coalesce(F.col("known_actor"), F.lit(rules.UNKNOWN_ACTOR)).alias("threat_actor"),
        rules.risk_score(known, F.col("exploit_attempts") > 0, f, f, f).alias("risk_score"),
        F.col("exploit_attempts").alias("exploit_count"),
        zero.alias("webshell_count"),
        zero.alias("key_theft_count"),
        zero.alias("c2_count"),
        _now(now).alias("detection_time"),
        rules.first_two_joined(F.col("sources")).alias("source_ips"),
        F.lit(rules.EMPTY_IOC_CONTEXT).alias("ioc_context"),
    )


HIT_KINDS = ("exploit", "webshell", "key_theft", "c2")


def evidence_stream(web: DataFrame, files: DataFrame, process: DataFrame, network: DataFrame, ioc_hashes: DataFrame,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The four log streams in one shape, each row tagged with its kind and hit flag.

    Columns: kind, timestamp, hostname, hit, source_ip, path, hash, command, url, and those to ``keep``.
    Rows are not filtered here, so on a stream one watermark over the union
    advances with all traffic and an idle source holds nothing back.
    """
    null = F.lit(None).cast("string")
    w = web.select(
        F.lit("exploit").alias("kind"), "timestamp", F.col("destination_hostname").alias("hostname"),
        rules.is_exploit().alias("hit"), "source_ip",
        null.alias("path"), null.alias("hash"), null.alias("command"), null.alias("url"), *keep,
    )
    fl = with_known_hash_flag(files, ioc_hashes).select(
        F.lit("webshell").alias("kind"), "timestamp", "hostname",
        F.coalesce(rules.is_webshell_drop(F.col("_known_hash")), F.lit(False)).alias("hit"), null.alias("source_ip"),
        F.col("file_name").alias("path"), F.col("file_hash").alias("hash"), null.alias("command"), null.alias("url"), *keep,
    )
    p = process.select(
        F.lit("key_theft").alias("kind"), "timestamp", "hostname",
        F.coalesce(rules.is_key_theft(), F.lit(False)).alias("hit"), null.alias("source_ip"),
        null.alias("path"), null.alias("hash"), F.col("command_line").alias("command"), null.alias("url"), *keep,
    )
    n = network.select(
        F.lit("c2").alias("kind"), "timestamp", "hostname",
        F.coalesce(rules.is_c2(), F.lit(False)).alias("hit"), null.alias("source_ip"),
        null.alias("path"), null.alias("hash"), null.alias("command"), F.col("remote_address").alias("url"), *keep,
    )
    return w.unionByName(fl).unionByName(p).unionByName(n)


def evidence_of_records(records: DataFrame, ioc_hashes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The same as ``evidence_stream`` from rows of all four log topics in one table (see ``topics.scan_topics``)."""
    def of(topic: str, value: Column) -> Column:
        return F.when(F.col("topic") == topic, value)

    web, files, process, network = "web-logs", "file-events", "process-events", "network-connections"
    hit = F.coalesce(of(web, rules.is_exploit()), of(files, rules.is_webshell_drop(F.col("_known_hash"))), of(process, rules.is_key_theft()), of(network, rules.is_c2()))
    return with_known_hash_flag(records, ioc_hashes).select(
        F.coalesce(*[of(topic, F.lit(kind)) for topic, kind in zip((web, files, process, network), HIT_KINDS)]).alias("kind"),
        "timestamp", F.coalesce("destination_hostname", "hostname").alias("hostname"), F.coalesce(hit, F.lit(False)).alias("hit"),
        "source_ip", of(files, F.col("file_name")).alias("path"), of(files, F.col("file_hash")).alias("hash"),
        of(process, F.col("command_line")).alias("command"), of(network, F.col("remote_address")).alias("url"), *keep)


def hits_of(evidence: DataFrame, watermark: str | None = None) -> DataFrame:
    """Only the hits of an evidence stream, with non-NULL event time."""
    return keep_hits(evidence, F.col("hit"), watermark)


def _count_kind(kind: str) -> Column:
    return F.count_if(F.col("kind") == kind)


def correlate(
    hits: DataFrame, intel: DataFrame, ioc_hashes: DataFrame, now: Column | None, duration: str, keep_window: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Aggregate tagged hits per window and host into scored chains (one shuffle).

    ``keep_window`` adds the window struct, for jobs that aggregate the chains again.
    ``by`` names further columns of the hits, each of whose values gets chains of its own.
    """
    attributed = attribute(hits, intel)
    named = iocs.with_hash_names(attributed, ioc_hashes, "hash", "_hash_name")
    path, hash_, name = F.col("path"), F.col("hash"), F.col("_hash_name")
    is_exploit = F.col("kind") == "exploit"
    prepared = named.select(
        "kind", "timestamp", "hostname", *by,
        F.when(is_exploit, F.col("source_ip")).alias("exploit_ip"),
        F.when(is_exploit & rules.is_known_actor(), F.col("threat_actor")).alias("known_actor"),
        # The indicators of one record: up to three webshell entries, one C2 entry.
        F.when(path.rlike(iocs.WEBSHELL_PATH_REGEX), path).alias("ws_pattern"),
        F.when(F.lower(path).contains(iocs.WEBSHELL_PATH_NAME), path).alias("ws_name"),
        F.when(name.isNotNull(), F.concat(name, F.lit(" (hash: "), F.substring(hash_, 1, 8), F.lit("...)"))).alias("ws_hash"),
        F.when(F.col("url").contains(iocs.C2_TUNNEL_NAME), F.col("url")).alias("c2_ioc"),
        iocs.key_theft_indicator(path, F.col("command")).alias("kt_ioc"),
    )
    g = prepared.groupBy(F.window("timestamp", duration).alias("window"), "hostname", *by).agg(
        _count_kind("exploit").alias("exploit_count"),
        _count_kind("webshell").alias("webshell_count"),
        _count_kind("key_theft").alias("key_theft_count"),
        _count_kind("c2").alias("c2_count"),
        F.array_sort(F.collect_set("exploit_ip")).alias("sources"),
        F.min("known_actor").alias("known_actor"),
        F.collect_set("ws_pattern").alias("ws1"),
        F.collect_set("ws_name").alias("ws2"),
        F.collect_set("ws_hash").alias("ws3"),
        F.array_sort(F.collect_set("c2_ioc")).alias("c2_indicators"),
        F.bool_or("kt_ioc").alias("kt"),
    )
    known = F.col("known_actor").isNotNull()
    webshells = F.array_sort(F.array_union(F.array_union(F.col("ws1"), F.col("ws2")), F.col("ws3")))
    return g.select(
        *(["window"] if keep_window else []),
        *by,
        F.col("window.end").alias("window_time"),
        "hostname",
        F.coalesce(F.col("known_actor"), F.lit(rules.UNKNOWN_ACTOR)).alias("threat_actor"),
        rules.risk_score(
            known, F.col("exploit_count") > 0, F.col("webshell_count") > 0, F.col("key_theft_count") > 0, F.col("c2_count") > 0
        ).alias("risk_score"),
        "exploit_count", "webshell_count", "key_theft_count", "c2_count",
        _now(now).alias("detection_time"),
        rules.first_two_joined(F.col("sources")).alias("source_ips"),
        iocs.ioc_document(webshells, F.col("c2_indicators"), F.coalesce(F.col("kt"), F.lit(False))).alias("ioc_context"),
    )


def correlated_attack_chains(
    web: DataFrame,
    files: DataFrame,
    process: DataFrame,
    network: DataFrame,
    intel: DataFrame,
    ioc_hashes: DataFrame,
    now: Column | None = None,
    duration: str = MINUTE,
    watermark: str | None = None,
) -> DataFrame:
    """Exploit, webshell, key-theft and C2 evidence combined per host and window.

    Equivalent to a full outer join of the four windowed detectors on
    (window, host), computed as one union and one aggregation so events are
    shuffled once.
    """
    evidence = evidence_stream(web, files, process, network, ioc_hashes)
    return correlate(hits_of(evidence, watermark), intel, ioc_hashes, now, duration)


def late_chain_corrections(
    records: DataFrame, intel: DataFrame, ioc_hashes: DataFrame,
    allowance_seconds: int = 10, arrival: str = "msg_time",
) -> DataFrame:
    """Chains that a live job got wrong because records came late, as they should have been.

    The records of all four logs, in one table, carry their time of ``arrival``. A live job sees what arrives within
    ``allowance_seconds`` of the end of its minute. ``kind`` tells whether the live chain
    is 'missing' or 'changed'; chains that agree give no row. Every hit counts for the
    full chains and, if in time, for the live ones, so the logs are read and grouped once.
    """
    minute = 60_000_000
    closes = (F.floor(F.unix_micros("timestamp") / F.lit(minute)) + 1) * minute + allowance_seconds * 1_000_000
    in_time = F.unix_micros(arrival) <= closes
    hits = hits_of(evidence_of_records(records, ioc_hashes, keep=(arrival,)))
    views = F.when(in_time, F.array(F.lit("full"), F.lit("live"))).otherwise(F.array(F.lit("full")))
    both = correlate(hits.withColumn("view", F.explode(views)), intel, ioc_hashes, None, MINUTE, by=("view",))
    result = ("threat_actor", "risk_score", "exploit_count", "webshell_count", "key_theft_count", "c2_count", "source_ips", "ioc_context")
    paired = both.groupBy("window_time", "hostname").agg(
        *[F.max(F.when(F.col("view") == view, F.struct(*result))).alias(view) for view in ("full", "live")])
    return paired.where(~F.col("full").eqNullSafe(F.col("live"))).select(
        "window_time", "hostname", F.when(F.col("live").isNull(), "missing").otherwise("changed").alias("kind"),
        F.col("live.risk_score").alias("live_risk_score"), "full.*")
