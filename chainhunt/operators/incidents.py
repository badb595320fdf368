"""Investigations over the whole farm: incidents, webshell use, beacons, missed exploits, risk trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.functions import rules
from chainhunt.functions.lookup import actor_lookup
from chainhunt.operators.components import connected_components
from chainhunt.operators.filters import filter_exploits, filter_webshells
from chainhunt.operators.sequences import with_session_start
from chainhunt.session import stored

# Page name of the exploit: fully percent-encoded, or with anything but letters between its two words.
ENCODED_PAGE = "%54%6f%6f%6c%50%61%6e%65"
BROKEN_PAGE = "tool[^a-z]*pane"


def webshell_use(web: DataFrame, files: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    """Every dropped webshell page with the requests for it since its first drop, unused ones included.

    Requests are counted per page and source before a page's sources are listed, so a
    page that everybody requests stays small in the second step.
    """
    pages = (
        filter_webshells(files, ioc_hashes)
        .where(F.col("timestamp").isNotNull() & F.col("hostname").isNotNull() & F.col("file_name").isNotNull())
        .groupBy("hostname", F.lower("file_name").alias("file_name"))
        .agg(F.min("timestamp").alias("dropped_at"))
    )
    requests = web.select(
        F.col("destination_hostname").alias("hostname"), F.lower(F.substring_index("url_path", "/", -1)).alias("file_name"), "timestamp", "source_ip"
    )
    by_source = requests.join(pages, ["hostname", "file_name"]).where(F.col("timestamp") >= F.col("dropped_at")).groupBy(
        "hostname", "file_name", "source_ip"
    ).agg(F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    used = by_source.groupBy("hostname", "file_name").agg(
        F.sum("_n").alias("requests"), F.array_sort(F.collect_list("source_ip")).alias("sources"),
        F.min("_first").alias("first_request"), F.max("_last").alias("last_request"),
    )
    return pages.join(used, ["hostname", "file_name"], "left").select(
        "hostname", "file_name", "dropped_at", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("sources", F.array().cast("array<string>")).alias("sources"), "first_request", "last_request",
    )


def c2_beacons(network: DataFrame, min_contacts: int = 10, bucket_seconds: int = 3600) -> DataFrame:
    """How regularly each host contacts each remote end: mean interval and its relative spread.

    ``jitter`` is the population standard deviation of the intervals divided by their
    mean: 0 for a perfectly regular beacon, about 1 for random contacts. Equal times are
    one contact. Intervals are taken inside time buckets, and then between neighbouring
    buckets, so a busy pair is spread over many tasks. Sums are exact whole numbers.
    """
    def squared(interval):
        return interval.cast("decimal(19,0)") * interval.cast("decimal(19,0)")

    outbound = network.where(
        (F.col("direction") == "outbound") & F.col("timestamp").isNotNull() & F.col("hostname").isNotNull() & F.col("remote_address").isNotNull()
    ).select("hostname", "remote_address", F.unix_micros("timestamp").alias("_t"))
    bucketed = outbound.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000)))
    inside = Window.partitionBy("hostname", "remote_address", "_bucket").orderBy("_t")
    step = bucketed.withColumn("_step", F.col("_t") - F.lag("_t").over(inside))
    buckets = step.groupBy("hostname", "remote_address", "_bucket").agg(
        F.count_if(F.col("_step").isNull() | (F.col("_step") > 0)).alias("_n"), F.min("_t").alias("_first"), F.max("_t").alias("_last"),
        F.sum(squared(F.col("_step"))).alias("_squares"),
    )
    between = F.col("_first") - F.lag("_last").over(Window.partitionBy("hostname", "remote_address").orderBy("_bucket"))
    zero = F.lit(0).cast("decimal(38,0)")
    pairs = buckets.withColumn("_between", between).groupBy("hostname", "remote_address").agg(
        F.sum("_n").alias("contacts"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum(F.coalesce("_squares", zero) + F.coalesce(squared(F.col("_between")), zero)).alias("_squares"),
    ).where(F.col("contacts") >= max(min_contacts, 2))
    span, intervals = F.col("_last") - F.col("_first"), F.col("contacts") - 1
    return pairs.select(
        "hostname", "remote_address", "contacts", F.timestamp_micros("_first").alias("first_contact"), F.timestamp_micros("_last").alias("last_contact"),
        (span / F.lit(1_000_000.0) / intervals).alias("mean_interval"),
        (F.sqrt((intervals.cast("decimal(19,0)") * F.col("_squares") - squared(span)).cast("double")) / span).alias("jitter"),
    )


def exploit_blind_spots(web: DataFrame, intel: DataFrame) -> DataFrame:
    """Paths of POST requests that name the exploited page in a disguise which the detection rule misses."""
    path = F.col("url_path")
    text = F.lower(F.concat(path, F.coalesce("query_string", F.lit(""))))
    missed = web.where(
        (F.upper("request_method") == rules.EXPLOIT_METHOD) & (path != "") & ~rules.is_exploit()
        & (text.contains(ENCODED_PAGE) | text.rlike(BROKEN_PAGE))
    )
    known = actor_lookup(intel).withColumn("_known", F.lit(True))
    return missed.join(known, "source_ip", "left").groupBy("url_path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("_known").alias("known_requests"),
        F.count_distinct("destination_hostname").alias("hosts"),
        F.array_sort(F.collect_set("threat_actor")).alias("actors"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def cross_host_incidents(web: DataFrame, intel: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Exploit requests merged into incidents that share attackers or targets from host to host.

    Requests to one host, or from one source, belong together while less than
    ``gap_seconds`` lie between neighbours. Each request thereby ties a session of its
    host to one of its source, and an incident is a connected component of sessions.
    """
    hits = filter_exploits(web).where(F.col("timestamp").isNotNull() & F.col("destination_hostname").isNotNull()).groupBy(
        F.col("destination_hostname").alias("host"), "source_ip", "timestamp").agg(F.count(F.lit(1)).alias("_n"))

    def node(kind: str, key: str):
        return F.concat(F.lit(kind), F.unix_micros("session_start").cast("string"), F.lit(" "), key)

    hits = with_session_start(hits, "host", gap_seconds).withColumn("_target", node("host ", "host")).drop("session_start")
    by_source = with_session_start(hits.where(F.col("source_ip").isNotNull()), "source_ip", gap_seconds)
    tied = connected_components(by_source.select(F.col("_target").alias("a"), node("source ", "source_ip").alias("b")))
    parts = hits.groupBy("_target", "host", "source_ip").agg(
        F.sum("_n").alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    parts = parts.join(tied, F.col("_target") == F.col("node"), "left").join(actor_lookup(intel), "source_ip", "left")
    return parts.groupBy(F.coalesce("component", "_target").alias("_incident")).agg(
        F.min("_first").alias("incident_start"),
        F.min(F.struct("_first", "host"))["host"].alias("first_host"),
        F.max("_last").alias("incident_end"),
        F.sum("_n").alias("requests"),
        F.array_sort(F.collect_set("host")).alias("hosts"),
        F.array_sort(F.collect_set("source_ip")).alias("sources"),
        F.array_sort(F.collect_set("threat_actor")).alias("actors"),
    ).drop("_incident")


def host_risk_trend(chains: DataFrame) -> DataFrame:
    """Each host's highest risk score per UTC day and its change since the day before.

    A day without chains counts as 0, and a host appears on the day after its last
    chain, unless the span of all chains ends before. On the first day of the span
    nothing is known of the day before, so the change is NULL.
    """
    day = rules.utc_day(rules.minus_one_microsecond("window_time"))
    daily = chains.where(F.col("hostname").isNotNull()).groupBy(day.alias("day"), "hostname").agg(F.max("risk_score").alias("_risk"))
    daily = stored(daily, "host_days")  # read three times below
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    none = F.lit(None).cast("int")
    twice = F.array(F.struct("day", F.col("_risk").alias("_today"), none.alias("_before")),
                    F.struct(F.date_add("day", 1).alias("day"), none.alias("_today"), F.col("_risk").alias("_before")))
    joined = daily.select("hostname", F.inline(twice)).groupBy("day", "hostname").agg(
        F.coalesce(F.max("_today"), F.lit(0)).alias("risk_score"), F.coalesce(F.max("_before"), F.lit(0)).alias("_before"))
    previous = F.when(F.col("day") > span.select("first").scalar(), F.col("_before"))
    return joined.where(F.col("day") <= span.select("last").scalar()).select(
        "day", "hostname", "risk_score", previous.alias("previous_score"), (F.col("risk_score") - previous).alias("change"))
