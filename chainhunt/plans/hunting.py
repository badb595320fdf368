"""Threat-hunting queries over the stored log tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainhunt.operators import ancestry, approx, evidence, hunting, incidents, sweep
from chainhunt.plans import batch
from chainhunt.sources.tables import LogTables


def _four(t: LogTables):
    return t.web_logs, t.file_events, t.process_events, t.network_connections, t.ioc_hashes


def attack_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each host's attack evidence grouped into sessions split by 5-minute gaps."""
    return hunting.attack_sessions(*_four(LogTables(spark, folder)))


def host_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One ordered incident timeline per host."""
    return hunting.host_timeline(*_four(LogTables(spark, folder)))


def exploit_to_webshell(spark: SparkSession, folder: str) -> DataFrame:
    """Each webshell drop linked to the latest exploit on its host in the 10 minutes before."""
    t = LogTables(spark, folder)
    return hunting.exploit_to_webshell(t.web_logs, t.file_events, t.ioc_hashes)


def sliding_exploit_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Exploit bursts of at least 10 requests in 5-minute windows sliding by a minute."""
    return hunting.sliding_exploit_bursts(LogTables(spark, folder).web_logs)


def hourly_host_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly counts of the four attack signals per host and over all hosts."""
    return hunting.hourly_host_signals(*_four(LogTables(spark, folder)))


def anomalous_host_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes with a request rate far above the host's normal rate."""
    return hunting.anomalous_host_minutes(LogTables(spark, folder).web_logs)


def approx_distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct client addresses per host and hour."""
    return approx.approx_distinct_sources(LogTables(spark, folder).web_logs)


def approx_response_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate response-size percentiles per host."""
    return approx.approx_response_size_quantiles(LogTables(spark, folder).web_logs)


def approx_heavy_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the URL paths taking a large share of requests."""
    return approx.approx_heavy_paths(LogTables(spark, folder).web_logs)


def process_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Processes descended from the web server worker, with their depth."""
    return ancestry.process_ancestry(LogTables(spark, folder).process_events)


def webshell_use(spark: SparkSession, folder: str) -> DataFrame:
    """Every dropped webshell page and the requests for it since."""
    t = LogTables(spark, folder)
    return incidents.webshell_use(t.web_logs, t.file_events, t.ioc_hashes)


def c2_beacons(spark: SparkSession, folder: str) -> DataFrame:
    """How regularly each host contacts each remote end."""
    return incidents.c2_beacons(LogTables(spark, folder).network_connections)


def exploit_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Disguised names of the exploited page that the detection rule misses."""
    t = LogTables(spark, folder)
    return incidents.exploit_blind_spots(t.web_logs, t.threat_intel)


def cross_host_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Exploit requests of the whole farm merged into incidents."""
    t = LogTables(spark, folder)
    return incidents.cross_host_incidents(t.web_logs, t.threat_intel)


def host_risk_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change of each host's highest correlated risk score."""
    return incidents.host_risk_trend(batch.correlated_attack_chains(spark, folder))


def evidence_processes(spark: SparkSession, folder: str) -> DataFrame:
    """Every webshell drop and C2 connection with the process behind it."""
    t = LogTables(spark, folder)
    return evidence.evidence_processes(t.file_events, t.network_connections, t.process_events, t.ioc_hashes)


def indicator_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Known indicators in any text field of the four logs."""
    t = LogTables(spark, folder)
    logs = {name: getattr(t, name) for name in ("web_logs", "process_events", "file_events", "network_connections")}
    return sweep.indicator_sweep(logs, sweep.indicators(t.threat_intel, t.ioc_hashes))
