"""Batch hunts and reports over the stored log tables of one folder.

Each function takes ``(spark, folder)``: ``folder`` holds one Parquet table per
log stream (web_logs, process_events, file_events, network_connections) and the
two intel lists (threat_intel, ioc_hashes). The result is a lazy DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhunt.operators import alerts, analytics, chains, detectors, enrich, filters, request_model
from chainhunt.session import stored
from chainhunt.sources.tables import LogTables


def _t(spark: SparkSession, folder: str) -> LogTables:
    return LogTables(spark, folder)


# --- per-record rules ---------------------------------------------------------

def flag_exploit_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every HTTP request labelled as a tool-pane exploit attempt or not."""
    return filters.flag_exploit_requests(_t(spark, folder).web_logs)


def attribute_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Every HTTP request with the known actor of its source address, or 'Unknown'."""
    t = _t(spark, folder)
    return enrich.attribute_actors(t.web_logs, t.threat_intel)


def actor_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The threat intel list reduced to one actor per address."""
    return enrich.lookup_actors(_t(spark, folder).threat_intel)


def filter_exploits(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP requests that attempt the tool-pane exploit."""
    return filters.filter_exploits(_t(spark, folder).web_logs)


def filter_webshells(spark: SparkSession, folder: str) -> DataFrame:
    """File events creating a webshell page, by name pattern or known hash."""
    t = _t(spark, folder)
    return filters.filter_webshells(t.file_events, t.ioc_hashes)


def filter_key_theft(spark: SparkSession, folder: str) -> DataFrame:
    """Process launches reading or exporting the machine keys."""
    return filters.filter_key_theft(_t(spark, folder).process_events)


def filter_c2(spark: SparkSession, folder: str) -> DataFrame:
    """Connections that look like command-and-control."""
    return filters.filter_c2(_t(spark, folder).network_connections)


def extract_iocs(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators of compromise of every file, process and connection record."""
    t = _t(spark, folder)
    return enrich.extract_iocs(t.file_events, t.process_events, t.network_connections, t.ioc_hashes)


def hunt_encoded_commands(spark: SparkSession, folder: str) -> DataFrame:
    """Process launches hiding an indicator inside a base64 token."""
    return enrich.hunt_encoded_commands(_t(spark, folder).process_events)


def known_hash_hits(spark: SparkSession, folder: str) -> DataFrame:
    """File events whose hash is a known webshell hash, whatever the action."""
    t = _t(spark, folder)
    return enrich.known_hash_hits(t.file_events, t.ioc_hashes)


# --- windowed detectors -------------------------------------------------------

def exploit_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and minute: exploit requests, distinct sources and actors."""
    t = _t(spark, folder)
    return detectors.exploit_detections(t.web_logs, t.threat_intel)


def webshell_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and minute: webshell drops, distinct names and hashes."""
    t = _t(spark, folder)
    return detectors.webshell_detections(t.file_events, t.ioc_hashes)


def key_theft_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and minute: key-theft commands, distinct processes and commands."""
    return detectors.key_theft_detections(_t(spark, folder).process_events)


def c2_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and minute: C2 connections, remote ends and bytes moved."""
    return detectors.c2_detections(_t(spark, folder).network_connections)


def traffic_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute: total, exploit and normal web requests."""
    return detectors.traffic_mix(_t(spark, folder).web_logs)


def custom_detector(spark: SparkSession, folder: str) -> DataFrame:
    """An analyst rule run as a detector: shells spawned by the web server worker."""
    process = _t(spark, folder).process_events
    rule = (F.col("parent_process_name") == "w3wp.exe") & F.col("process_name").isin("cmd.exe", "powershell.exe")
    return detectors.custom_detector(process, rule, ["hostname"], "command_line", "1 minute")


# --- chains and alerts --------------------------------------------------------

def instant_detections(spark: SparkSession, folder: str) -> DataFrame:
    """One scored, attributed detection per exploit request."""
    t = _t(spark, folder)
    return chains.instant_detections(t.web_logs, t.threat_intel)


def attack_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and minute with exploit requests: one chain scored from exploits and actor."""
    t = _t(spark, folder)
    return chains.attack_chains(t.web_logs, t.threat_intel)


def correlated_attack_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Exploit, webshell, key-theft and C2 evidence combined per host and minute."""
    t = _t(spark, folder)
    return chains.correlated_attack_chains(
        t.web_logs, t.file_events, t.process_events, t.network_connections, t.threat_intel, t.ioc_hashes
    )


def critical_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for exploit-only chains scoring at least 50."""
    return alerts.critical_alerts(attack_chains(spark, folder))


def correlated_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for correlated chains scoring at least 50."""
    return alerts.critical_alerts(correlated_attack_chains(spark, folder))


def alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Correlated alert counts by priority and status, with subtotals and a total."""
    return alerts.alert_summary(correlated_alerts(spark, folder))


def alert_digest(spark: SparkSession, folder: str) -> DataFrame:
    """One correlated-alert digest per host and hour."""
    return alerts.alert_digest(correlated_alerts(spark, folder))


def threat_actor_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly activity per known actor over the exploit-only chains."""
    return analytics.threat_actor_analytics(attack_chains(spark, folder))


def analytics_output(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly actor activity as published metric rows."""
    return analytics.analytics_output(threat_actor_analytics(spark, folder))


# --- reports ------------------------------------------------------------------

def actor_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Per known actor: exploit requests, hosts, addresses and active span."""
    t = _t(spark, folder)
    return analytics.actor_campaigns(t.web_logs, t.threat_intel)


def source_ip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every client address seen by the web servers."""
    t = _t(spark, folder)
    return analytics.source_ip_summary(t.web_logs, t.threat_intel)


def unattributed_exploit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Exploit sources missing from the intel list."""
    t = _t(spark, folder)
    return analytics.unattributed_exploit_sources(t.web_logs, t.threat_intel)


def intel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Every intel address and its traffic, unseen addresses included."""
    t = _t(spark, folder)
    return analytics.intel_coverage(t.web_logs, t.threat_intel)


def webshell_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped webshell files per host and path."""
    t = _t(spark, folder)
    return analytics.webshell_inventory(t.file_events, t.ioc_hashes)


def c2_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Every remote end of C2-like connections."""
    return analytics.c2_destinations(_t(spark, folder).network_connections)


def host_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts ranked by their worst correlated chain."""
    return analytics.host_risk_ranking(correlated_attack_chains(spark, folder))


def top_sources_per_host(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest client addresses of each web server."""
    return analytics.top_sources_per_host(_t(spark, folder).web_logs)


def exploit_response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How each server answered exploit attempts."""
    return analytics.exploit_response_outcomes(_t(spark, folder).web_logs)


def actor_host_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Which actor hit which host, how often and when."""
    t = _t(spark, folder)
    return analytics.actor_host_matrix(t.web_logs, t.threat_intel)


def host_day_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and day: the five attack signals and the 0-100 score."""
    t = _t(spark, folder)
    return analytics.host_day_risk(
        t.web_logs, t.file_events, t.process_events, t.network_connections, t.threat_intel, t.ioc_hashes
    )


def chain_iocs_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """All indicators seen on each host, merged from its correlated chains."""
    return analytics.chain_iocs_by_host(correlated_attack_chains(spark, folder))


def model_scored_requests(spark: SparkSession, folder: str, model: DataFrame | None = None) -> DataFrame:
    """Every HTTP request with its score under a linear model, by default the stored ``request_model``."""
    t = _t(spark, folder)
    return request_model.score_requests(t.web_logs, t.request_model if model is None else model)


def request_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """The request model learnt from the whole access log, written as a table that scoring reads."""
    t = _t(spark, folder)
    return stored(request_model.train_request_model(t.web_logs, t.threat_intel), "request_model")
