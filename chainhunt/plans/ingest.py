"""Queries over raw topic records: typing, quarantine, feed health, chain records.

Each function takes ``(spark, folder)`` where ``folder`` holds the
``log_messages`` table of stored topic records (and, for chain encoding, the
typed log tables).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhunt import schemas
from chainhunt.functions import rules
from chainhunt.operators import chains, filters, quality, topic_profile
from chainhunt.plans import batch
from chainhunt.session import work_dir
from chainhunt.sources import sinks, topics
from chainhunt.sources.tables import LogTables


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return LogTables(spark, folder).log_messages


def scan_web_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Web-log topic records typed as HTTP requests, with topic positions."""
    return topics.scan_topic(_messages(spark, folder), "web-logs")


def scan_process_events(spark: SparkSession, folder: str) -> DataFrame:
    """Process-event topic records typed as process launches."""
    return topics.scan_topic(_messages(spark, folder), "process-events")


def scan_file_events(spark: SparkSession, folder: str) -> DataFrame:
    """File-event topic records typed as file activity."""
    return topics.scan_topic(_messages(spark, folder), "file-events")


def scan_network_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Network topic records typed as connections."""
    return topics.scan_topic(_messages(spark, folder), "network-connections")


def scan_attack_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Detection records of the chain topic, read in any of their three shapes."""
    return topics.scan_topic(_messages(spark, folder), "attack-chains")


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: every record that cannot be typed, with raw text and reason."""
    return topics.rejected_records(_messages(spark, folder))


def ingest_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly records, rejections, re-deliveries and keys per topic."""
    return quality.ingest_quality_report(_messages(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each log topic's records trail their event time."""
    return quality.late_message_report(_messages(spark, folder))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records delivered more than once."""
    return quality.duplicate_messages(_messages(spark, folder))


def topic_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types that each topic's records carry."""
    return topic_profile.topic_schema_profile(_messages(spark, folder))


def dedup_web_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The access log without re-delivered copies."""
    return quality.dedup_rows(LogTables(spark, folder).web_logs)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per typed log table."""
    t = LogTables(spark, folder)
    return quality.duplicate_report({name: getattr(t, name) for name in schemas.TABLE_TOPICS})


# --- rules over chain-topic records ------------------------------------------

def _chain_records(spark: SparkSession, folder: str) -> DataFrame:
    return scan_attack_chains(spark, folder)


def filter_known_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-topic records naming a known actor."""
    return filters.filter_known_actors(_chain_records(spark, folder)).select(
        "msg_partition", "msg_offset", "window_time", "detection_time", "hostname", "threat_actor", "risk_score"
    )


def filter_alertable(spark: SparkSession, folder: str) -> DataFrame:
    """Chain-topic records scoring at least the alert threshold."""
    return filters.filter_alertable(_chain_records(spark, folder)).select(
        "msg_partition", "msg_offset", "window_time", "hostname", "threat_actor", "risk_score"
    )


def alert_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Every chain-topic record with its P1-P4 priority."""
    return _chain_records(spark, folder).select(
        "msg_partition", "msg_offset", "risk_score", "threat_actor", "key_theft_count",
        rules.alert_priority().alias("priority"),
    )


def chain_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every chain-topic record classified by how far the attack got."""
    return _chain_records(spark, folder).select(
        "msg_partition", "msg_offset", "exploit_count", "webshell_count", "key_theft_count",
        rules.chain_status().alias("chain_status"),
    )


def alert_title(spark: SparkSession, folder: str) -> DataFrame:
    """Every chain-topic record with its alert title."""
    return _chain_records(spark, folder).select(
        "msg_partition", "msg_offset", "hostname", "threat_actor", rules.alert_title().alias("alert_title")
    )


def chain_records_json(spark: SparkSession, folder: str) -> DataFrame:
    """Correlated chains encoded as chain-topic records and written to a chain folder.

    The run's chains are materialised once (so ``detection_time`` in the
    records is the one the rows carry), written as the sink's records, and the
    written folder is returned.
    """
    out = work_dir(spark, "chain_records")
    sinks.chain_records(batch.correlated_attack_chains(spark, folder)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def late_chain_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Chains that live correlation got wrong because topic records came late."""
    t = LogTables(spark, folder)
    records = topics.scan_topics(t.log_messages, tuple(schemas.TABLE_TOPICS.values()), keep=("msg_time",))
    return chains.late_chain_corrections(records, t.threat_intel, t.ioc_hashes)
