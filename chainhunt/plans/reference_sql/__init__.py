"""DuckDB SQL stating what some queries return, used to test the Spark jobs.

Each ``NAME.sql`` computes query NAME over views named after the stored
tables (web_logs, file_events, process_events, network_connections,
threat_intel, ioc_hashes, log_messages). Times are returned as UTC
timestamps without zone.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


# Queries whose reference SQL leaves a processing-time column NULL: compare
# them without that column.
PROCESSING_TIME_COLUMNS = {"instant_detections": "detection_time", "attack_chains": "detection_time"}
