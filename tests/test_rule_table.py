"""Detectors from a table of rules, on events made up for these tests."""

import datetime as dt

import pytest

from chainhunt.operators.rule_table import rule_detections

RULES = "rule string, log string, field string, test string, value string"


def test_rules_match_and_leave_each_other_alone(spark):
    at = dt.datetime(2026, 3, 4, 16, 20, 59, tzinfo=dt.timezone.utc)
    web = spark.createDataFrame([(at, "h", "a%b", 5), (at, "h", "a%b", 6), (at, None, "A%B", 7), (None, "h", "a%b", 9), (at, "h", None, None)],
                                "timestamp timestamp, destination_hostname string, query_string string, response_size bigint")
    network = spark.createDataFrame([(at, "n", "outbound", 2**60 + 1)], "timestamp timestamp, hostname string, direction string, bytes_sent bigint")
    logs = {"web_logs": web, "network_connections": network}
    rules = [("percent", "web_logs", "query_string", "has", "%b"), ("both", "web_logs", "query_string", "has", "a"), ("both", "web_logs", "response_size", "over", "5"),
             ("seven", "web_logs", "response_size", "is", "7"), ("big", "network_connections", "bytes_sent", "over", str(2**60))]

    def run(some):
        found = rule_detections(logs, spark.createDataFrame(some, RULES))
        return sorted((r.rule, r.hostname or "", r.events, r.window_time.minute) for r in found.collect())

    assert run(rules) == [("big", "n", 1, 21), ("both", "h", 1, 21), ("percent", "h", 2, 21), ("seven", "", 1, 21)]
    assert run(rules[:1] * 2) == [("percent", "h", 2, 21)] and run(rules[:0]) == []
    with pytest.raises(ValueError, match="no field 'colour'"):
        run([("new", "web_logs", "colour", "is", "red")])
