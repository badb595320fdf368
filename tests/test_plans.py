"""Physical plan checks: rules stay in the JVM, lookups are broadcast, events shuffle once."""

from chainhunt.plans import batch, ingest


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rules_run_without_python_workers(spark, small):
    for fn in (batch.flag_exploit_requests, batch.extract_iocs, batch.hunt_encoded_commands, batch.correlated_alerts, ingest.scan_web_logs):
        p = plan(fn(spark, small))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_attribution_is_a_broadcast_join(spark, small):
    p = plan(batch.attribute_actors(spark, small))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_correlation_shuffles_events_once(spark, small):
    p = plan(batch.correlated_attack_chains(spark, small))
    # One exchange for the event aggregation; the others serve the small lookup lists.
    event_exchanges = [line for line in p.splitlines() if "Exchange hashpartitioning(window" in line]
    assert len(event_exchanges) == 1


def test_scan_prunes_columns_and_pushes_topic_filter(spark, small):
    p = plan(ingest.scan_web_logs(spark, small))
    assert "EqualTo(topic,web-logs)" in p
    assert "msg_key" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_copies_merge_only_after_rows_are_dealt_out(spark, small):
    # Merging them before would hold a whole input split in memory.
    before = plan(ingest.dedup_web_logs(spark, small)).split("Exchange hashpartitioning(")
    assert len(before) == 2 and "Aggregate" in before[0] and "Aggregate" not in before[1]


def test_duplicate_report_shuffles_no_text(spark, small):
    exchanges = [line for line in plan(ingest.duplicate_report(spark, small)).splitlines() if "Exchange hashpartitioning(" in line]
    assert len(exchanges) == 4 and not any(name in line for line in exchanges for name in ("url_path", "file_name", "command_line", "remote_address"))
