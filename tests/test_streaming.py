"""Streaming jobs replayed over stored records end equal to the batch results."""

from pyspark.sql import functions as F

from chainhunt.operators import alerts, chains, quality
from chainhunt.plans import batch, ingest, live
from chainhunt.sources import sinks
from chainhunt.sources.tables import LogTables

NOW_FREE_CHAIN = ["window_time", "hostname", "threat_actor", "risk_score", "exploit_count", "webshell_count",
                  "key_theft_count", "c2_count", "source_ips", "ioc_context"]


def same(a, b, cols):
    ra = sorted(map(lambda r: tuple(map(str, r)), a.select(*cols).collect()))
    rb = sorted(map(lambda r: tuple(map(str, r)), b.select(*cols).collect()))
    assert ra == rb


def test_windowed_chain_stream_equals_batch(spark, tiny):
    intel = LogTables(spark, tiny).threat_intel
    web = ingest.scan_web_logs(spark, tiny)
    same(live.windowed_chain_stream(spark, tiny), chains.attack_chains(web, intel), NOW_FREE_CHAIN)


def test_correlated_chain_stream_equals_batch(spark, tiny):
    t = LogTables(spark, tiny)
    want = chains.correlated_attack_chains(
        ingest.scan_web_logs(spark, tiny), ingest.scan_file_events(spark, tiny), ingest.scan_process_events(spark, tiny),
        ingest.scan_network_connections(spark, tiny), t.threat_intel, t.ioc_hashes,
    )
    same(live.correlated_chain_stream(spark, tiny), want, NOW_FREE_CHAIN)


def test_minute_detectors_equal_batch(spark, tiny):
    got = live.minute_detection_stream(spark, tiny)
    counts = {r.detector: r["count"] for r in got.groupBy("detector").count().collect()}
    assert counts.get("exploit", 0) == batch.exploit_detections(spark, tiny).count()
    assert counts.get("c2", 0) == batch.c2_detections(spark, tiny).count()
    total = got.where("detector = 'exploit'").agg(F.sum("events")).first()[0] or 0
    assert total == batch.filter_exploits(spark, tiny).where("timestamp is not null").count()


def test_chained_alerts_and_rollup_equal_batch(spark, tiny):
    cols = ["detection_window", "hostname", "threat_actor", "risk_score", "priority", "chain_status", "alert_title", "ioc_details"]
    same(live.chained_alert_stream(spark, tiny), batch.correlated_alerts(spark, tiny), cols)
    rolled = live.hourly_rollup_stream(spark, tiny)
    c = batch.correlated_attack_chains(spark, tiny)
    hour = F.window(F.col("window_time") - F.expr("INTERVAL 1 MICROSECOND"), "1 hour").start
    want = c.groupBy(hour.alias("hour_start"), "hostname").agg(
        F.count(F.lit(1)).alias("chains"), F.sum("exploit_count").alias("exploits"), F.max("risk_score").alias("max_risk_score"))
    same(rolled, want, ["hour_start", "hostname", "chains", "exploits", "max_risk_score"])


def test_stream_dedup_and_alerts(spark, tiny):
    web = LogTables(spark, tiny).web_logs
    got = live.stream_dedup_web_logs(spark, tiny)
    null_copies = web.where("timestamp is null").count() - web.where("timestamp is null").distinct().count()
    assert got.count() == quality.dedup_rows(web).count() + null_copies
    records = ingest.scan_attack_chains(spark, tiny)
    same(live.critical_alert_stream(spark, tiny), alerts.critical_alerts(records),
         ["detection_window", "hostname", "priority", "chain_status", "alert_title"])


def test_replay_ingest_accounts_for_every_record(spark, tiny):
    report = {r.topic: r for r in live.topic_replay_ingest(spark, tiny).collect()}
    msgs = LogTables(spark, tiny).log_messages
    rejected = {r.topic: r["count"] for r in ingest.rejected_messages(spark, tiny).groupBy("topic").count().collect()}
    for topic, r in report.items():
        assert r.records == msgs.where(F.col("topic") == topic).count()
        assert r.rejected == rejected.get(topic, 0)


def test_stream_dedup_measures_its_allowance_on_timestamps(spark, tmp_path):
    import datetime as dt

    from chainhunt import schemas
    from chainhunt.streaming import jobs
    from chainhunt.streaming.runner import JobSettings, await_all

    def deliver(rows):
        made = [(minute is not None and dt.datetime(2026, 2, 9, 10, minute, tzinfo=dt.timezone.utc) or None, "192.0.2.1", "192.0.2.2", "h", path, None, "GET",
                 None, "test-agent", 200, 1, None) for minute, path in rows]
        spark.createDataFrame(made, schemas.WEB_LOGS).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    settings = JobSettings("dedup", str(tmp_path / "job"), watermark="10 minutes")
    # Made-up deliveries: copies in one and in several batches, late first copies, a copy after the allowance, and rows without a time.
    for rows in ([(40, "/new"), (40, "/new"), (None, "/none"), (None, "/none")], [(10, "/old"), (40, "/new"), (35, "/late")], [(45, "/on"), (35, "/late"), (40, "/new")],
                 [(59, "/end")], [(40, "/new"), (59, "/end")]):
        deliver(rows)
        web = spark.readStream.schema(schemas.WEB_LOGS).parquet(str(tmp_path / "in"))
        await_all(jobs.start_dedup(spark, web, settings))
    found = sorted(r.url_path for r in spark.read.schema(schemas.WEB_LOGS).parquet(settings.sink()).collect())
    assert found == ["/end", "/late", "/new", "/new", "/none", "/none", "/old", "/on"]


def test_jobs_keep_rejects_and_count_late_rows(spark, tmp_path):
    import datetime as dt
    import json

    from chainhunt import schemas
    from chainhunt.streaming import jobs
    from chainhunt.streaming.runner import JobSettings, await_all, dropped_by_watermark, start

    def message(offset, minute, path):
        at = f"2026-02-09T10:{minute:02}:00Z"
        record = {"timestamp": at, "source_ip": "192.0.2.1", "destination_hostname": "h", "request_method": "POST", "url_path": path}
        return ("web-logs", 0, offset, dt.datetime(2026, 2, 9, 11, tzinfo=dt.timezone.utc), None, json.dumps(record) if path else "{")

    # Made-up deliveries, each with a broken record; the second brings an attack that is 29 minutes late.
    deliveries = [
        [message(0, 0, "/ToolPane.aspx"), message(1, 30, "/home"), message(2, 0, None)],
        [message(3, 1, "/ToolPane.aspx"), message(4, 45, "/ToolPane.aspx"), message(5, 0, None)],
    ]
    intel = spark.createDataFrame([("192.0.2.1", "Heron")], schemas.THREAT_INTEL)
    windowed = JobSettings("windowed", str(tmp_path / "windowed"), watermark="10 minutes")
    instant = JobSettings("instant", str(tmp_path / "instant"))
    late = 0
    for rows in deliveries:
        spark.createDataFrame(rows, schemas.LOG_MESSAGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        messages = spark.readStream.schema(schemas.LOG_MESSAGES).parquet(str(tmp_path / "in"))
        job = start(jobs.windowed_chain_stream(spark, messages, intel, windowed), windowed, windowed.sink())
        await_all(job, jobs.start_quarantine(messages, ("web-logs",), windowed), jobs.instant_detection_job(spark, messages, intel, instant))
        late += dropped_by_watermark(job)

    assert [(r.window_time.minute, r.exploit_count) for r in spark.read.parquet(windowed.sink()).collect()] == [(1, 1)]
    assert late == 1
    for path in (windowed.sink("quarantine/sink"), instant.sink("quarantine")):
        assert sorted(r.msg_offset for r in spark.read.parquet(path).collect()) == [2, 5]
    for name in ("detections", "preview"):
        assert spark.read.parquet(instant.sink(name)).count() == 3


def test_stream_dedup_merges_copies_after_the_shuffle(spark, tiny, monkeypatch):
    plans, write = [], sinks.write_batch

    def spy(df, path, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(sinks, "write_batch", spy)
    live.stream_dedup_web_logs(spark, tiny)
    shuffled = [part for p in plans for part in p.split("Exchange hashpartitioning(")[1:]]
    assert shuffled and not any("Aggregate(key=[a#" in part or "Aggregate(key=[timestamp#" in part for part in shuffled)
