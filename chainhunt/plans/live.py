"""Streaming queries replayed over stored records, returning what their sinks hold.

Each function takes ``(spark, folder)``, streams the folder's ``log_messages``
(or typed log tables) through the live job with ``availableNow``, drains the
windowed jobs at the end of the replay, and returns the sink's content as a
DataFrame. Checkpoints and sinks live in a fresh folder under the session's
checkpoint directory. The windowed jobs take a lateness allowance; these
replays use one day, under which no stored record is late and the sink ends
equal to the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainhunt import schemas
from chainhunt.session import work_dir
from chainhunt.sources.tables import read_table, stream_table
from chainhunt.streaming import jobs
from chainhunt.streaming.runner import JobSettings, await_all, start, write_drain_record, write_late_count

REPLAY_ALLOWANCE = "1 day"


def _settings(spark: SparkSession, name: str, watermark: str = REPLAY_ALLOWANCE) -> JobSettings:
    return JobSettings(name=name, root=work_dir(spark, name), watermark=watermark)


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "log_messages")


def _drained(spark: SparkSession, build, settings: JobSettings, sink: str, *beside: StreamingQuery) -> None:
    """Replay to the end, then drain so every window closes, with one checkpoint.

    Waits for the queries that run ``beside`` the job and records how many rows came too late.
    """
    replay = start(build(), settings, sink)
    await_all(replay, *beside)
    write_drain_record(spark, settings)
    drain = start(build(), settings, sink)
    await_all(drain)
    write_late_count(spark, settings, replay, drain)


def _read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a sink written as per-batch folders, without the batch column."""
    return spark.read.schema(schema).parquet(path).select(*schemas.column_names(schema))


def instant_detection_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live instant detection job over the web-logs topic; its detection sink."""
    s = _settings(spark, "instant_detection")
    q = jobs.instant_detection_job(spark, _messages(spark, folder), read_table(spark, folder, "threat_intel"), s)
    await_all(q)
    return _read_batches(spark, s.sink("detections"), schemas.INSTANT_DETECTION)


def passthrough_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed web-logs record shown unchanged in a preview folder."""
    s = _settings(spark, "passthrough")
    await_all(start(jobs.passthrough_stream(_messages(spark, folder)), s, s.sink("preview")))
    return spark.read.schema(schemas.WEB_LOGS).parquet(s.sink("preview"))


def critical_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The alert job over chain-topic records of every shape; its alert sink."""
    s = _settings(spark, "critical_alerts")
    await_all(start(jobs.critical_alert_stream(_messages(spark, folder)), s, s.sink()),
              jobs.start_quarantine(_messages(spark, folder), ("attack-chains",), s))
    return spark.read.schema(schemas.CRITICAL_ALERT).parquet(s.sink())


def windowed_chain_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The windowed exploit-chain job over the web-logs topic; its chain sink."""
    s = _settings(spark, "windowed_chains")
    intel = read_table(spark, folder, "threat_intel")

    def build() -> DataFrame:
        return jobs.windowed_chain_stream(spark, _messages(spark, folder), intel, s)

    _drained(spark, build, s, s.sink(), jobs.start_quarantine(_messages(spark, folder), ("web-logs",), s))
    return spark.read.schema(schemas.ATTACK_CHAIN).parquet(s.sink())


def correlated_chain_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Four-topic correlation job; its chain sink."""
    s = _settings(spark, "correlated_chains")
    intel = read_table(spark, folder, "threat_intel")
    hashes = read_table(spark, folder, "ioc_hashes")

    def build() -> DataFrame:
        return jobs.correlated_chain_stream(spark, _messages(spark, folder), intel, hashes, s)

    _drained(spark, build, s, s.sink(), jobs.start_quarantine(_messages(spark, folder), tuple(schemas.TABLE_TOPICS.values()), s))
    return spark.read.schema(schemas.ATTACK_CHAIN).parquet(s.sink())


def actor_analytics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly actor analytics job over chain-topic records; its metric sink."""
    s = _settings(spark, "actor_analytics")

    def build() -> DataFrame:
        return jobs.actor_analytics_stream(spark, _messages(spark, folder), s)

    _drained(spark, build, s, s.sink())
    return spark.read.schema(schemas.ANALYTICS_METRIC).parquet(s.sink())


def _typed_streams(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return tuple(stream_table(spark, folder, name) for name in ("web_logs", "file_events", "process_events", "network_connections"))


def minute_detection_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The four detectors as live minute windows over the typed log streams."""
    settings = {k: _settings(spark, f"minute_{k}") for k in ("exploit", "webshell", "key_theft", "c2")}
    intel = read_table(spark, folder, "threat_intel")
    hashes = read_table(spark, folder, "ioc_hashes")

    def build() -> dict[str, DataFrame]:
        return jobs.minute_detection_streams(spark, *_typed_streams(spark, folder), intel, hashes, settings)

    replays = [start(df, settings[k], settings[k].sink()) for k, df in build().items()]
    await_all(*replays)
    for s in settings.values():
        write_drain_record(spark, s)
    drains = [start(df, settings[k], settings[k].sink()) for k, df in build().items()]
    await_all(*drains)
    for s, replay, drain in zip(settings.values(), replays, drains):
        write_late_count(spark, s, replay, drain)
    parts = [spark.read.parquet(s.sink()) for s in settings.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("detector", "window_time", "hostname", "events")


def stream_dedup_web_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The access log stream without re-delivered copies, within a one-day allowance."""
    s = _settings(spark, "dedup_web_logs")
    web = stream_table(spark, folder, "web_logs")
    await_all(jobs.start_dedup(spark, web, s))
    return _read_batches(spark, s.sink(), schemas.WEB_LOGS)


def chained_alert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation writes chains to a chain folder; a second job streams that folder into alerts."""
    chain_job = _settings(spark, "chained_correlation")
    alert_job = _settings(spark, "chained_alerts")
    intel = read_table(spark, folder, "threat_intel")
    hashes = read_table(spark, folder, "ioc_hashes")

    def build() -> DataFrame:
        web, files, process, network = _typed_streams(spark, folder)
        return jobs.correlated_chain_stream_from_tables(spark, web, files, process, network, intel, hashes, chain_job)

    _drained(spark, build, chain_job, chain_job.sink())
    chain_stream = spark.readStream.schema(schemas.ATTACK_CHAIN).parquet(chain_job.sink())
    from chainhunt.operators.alerts import critical_alerts

    await_all(start(critical_alerts(chain_stream), alert_job, alert_job.sink()))
    return spark.read.schema(schemas.CRITICAL_ALERT).parquet(alert_job.sink()).drop("alert_generated_at")


def hourly_rollup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Minute chains re-aggregated into hourly per-host rows inside one job."""
    s = _settings(spark, "hourly_rollup")
    intel = read_table(spark, folder, "threat_intel")
    hashes = read_table(spark, folder, "ioc_hashes")

    def build() -> DataFrame:
        from chainhunt.operators import chains

        web, files, process, network = _typed_streams(spark, folder)
        evidence = jobs.with_control(chains.evidence_stream(web, files, process, network, hashes), spark, s)
        evidence = jobs.drop_control(evidence.withWatermark("timestamp", s.watermark))
        minute = chains.correlate(chains.hits_of(evidence), intel, hashes, None, "1 minute", keep_window=True)
        return jobs.hourly_rollup_stream(minute)

    _drained(spark, build, s, s.sink())
    return spark.read.parquet(s.sink())


def topic_replay_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the four log topics into typed folders plus a quarantine; report the split.

    The replay is a checkpointed stream over the stored records, so a rerun
    with the same checkpoint writes nothing twice. The report counts what
    landed: accepted rows per typed folder and rejected rows in the quarantine.
    """
    from chainhunt.streaming.runner import start_foreach

    s = _settings(spark, "topic_replay")
    topic_tables = {topic: table for table, topic in schemas.TABLE_TOPICS.items()}
    messages = _messages(spark, folder).where(F.col("topic").isin(*topic_tables))
    await_all(start_foreach(messages, s, jobs.replay_ingest_handler(s.sink("tables"), topic_tables)))
    accepted = None
    for topic, table in topic_tables.items():
        part = spark.read.parquet(s.sink(f"tables/{table}")).agg(F.count(F.lit(1)).alias("accepted")).select(
            F.lit(topic).alias("topic"), "accepted"
        )
        accepted = part if accepted is None else accepted.unionByName(part)
    rejected = spark.read.parquet(s.sink("tables/quarantine")).groupBy("topic").agg(F.count(F.lit(1)).alias("rejected"))
    report = accepted.join(rejected, "topic", "full").select(
        "topic",
        F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
    )
    report = report.withColumn("records", F.col("accepted") + F.col("rejected"))
    return report.where(F.col("records") > 0).select("topic", "records", "accepted", "rejected")
