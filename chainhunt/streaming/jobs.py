"""The live jobs: detection, correlation, alerting, analytics and ingest.

Each ``*_stream`` function builds the streaming DataFrame of one job from a
stream of topic records (or typed log streams) and returns it unstarted; the
``run_*`` functions start it with :mod:`chainhunt.streaming.runner` settings.
Records come from any streaming source; :mod:`chainhunt.sources.kafka` maps Kafka's columns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainhunt import schemas
from chainhunt.functions import rules
from chainhunt.functions.lookup import attribute
from chainhunt.operators import alerts, chains, detectors
from chainhunt.operators.analytics import metric_details
from chainhunt.operators.quality import dedup_rows, row_hashes
from chainhunt.sources import sinks, topics
from chainhunt.streaming.runner import JobSettings, drop_control, start, start_foreach, with_control


def typed_topic(messages: DataFrame, topic: str, keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """Accepted records of one topic, typed with its declared schema."""
    return topics.scan_topic(messages, topic, keep=keep)


def quarantine(messages: DataFrame, topic_names: tuple[str, ...]) -> DataFrame:
    """Rejected records of the given topics with raw text, position and reason."""
    return topics.rejected_records(messages.where(F.col("topic").isin(*topic_names)))


def start_quarantine(messages: DataFrame, topic_names: tuple[str, ...], settings: JobSettings):
    """Set the rejected records of a job's topics aside, next to the job and with a checkpoint of their own."""
    own = replace(settings, name=f"{settings.name}_quarantine", root=settings.sink("quarantine"))
    return start(quarantine(messages, topic_names), own, own.sink())


# --- stateless jobs -----------------------------------------------------------

def instant_detection_stream(messages: DataFrame, intel: DataFrame, now: Column | None = None) -> DataFrame:
    """Per-request detections from the web-logs topic (no window, no state)."""
    web = typed_topic(messages, "web-logs", keep=())
    return chains.instant_detections(web, intel, now)


def passthrough_stream(messages: DataFrame) -> DataFrame:
    """Every accepted web-logs record, unchanged, for a connection check."""
    return typed_topic(messages, "web-logs", keep=())


def critical_alert_stream(messages: DataFrame, min_score: int = rules.MIN_ALERT_SCORE, now: Column | None = None) -> DataFrame:
    """Alerts from chain-topic records of any shape that score at least ``min_score``."""
    records = typed_topic(messages, "attack-chains", keep=())
    return alerts.critical_alerts(records, now, min_score)


def fan_out(settings: JobSettings, sink: str, preview: str, quarantine_sink: str | None = None):
    """A micro-batch handler sending one result to a sink and to a live preview.

    The batch is computed once (persisted), written to the sink under its
    batch id (a retried batch replaces its own folder, so the sink holds every
    batch once) and to the preview in the same way, so both show the same rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            detections = batch.where(F.col("_reason").isNull()).drop("_reason", "_raw")
            sinks.write_batch(detections.drop("msg_topic", "msg_partition", "msg_offset"), sink, batch_id)
            sinks.write_batch(detections.drop("msg_topic", "msg_partition", "msg_offset"), preview, batch_id)
            if quarantine_sink is not None:
                rejected = batch.where(F.col("_reason").isNotNull()).select(
                    F.col("msg_topic").alias("topic"), "msg_partition", "msg_offset",
                    F.col("_raw").alias("value"), F.col("_reason").alias("reason"),
                )
                sinks.write_batch(rejected, quarantine_sink, batch_id)
        finally:
            batch.unpersist()

    return handle


def instant_detection_job(spark: SparkSession, messages: DataFrame, intel: DataFrame, settings: JobSettings):
    """The deployed live job: detections to a sink and a live preview from one read,
    rejected records to a quarantine, one checkpoint for all three."""
    web_topic = messages.where(F.col("topic") == "web-logs")
    classified = topics.classify(web_topic, schemas.WEB_LOGS)
    typed = classified.select(
        F.col("topic").alias("msg_topic"), "msg_partition", "msg_offset", F.col("value").alias("_raw"), "_reason",
        *[F.col("_rec")[f.name].alias(f.name) for f in schemas.WEB_LOGS.fields],
    )
    hits = typed.where(F.col("_reason").isNotNull() | rules.is_exploit())
    attributed = attribute(hits, intel)
    known = rules.is_known_actor()
    f = F.lit(False)
    out = attributed.select(
        "msg_topic", "msg_partition", "msg_offset", "_raw", "_reason",
        F.current_timestamp().alias("detection_time"),
        F.col("destination_hostname").alias("hostname"),
        "source_ip", "threat_actor",
        rules.risk_score(known, F.lit(True), f, f, f).alias("risk_score"),
        "url_path", "query_string", "referer",
        F.lit(rules.EMPTY_IOC_CONTEXT).alias("ioc_context"),
    )
    handler = fan_out(settings, settings.sink("detections"), settings.sink("preview"), settings.sink("quarantine"))
    return start_foreach(out, settings, handler)


# --- windowed jobs ------------------------------------------------------------

def windowed_chain_stream(spark: SparkSession, messages: DataFrame, intel: DataFrame, settings: JobSettings) -> DataFrame:
    """Per host and minute, exploit-only chains from the web-logs topic."""
    web = with_control(typed_topic(messages, "web-logs", keep=()), spark, settings)
    web = drop_control(web.withWatermark("timestamp", settings.watermark))
    return chains.attack_chains(web, intel)


def correlated_chain_stream(
    spark: SparkSession, messages: DataFrame, intel: DataFrame, ioc_hashes: DataFrame, settings: JobSettings
) -> DataFrame:
    """Four-topic correlation: one watermark over the union of all four inputs,
    which are read and parsed once, so a topic that sends nothing holds back nothing."""
    records = topics.scan_topics(messages, tuple(schemas.TABLE_TOPICS.values()))
    evidence = with_control(chains.evidence_of_records(records, ioc_hashes), spark, settings)
    evidence = drop_control(evidence.withWatermark("timestamp", settings.watermark))
    return chains.correlate(chains.hits_of(evidence), intel, ioc_hashes, None, detectors.MINUTE)


def correlated_chain_stream_from_tables(
    spark: SparkSession,
    web: DataFrame,
    files: DataFrame,
    process: DataFrame,
    network: DataFrame,
    intel: DataFrame,
    ioc_hashes: DataFrame,
    settings: JobSettings,
) -> DataFrame:
    """Four-signal correlation over typed log streams."""
    evidence = with_control(chains.evidence_stream(web, files, process, network, ioc_hashes), spark, settings)
    evidence = drop_control(evidence.withWatermark("timestamp", settings.watermark))
    return chains.correlate(chains.hits_of(evidence), intel, ioc_hashes, None, detectors.MINUTE)


def actor_analytics_stream(spark: SparkSession, messages: DataFrame, settings: JobSettings) -> DataFrame:
    """Hourly metric rows per known actor from chain-topic records of any shape.

    A record belongs to the hour holding its window end minus one microsecond,
    or its detection time when it has no window.
    """
    records = typed_topic(messages, "attack-chains", keep=()).select(
        F.coalesce(rules.minus_one_microsecond("window_time"), F.col("detection_time")).alias("timestamp"),
        "hostname", "threat_actor", "risk_score",
    )
    records = drop_control(with_control(records, spark, settings).withWatermark("timestamp", settings.watermark))
    known = records.where(rules.is_known_actor() | F.col("timestamp").isNull()).where(F.col("timestamp").isNotNull())
    g = known.groupBy(F.window("timestamp", "1 hour").alias("hour"), "threat_actor").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_sort(F.collect_set("hostname")).alias("hosts"),
        F.max("risk_score").alias("max_risk"),
    )
    return g.select(
        F.col("hour.end").alias("window_time"),
        F.lit("threat_actor_activity").alias("analysis_type"),
        "threat_actor",
        F.try_element_at("hosts", F.lit(1)).alias("hostname"),
        F.lit("attack_count").alias("metric_name"),
        F.col("records").cast("double").alias("metric_value"),
        metric_details(F.size("hosts"), F.col("max_risk")).alias("details"),
    )


def minute_detection_streams(
    spark: SparkSession,
    web: DataFrame,
    files: DataFrame,
    process: DataFrame,
    network: DataFrame,
    intel: DataFrame,
    ioc_hashes: DataFrame,
    settings: dict[str, JobSettings],
) -> dict[str, DataFrame]:
    """The four detectors as live minute windows, one stateful job each.

    Every detector keeps its own watermark on its own stream, so a quiet
    stream delays only its own windows. Rows: detector, window end, host, events.
    """

    def prep(df: DataFrame, s: JobSettings) -> DataFrame:
        return drop_control(with_control(df, spark, s).withWatermark("timestamp", s.watermark))

    out = {
        "exploit": detectors.exploit_detections(prep(web, settings["exploit"]), intel).select(
            F.col("window_end").alias("window_time"), "hostname", F.col("exploit_attempts").alias("events")
        ),
        "webshell": detectors.webshell_detections(prep(files, settings["webshell"]), ioc_hashes).select(
            F.col("window_end").alias("window_time"), "hostname", F.col("webshell_file_count").alias("events")
        ),
        "key_theft": detectors.key_theft_detections(prep(process, settings["key_theft"])).select(
            F.col("window_end").alias("window_time"), "hostname", F.col("key_theft_attempts").alias("events")
        ),
        "c2": detectors.c2_detections(prep(network, settings["c2"])).select(
            F.col("window_end").alias("window_time"), "hostname", F.col("c2_connections").alias("events")
        ),
    }
    return {k: v.select(F.lit(k).alias("detector"), "window_time", "hostname", "events") for k, v in out.items()}


def hourly_rollup_stream(minute_chains_window: DataFrame) -> DataFrame:
    """Re-aggregate minute chains into hourly per-host rows inside the same job.

    ``minute_chains_window`` carries the minute ``window`` struct; grouping on
    ``window_time(window)`` (its end minus one microsecond) keeps the event-time
    lineage, so the hour closes with the watermark and is appended once.
    """
    hour = F.window(F.window_time("window"), "1 hour")
    g = minute_chains_window.groupBy(hour.alias("hour"), "hostname").agg(
        F.count(F.lit(1)).alias("chains"),
        F.sum("exploit_count").alias("exploits"),
        F.sum("webshell_count").alias("webshells"),
        F.sum("key_theft_count").alias("key_thefts"),
        F.sum("c2_count").alias("c2s"),
        F.max("risk_score").alias("max_risk_score"),
    )
    return g.select(F.col("hour.start").alias("hour_start"), "hostname", "chains", "exploits", "webshells", "key_thefts", "c2s", "max_risk_score")


def start_dedup(spark: SparkSession, web: DataFrame, settings: JobSettings) -> StreamingQuery:
    """Write the stream without re-delivered copies to the job's sink; ``settings.watermark`` is the allowance.

    The clock is the largest event time of the batches before. Copies of a row are dropped
    as long as its event time trails the clock by no more than the allowance. Older rows,
    and rows without a time, are written as they come. Between batches the job keeps the
    hashes of the rows that may still be repeated, in two folders that take turns: a batch
    reads what the one before left, so one that is tried again finds the same.
    """
    columns = web.columns
    known = "a bigint, b bigint, timestamp timestamp"
    allowance = F.expr(f"INTERVAL {settings.watermark}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = session.createDataFrame([], known)
        if batch_id:
            seen = session.read.schema(known).parquet(settings.sink(f"seen/{(batch_id - 1) % 2}"))
        clock = seen.agg(F.max("timestamp")).scalar()
        batch = batch.persist()
        try:
            open_ = F.col("timestamp").isNotNull() & F.coalesce(F.col("timestamp") >= clock - allowance, F.lit(True))
            fresh = dedup_rows(batch.where(open_).select(*columns, *row_hashes(columns)), by=("a", "b")).join(seen.select("a", "b"), ["a", "b"], "left_anti")
            sinks.write_batch(fresh.select(*columns).unionByName(batch.where(~open_).select(*columns)), settings.sink(), batch_id)
            later = batch.select("timestamp").union(seen.select("timestamp")).agg(F.max("timestamp")).scalar()
            live = seen.union(fresh.select("a", "b", "timestamp")).where(F.col("timestamp") >= later - allowance)
            live.write.mode("overwrite").parquet(settings.sink(f"seen/{batch_id % 2}"))
        finally:
            batch.unpersist()

    return start_foreach(web, settings, handle)


def replay_ingest_handler(out_root: str, topic_tables: dict[str, str]):
    """Micro-batch handler that lands each topic's accepted records in its typed
    folder and rejected ones in the quarantine, each batch in its own folder so
    a retried or repeated batch replaces rather than duplicates."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for topic, table in topic_tables.items():
                sinks.write_batch(topics.scan_topic(batch, topic), f"{out_root}/{table}", batch_id)
            sinks.write_batch(quarantine(batch, tuple(topic_tables)), f"{out_root}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return handle
