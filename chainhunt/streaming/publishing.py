"""Publishing the results of live jobs to topics of a message broker.

A micro-batch may feed several topics. Each one gets a sink of its own, and a ledger
records which topics of which batch are finished. A job that stops between two topics
publishes only the missing ones when it comes back, from the same records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainhunt import schemas
from chainhunt.operators import alerts, chains
from chainhunt.sources import kafka, sinks, topics
from chainhunt.streaming import jobs
from chainhunt.streaming.runner import JobSettings, start_foreach

DETECTION_TOPIC, METRIC_TOPIC, ALERT_TOPIC = "attack-chains", "analytics", "critical-alerts"
LEDGER = "batch_id bigint, topic string"

# Takes records in the broker's write layout (topic, key, value), their topic and the batch's number.
Send = Callable[[DataFrame, str, int], None]


def to_folders(settings: JobSettings) -> Send:
    """Send records to a folder for each topic, which holds every batch once."""
    return lambda records, topic, batch_id: sinks.write_batch(records, settings.sink(f"topics/{topic}"), batch_id)


def to_broker(**options: str) -> Send:
    """Send records to a broker with the given connection options (see Spark's Kafka sink).

    The broker keeps what it got before a failure within a topic, so the topic's batch is then sent again.
    """
    return lambda records, topic, batch_id: records.write.format("kafka").options(**options).save()


def publish_batches(spark: SparkSession, settings: JobSettings, send: Send, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
    """A micro-batch handler that sends each topic's records, made from the batch by ``outputs``, and notes it in the ledger."""
    path = settings.sink("ledger")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        finished = {r.topic for r in spark.read.schema(LEDGER).parquet(path).where(F.col("batch_id") == batch_id).collect()}
        if finished >= set(outputs):
            return
        batch = batch.persist()
        try:
            for topic, records in outputs.items():
                if topic not in finished:
                    send(records(batch), topic, batch_id)
                    spark.createDataFrame([(batch_id, topic)], LEDGER).coalesce(1).write.mode("append").parquet(path)
        finally:
            batch.unpersist()

    return handle


def publish_detections_and_alerts(spark: SparkSession, broker: DataFrame, intel: DataFrame, settings: JobSettings, send: Send,
                                  now: Column | None = None) -> StreamingQuery:
    """Detections from the web-logs topic and alerts from the attack-chains topic, published from one read.

    ``broker`` streams rows in the broker's read layout. Records that can't be read are set aside in ``quarantine``.
    """
    messages = kafka.from_kafka(broker).where(F.col("topic").isin("web-logs", "attack-chains"))

    def detections(batch: DataFrame) -> DataFrame:
        found = chains.instant_detections(topics.scan_topic(batch, "web-logs"), intel, now)
        return kafka.to_kafka(sinks.detection_records(found), DETECTION_TOPIC)

    def urgent(batch: DataFrame) -> DataFrame:
        return kafka.to_kafka(sinks.alert_records(alerts.critical_alerts(topics.scan_topic(batch, "attack-chains"), now)), ALERT_TOPIC)

    publish = publish_batches(spark, settings, send, {DETECTION_TOPIC: detections, ALERT_TOPIC: urgent})

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(topics.rejected_records(batch), settings.sink("quarantine"), batch_id)
        publish(batch, batch_id)

    return start_foreach(messages, settings, handle)


def publish_metrics(spark: SparkSession, broker: DataFrame, settings: JobSettings, send: Send) -> StreamingQuery:
    """Hourly metrics of each actor from the attack-chains topic, published once their hour is over."""
    metrics = jobs.actor_analytics_stream(spark, kafka.from_kafka(broker), settings)
    records = kafka.to_kafka(sinks.metric_records(metrics), METRIC_TOPIC, "threat_actor")
    return start_foreach(records, settings, publish_batches(spark, settings, send, {METRIC_TOPIC: lambda batch: batch}))


def published(spark: SparkSession, settings: JobSettings, topic: str) -> DataFrame:
    """What ``to_folders`` sent to a topic."""
    return spark.read.schema("topic string, key string, value string").parquet(settings.sink(f"topics/{topic}")).select("topic", "key", "value")
