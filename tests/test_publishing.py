"""Publishing to topics, with records and failures made up for these tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from chainhunt import schemas
from chainhunt.streaming import publishing
from chainhunt.streaming.runner import JobSettings, await_all

T0 = dt.datetime(2026, 2, 9, 10, tzinfo=dt.timezone.utc)
BROKER = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def deliver(spark, folder, values):
    rows = [(None, v.encode(), topic, 0, i, T0) for i, (topic, v) in enumerate(values)]
    spark.createDataFrame(rows, BROKER).coalesce(1).write.mode("append").parquet(folder)


def attack(path):
    return "web-logs", json.dumps({"timestamp": "2026-02-09T10:00:00Z", "source_ip": "192.0.2.1", "destination_hostname": "h", "request_method": "POST", "url_path": path})


def chain(host, score):
    return "attack-chains", json.dumps({"window_time": "2026-02-09T10:01:00Z", "hostname": host, "threat_actor": "Heron", "risk_score": score, "exploit_count": 1})


def test_a_stop_between_two_topics_loses_and_repeats_nothing(spark, tmp_path):
    intel = spark.createDataFrame([("192.0.2.1", "Heron")], schemas.THREAT_INTEL)
    settings = JobSettings("publish", str(tmp_path / "job"))
    sent, failing = [], {publishing.ALERT_TOPIC}

    def send(records, topic, batch_id):
        if topic in failing:
            raise ConnectionError("made up for this test")
        sent.extend((r.topic, r.key, json.loads(r.value)) for r in records.collect())

    def run():
        broker = spark.readStream.schema(BROKER).parquet(str(tmp_path / "in"))
        await_all(publishing.publish_detections_and_alerts(spark, broker, intel, settings, send, F.lit(T0).cast("timestamp")))

    deliver(spark, str(tmp_path / "in"), [attack("/ToolPane.aspx"), attack("/ToolPane.aspx"), attack("/home"), chain("a", 80), chain("b", 20), ("web-logs", "{")])
    with pytest.raises(Exception, match="made up for this test"):
        run()
    assert [topic for topic, _, _ in sent] == [publishing.DETECTION_TOPIC] * 2
    failing.clear()
    run()
    deliver(spark, str(tmp_path / "in"), [attack("/x/toolpane.aspx"), chain("c", 55)])
    run()
    assert sorted(topic for topic, _, _ in sent) == [publishing.DETECTION_TOPIC] * 3 + [publishing.ALERT_TOPIC] * 2
    assert {(key, value["hostname"], value["priority"]) for topic, key, value in sent if topic == publishing.ALERT_TOPIC} == {("a", "a", "P2"), ("c", "c", "P3")}
    detection = next(value for topic, _, value in sent if topic == publishing.DETECTION_TOPIC)
    assert set(detection) == set(schemas.column_names(schemas.INSTANT_DETECTION)) and detection["query_string"] is None
    assert detection["detection_time"] == "2026-02-09T10:00:00.000000Z"
    assert [r.value for r in spark.read.parquet(settings.sink("quarantine")).collect()] == ["{"]
