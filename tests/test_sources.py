"""Kafka columns, JSON-lines files and sink records, on rows made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainhunt import schemas
from chainhunt.plans import batch
from chainhunt.sources import imports, kafka, sinks, topics

T0 = dt.datetime(2026, 3, 4, 16, 20, tzinfo=dt.timezone.utc)


def test_kafka_columns(spark):
    rows = spark.createDataFrame(
        [(bytearray(b"h"), bytearray(b'{"response_code": 200}'), "web-logs", 3, 7, T0, 0), (None, None, "web-logs", 3, 8, T0, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    records = kafka.from_kafka(rows)
    assert records.columns == schemas.column_names(schemas.LOG_MESSAGES)
    assert [(r.msg_partition, r.msg_offset, r.response_code) for r in topics.scan_topic(records, "web-logs").collect()] == [(3, 7, 200)]
    assert [(r.msg_offset, r.reason) for r in topics.rejected_records(records).collect()] == [(8, "malformed")]


def test_json_lines(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text('{"response_code": 200}\n\n{"response_code": 404}\nend of file\n')
    records = kafka.json_lines(spark, str(tmp_path), "web-logs")
    assert sorted(r.response_code for r in topics.scan_topic(records, "web-logs").collect()) == [200, 404]
    assert sorted(r.value for r in topics.rejected_records(records).collect()) == ["", "end of file"]


def test_import_keeps_every_line(spark, tmp_path):
    files = {"a.jsonl": '{"response_code": 200, "url_path": " /É\\u0301 "}\r\n\n{"response_code": 200, "url_path": " /É\\u0301 "}\n{"response_code"',
             "b.jsonl": '{"response_code": "200"}\n{"url_path": "/x\ry"}\n{"timestamp": "2026-03-04T16:20:00+01:00"}', "c.jsonl": ""}
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    got = imports.import_json_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"), "web-logs")
    assert got.accepted.columns == schemas.column_names(schemas.WEB_LOGS)
    assert sorted((r.url_path or "", r.response_code or 0) for r in got.accepted.collect()) == [("", 0), (" /É\u0301 ", 200), (" /É\u0301 ", 200)]
    rejected = sorted((r.file.rsplit("/")[-1], r.line, r.reason) for r in got.rejected.collect())
    assert rejected == [("a.jsonl", "", "malformed"), ("a.jsonl", '{"response_code"', "malformed"),
                        ("b.jsonl", '{"response_code": "200"}', "mistyped"), ("b.jsonl", '{"url_path": "/x\ry"}', "malformed")]
    (tmp_path / "none").mkdir()
    nothing = imports.import_json_lines(spark, str(tmp_path / "none"), str(tmp_path / "out2"), "web-logs")
    assert nothing.accepted.count() == nothing.rejected.count() == 0


@pytest.mark.parametrize("topic, schema", schemas.TOPIC_SCHEMAS.items())
def test_only_own_fields_must_fit(spark, topic, schema):
    text = next(f.name for f in schema.fields if f.dataType.simpleString() == "string")
    time = schema.fields[0].name
    values = [('{"extra": {"%s": 5, "%s": {"a": 1}}, "%s": "x"}' % (time, text, text), None), ('{"%s": {"a": 1}}' % text, "mistyped"), ('{"%s": 5}' % text, "mistyped"),
              ('{"%s": 5}' % time, "mistyped"), ('{"%s": null, "%s": null}' % (time, text), None), ('{"%s": "\\"%s\\": 5"}' % (text, time), None)]
    rows = spark.createDataFrame([(topic, 0, i, T0, None, v) for i, (v, _) in enumerate(values)], schemas.LOG_MESSAGES)
    reasons = {r.msg_offset: r.reason for r in topics.rejected_records(rows).collect()}
    assert [reasons.get(i) for i in range(len(values))] == [reason for _, reason in values]
    assert topics.scan_topic(rows, topic).count() == 3


def test_records_of_every_sink_read_back(spark, tiny):
    for rows, encode, schema, key in (
        (batch.instant_detections(spark, tiny), sinks.detection_records, schemas.INSTANT_DETECTION, "hostname"),
        (batch.analytics_output(spark, tiny), sinks.metric_records, schemas.ANALYTICS_METRIC, "threat_actor"),
        (batch.correlated_alerts(spark, tiny), sinks.alert_records, schemas.CRITICAL_ALERT, "hostname"),
    ):
        for f in schema.fields:  # a fixed time instead of that of the run
            if f.name not in rows.columns or f.name in ("detection_time", "alert_generated_at"):
                rows = rows.withColumn(f.name, F.lit(T0).cast("timestamp"))
        sent = kafka.to_kafka(encode(rows), "out", key)
        assert sent.columns == ["topic", "key", "value"]
        back = sent.select(F.from_json("value", schema, topics.JSON_OPTIONS).alias("r")).select("r.*")
        want = rows.select(schemas.column_names(schema)).collect()
        assert want and sorted(map(str, back.collect())) == sorted(map(str, want))
