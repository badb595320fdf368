"""Live tables end equal to the batch results, however their input is cut."""

import datetime as dt
import json

from pyspark.sql import functions as F

from chainhunt import schemas
from chainhunt.plans import batch
from chainhunt.sources.tables import LogTables
from chainhunt.streaming import live_tables
from chainhunt.streaming.runner import JobSettings, await_all


def test_late_records_correct_published_chains(spark, tiny, tmp_path):
    t = LogTables(spark, tiny)
    names = ("web_logs", "file_events", "process_events", "network_connections")
    job = JobSettings("live_chains", str(tmp_path / "job"))
    sizes = []
    # The even rows come first, the odd ones after a restart, and network connections only then.
    for turn in (0, 1):
        streams = []
        for name in names:
            table = getattr(t, name)
            part = table.where(F.lit(turn == 1)) if name == "network_connections" else table.where(F.pmod(F.col("_metadata.row_index"), F.lit(2)) == turn)
            part.write.mode("append").parquet(str(tmp_path / name))
            streams.append(spark.readStream.schema(table.schema).parquet(str(tmp_path / name)))
        await_all(live_tables.start_live_chains(*streams, t.threat_intel, t.ioc_hashes, job))
        sizes.append(live_tables.current_rows(spark, job, schemas.ATTACK_CHAIN, live_tables.CHAIN_KEY).count())
    found = live_tables.current_rows(spark, job, schemas.ATTACK_CHAIN, live_tables.CHAIN_KEY).drop("detection_time")
    wanted = batch.correlated_attack_chains(spark, tiny).drop("detection_time")
    assert 0 < sizes[0] < sizes[1]
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))


def test_new_intel_corrects_published_detections(spark, tmp_path):
    def at(minute):
        return dt.datetime(2026, 2, 9, 10, minute, tzinfo=dt.timezone.utc)

    def request(offset, minute, ip):
        # Made-up requests for the test.
        record = {"source_ip": ip, "destination_hostname": "h", "request_method": "POST", "url_path": "/ToolPane.aspx"}
        return "web-logs", 0, offset, at(minute), None, json.dumps(record)

    job = JobSettings("intel_updates", str(tmp_path / "job"))
    seen = []
    for requests, entries in (
        ([request(0, 0, "192.0.2.1"), request(1, 0, "192.0.2.2"), request(2, 0, None)], [("192.0.2.2", "Heron", at(0))]),
        ([request(3, 20, "192.0.2.1")], [("192.0.2.1", "Stork", at(10)), ("192.0.2.1", "Stork", at(10)), (None, "Stork", at(0))]),
        ([request(4, 5, "192.0.2.1")], [("192.0.2.1", "Stork", at(30))]),
    ):
        spark.createDataFrame(requests, schemas.LOG_MESSAGES).write.mode("append").parquet(str(tmp_path / "messages"))
        spark.createDataFrame(entries, live_tables.INTEL_ENTRY).write.mode("append").parquet(str(tmp_path / "intel"))
        streams = (spark.readStream.schema(schemas.LOG_MESSAGES).parquet(str(tmp_path / "messages")),
                   spark.readStream.schema(live_tables.INTEL_ENTRY).parquet(str(tmp_path / "intel")))
        await_all(live_tables.start_intel_updates(spark, *streams, job))
        rows = live_tables.current_rows(spark, job, live_tables.LIVE_DETECTION, live_tables.DETECTION_KEY).orderBy("msg_offset").collect()
        seen.append([(r.msg_offset, r.first_actor, r.threat_actor, r.risk_score, r.corrected_at and r.corrected_at.minute) for r in rows])
    assert seen[0] == [(0, "Unknown", "Unknown", 25, None), (1, "Heron", "Heron", 55, None), (2, "Unknown", "Unknown", 25, None)]
    assert seen[2] == [(0, "Unknown", "Stork", 55, 10), (1, "Heron", "Heron", 55, None), (2, "Unknown", "Unknown", 25, None),
                       (3, "Stork", "Stork", 55, None), (4, "Unknown", "Stork", 55, 10)]
