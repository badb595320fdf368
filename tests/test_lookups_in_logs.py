"""Processes behind evidence, indicators in any field, and fields of topic records, each against plain Python."""

import datetime as dt
import json
import re
from collections import defaultdict
from types import SimpleNamespace

from chainhunt import schemas
from chainhunt.operators import evidence, filters, sweep
from chainhunt.plans import hunting, ingest
from chainhunt.sources.tables import LogTables


def plain_processes(t):
    launches = defaultdict(list)
    for r in t.process_events.collect():
        if r.timestamp:
            launches[r.hostname, r.process_id].append((r.timestamp, r.process_name, r.command_line, r.user_name))
    found = []
    for kind, rows, detail in (("webshell", filters.filter_webshells(t.file_events, t.ioc_hashes), "file_path"),
                               ("c2", filters.filter_c2(t.network_connections), "remote_address")):
        for r in rows.collect():
            if r.timestamp and r.hostname is not None and r.process_id is not None:
                past = [x for x in launches[r.hostname, r.process_id] if x[0] <= r.timestamp]
                launch = min(past, key=lambda x: (r.timestamp - x[0], [(v is not None, v or "") for v in x[1:]]), default=(None,) * 4)
                found.append((kind, r.timestamp, r.hostname, r.process_id, r.process_name, r[detail], *launch))
    return found


def test_evidence_names_the_latest_launch(spark, small, odd):
    for folder in (small, odd):
        found = [tuple(r) for r in hunting.evidence_processes(spark, folder).collect()]
        assert sorted(map(str, found)) == sorted(map(str, plain_processes(LogTables(spark, folder))))


def test_launches_are_found_across_hours_and_ties(spark):
    def at(hour, minute):
        return dt.datetime(2026, 2, 9, hour, minute)

    def table(schema, rows):
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)

    # Made-up launches: an id used twice, two launches at one time, repeated rows and another host.
    launches = [(at(1, 0), "h", 7, "old.exe", "a"), (at(5, 0), "h", 7, "b.exe", None), (at(5, 0), "h", 7, "b.exe", "x"), (at(5, 0), "h", 7, "b.exe", "x"), (at(2, 0), "g", 7, "g.exe", "g")]
    calls = [(at(0, 59), "h"), (at(1, 0), "h"), (at(4, 59), "h"), (at(5, 0), "h"), (at(9, 0), "h"), (at(9, 0), "h"), (at(3, 0), "g"), (None, "g")]
    tables = SimpleNamespace(
        process_events=table(schemas.PROCESS_EVENTS, [dict(zip(("timestamp", "hostname", "process_id", "process_name", "command_line"), r)) for r in launches]),
        network_connections=table(schemas.NETWORK_CONNECTIONS, [
            {"timestamp": t, "hostname": h, "process_id": 7, "remote_address": "x.ngrok-free.app", "remote_port": 4444, "direction": "outbound", "protocol": "tcp"} for t, h in calls]),
        file_events=table(schemas.FILE_EVENTS, [{"timestamp": at(6, 0), "hostname": "h", "process_id": 7, "file_name": "spinstall0.aspx", "file_path": "/layouts/spinstall0.aspx", "action": "create"}]),
        ioc_hashes=spark.createDataFrame([], schemas.IOC_HASHES))
    found = evidence.evidence_processes(tables.file_events, tables.network_connections, tables.process_events, tables.ioc_hashes).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, plain_processes(tables)))
    assert [r.launched_name for r in sorted(found, key=lambda r: (r.hostname, r.timestamp))] == ["g.exe", None, "old.exe", "old.exe"] + ["b.exe"] * 4
    assert all(r.command_line is None for r in found if r.launched_name == "b.exe")


def plain_sweep(logs, known):
    found = defaultdict(list)
    for name, log in logs.items():
        fields = [f for f, kind in log.dtypes if kind == "string"]
        host = "destination_hostname" if "destination_hostname" in fields else "hostname"
        rows = log.collect()
        for kind, indicator in known:
            pattern = re.compile("(?<![A-Za-z0-9])" + re.escape(indicator) + "(?![A-Za-z0-9])", re.I | re.A)
            for r in rows:
                for field in fields:
                    if r[field] and pattern.search(r[field]):
                        found[kind, indicator, name, field].append((r.timestamp, r[host]))
    return {(*key, len(rows), len({h for _, h in rows if h is not None}), min((t for t, _ in rows if t), default=None), max((t for t, _ in rows if t), default=None))
            for key, rows in found.items()}


def test_sweep_finds_indicators_in_every_field(spark, tiny, odd):
    for folder in (tiny, odd):
        t = LogTables(spark, folder)
        known = {tuple(r) for r in sweep.indicators(t.threat_intel, t.ioc_hashes).collect()}
        logs = {name: getattr(t, name) for name in ("web_logs", "process_events", "file_events", "network_connections")}
        found = [tuple(r) for r in hunting.indicator_sweep(spark, folder).collect()]
        assert len(found) == len(set(found)) and set(found) == plain_sweep(logs, known)


def test_sweep_needs_free_edges(spark):
    day = dt.datetime(2026, 2, 9)
    # Made-up texts around three made-up indicators, one of them without a word and one with regex signs.
    texts = ["a.b-C", "xa.b-c", "a.b-c9", "éA.B-c_", "a,b-c", "--", "x--", "- --", r"\E.Q+", r"(\e.q+)", "", None, "a.b-c a.b-c"]
    log = spark.createDataFrame([(day, text, None) for text in texts], "timestamp timestamp, hostname string, other string")
    known = {("page", "a.b-c"), ("page", "--"), ("page", r"\E.Q+")}
    found = sweep.indicator_sweep({"log": log}, spark.createDataFrame(list(known), "kind string, indicator string")).collect()
    assert {tuple(r) for r in found} == plain_sweep({"log": log}, known)
    assert {r.indicator: r.events for r in found} == {"a.b-c": 3, "--": 2, r"\E.Q+": 2}


def test_profile_counts_fields_and_types(spark, tiny, odd):
    names = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    for folder in (tiny, odd):
        wanted, total = defaultdict(list), defaultdict(int)
        for r in LogTables(spark, folder).log_messages.collect():
            try:
                record = json.loads(r.value or "")
            except ValueError:
                continue
            if isinstance(record, dict):
                total[r.topic] += 1
                for field, value in record.items():
                    wanted[r.topic, field, names[type(value)]].append(r.msg_time)
        found = {tuple(r) for r in ingest.topic_schema_profile(spark, folder).collect()}
        assert found == {(*key, len(times), total[key[0]], min((t for t in times if t), default=None), max((t for t in times if t), default=None)) for key, times in wanted.items()}
