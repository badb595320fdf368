"""Hunting views checked against brute-force pandas versions on the stored tables."""

import numpy as np
import pandas as pd

from chainhunt.operators import chains, hunting
from chainhunt.operators.ancestry import process_ancestry
from chainhunt.sources.tables import LogTables


def _hits(spark, folder):
    t = LogTables(spark, folder)
    return t, hunting.timeline_hits(t.web_logs, t.file_events, t.process_events, t.network_connections, t.ioc_hashes)


def test_host_timeline_positions(spark, small):
    t, hits = _hits(spark, small)
    got = hunting.host_timeline(t.web_logs, t.file_events, t.process_events, t.network_connections, t.ioc_hashes).toPandas()
    pdf = hits.where("hostname is not null").toPandas()
    pdf["_d"] = pdf["detail"].fillna("")
    pdf["_dn"] = pdf["detail"].notna()
    pdf = pdf.sort_values(["hostname", "timestamp", "kind", "_dn", "_d"], kind="mergesort")
    pdf["seq"] = pdf.groupby("hostname").cumcount() + 1
    key = ["hostname", "seq"]
    merged = got.merge(pdf[key + ["timestamp", "kind", "detail"]], on=key, suffixes=("", "_w"))
    assert len(merged) == len(got) == len(pdf)
    for column in ("timestamp", "kind"):
        assert (merged[column] == merged[f"{column}_w"]).all()
    assert (merged["detail"].fillna("") == merged["detail_w"].fillna("")).all()


def test_host_timeline_does_not_depend_on_the_plan(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from chainhunt.operators.sequences import sequence_within

    start = dt.datetime(2026, 2, 9, tzinfo=dt.timezone.utc)
    # Made-up hits: two hosts, several hours, ties in time.
    rows = [("ab"[i % 2], start + dt.timedelta(minutes=7 * (i // 3)), f"d{i:03}") for i in range(400)]
    want = {}
    for host in "ab":
        for n, (_, ts, detail) in enumerate(sorted(r for r in rows if r[0] == host), 1):
            want[host, detail] = n
    df = spark.createDataFrame(rows, "hostname string, timestamp timestamp, detail string").repartition(13)
    options = ("spark.sql.exchange.reuse", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {o: spark.conf.get(o, "true") for o in options}
    try:
        spark.conf.set(options[1], "false")
        for reuse in ("true", "false"):
            spark.conf.set(options[0], reuse)
            got = sequence_within(df, "hostname", "timestamp", [F.col("detail")]).collect()
            assert {(r.hostname, r.detail): r.seq for r in got} == want and len(got) == len(rows)
    finally:
        for o, v in before.items():
            spark.conf.set(o, v)


def test_exploit_link_has_no_sliding_frame(spark, small, capsys):
    t = LogTables(spark, small)
    hunting.exploit_to_webshell(t.web_logs, t.file_events, t.ioc_hashes).explain("formatted")
    plan = capsys.readouterr().out
    assert "Window" in plan and "RangeFrame, -" not in plan and "specifiedwindowframe(RangeFrame" not in plan


def test_attack_sessions_brute_force(spark, small):
    t = LogTables(spark, small)
    hits = hunting.attack_hits(t.web_logs, t.file_events, t.process_events, t.network_connections, t.ioc_hashes)
    pdf = hits.where("hostname is not null").toPandas().sort_values(["hostname", "timestamp"])
    want = []
    for host, g in pdf.groupby("hostname"):
        start = prev = None
        counts = None
        for ts, kind in zip(g["timestamp"], g["kind"]):
            if prev is None or (ts - prev) >= pd.Timedelta(minutes=5):
                if prev is not None:
                    want.append((host, start, prev, *counts))
                start, counts = ts, [0, 0, 0, 0]
            counts[["exploit", "webshell", "key_theft", "c2"].index(kind)] += 1
            prev = ts
        want.append((host, start, prev, *counts))
    got = hunting.attack_sessions(t.web_logs, t.file_events, t.process_events, t.network_connections, t.ioc_hashes).toPandas()
    got_rows = sorted((r.hostname, r.session_start, r.session_end, r.exploits, r.webshells, r.key_thefts, r.c2s) for r in got.itertuples())
    assert got_rows == sorted(want)


def test_exploit_to_webshell_brute_force(spark, small):
    t = LogTables(spark, small)
    got = hunting.exploit_to_webshell(t.web_logs, t.file_events, t.ioc_hashes).toPandas()
    from chainhunt.operators.filters import filter_exploits, filter_webshells

    ex = filter_exploits(t.web_logs).where("timestamp is not null and destination_hostname is not null").toPandas()
    drops = filter_webshells(t.file_events, t.ioc_hashes).where("timestamp is not null and hostname is not null").toPandas()
    want = []
    for d in drops.itertuples():
        c = ex[(ex.destination_hostname == d.hostname) & (ex.timestamp <= d.timestamp) & (ex.timestamp >= d.timestamp - pd.Timedelta(minutes=10))]
        if len(c):
            latest = c.timestamp.max()
            srcs = c[c.timestamp == latest].source_ip.dropna()
            want.append((d.timestamp, d.hostname, d.file_name, latest, srcs.min() if len(srcs) else None, len(c)))
    got_rows = sorted((r.drop_time, r.hostname, r.file_name, r.exploit_time, r.source_ip, r.candidates) for r in got.itertuples())
    assert got_rows == sorted(want, key=lambda r: tuple(map(str, r))) or sorted(map(str, got_rows)) == sorted(map(str, want))


def test_sliding_bursts_brute_force(spark, small):
    t = LogTables(spark, small)
    got = hunting.sliding_exploit_bursts(t.web_logs, threshold=3).toPandas()
    from chainhunt.operators.filters import filter_exploits

    ex = filter_exploits(t.web_logs).where("timestamp is not null").toPandas()
    ex["m"] = ex.timestamp.dt.floor("min")
    want = {}
    for r in ex.itertuples():
        for k in range(5):
            key = (r.m - pd.Timedelta(minutes=k), r.destination_hostname)
            n, s = want.get(key, (0, set()))
            want[key] = (n + 1, s | ({r.source_ip} if r.source_ip is not None else set()))
    want_rows = sorted((k[0], str(k[1]), v[0], len(v[1])) for k, v in want.items() if v[0] >= 3)
    got_rows = sorted((r.window_start, str(r.hostname), r.requests, r.sources) for r in got.itertuples())
    assert got_rows == want_rows


def test_process_ancestry_brute_force(spark, odd):
    proc = LogTables(spark, odd).process_events
    got = process_ancestry(proc).toPandas()
    pdf = proc.toPandas().dropna(subset=["timestamp", "hostname", "process_id"]).reset_index(drop=True)
    parent = {}
    for i, r in pdf.iterrows():
        if pd.isna(r.parent_process_id):
            continue
        c = pdf[(pdf.hostname == r.hostname) & (pdf.process_id == r.parent_process_id) & (pdf.timestamp <= r.timestamp) & (pdf.index != i)]
        if len(c):
            c = c[c.timestamp == c.timestamp.max()]
            c = c.assign(_n=c.process_name.fillna(""), _nn=c.process_name.notna(), _c=c.command_line.fillna(""), _cn=c.command_line.notna())
            parent[i] = c.sort_values(["_nn", "_n", "_cn", "_c"]).index[0]
    want = []
    for i, r in pdf.iterrows():
        seen, cur, depth = {i}, parent.get(i), 1
        while cur is not None and depth <= 10 and cur not in seen:
            if pdf.at[cur, "process_name"] == "w3wp.exe":
                want.append((r.timestamp, r.hostname, r.process_id, r.process_name, r.command_line, depth))
                break
            seen.add(cur)
            cur, depth = parent.get(cur), depth + 1
    def key(x):
        return tuple(map(str, x))

    got_rows = sorted(((r.timestamp, r.hostname, r.process_id, r.process_name, r.command_line, r.depth) for r in got.itertuples()), key=key)
    assert got_rows == sorted(want, key=key)


def test_correlation_equals_outer_join_of_detectors(spark, small):
    from chainhunt.operators import detectors

    t = LogTables(spark, small)
    corr = chains.correlated_attack_chains(t.web_logs, t.file_events, t.process_events, t.network_connections, t.threat_intel, t.ioc_hashes).toPandas()
    parts = [
        detectors.exploit_detections(t.web_logs, t.threat_intel).selectExpr("window_end", "hostname", "exploit_attempts as n").toPandas().assign(k="e"),
        detectors.webshell_detections(t.file_events, t.ioc_hashes).selectExpr("window_end", "hostname", "webshell_file_count as n").toPandas().assign(k="w"),
        detectors.key_theft_detections(t.process_events).selectExpr("window_end", "hostname", "key_theft_attempts as n").toPandas().assign(k="k"),
        detectors.c2_detections(t.network_connections).selectExpr("window_end", "hostname", "c2_connections as n").toPandas().assign(k="c"),
    ]
    allp = pd.concat(parts)
    allp["hostname"] = allp.hostname.fillna("<null>")
    wide = allp.pivot_table(index=["window_end", "hostname"], columns="k", values="n", aggfunc="sum", fill_value=0).reset_index()
    corr["hostname"] = corr.hostname.fillna("<null>")
    m = corr.merge(wide, left_on=["window_time", "hostname"], right_on=["window_end", "hostname"], how="outer", indicator=True)
    assert (m._merge == "both").all()
    for col, k in (("exploit_count", "e"), ("webshell_count", "w"), ("key_theft_count", "k"), ("c2_count", "c")):
        assert (m[col] == m[k]).all()


def test_ancestry_across_days_and_self_parent(spark):
    import datetime as dt

    from chainhunt import schemas

    d0 = dt.datetime(2026, 2, 9, 8, 0, tzinfo=dt.timezone.utc)
    # Made-up launches: a worker on day one, a shell two days later, its child, a self-parented launch.
    rows = [
        (d0, "h", 100, "w3wp.exe", "p", "w3wp", 4, "svchost.exe", "u", "x"),
        (d0 + dt.timedelta(days=2), "h", 200, "cmd.exe", "p", "cmd /c whoami", 100, "w3wp.exe", "u", "x"),
        (d0 + dt.timedelta(days=2, minutes=1), "h", 300, "powershell.exe", "p", "ps", 200, "cmd.exe", "u", "x"),
        (d0 + dt.timedelta(days=1), "h", 400, "w3wp.exe", "p", "w3wp", 400, "w3wp.exe", "u", "x"),
        (d0 + dt.timedelta(days=1), "other", 500, "cmd.exe", "p", "cmd", 100, "w3wp.exe", "u", "x"),
        # A launch that was given its parent's process id again is still that parent's child.
        (d0 + dt.timedelta(days=1, minutes=1), "h", 400, "cmd.exe", "p", "cmd /c set", 400, "w3wp.exe", "u", "x"),
    ]
    launches = spark.createDataFrame(rows, schemas.PROCESS_EVENTS)
    for df in (launches, launches.distinct()):
        got = {(r.process_id, r.depth) for r in process_ancestry(df).collect()}
        assert got == {(200, 1), (300, 2), (400, 1)}
