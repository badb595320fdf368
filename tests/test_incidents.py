"""Incidents, beacons, late chains and risk trends, checked against versions written without Spark."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from chainhunt import schemas
from chainhunt.operators import chains, incidents
from chainhunt.plans import hunting, ingest
from chainhunt.sources import topics
from chainhunt.sources.tables import LogTables

T0 = dt.datetime(2026, 3, 4, 16, 20, tzinfo=dt.timezone.utc)


def merged_requests(web: pd.DataFrame, gap: pd.Timedelta) -> set:
    """Incidents by joining every request with all later ones near it."""
    hit = (web.request_method.str.upper() == "POST") & web.url_path.str.lower().str.contains("toolpane.aspx", regex=False, na=False)
    rows = web[hit & web.timestamp.notna() & web.destination_hostname.notna()].sort_values("timestamp")
    rows = list(zip(rows.timestamp, rows.destination_hostname, rows.source_ip.where(rows.source_ip.notna(), None)))
    part = list(range(len(rows)))

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for i, (t, host, source) in enumerate(rows):
        for j in range(i + 1, len(rows)):
            if rows[j][0] - t >= gap:
                break
            if rows[j][1] == host or source is not None and rows[j][2] == source:
                part[root(j)] = root(i)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(root(i), []).append(row)
    return {(min(g)[0], min(r[1] for r in g if r[0] == min(g, key=lambda x: x[0])[0]), max(r[0] for r in g), len(g),
             tuple(sorted({r[1] for r in g})), tuple(sorted({r[2] for r in g} - {None}))) for g in
            [sorted(g, key=lambda r: (r[0], r[1], r[2] or "")) for g in groups.values()] if g} if rows else set()


def as_set(df) -> set:
    pdf = df.toPandas()
    return {(r.incident_start, r.first_host, r.incident_end, r.requests, tuple(r.hosts), tuple(r.sources)) for r in pdf.itertuples()}


def test_incidents_equal_brute_force(spark, small, odd):
    for folder in (small, odd):
        web = LogTables(spark, folder).web_logs.select("timestamp", "request_method", "url_path", "destination_hostname", "source_ip").toPandas()
        want = merged_requests(web, pd.Timedelta(minutes=5))
        assert want and as_set(hunting.cross_host_incidents(spark, folder)) == want


def test_incident_gap_and_actors(spark):
    def request(minute, host, source):
        return (T0 + dt.timedelta(minutes=minute), source, None, host, "/ToolPane.aspx", None, "post", None, None, 200, 1, None)

    # Made-up requests: 4 minutes apart on one host, exactly 5 apart on the next, then the attacker moves on.
    rows = [request(0, "a", "192.0.2.1"), request(4, "a", None), request(9, "a", "192.0.2.2"), request(9, "a", "192.0.2.2"), request(13, "b", "192.0.2.2")]
    intel = spark.createDataFrame([("192.0.2.2", "Heron")], "source_ip string, threat_actor string")
    got = incidents.cross_host_incidents(spark.createDataFrame(rows, schemas.WEB_LOGS), intel).orderBy("incident_start").collect()
    assert [(r.requests, r.hosts, r.sources, r.actors) for r in got] == [(2, ["a"], ["192.0.2.1"], []), (3, ["a", "b"], ["192.0.2.2"], ["Heron"])]


def test_regular_beacon_has_no_jitter(spark):
    times = [T0 + dt.timedelta(minutes=25 * i) for i in range(12)]
    rows = [("h", "x.example", "outbound", t) for t in times + times[:3]] + [("h", "y.example", "outbound", t) for t in times[:9]]
    got = incidents.c2_beacons(spark.createDataFrame(rows, "hostname string, remote_address string, direction string, timestamp timestamp")).collect()
    assert [(r.remote_address, r.contacts, r.first_contact, r.mean_interval, r.jitter) for r in got] == [("x.example", 12, times[0].replace(tzinfo=None), 1500.0, 0.0)]


def test_host_risk_trend(spark):
    def chain(host, day, score):
        return (dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc), host, score)  # midnight belongs to the day before

    rows = [chain("a", 2, 25), chain("a", 2, 55), chain("a", 4, 30), chain("b", 3, 80), chain(None, 9, 99)]
    got = incidents.host_risk_trend(spark.createDataFrame(rows, "window_time timestamp, hostname string, risk_score int")).collect()
    assert sorted((r.hostname, r.day.day, r.risk_score, r.previous_score, r.change) for r in got) == [
        ("a", 1, 55, None, None), ("a", 2, 0, 55, -55), ("a", 3, 30, 0, 30), ("b", 2, 80, 0, 80), ("b", 3, 0, 80, -80)]


def test_corrections_turn_live_chains_into_full_ones(spark, small):
    t = LogTables(spark, small)
    logs = [topics.scan_topic(t.log_messages, topic, keep=("msg_time",)) for topic in ("web-logs", "file-events", "process-events", "network-connections")]
    in_time = F.col("msg_time") <= F.window("timestamp", "1 minute").end - F.expr("INTERVAL 30 SECONDS")  # closes early, so that many chains need correction
    columns = [f.name for f in schemas.ATTACK_CHAIN.fields if f.name not in ("window_time", "hostname", "detection_time")]

    def by_key(df):
        return {(r.window_time, r.hostname): tuple(r[c] for c in columns) for r in df.collect()}

    full = by_key(chains.correlated_attack_chains(*logs, t.threat_intel, t.ioc_hashes))
    live = by_key(chains.correlated_attack_chains(*[log.where(in_time) for log in logs], t.threat_intel, t.ioc_hashes))
    records = topics.scan_topics(t.log_messages, ("web-logs", "file-events", "process-events", "network-connections"), keep=("msg_time",))
    got = chains.late_chain_corrections(records, t.threat_intel, t.ioc_hashes, allowance_seconds=-30)
    assert {(r.window_time, r.hostname, r.kind) for r in got.collect()} == {
        (*key, "changed" if key in live else "missing") for key, chain in full.items() if live.get(key) != chain}
    assert {**live, **by_key(got)} == full and live != full
    assert ingest.late_chain_corrections(spark, small).columns == got.columns


def test_chains_show_two_of_many_sources(spark):
    import datetime as dt

    at = dt.datetime(2026, 3, 4, 16, 20, tzinfo=dt.timezone.utc)
    flood = [(at, f"10.0.{i // 250}.{i % 250}", None, "h", "/toolpane.aspx", None, "POST", None, None, None, None, None) for i in range(2000)] * 2
    flood += [(at, ip, None, None, "/toolpane.aspx", None, "POST", None, None, None, None, None) for ip in ("b", None, "b")]  # made up, as the flood
    web = spark.createDataFrame(flood, schemas.WEB_LOGS)
    intel = spark.createDataFrame([("10.0.7.9", "Heron"), ("10.0.3.1", "Ibis")], schemas.THREAT_INTEL)
    none = [spark.createDataFrame([], s) for s in (schemas.FILE_EVENTS, schemas.PROCESS_EVENTS, schemas.NETWORK_CONNECTIONS)]
    hashes = spark.createDataFrame([], schemas.IOC_HASHES)
    for got in (chains.attack_chains(web, intel), chains.correlated_attack_chains(web, *none, intel, hashes)):
        assert sorted((r.hostname or "", r.exploit_count, r.source_ips, r.threat_actor) for r in got.collect()) == [
            ("", 3, "b", "Unknown"), ("h", 4000, "10.0.0.0,10.0.0.1", "Heron")]
