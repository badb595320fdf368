"""Reports over rows made up for these tests, with results worked out by hand."""

import datetime as dt

from chainhunt import schemas
from chainhunt.operators import analytics, filters, hunting, quality
from chainhunt.plans import ingest, live

T0 = dt.datetime(2026, 3, 4, 16, 20, tzinfo=dt.timezone.utc)


def chain(host, actor, score, exploits=1, webshells=(), ends=(), theft="false"):
    def listed(values):
        return "[" + ",".join(f'"{v}"' for v in values) + "]"

    context = f'{{"webshells":{listed(webshells)},"suspicious_paths":[],"c2_indicators":{listed(ends)},"key_theft":{theft}}}'
    return (T0, host, actor, score, exploits, len(webshells), 0, len(ends), T0, None, context)


CHAINS = [
    chain("a", "Heron", 80, 2, ("/x.aspx", "/y.aspx"), ("t.example",)),
    chain("a", "Unknown", 25, 1, ("/x.aspx",), (), "true"),
    chain("b", "Heron", 80, 6),
    chain("c", None, 49, 9),
    chain("d", "Otter", 50, 1),
    chain(None, "Otter", None, 1),
]


def chains(spark):
    return spark.createDataFrame(CHAINS, schemas.ATTACK_CHAIN)


def test_chain_filters(spark):
    assert sorted(str(r.hostname) for r in filters.filter_known_actors(chains(spark)).collect()) == ["None", "a", "b", "d"]
    assert sorted(r.hostname for r in filters.filter_alertable(chains(spark)).collect()) == ["a", "b", "d"]


def test_host_risk_ranking(spark):
    got = {r.hostname: (r["rank"], r.chains, r.hits) for r in analytics.host_risk_ranking(chains(spark)).collect()}
    assert got == {"a": (1, 2, 7), "b": (2, 1, 6), "d": (3, 1, 1), "c": (4, 1, 9)}


def test_chain_iocs_by_host(spark):
    got = {r.hostname: (r.chains, r.webshells, r.c2_indicators, r.key_theft, r.max_risk_score) for r in analytics.chain_iocs_by_host(chains(spark)).collect()}
    assert got["a"] == (2, ["/x.aspx", "/y.aspx"], ["t.example"], True, 80)
    assert got["b"] == (1, [], [], False, 80) and got[None] == (1, [], [], False, None)


def test_anomalous_host_minutes(spark):
    def requests(host, minute, n):
        return [(T0 + dt.timedelta(minutes=minute), "192.0.2.1", None, host, "/", None, "GET", None, None, 200, 1, None)] * n

    rows = [r for m in range(40) for r in requests("busy", m, 60 if m == 9 else 1) + requests("even", m, 3)]
    rows += [r for m in range(5) for r in requests("short", m, 90 if m == 2 else 1)]
    got = hunting.anomalous_host_minutes(spark.createDataFrame(rows, schemas.WEB_LOGS)).collect()
    assert [(r.hostname, r.minute_start.minute, r.requests) for r in got] == [("busy", 29, 60)]


def test_live_preview_and_actor_metrics(spark, tiny):
    assert sorted(map(str, live.passthrough_preview(spark, tiny).collect())) == sorted(
        map(str, ingest.scan_web_logs(spark, tiny).select(schemas.column_names(schemas.WEB_LOGS)).collect()))
    records = ingest.scan_attack_chains(spark, tiny).toPandas()
    time = (records.window_time - dt.timedelta(microseconds=1)).fillna(records.detection_time)
    known = records[records.threat_actor.notna() & (records.threat_actor != "Unknown") & time.notna()]
    want = known.groupby([time[known.index].dt.floor("h") + dt.timedelta(hours=1), "threat_actor"]).size()
    got = {(r.window_time, r.threat_actor): r.metric_value for r in live.actor_analytics_stream(spark, tiny).collect()}
    assert got == {(t.to_pydatetime(), actor): n for (t, actor), n in want.items()}


def test_duplicate_report_tells_nulls_apart(spark):
    rows = [("a", None), (None, "a"), (None, None), (None, None), ("a", None), ("", "a"), ("a", "")]
    found = quality.duplicate_report({"t": spark.createDataFrame(rows, "x string, y string")}).collect()
    assert [tuple(r) for r in found] == [("t", 7, 5, 2)]
