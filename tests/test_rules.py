"""Rule edge cases on small rows that are made up for these tests."""

import base64
import datetime as dt
import itertools
import json

from pyspark.sql import functions as F

from chainhunt import schemas
from chainhunt.functions import iocs, rules
from chainhunt.operators import alerts, chains, detectors, filters
from chainhunt.sources import topics

T0 = dt.datetime(2026, 3, 4, 16, 20, 0, tzinfo=dt.timezone.utc)
INTEL = [("203.0.113.7", "Heron"), ("198.51.100.20", "Otter"), ("198.51.100.20", "Otter")]
HASHES = [("00112233445566778899aabbccddeeff00112233", "page-one.aspx"), ("aabbccddeeff00112233445566778899aabbccdd", "page-two.aspx")]


def web_row(sec, ip, method, path, query="", host="farm.test.example"):
    return (T0 + dt.timedelta(seconds=sec), ip, "192.0.2.80", host, path, query, method, "https://intranet.example/", "test-agent", 200, 77, "")


# Invented requests: two attacks by a listed address, one look at the page, two ordinary requests.
SCENE = [
    web_row(4, "203.0.113.7", "POST", "/teams/garden/_layouts/16/toolpane.aspx", "view=plants"),
    web_row(9, "203.0.113.7", "post", "/ToolPane.aspx"),
    web_row(15, "198.51.100.99", "GET", "/ToolPane.aspx", "view=plants"),
    web_row(22, "192.0.2.14", "GET", "/teams/garden/calendar"),
    web_row(31, "203.0.113.7", "POST", "/teams/garden/upload"),
]


def web(spark, rows):
    return spark.createDataFrame(rows, schemas.WEB_LOGS)


def intel(spark):
    return spark.createDataFrame(INTEL, schemas.THREAT_INTEL)


def hashes(spark):
    return spark.createDataFrame(HASHES, schemas.IOC_HASHES)


def test_scene_instant_detections(spark):
    out = chains.instant_detections(web(spark, SCENE), intel(spark)).collect()
    assert len(out) == 2
    assert {r.threat_actor for r in out} == {"Heron"}
    assert {r.risk_score for r in out} == {55}
    assert json.loads(out[0].ioc_context) == {"webshells": [], "suspicious_paths": [], "c2_indicators": [], "key_theft": False}


def test_scene_chain_and_alert(spark):
    chain = chains.attack_chains(web(spark, SCENE), intel(spark)).collect()
    assert len(chain) == 1
    c = chain[0]
    assert (c.threat_actor, c.risk_score, c.exploit_count, c.source_ips) == ("Heron", 55, 2, "203.0.113.7")
    assert c.window_time == dt.datetime(2026, 3, 4, 16, 21)
    alert = alerts.critical_alerts(chains.attack_chains(web(spark, SCENE), intel(spark))).collect()[0]
    assert (alert.priority, alert.chain_status) == ("P3", "INITIAL_EXPLOITATION")
    assert alert.alert_title == "ToolShell Attack Detected on farm.test.example by Heron"


def test_scene_traffic_mix(spark):
    r = detectors.traffic_mix(web(spark, SCENE)).collect()
    assert [(x.total_events, x.exploit_events, x.normal_events) for x in r] == [(5, 2, 3)]


def test_exploit_rule_edges(spark):
    rows = [
        web_row(0, "a", "post", "/TOOLPANE.ASPX", None),
        web_row(1, "a", None, "/toolpane.aspx"),
        web_row(2, "a", "POST", None),
        web_row(3, "a", "POST", "/x?%54%6f%6f%6c%50%61%6e%65.aspx"),
        web_row(4, "a", "POST", "/tool-pane.aspx"),
        web_row(5, "a", "", ""),
    ]
    flags = [r.is_exploit for r in filters.flag_exploit_requests(web(spark, rows)).orderBy("timestamp").collect()]
    assert flags == [True, False, False, False, False, False]


def test_window_boundary_splits(spark):
    rows = [web_row(59.999, "a", "POST", "/ToolPane.aspx"), web_row(60, "a", "POST", "/ToolPane.aspx")]
    assert detectors.exploit_detections(web(spark, rows), intel(spark)).count() == 2


def test_chain_actor_and_sources(spark):
    rows = [web_row(1, "203.0.113.7", "POST", "/ToolPane.aspx"), web_row(2, "203.0.113.9", "POST", "/ToolPane.aspx"),
            web_row(3, "203.0.113.8", "POST", "/ToolPane.aspx"), web_row(4, None, "POST", "/ToolPane.aspx")]
    c = chains.attack_chains(web(spark, rows), intel(spark)).collect()[0]
    assert (c.threat_actor, c.risk_score, c.source_ips, c.exploit_count) == ("Heron", 55, "203.0.113.7,203.0.113.8", 4)


def test_risk_score_all_combinations(spark):
    combos = list(itertools.product([True, False, None], repeat=5))
    df = spark.createDataFrame(combos, "a boolean, b boolean, c boolean, d boolean, e boolean")
    out = df.select("*", rules.risk_score(*[F.col(c) for c in "abcde"]).alias("s")).collect()
    for r in out:
        want = min(100, sum(w for w, f in zip((30, 25, 20, 15, 10), (r.a, r.b, r.c, r.d, r.e)) if f))
        assert r.s == want


def test_priority_table(spark):
    cases = [(90, "Otter", 0, "P1"), (90, "Unknown", 0, "P2"), (75, "Unknown", 0, "P2"), (55, "X", 1, "P2"),
             (50, "X", 0, "P3"), (49, "X", 0, "P4"), (None, None, None, "P4"), (95, None, 0, "P2")]
    df = spark.createDataFrame([c[:3] for c in cases], "risk_score int, threat_actor string, key_theft_count bigint")
    got = [r.p for r in df.select(rules.alert_priority().alias("p")).collect()]
    assert got == [c[3] for c in cases]


def test_chain_status_and_title(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, "h", "A"), (1, 1, 0, None, "Unknown"), (1, 0, 5, "h", None), (0, 3, 3, "h", "A"), (None, None, None, "h", "A")],
        "exploit_count bigint, webshell_count bigint, key_theft_count bigint, hostname string, threat_actor string",
    )
    out = df.select(rules.chain_status().alias("s"), rules.alert_title().alias("t")).collect()
    assert [r.s for r in out] == ["COMPLETE_CHAIN", "PARTIAL_CHAIN", "INITIAL_EXPLOITATION", "SUSPICIOUS_ACTIVITY", "SUSPICIOUS_ACTIVITY"]
    assert out[1].t == "ToolShell Attack Detected on " and out[0].t.endswith(" by A") and out[2].t.endswith("on h")


def test_filters_case_rules(spark):
    files = spark.createDataFrame(
        [(T0, "h", "/l/spinstall0.aspx", "spinstall0.aspx", "x", 1, "create", "w3wp.exe", 1),
         (T0, "h", "/l/SPINSTALL1.ASPX", "SPINSTALL1.ASPX", "x", 1, "create", "w3wp.exe", 1),
         (T0, "h", "/l/spinstall_x.aspx", "spinstall_x.aspx", "x", 1, "create", "w3wp.exe", 1),
         (T0, "h", "/l/a.txt", "a.txt", "AABBCCDDEEFF00112233445566778899AABBCCDD", 1, "create", "w3wp.exe", 1),
         (T0, "h", "/l/b.txt", "b.txt", "aabbccddeeff00112233445566778899aabbccdd", 1, "create", "w3wp.exe", 1),
         (T0, "h", "/l/xxx.aspx", "xxx.aspx", None, 1, "CREATE", "w3wp.exe", 1)],
        schemas.FILE_EVENTS,
    )
    kept = sorted(r.file_name for r in filters.filter_webshells(files, hashes(spark)).collect())
    assert kept == ["b.txt", "spinstall0.aspx", "spinstall_x.aspx"]
    proc = spark.createDataFrame(
        [(T0, "h", 1, "powershell.exe", "p", "x aspnet-regiis -pc", 2, "w3wp.exe", "u", "x"),
         (T0, "h", 1, "cmd.exe", "p", "x aspnet_regiis -pc", 2, "w3wp.exe", "u", "x"),
         (T0, "h", 1, "cmd.exe", "p", "show MachineKey", 2, "w3wp.exe", "u", "x"),
         (T0, "h", 1, "cmd.exe", "p", None, 2, "w3wp.exe", "u", "x")],
        schemas.PROCESS_EVENTS,
    )
    assert [r.command_line for r in filters.filter_key_theft(proc).collect()] == ["x aspnet-regiis -pc", "show MachineKey"]
    net = spark.createDataFrame(
        [(T0, "h", "p", 1, "l", 1, "x.ngrok-free.app", 443, "tcp", "outbound", 1000000, 1),
         (T0, "h", "p", 1, "l", 1, "ngrok-free.app", 443, "tcp", "outbound", 1000001, 1),
         (T0, "h", "p", 1, "l", 1, "a", 443, "TCP", "outbound", 5000000, 1),
         (T0, "h", "p", 1, "l", 1, "b", 4444, "udp", "inbound", None, None),
         (T0, "h", "p", 1, "l", 1, "c", None, "tcp", "outbound", None, 1)],
        schemas.NETWORK_CONNECTIONS,
    )
    assert sorted(r.remote_address for r in filters.filter_c2(net).collect()) == ["b", "ngrok-free.app", "x.ngrok-free.app"]
    c2 = detectors.c2_detections(net.where(F.col("remote_address") == "b")).collect()[0]
    assert (c2.c2_connections, c2.total_bytes) == (1, None)


def test_base64_hunt(spark):
    def hidden(text):
        return base64.b64encode(text).decode()

    plain = "copy spinstall0.aspx to the layouts folder"
    hit = hidden(plain.encode())
    # Made-up commands and the text that the hunt shows for each.
    cases = [
        (f"powershell -enc {hit}", plain),
        (f"powershell -enc {hidden(b'list the quarterly reports for the finance team')} then {hit}", plain),
        (f"powershell -enc {hidden('copy spinstall0.aspx'.encode('utf-16-le'))}", None),
        (f"run {hidden(b'x' * 600 + b' machinekey')}", "x" * 500),
        (f"run {hidden(bytes([255, 254]) + b' read MachineKey from web.config ' + bytes([195]))}", " read MachineKey from web.config "),
        ("A" * 39, None), (None, None), (f"run {hit[:41]}", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "command_line string")
    assert [r.d for r in df.select(iocs.decoded_command(F.col("command_line")).alias("d")).collect()] == [text for _, text in cases]


def test_topic_parsing_reasons(spark):
    vals = [
        '{"timestamp": "2026-02-09T10:00:00.123Z", "response_code": 200, "extra": 1}',
        '{"timestamp": "2026-02-09T10:00:00Z", "response_code": "200"}',
        '{"response_size": "n/a"}',
        '{"timestamp": "2026-02-10 07:15:00"}',
        '{"response_code": 200.5}',
        '[1, 2, 3]', 'null', '', 'connection reset by peer', '{"timestamp": "2026-02-10T01:02:03.000Z", "source_ip":',
        '{}',
        '{"timestamp": 1770000000}', "{'response_code': 200}", '{"response_code": 200} trailing',
        '{"response_code": 200}{"response_code": 404}', '{"response_code": 200}, {"response_code": 404}', '{"response_code": 200} }',
        '{"timestamp": "2026-02-09T10:00:00.123456789Z", "query_string": "a={b} {c}"}',
    ]
    msgs = spark.createDataFrame([("web-logs", 0, i, T0, None, v) for i, v in enumerate(vals)], schemas.LOG_MESSAGES)
    reasons = {r.msg_offset: r.reason for r in topics.rejected_records(msgs).collect()}
    assert reasons == {1: "mistyped", 2: "mistyped", 3: "mistyped", 4: "mistyped", 5: "malformed", 6: "malformed",
                       7: "malformed", 8: "malformed", 9: "malformed", 11: "mistyped", 12: "malformed", 13: "malformed",
                       14: "malformed", 15: "malformed", 16: "malformed"}
    typed = {r.msg_offset: r for r in topics.scan_topic(msgs, "web-logs").collect()}
    assert set(typed) == {0, 10, 17}
    assert typed[17].timestamp == dt.datetime(2026, 2, 9, 10, 0, 0, 123456) and typed[17].query_string == "a={b} {c}"
    assert typed[0].timestamp == dt.datetime(2026, 2, 9, 10, 0, 0, 123000) and typed[0].response_code == 200
