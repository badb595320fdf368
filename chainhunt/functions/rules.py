"""Detection, scoring and alerting rules as native Spark Column expressions.

Every rule here is a pure Column expression, so it runs inside whole-stage
code generation on the executors, works on batch and streaming DataFrames
alike, and never calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tool-pane exploit: the HTTP method and the page name, compared after case folding.
EXPLOIT_METHOD = "POST"
EXPLOIT_PAGE = "toolpane.aspx"

# Webshell drop rule: the file action, the name pattern (SQL LIKE, case-sensitive)
# and the one fixed file name.
WEBSHELL_ACTION = "create"
WEBSHELL_NAME_LIKE = "%spinstall%.aspx"
WEBSHELL_FIXED_NAME = "xxx.aspx"

# Machine-key theft: key names looked for in command lines (case-sensitive), and
# the key-export tool when run from PowerShell (LIKE pattern, '_' is any character).
KEY_NAMES = ("MachineKey", "ValidationKey", "DecryptionKey")
KEY_EXPORT_PROCESS = "powershell.exe"
KEY_EXPORT_LIKE = "%aspnet_regiis%"

# Command-and-control: tunnel host suffix, typical implant ports, and the
# outbound upload size (bytes) above which a TCP connection is suspicious.
C2_TUNNEL_SUFFIX = ".ngrok-free.app"
C2_PORTS = (4444, 8080, 8443, 9001)
C2_UPLOAD_PROTOCOL = "tcp"
C2_UPLOAD_DIRECTION = "outbound"
C2_UPLOAD_BYTES = 1_000_000

# Risk score weights of the five signals, and the cap.
RISK_WEIGHTS = {"known": 30, "exploit": 25, "webshell": 20, "key_theft": 15, "c2": 10}
RISK_CAP = 100

# Alerting: default alert threshold and the priority cut-offs.
MIN_ALERT_SCORE = 50
P1_SCORE = 90
P2_SCORE = 75
P3_SCORE = 50

UNKNOWN_ACTOR = "Unknown"
ALERT_TITLE_PREFIX = "ToolShell Attack Detected on "

# The indicator document emitted when no evidence is attached.
EMPTY_IOC_CONTEXT = '{"webshells":[],"suspicious_paths":[],"c2_indicators":[],"key_theft":false}'


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_exploit(method: str | Column = "request_method", path: str | Column = "url_path") -> Column:
    """True when the upper-cased method is POST and the lower-cased path names the
    tool-pane page; NULL or empty inputs give false, never NULL."""
    hit = (F.upper(_c(method)) == F.lit(EXPLOIT_METHOD)) & F.lower(_c(path)).contains(EXPLOIT_PAGE)
    return F.coalesce(hit, F.lit(False))


def is_webshell_drop(known_hash: Column) -> Column:
    """File-event rule: a create of a page named like a webshell, or of a file whose
    hash is known (``known_hash`` is a boolean column from the hash lookup)."""
    name = F.col("file_name")
    return (F.col("action") == WEBSHELL_ACTION) & (
        name.like(WEBSHELL_NAME_LIKE) | (name == WEBSHELL_FIXED_NAME) | F.coalesce(known_hash, F.lit(False))
    )


def is_key_theft() -> Column:
    """Process rule: a command line that reads or exports the machine keys."""
    cmd = F.col("command_line")
    by_name = cmd.contains(KEY_NAMES[0])
    for key in KEY_NAMES[1:]:
        by_name = by_name | cmd.contains(key)
    return by_name | ((F.col("process_name") == KEY_EXPORT_PROCESS) & cmd.like(KEY_EXPORT_LIKE))


def is_c2() -> Column:
    """Network rule: a tunnel host, an implant port or a large outbound TCP upload."""
    return (
        F.col("remote_address").endswith(C2_TUNNEL_SUFFIX)
        | F.col("remote_port").isin(*C2_PORTS)
        | (
            (F.col("protocol") == C2_UPLOAD_PROTOCOL)
            & (F.col("direction") == C2_UPLOAD_DIRECTION)
            & (F.col("bytes_sent") > C2_UPLOAD_BYTES)
        )
    )


def is_known_actor(actor: str | Column = "threat_actor") -> Column:
    """True when the actor is set and not 'Unknown'."""
    a = _c(actor)
    return a.isNotNull() & (a != UNKNOWN_ACTOR)


def risk_score(known: Column, exploit: Column, webshell: Column, key_theft: Column, c2: Column) -> Column:
    """0-100 score from the five signals; a NULL flag counts as false."""
    parts = [
        F.when(F.coalesce(flag, F.lit(False)), F.lit(RISK_WEIGHTS[name])).otherwise(F.lit(0))
        for name, flag in (
            ("known", known),
            ("exploit", exploit),
            ("webshell", webshell),
            ("key_theft", key_theft),
            ("c2", c2),
        )
    ]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return F.least(total, F.lit(RISK_CAP)).cast("int")


def alert_priority(
    score: str | Column = "risk_score",
    actor: str | Column = "threat_actor",
    key_theft_count: str | Column = "key_theft_count",
) -> Column:
    """P1 to P4, first rule that applies; a NULL test counts as failed."""
    s, kt = _c(score), _c(key_theft_count)
    return (
        F.when((s >= P1_SCORE) & is_known_actor(actor), F.lit("P1"))
        .when((s >= P2_SCORE) | (kt > 0), F.lit("P2"))
        .when(s >= P3_SCORE, F.lit("P3"))
        .otherwise(F.lit("P4"))
    )


def chain_status(
    exploit: str | Column = "exploit_count",
    webshell: str | Column = "webshell_count",
    key_theft: str | Column = "key_theft_count",
) -> Column:
    """How far an attack got; command-and-control plays no part."""
    e, w, k = _c(exploit) > 0, _c(webshell) > 0, _c(key_theft) > 0
    return (
        F.when(e & w & k, F.lit("COMPLETE_CHAIN"))
        .when(e & w, F.lit("PARTIAL_CHAIN"))
        .when(e, F.lit("INITIAL_EXPLOITATION"))
        .otherwise(F.lit("SUSPICIOUS_ACTIVITY"))
    )


def alert_title(host: str | Column = "hostname", actor: str | Column = "threat_actor") -> Column:
    """Human-readable title; a NULL host reads as empty, so the title is never NULL."""
    by_actor = F.when(is_known_actor(actor), F.concat(F.lit(" by "), _c(actor))).otherwise(F.lit(""))
    return F.concat(F.lit(ALERT_TITLE_PREFIX), F.coalesce(_c(host), F.lit("")), by_actor)


def minus_one_microsecond(ts: str | Column) -> Column:
    """Shift a window end back into the window it closes."""
    return _c(ts) - F.expr("INTERVAL 1 MICROSECOND")


def first_two_joined(sorted_values: Column) -> Column:
    """The first two entries of a sorted array joined by a comma ('' if empty)."""
    return F.concat_ws(",", F.slice(sorted_values, 1, 2))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))
