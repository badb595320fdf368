"""Detectors that analysts write as rows of a table, run over all logs in one pass each."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOSTS = {"web_logs": "destination_hostname"}
TESTS = {
    "is": lambda field, value: field.cast("string") == value,
    "has": lambda field, value: field.cast("string").contains(value),
    "over": lambda field, value: field.cast("decimal(38,9)") > F.lit(value).cast("decimal(38,9)"),
}


def _condition(log: DataFrame, rule: str, field: str, test: str, value: str) -> Column:
    if field not in log.columns or test not in TESTS:
        raise ValueError(f"rule {rule!r}: there is no field {field!r} or no test {test!r}")
    return F.coalesce(TESTS[test](F.col(field), value), F.lit(False))


def rule_detections(logs: dict[str, DataFrame], rules: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Matches of every rule per window and host: rule, window_time (its end), hostname, events.

    ``rules`` holds one condition a row: rule, log, field, test (``is``, ``has`` or ``over``)
    and value. A row of the log matches a rule if all its conditions for that log hold;
    NULL fields fail. The table is read when the job is planned. All rules for a log are
    tested in one scan of it, and only matching rows are grouped.
    """
    conditions: dict[str, dict[str, list[Column]]] = defaultdict(lambda: defaultdict(list))
    for r in rules.select("rule", "log", "field", "test", "value").distinct().collect():
        if r.log not in logs:
            raise ValueError(f"rule {r.rule!r}: there is no log {r.log!r}")
        conditions[r.log][r.rule].append(_condition(logs[r.log], r.rule, r.field, r.test, r.value))
    parts = [next(iter(logs.values())).select(F.lit("").alias("rule"), "timestamp", F.lit("").alias("hostname")).limit(0)]
    for name, own in conditions.items():
        hits = F.array_compact(F.array(*[F.when(reduce(and_, tests), F.lit(rule)) for rule, tests in own.items()]))
        parts.append(logs[name].where(F.col("timestamp").isNotNull()).select(
            F.explode(hits).alias("rule"), "timestamp", F.col(HOSTS.get(name, "hostname")).alias("hostname")))
    found = reduce(DataFrame.unionByName, parts)
    return found.groupBy("rule", F.window("timestamp", duration).alias("window"), "hostname").agg(F.count("*").alias("events")).select(
        "rule", F.col("window.end").alias("window_time"), "hostname", "events")
