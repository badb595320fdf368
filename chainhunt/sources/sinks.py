"""Encoding of detection rows as topic records, and idempotent sink writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainhunt import schemas

# Sink record encoding: NULL fields are written as null (never dropped) and
# times carry microseconds and a 'Z' zone, so a read-back is lossless.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def to_records(df: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows cast to a sink schema (by name) and encoded as one JSON object each."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*keep, F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS).alias("value"))


def chain_records(chains: DataFrame) -> DataFrame:
    """Attack-chain rows as chain-topic records, keyed by window and host."""
    return to_records(chains, schemas.ATTACK_CHAIN, keep=("window_time", "hostname"))


def detection_records(detections: DataFrame) -> DataFrame:
    """Per-request detections as records, keyed by host."""
    return to_records(detections, schemas.INSTANT_DETECTION, keep=("hostname",))


def metric_records(metrics: DataFrame) -> DataFrame:
    """Analytics metric rows as records, keyed by actor."""
    return to_records(metrics, schemas.ANALYTICS_METRIC, keep=("threat_actor",))


def alert_records(alerts: DataFrame) -> DataFrame:
    """Alerts as records, keyed by host."""
    return to_records(alerts, schemas.CRITICAL_ALERT, keep=("hostname",))


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into its own folder, replacing any earlier attempt.

    A retried batch rewrites the same folder, so the sink holds each batch once.
    """
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
