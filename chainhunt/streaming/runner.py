"""Running streaming jobs: named queries, checkpoints, triggers and bounded replays.

A job is started with a name, its own checkpoint folder, a trigger and a
shuffle parallelism (fixed for the life of the checkpoint). Restarting with
the same checkpoint resumes where the job stopped, and file sinks commit each
micro-batch exactly once.

A bounded replay (``availableNow``) of stored records ends with windows still
open, since the watermark trails the last event by the lateness allowance.
``drain`` closes them the way an end-of-input marker does: one control
record with a far-future event time goes to the job's control source, moves
the watermark past every window, and is removed before any aggregation.
After a drain the checkpoint accepts no further event time, so drain only a
replay that is complete.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

CONTROL = "_control"
# Event time of the end-of-input control record.
DRAIN_TIME = dt.datetime(9999, 12, 30, tzinfo=dt.timezone.utc)


@dataclass
class JobSettings:
    """How one streaming job runs."""

    name: str
    root: str
    trigger: dict = field(default_factory=lambda: {"availableNow": True})
    shuffle_partitions: int | None = None
    watermark: str = "10 seconds"

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def control(self) -> str:
        return os.path.join(self.root, "control")

    def sink(self, name: str = "sink") -> str:
        return os.path.join(self.root, name)


CONTROL_SCHEMA = T.StructType([T.StructField("timestamp", T.TimestampType(), True)])


def control_source(spark: SparkSession, settings: JobSettings) -> DataFrame:
    """The job's control stream: event times only."""
    # An empty append creates the folder on any file system, so the source can
    # start before the first control record exists.
    spark.createDataFrame([], CONTROL_SCHEMA).write.mode("append").parquet(settings.control)
    return spark.readStream.schema(CONTROL_SCHEMA).parquet(settings.control)


def with_control(df: DataFrame, spark: SparkSession, settings: JobSettings, ts: str = "timestamp") -> DataFrame:
    """Merge the control stream into ``df`` (other columns NULL) and tag rows with ``_control``."""
    ctl = control_source(spark, settings).withColumnRenamed("timestamp", ts)
    return df.withColumn(CONTROL, F.lit(False)).unionByName(ctl.withColumn(CONTROL, F.lit(True)), allowMissingColumns=True)


def drop_control(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Remove control rows after the watermark. The predicate names the event-time
    column, which keeps it above the watermark so control rows still move time."""
    keep: Column = (~F.col(CONTROL)) | F.col(ts).isNull()
    return df.where(keep).drop(CONTROL)


def write_drain_record(spark: SparkSession, settings: JobSettings) -> None:
    """Put one end-of-input record into the job's control source."""
    spark.range(1).select(F.lit(DRAIN_TIME).cast("timestamp").alias("timestamp")).write.mode("append").parquet(settings.control)


def start(
    df: DataFrame,
    settings: JobSettings,
    sink: str,
    output_mode: str = "append",
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start a named query writing to a file sink with its own checkpoint."""
    spark = df.sparkSession
    if settings.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(settings.shuffle_partitions))
    writer = (
        df.writeStream.queryName(settings.name)
        .format(fmt)
        .option("path", sink)
        .option("checkpointLocation", settings.checkpoint)
        .outputMode(output_mode)
        .trigger(**settings.trigger)
    )
    return writer.start()


def start_foreach(df: DataFrame, settings: JobSettings, handler, output_mode: str = "append") -> StreamingQuery:
    """Start a named query whose micro-batches go to ``handler(batch_df, batch_id)``."""
    spark = df.sparkSession
    if settings.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(settings.shuffle_partitions))
    return (
        df.writeStream.queryName(settings.name)
        .foreachBatch(handler)
        .option("checkpointLocation", settings.checkpoint)
        .outputMode(output_mode)
        .trigger(**settings.trigger)
        .start()
    )


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows the query's stateful operators dropped as too late, over its recent progress."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) or []:
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def write_late_count(spark: SparkSession, settings: JobSettings, *runs: StreamingQuery) -> None:
    """Append how many rows these runs dropped as too late to the job's ``late_rows`` table.

    Rows of one window and key that arrive together in a task count once.
    """
    late = sum(dropped_by_watermark(q) for q in runs)
    spark.createDataFrame([(settings.name, late)], "job string, late_rows bigint").write.mode("append").parquet(settings.sink("late_rows"))


def await_all(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming job {q.name} failed: {q.exception()}")
