"""Live tables: rows published early and replaced by their key when later input corrects them.

Each micro-batch writes the rows that it adds or changes to a folder of its own, which a
retry replaces. ``current_rows`` reads the newest version of every row, so readers never
see a key twice and never wait for the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chainhunt import schemas
from chainhunt.functions import rules
from chainhunt.operators import chains
from chainhunt.operators.detectors import MINUTE
from chainhunt.sources import sinks, topics
from chainhunt.streaming.runner import JobSettings, start_foreach

CHAIN_KEY = ("window_time", "hostname")
DETECTION_KEY = ("msg_partition", "msg_offset")

INTEL_ENTRY = schemas._struct("source_ip STRING, threat_actor STRING, known_at TIMESTAMP")
LIVE_DETECTION = schemas._struct(
    "msg_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, hostname STRING, source_ip STRING, "
    "first_actor STRING, threat_actor STRING, risk_score INT, corrected_at TIMESTAMP"
)


def _versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)


def current_rows(spark: SparkSession, settings: JobSettings, schema: T.StructType, key: tuple[str, ...]) -> DataFrame:
    """The live table as it stands: the newest version of each key, NULL being a value like others."""
    newest = F.max_by(F.struct(*schemas.column_names(schema)), "batch_id").alias("row")
    return _versions(spark, settings.sink(), schema).groupBy(*key).agg(newest).select("row.*")


def start_live_chains(web: DataFrame, files: DataFrame, process: DataFrame, network: DataFrame,
                      intel: DataFrame, ioc_hashes: DataFrame, settings: JobSettings) -> StreamingQuery:
    """Keep correlated attack chains right, however late records come.

    Each micro-batch publishes the chains that its hits add or change. No watermark ends a
    minute, so the job keeps one state row for each chain, not for each event. For a long
    history, choose Spark's RocksDB state store, which holds the state on disk.
    """
    evidence = chains.evidence_stream(web, files, process, network, ioc_hashes)
    changed = chains.correlate(chains.hits_of(evidence), intel, ioc_hashes, None, MINUTE)
    return start_foreach(changed, settings, lambda batch, batch_id: sinks.write_batch(batch, settings.sink(), batch_id), "update")


def _attributed(detections: DataFrame, entries: DataFrame, how: str) -> DataFrame:
    """Detections with the actor of their address, told apart by whether it was known when the record came."""
    known = entries.select(F.col("source_ip").alias("_ip"), F.col("threat_actor").alias("_actor"), F.col("known_at").alias("_known_at"))
    joined = detections.join(known, F.col("source_ip") == F.col("_ip"), how)
    unknown, no = F.lit(rules.UNKNOWN_ACTOR), F.lit(False)
    return joined.select(
        "msg_partition", "msg_offset", "msg_time", "hostname", "source_ip",
        F.when(F.col("_known_at") <= F.col("msg_time"), F.col("_actor")).otherwise(unknown).alias("first_actor"),
        F.coalesce("_actor", unknown).alias("threat_actor"),
        rules.risk_score(F.col("_actor").isNotNull(), F.lit(True), no, no, no).alias("risk_score"),
        F.when(F.col("_known_at") > F.col("msg_time"), F.col("_known_at")).alias("corrected_at"),
    )


def start_intel_updates(spark: SparkSession, messages: DataFrame, entries: DataFrame, settings: JobSettings) -> StreamingQuery:
    """Detect exploit requests while attacker addresses (``INTEL_ENTRY``) arrive on a stream of their own.

    A detection is published at once, by what is known then. When its address becomes known
    later, it is published again. The first entry of an address counts. Only batches with
    new addresses read earlier detections, and of those only the unattributed ones.
    """
    web = topics.scan_topic(messages, "web-logs", keep=("msg_partition", "msg_offset", "msg_time")).where(rules.is_exploit())
    hits = web.select("msg_partition", "msg_offset", "msg_time", F.col("destination_hostname").alias("hostname"), "source_ip", F.lit(True).alias("_hit"))
    both = hits.unionByName(entries.withColumn("_hit", F.lit(False)), allowMissingColumns=True)
    list_path = settings.sink("intel")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch = batch.persist()
        try:
            new = batch.where(~F.col("_hit") & F.col("source_ip").isNotNull() & F.col("threat_actor").isNotNull()).groupBy("source_ip").agg(
                F.min_by("threat_actor", F.struct("known_at", "threat_actor")).alias("threat_actor"), F.min("known_at").alias("known_at"))
            if batch_id:
                earlier = _versions(session, list_path, INTEL_ENTRY).where(F.col("batch_id") < batch_id)
                new = new.join(earlier.select("source_ip"), "source_ip", "left_anti")
            sinks.write_batch(new, list_path, batch_id)
            listed = _versions(session, list_path, INTEL_ENTRY).where(F.col("batch_id") <= batch_id)
            new = listed.where(F.col("batch_id") == batch_id)
            published = _attributed(batch.where("_hit"), listed, "left")
            if batch_id and not new.isEmpty():
                before = _versions(session, settings.sink(), LIVE_DETECTION).where(
                    (F.col("batch_id") < batch_id) & (F.col("threat_actor") == rules.UNKNOWN_ACTOR))
                published = published.unionByName(_attributed(before, new, "inner"))
            sinks.write_batch(published, settings.sink(), batch_id)
        finally:
            batch.unpersist()

    return start_foreach(both, settings, handle)
