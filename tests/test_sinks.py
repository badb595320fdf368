"""Chain records read back with the chain schema give the chain rows exactly."""

from pyspark.sql import functions as F

from chainhunt import schemas
from chainhunt.plans import batch
from chainhunt.sources import sinks, topics


def test_chain_records_round_trip(spark, tiny):
    chains = batch.correlated_attack_chains(spark, tiny).withColumn("detection_time", F.lit("2026-02-09 10:00:00.123456").cast("timestamp"))
    records = sinks.chain_records(chains)
    back = records.select(F.from_json("value", schemas.ATTACK_CHAIN, topics.JSON_OPTIONS).alias("r")).select("r.*")
    cols = schemas.column_names(schemas.ATTACK_CHAIN)
    want = sorted(map(tuple, chains.select(*cols).collect()), key=str)
    got = sorted(map(tuple, back.select(*cols).collect()), key=str)
    assert got == want
    sample = records.first().value
    assert '"detection_time":"2026-02-09T10:00:00.123456Z"' in sample
    assert sample.index('"window_time"') < sample.index('"hostname"') < sample.index('"ioc_context"')
