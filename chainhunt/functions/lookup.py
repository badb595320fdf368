"""Reference tables: threat intel and known hashes.

Spark broadcasts one in a join while its size in bytes is below
``spark.sql.autoBroadcastJoinThreshold``, and shuffles a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def actor_lookup(intel: DataFrame) -> DataFrame:
    """One actor per intel address; repeated entries collapse to one row.

    An address maps to a single actor; should a list ever disagree, the
    smallest name wins, so attribution never multiplies rows.
    """
    return intel.where(F.col("source_ip").isNotNull()).groupBy("source_ip").agg(
        F.min("threat_actor").alias("threat_actor")
    )


def known_hashes(ioc_hashes: DataFrame) -> DataFrame:
    """Distinct known webshell hashes with the page name each belongs to."""
    return ioc_hashes.where(F.col("file_hash").isNotNull()).groupBy("file_hash").agg(
        F.min("webshell_name").alias("webshell_name")
    )


def attribute(df: DataFrame, intel: DataFrame, ip_col: str = "source_ip", out_col: str = "threat_actor") -> DataFrame:
    """Attach the actor of the exactly matching intel address, else 'Unknown'.

    A left join on the address. While the list is small enough to broadcast, events
    are not shuffled and a hot address (a crawler, a noisy attacker) costs nothing extra.
    """
    from chainhunt.functions.rules import UNKNOWN_ACTOR

    lookup = actor_lookup(intel).select(F.col("source_ip").alias("_intel_ip"), F.col("threat_actor").alias("_intel_actor"))
    joined = df.join(lookup, df[ip_col] == lookup["_intel_ip"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_intel_actor"), F.lit(UNKNOWN_ACTOR))).drop(
        "_intel_ip", "_intel_actor"
    )
