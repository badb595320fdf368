"""Row filters over the typed log streams and the chain records.

Each keeps rows unchanged (repeats included) and is a plain ``where`` over a
native predicate, so Catalyst pushes what it can into the Parquet scan and the
rest runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhunt.functions import rules
from chainhunt.functions.lookup import known_hashes


def flag_exploit_requests(web: DataFrame) -> DataFrame:
    """Every request with ``is_exploit``: POST (any case) to the tool-pane page."""
    return web.withColumn("is_exploit", rules.is_exploit())


def filter_exploits(web: DataFrame) -> DataFrame:
    """Requests that attempt the tool-pane exploit."""
    return web.where(rules.is_exploit())


def with_known_hash_flag(files: DataFrame, ioc_hashes: DataFrame, out_col: str = "_known_hash") -> DataFrame:
    """Attach a flag telling whether ``file_hash`` equals a known hash exactly."""
    hashes = (
        known_hashes(ioc_hashes).select(F.col("file_hash").alias("_kh"), F.lit(True).alias(out_col))
    )
    return files.join(hashes, files["file_hash"] == hashes["_kh"], "left").drop("_kh")


def filter_webshells(files: DataFrame, ioc_hashes: DataFrame) -> DataFrame:
    """File creations of a webshell page, by name pattern or exact known hash."""
    cols = files.columns
    flagged = with_known_hash_flag(files, ioc_hashes)
    return flagged.where(rules.is_webshell_drop(F.col("_known_hash"))).select(*cols)


def filter_key_theft(process: DataFrame) -> DataFrame:
    """Process launches that read or export the machine keys."""
    return process.where(rules.is_key_theft())


def filter_c2(network: DataFrame) -> DataFrame:
    """Connections that look like command-and-control."""
    return network.where(rules.is_c2())


def filter_known_actors(chains: DataFrame) -> DataFrame:
    """Detection records naming a known actor."""
    return chains.where(rules.is_known_actor())


def filter_alertable(chains: DataFrame, min_score: int = rules.MIN_ALERT_SCORE) -> DataFrame:
    """Detection records whose score reaches the alert threshold."""
    return chains.where(F.col("risk_score") >= min_score)

