"""Where a pattern matches in a text, as plain SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pattern_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches as array<struct<start, end, text>>.

    Positions count code points from 0; the end is exclusive. The pieces between
    matches and the matches themselves take turns, so their lengths give the
    positions. A text without a match, or null, gives an empty array.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,text:string>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["hit"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), pair["hit"].alias("text")))
        return F.struct(end.alias("at"), F.when(pair["hit"].isNotNull(), F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add)["found"]).otherwise(start["found"])
