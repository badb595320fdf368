"""How the sources of a language differ in the words they use.

Words and the number of times they occur are counted once over all texts. Any two
sources of a language, and each source and its whole language, are then compared by
smoothed frequencies in whole numbers, so that results are exact. Words with the same
counts in a source and in its language differ alike: they form a cell, which is
evaluated and ranked once, and only the best cells are spelt out.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainhunt.session import stored

SCALE = 1_000_000_000
SMOOTHING = 5
# Bytes of text counted at once; a longer text is counted alone.
SLICE_BYTES = 8_000_000
# Counts that one task compares at once: words times sources.
BLOCK_CELLS = 200_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words consist of ASCII letters and of all characters beyond ASCII.
_IS_TERM = np.array([i >= 128 or chr(i).isalpha() for i in range(256)])


def _count_slice(data: np.ndarray, offsets: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Group, word, occurrences and texts of every group's words; ``offsets`` cut the texts out of ``data``."""
    inside = _IS_TERM[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    start[firsts] = inside[firsts]
    begin = np.flatnonzero(start)
    letters = _LOWER[data[inside]]
    bounds = np.append(np.flatnonzero(start[inside]), len(letters)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
    size = max(len(words.dictionary), 1)
    owner = np.searchsorted(offsets, begin, "right") - 1
    each, times = np.unique(owner * size + words.indices.to_numpy(zero_copy_only=False), return_counts=True)
    found, at, docs = np.unique(group[each // size] * size + each % size, return_inverse=True, return_counts=True)
    return found // size, words.dictionary.take(pa.array(found % size)), np.bincount(at, times, len(found)).astype(np.int64), docs


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Occurrences (n) and documents (docs) of each word (term) by lang and source.

    Words are runs of ASCII letters and characters beyond ASCII, with A to Z in lower case.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
            n = max(len(sources.dictionary), 1)
            group = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64) * n + sources.indices.to_numpy(zero_copy_only=False)
            raw = batch.column(2).cast(pa.large_binary())
            offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
            data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
            at = 0
            while at < len(raw):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
                of, term, times, seen = _count_slice(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], group[at:to])
                for lo in range(0, len(of), 100_000):
                    part = of[lo:lo + 100_000]
                    yield pa.RecordBatch.from_arrays([
                        langs.dictionary.take(pa.array(part // n)), sources.dictionary.take(pa.array(part % n)), term[lo:lo + 100_000].cast(pa.string()),
                        pa.array(times[lo:lo + 100_000]), pa.array(seen[lo:lo + 100_000])], ["lang", "source", "term", "n", "docs"])
                at = to

    plain = docs.select(*[F.coalesce(F.col(c), F.lit("")) for c in (lang, source, text)])
    return plain.mapInArrow(run, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def frequency(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed parts in a thousand million, as a whole number from 1."""
    whole = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(Decimal(SCALE))
    return F.call_function("div", whole, F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum of absolute differences for any two sources of a language: lang, source, item, q, value.

    Blocks of words times all sources of a language are compared in tasks of their own.
    """
    blocks = F.greatest(F.ceil(F.col("terms") * F.count("*").over(Window.partitionBy("lang")) / BLOCK_CELLS), F.lit(1))
    groups = groups.withColumn("blocks", blocks)
    none = groups.select("lang", "source", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                         F.lit(None).cast("string").alias("term"), frequency(F.lit(0), F.col("total"), F.col("terms")).alias("p"))
    some = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "term", frequency(F.col("n"), F.col("total"), F.col("terms")).alias("p"))

    def compare(rows: pa.Table) -> pa.Table:
        empty = rows.filter(pc.is_null(rows["term"])).sort_by("source")
        rows = rows.filter(pc.is_valid(rows["term"]))
        names = empty["source"].combine_chunks()
        words = rows["term"].combine_chunks().dictionary_encode()
        p = np.tile(empty["p"].to_numpy(), (len(words.dictionary), 1))
        p[words.indices.to_numpy(zero_copy_only=False), pc.index_in(rows["source"], names).to_numpy()] = rows["p"].to_numpy()
        value = np.array([np.abs(p - p[:, [i]]).sum(axis=0) for i in range(len(names))], np.int64).reshape(len(names), len(names))
        a, b = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = pa.array([empty["lang"][0].as_py()] * len(a), pa.string())
        return pa.table([lang, names.take(pa.array(a)), names.take(pa.array(b)), pa.array(value[a, b])], ["lang", "source", "item", "value"])

    compared = some.unionByName(none).groupBy("lang", "block").applyInArrow(compare, "lang string, source string, item string, value long")
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _telling_terms(terms: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The words that a source uses more than its language, by difference: lang, source, item, value."""
    cells = terms.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("size")).join(groups, ["lang", "source"])
    value = frequency(F.col("n"), F.col("total"), F.col("terms")) - frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = stored(cells.select("lang", "source", "n", "lang_n", "size", value.alias("value")).where("value > 0"), "word-cells")
    # The highest values that together have enough words.
    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
    values = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size")).withColumn("place", F.row_number().over(best)).where(F.col("place") <= top)
    values = values.withColumn("before", F.coalesce(F.sum("size").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).where(F.col("before") < top)
    chosen = stored(cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"]).drop("size"), "best-word-cells")
    spelt = terms.join(chosen, ["lang", "source", "n", "lang_n"])
    return spelt.select("lang", "source", F.col("term").alias("item"), "value")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of every language: lang, source, part, item, value and rank.

    Part ``pair`` gives, for each source, every other source of its language with the sum
    of absolute differences of all word frequencies. Part ``term`` gives the ``top`` words
    that the source uses more than its language, with the difference. Ranks start with the
    highest value; ties go by the bytes of the item.

    Words in fewer than ``min_docs`` documents of a language are left out. Frequencies are
    smoothed, so that a source without a word still has one. Null texts, languages and
    sources count as empty ones, and an empty text still makes its source occur. Repeated
    rows count each time. An empty table gives an empty result.
    """
    same_term = Window.partitionBy("lang", "term")
    terms = count_terms(docs, text, lang, source).withColumn("lang_n", F.sum("n").over(same_term)).withColumn("seen", F.sum("docs").over(same_term))
    terms = terms.withColumn("once", F.col("source") == F.min("source").over(same_term)).where(F.col("seen") >= min_docs)
    terms = stored(terms.drop("docs", "seen"), "word-counts")
    groups = docs.select(F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source")).distinct()
    groups = groups.join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(terms.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("once").alias("terms")), "lang", "left")
    groups = stored(groups.fillna(0), "word-totals")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")

    def ranked(part: DataFrame, name: str) -> DataFrame:
        return part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(_pairs(terms, groups), "pair").unionByName(ranked(_telling_terms(terms, groups, top), "term").where(F.col("rank") <= top))
