"""SentencePiece encoding and decoding through a table of distinct words.

Most words of a corpus occur again and again. When no piece of a model reaches
across a white-space marker, the pieces of a text are those of its marked words
one after another. Each task therefore cuts its texts into marked words, lets the
sentencepiece library segment each distinct one once, and joins the ids back by
position. The result equals encoding the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "▁"

# Bytes of text cut into words at once, and distinct words that a task keeps.
SLICE_BYTES = 2_000_000
TABLE_WORDS = 300_000


class WordTable:
    """Piece ids of marked words, each segmented once by the model."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        spoilt = [p for p in pieces if MARK in p.lstrip(MARK)]
        if spoilt or self.model.normalize(" ① a  ") != f"{MARK * 2}①{MARK}a{MARK * 2}":
            raise ValueError("pieces of this model can cross a white-space marker, or it rewrites the text")
        self.cut_lines = not any("\n" in p for p in pieces)
        self.mark = self.model.piece_to_id(MARK)
        self.ids: dict[bytes, bytes] = {}

    def segment(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word; a word starts with a space, a line feed or, in the middle of a line, neither."""
        if len(self.ids) > TABLE_WORDS:
            self.ids = {}
        new = [w for w in words if w not in self.ids]
        # The model puts a marker before what it is given: it stands for a word's own
        # first space, and is taken off again before a line feed.
        found = self.model.encode([(w[1:] if w[:1] == b" " else w).decode() for w in new], num_threads=1)
        for w, ids in zip(new, found):
            ids = (ids or [self.mark]) if w[:1] == b" " else ids[1:]
            self.ids[w] = pack(f"<{len(ids)}I", *ids)
        return [self.ids[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's begin (one more entry than texts)."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), MARK, " ")
        joined, marker = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        empty = pc.equal(pc.binary_length(texts), 0)
        marked = pc.if_else(empty, texts, pc.binary_join_element_wise(joined, texts, marker)).cast(pa.large_binary())
        offsets = np.frombuffer(marked.buffers()[1], dtype=np.int64)[marked.offset:marked.offset + len(marked) + 1]
        data = np.frombuffer(marked.buffers()[2] or b"", dtype=np.uint8)[:offsets[-1]]
        space = data == 0x20
        start = space.copy()
        start[1:] &= ~space[:-1]
        if self.cut_lines:
            start |= data == 0x0A
        start[offsets[:-1][np.diff(offsets) > 0]] = True
        begins = np.flatnonzero(start)
        bounds = np.append(begins, offsets[-1]).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        table = words.dictionary_encode()
        ids = self.segment(table.dictionary.to_pylist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        at = table.indices.to_numpy(zero_copy_only=False)
        long, heads = sizes[at], (np.cumsum(sizes) - sizes)[at]
        ends = np.concatenate([[0], np.cumsum(long)])
        positions = np.arange(ends[-1]) + np.repeat(heads - ends[:-1], long)
        return flat[positions], ends[np.searchsorted(begins, offsets)]


def read_model(path: str) -> bytes:
    """The model file's bytes (below a megabyte for usual vocabularies), which are sent to each task."""
    with open(path, "rb") as f:
        return f.read()


def _parts(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts that hold at most SLICE_BYTES, or one longer text."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
        yield at, to
        at = to


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", ids: str = "piece_ids", decoded: str | None = None,
                 begin_end: bool = True, exact: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Add the piece ids of each whole text, and on request the text decoded from them.

    ``ids`` is binary: the ids as little-endian unsigned 32-bit integers, the
    layout of token files (``ids_array`` turns it into an array). A null or empty
    text has only the begin and end ids, or none without ``begin_end``. ``exact`` names a
    column that tells whether decoding gives the text back. Columns of these names that
    ``docs`` already has are replaced; all others, or those to ``keep``, are returned.
    """
    kept = docs.drop(*[c for c in (ids, decoded, exact) if c])
    kept = kept if keep is None else kept.select(*keep, F.col(text).alias("_whole"))
    column = kept.columns.index(text if keep is None else "_whole")
    returned = kept.schema.fields if keep is None else kept.schema.fields[:-1]
    schema = T.StructType([*returned, T.StructField(ids, T.BinaryType()), *([T.StructField(decoded, T.StringType())] if decoded else []),
                           *([T.StructField(exact, T.BooleanType())] if exact else [])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)  # of this task alone: a Python worker that kept it would lack the memory for other work
        head, tail = ([table.model.bos_id()], [table.model.eos_id()]) if begin_end else ([], [])
        head, tail = np.array(head, "<u4"), np.array(tail, "<u4")
        for batch in batches:
            texts = batch.column(column)
            for at, to in _parts(texts):
                found, first = table.encode(texts.slice(at, to - at))
                each = [np.concatenate([head, found[a:b], tail]) for a, b in zip(first[:-1], first[1:])]
                out = [*batch.slice(at, to - at).columns[:len(returned)], pa.array([x.tobytes() for x in each], pa.binary())]
                if decoded or exact:
                    again = pa.array([table.model.decode(x.tolist()) for x in each], pa.string())
                    out += [again] * bool(decoded)
                    if exact:
                        out.append(pc.equal(again, texts.slice(at, to - at).fill_null("")))
                yield pa.RecordBatch.from_arrays(out, schema.names)

    return kept.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, model: bytes, ids: str = "piece_ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that the model's decoder makes of packed ids; null ids give an empty text."""
    kept = docs.drop(decoded)
    schema = T.StructType([*kept.schema, T.StructField(decoded, T.StringType())])
    column = kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            packed = batch.column(column)
            texts = [decoder.decode(np.frombuffer(x.as_py() or b"", "<u4").tolist()) for x in packed]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return kept.mapInArrow(run, schema)


def ids_array(packed: str) -> Column:
    """Packed ids as an array of integers, for use in SQL."""
    def one(digits: Column) -> Column:
        return F.conv(F.concat(*[F.substring(digits, at, 2) for at in (7, 5, 3, 1)]), 16, 10).cast("int")

    return F.transform(F.regexp_extract_all(F.hex(packed), F.lit("[0-9A-F]{8}"), F.lit(0)), one)
