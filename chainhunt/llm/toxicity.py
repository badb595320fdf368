"""Toxicity scores from the nearest labelled examples.

Texts are compared by the TF-IDF cosine over all their words, where words that are
commoner among toxic examples than among others weigh more. The few words that stand in
many examples are compared for many texts at once by a matrix product. All others stand in
an inverted index. Words in few examples weigh most and are read first. For the rest, the
highest weight in each block of examples tells which blocks can still hold one of the exact
nearest. Their labels vote, weighted by closeness. The words in common and the examples
themselves are the evidence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhunt.llm.words import Words, places, word_slices
from chainhunt.session import stored

# Labelled examples that the index may hold.
MAX_EXAMPLES = 20_000
BLOCK = 512
# Words in most examples, which are compared by a matrix product, and texts compared at once.
COMMON_WORDS = 512
TEXTS_AT_ONCE = 64
# Words in more examples than this have their highest weight in each block noted.
FEW = 64
# Words of the index that are summed up at once while it is built.
PART = 1 << 19


def _word_counts(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Words]]:
    """For runs of texts: first text, number of texts, then text (from 0), hash, count and one place of each distinct word, and the words."""
    for at, to, words in word_slices(texts, punctuation=False):
        owner, hashes = words.owner(), words.hashes
        order = np.argsort(hashes)
        order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]  # a slice has fewer texts than that
        owner, hashes = owner[order], hashes[order]
        new = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))) if len(order) else order
        yield at, to - at, owner[new], hashes[new], np.diff(np.append(new, len(order))), order[new], words


def _ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each ``first`` up to its ``end``, and the range that each belongs to."""
    n = end - first
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n), np.repeat(np.arange(len(n)), n)


@dataclass
class Examples:
    """The index: examples by word, in blocks, with the highest weight of each word and block."""

    vocabulary: np.ndarray  # sorted hashes of all words of the examples
    rarity: np.ndarray  # weight of each word, and last that of a word in no example
    lean: np.ndarray  # factor of each word by how much commoner it is among toxic examples, from 1
    toxic: np.ndarray
    ids: np.ndarray
    order: np.ndarray  # breaks ties: place of each example by the hash of its text
    common: np.ndarray  # sorted words that the matrix holds
    first: np.ndarray  # postings of word w: first[w] to first[w + 1], by example
    example: np.ndarray
    weight: np.ndarray
    often: np.ndarray  # sorted words in more than a few examples that the matrix doesn't hold
    start: np.ndarray  # where the postings of each of them begin in each block, and end in the last
    block_max: np.ndarray  # highest weight of each of them in each block
    prior: float  # share of toxic examples

    def __post_init__(self) -> None:
        blocks = -(-len(self.ids) // BLOCK)
        self.start = self.start.reshape(len(self.often), blocks + 1)  # arrays come flat from the task that builds them
        self.block_max = self.block_max.reshape(len(self.often), blocks)

    def has(self, word: int, examples: np.ndarray) -> bool:
        """Whether any of the examples has the word."""
        own = self.example[self.first[word]:self.first[word + 1]]
        return bool((own[np.minimum(np.searchsorted(own, examples), len(own) - 1)] == examples).any())

    def weights(self, word: np.ndarray, count: np.ndarray, unseen: np.ndarray | None = None) -> np.ndarray:
        """Weights of a text's words; ``unseen`` are the counts of its words that are in no example, which add to its length."""
        w = (1 + np.log(count)) * self.rarity[word] * self.lean[word]
        other = 0 if unseen is None else (((1 + np.log(unseen)) * self.rarity[-1]) ** 2).sum()
        return w / np.sqrt((w * w).sum() + other)

    @cached_property
    def row(self) -> np.ndarray:
        """For each word its row in the matrix, or its row among ``often`` after those, or -1."""
        out = np.full(len(self.vocabulary), -1, np.int32)
        listed = np.concatenate([self.common, self.often])
        out[listed] = np.arange(len(listed))
        return out

    @cached_property
    def matrix(self) -> np.ndarray:
        """Weights of the common words, by word and example."""
        out = np.zeros((len(self.common), len(self.ids)), np.float32)
        for i, w in enumerate(self.common):
            own = slice(self.first[w], self.first[w + 1])
            out[i, self.example[own]] = self.weight[own]
        return out

    def begin(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the common words add to the cosine of each text, given as (words, weights), and each example."""
        rows = np.zeros((len(texts), len(self.common)), np.float32)
        for row, (word, weight) in zip(rows, texts):
            at = self.row[word]
            known = (at >= 0) & (at < len(self.common))
            row[at[known]] = weight[known]
        return rows @ self.matrix

    def nearest(self, word: np.ndarray, weight: np.ndarray, k: int, begun: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine (ties: by hash) with a text of these words and weights, and their cosines."""
        total = self.begin([(word, weight)])[0] if begun is None else begun
        k = min(k, len(total))
        total, row, weight = total.astype(np.float64), self.row[word], weight.astype(np.float32)
        few = row < 0
        first = self.first[word[few]]
        posting, of = _ranges(first, self.first[word[few] + 1])
        np.add.at(total, self.example[posting].astype(np.int64), (self.weight[posting] * weight[few][of]).astype(np.float64))
        # The k-th highest of the maxima of many groups is at most the cosine of the k-th nearest.
        size = max(1, len(total) // (32 * k))
        tops = total[:len(total) // size * size].reshape(size, -1).max(axis=0)
        reach = np.partition(tops, -k)[-k] - 1e-5
        often = row >= len(self.common)
        row, weight = row[often] - len(self.common), weight[often]
        if len(row):
            bound = np.maximum.reduceat(total, np.arange(0, len(total), BLOCK)) + weight @ self.block_max[row]
            # Only blocks that can still hold one of the nearest are read, and neighbouring ones in one piece.
            open_ = np.concatenate([[False], bound >= reach, [False]])
            edges = np.flatnonzero(open_[1:] != open_[:-1])
            start = self.start[row]
            lo, hi = start[:, edges[::2]].ravel(), start[:, edges[1::2]].ravel()
            pieces = [slice(i, j) for i, j in zip(lo.tolist(), hi.tolist())]
            # Bincount takes several times as long if it has to convert the numbers itself.
            added = np.concatenate([self.weight[piece] for piece in pieces])
            added *= np.repeat(np.repeat(weight, len(edges) // 2), hi - lo)
            total += np.bincount(np.concatenate([self.example[piece] for piece in pieces], dtype=np.int64), added.astype(np.float64), len(total))
        near = np.flatnonzero(total >= reach)
        best = near[total[near] >= np.partition(total[near], -k)[-k] - 1e-6]
        best = best[np.lexsort((self.order[best], -np.round(total[best], 6)))[:k]]
        return best, np.clip(total[best], 0, 1)


def fit_examples(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
                 max_examples: int = MAX_EXAMPLES) -> Examples:
    """Index the labelled texts of ``docs``; word weights come from all of them.

    ``labels`` has the key and a label of 1 or 0; other labels and null texts are left
    out, and equal texts count once, with their commonest label. At most
    ``max_examples`` of them, chosen by a hash of the text, are used, so the index has a
    bounded number of examples. Without toxic examples every text gets a low score.

    Only keys and hashes are shuffled to choose the examples, whose bounded list then
    picks their texts out of the documents.
    """
    hashed = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))
    votes = hashed.drop("_text").join(labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_id"), F.col(label).alias("_label")), "_id")
    votes = votes.groupBy("_hash").agg(F.min("_id").alias("_id"), F.avg("_label").alias("_mean"))
    chosen = votes.orderBy("_hash").limit(max_examples).select("_id", "_hash", (F.col("_mean") >= 0.5).cast("int").alias("_toxic"))
    examples = hashed.join(F.broadcast(chosen), ["_id", "_hash"]).select(F.col("_id").alias("_key"), "_hash", "_toxic", "_text").dropDuplicates(["_key"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, size, owner, hashes, n, _, _ in _word_counts(batch.column(3)):
                cuts = np.searchsorted(owner, np.arange(size + 1))
                packed = [[a[lo:hi].tobytes() for lo, hi in zip(cuts, cuts[1:])] for a in (hashes, n.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()).slice(at, size), *[batch.column(i).slice(at, size) for i in (1, 2)],
                                                  *[pa.array(p, pa.binary()) for p in packed]], ["key", "hash", "toxic", "words", "n"])

    packed = stored(examples.mapInArrow(pack, "key long, hash long, toxic int, words binary, n binary"), "toxicity-examples")

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(_unpacked(batch.column(3), np.int64)))], ["word"])

    words = packed.mapInArrow(distinct, "word long").distinct().toArrow()
    vocabulary = np.sort(words["word"].to_numpy().view(np.uint64))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for _, _, _, found, _, _, _ in _word_counts(batch.column(0)):
                word, known = places(vocabulary, found)
                total += np.bincount(word[known], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "n"])

    df = docs.select(text).mapInArrow(frequencies, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(len(vocabulary) + 1)
    seen[df["word"].to_numpy()] = df["n"].to_numpy()
    texts, seen[-1] = seen[-1], 0
    rarity = np.log((1 + texts) / (1 + seen)) + 1

    # One task builds the index of the bounded examples, so that the driver only passes it on.
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = vars(_index(list(batches), vocabulary, rarity))
        for name in list(index):
            values = np.asarray(index.pop(name))
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([values.dtype.str]), pa.array([values.tobytes()], pa.binary())], ["name", "type", "data"])

    parts = packed.coalesce(1).mapInArrow(build, "name string, type string, data binary").toArrow()
    arrays = {name: np.frombuffer(chunk.buffers()[2], kind, data.size // np.dtype(kind).itemsize, chunk_at)
              for name, kind, (chunk, chunk_at, data) in zip(parts["name"].to_pylist(), parts["type"].to_pylist(), _values(parts["data"]))}
    return Examples(**{**arrays, "prior": float(arrays["prior"][0])}) if arrays else _index([], vocabulary, rarity)


def _values(column: pa.ChunkedArray) -> Iterator[tuple[pa.Array, int, pa.Buffer]]:
    """Each value of a binary column with its array and where its bytes begin there, without a copy."""
    for chunk in column.chunks:
        offsets = np.frombuffer(chunk.buffers()[1], np.int32)
        for i in range(len(chunk)):
            yield chunk, int(offsets[chunk.offset + i]), chunk[i].as_buffer()


def _unpacked(packed: pa.Array, kind: type) -> np.ndarray:
    """The packed numbers of all rows, one after another."""
    first, end = np.frombuffer(packed.buffers()[1], np.int32)[[packed.offset, packed.offset + len(packed)]] if len(packed) else (0, 0)
    return np.frombuffer(packed.buffers()[2] or b"", np.uint8)[first:end].view(kind)


def _sums(places_: np.ndarray, values: Callable[[slice], np.ndarray], size: int) -> np.ndarray:
    """Sum of the values at each place, a part at a time, since whole arrays of doubles would fill the driver's memory."""
    total = np.zeros(size)
    for at in range(0, len(places_), PART):
        part = slice(at, at + PART)
        total += np.bincount(places_[part], values(part), minlength=size)
    return total


def _by_word(word: np.ndarray, example: np.ndarray, weight: np.ndarray, size: int) -> list[np.ndarray]:
    """The postings sorted by word, then example, a range of words at a time."""
    out, at, step = [np.empty_like(a) for a in (word, example, weight)], 0, size // 16 + 1
    for low in range(0, size, step):
        own = np.flatnonzero((word >= low) & (word < low + step))
        own = own[np.lexsort((example[own], word[own]))]
        for target, source in zip(out, (word, example, weight)):
            target[at:at + len(own)] = source[own]
        at += len(own)
    return out


def _index(packed: list[pa.RecordBatch], vocabulary: np.ndarray, rarity: np.ndarray) -> Examples:
    """The index of all examples, given by key, hash, label, and packed words and counts; empties the list on the way."""
    def numbers(column: int, kind: type, of: Callable[[pa.Array], np.ndarray] = lambda a: a.to_numpy(zero_copy_only=False)) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *[of(batch.column(column)).astype(kind, copy=False) for batch in packed]])

    ids, text_hash, toxic = (numbers(i, np.int64) for i in range(3))
    sizes = numbers(3, np.int64, lambda a: pc.binary_length(a).to_numpy(zero_copy_only=False) // 8)
    word = numbers(3, np.int32, lambda a: np.searchsorted(vocabulary, _unpacked(a, np.uint64)))
    counts = numbers(4, np.int32, lambda a: _unpacked(a, np.int32))
    packed.clear()
    example = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    among_toxic = _sums(word, lambda part: toxic[example[part]], len(vocabulary))
    lean = np.log2(2 + among_toxic / np.maximum(_sums(word, lambda part: toxic[example[part]] == 0, len(vocabulary)), 1))
    weight = counts.astype(np.float32)
    del counts
    np.log(weight, out=weight)
    weight += np.float32(1)
    weight *= (rarity[:-1] * lean).astype(np.float32)[word]
    weight /= np.sqrt(_sums(example, lambda part: weight[part]**2, len(ids))).astype(np.float32)[example]
    # Examples with the same heaviest word stand together, which keeps the highest weights of other blocks low.
    heaviest = np.full(len(ids), -1)
    top = np.zeros(len(ids), np.float32)
    np.maximum.at(top, example, weight)
    highest = np.flatnonzero(weight == top[example])
    heaviest[example[highest]] = word[highest]
    order = np.argsort(heaviest, kind="stable")
    place = np.empty(len(ids), np.min_scalar_type(max(len(ids), BLOCK)))  # the smallest type, since every worker holds all postings
    place[order] = np.arange(len(ids))
    example, ids, toxic, ties = place[example], ids[order], toxic[order], np.argsort(np.argsort(text_hash[order]))
    word, example, weight = _by_word(word, example, weight, len(vocabulary))
    prior = min((toxic.sum() + 0.5) / (len(ids) + 10), 0.49)
    first = np.searchsorted(word, np.arange(len(vocabulary) + 1)).astype(np.int32)
    common = np.sort(np.argsort(-np.diff(first), kind="stable")[:COMMON_WORDS])
    often = np.setdiff1d(np.flatnonzero(np.diff(first) > FEW), common)
    cuts = np.arange(0, len(ids) + BLOCK, BLOCK)
    start, block_max = np.zeros((len(often), len(cuts)), np.int32), np.zeros((len(often), len(cuts) - 1), np.float32)
    for i, w in enumerate(often):
        own = slice(first[w], first[w + 1])
        start[i] = first[w] + np.searchsorted(example[own], cuts)
        np.maximum.at(block_max[i], example[own] // BLOCK, weight[own])
    return Examples(vocabulary, rarity, lean, toxic, ids, ties, common, first, example, weight, often, start, block_max, float(prior))


def _begun(index: Examples, word: np.ndarray, n: np.ndarray, texts: list[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For texts given as row, places of known words and counts of others: row, places, weights and what common words add to cosines."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        some = [(row, places_, index.weights(word[places_], n[places_], unseen)) for row, places_, unseen in texts[at:at + TEXTS_AT_ONCE]]
        for (row, places_, weight), begun in zip(some, index.begin([(word[p], w) for _, p, w in some])):
            yield row, places_, weight, begun


def score_toxicity(docs: DataFrame, examples: Examples, text: str = "text", neighbours: int = 25) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``toxic_words`` and ``toxic_examples``.

    Each of the nearest examples votes with its cosine over its distance, so a copy of an
    example gets its label, and the share of toxic examples votes with 1, which keeps
    scores from few or distant examples near it. Null and empty texts get that share
    alone and no evidence. The evidence is the ids of up to three nearest toxic examples,
    and the words in common with them that are clearly commoner among toxic examples.
    Existing columns of these names are replaced.
    """
    kept = docs.drop("toxicity", "toxic_words", "toxic_examples")
    shared = docs.sparkSession.sparkContext.broadcast(examples)
    names, column = [*kept.columns, "toxicity", "toxic_words", "toxic_examples"], kept.columns.index(text)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            # Scored texts leave a run at a time, since Spark holds what it gets at once.
            for at, size, owner, hashes, n, one, words in _word_counts(batch.column(column)):
                score = np.full(size, index.prior)
                found: list[list[str]] = [[] for _ in range(size)]
                like: list[list[int]] = [[] for _ in range(size)]
                word, known = places(index.vocabulary, hashes)
                cuts = np.searchsorted(owner, np.arange(size + 1))
                shared_words = [(row, a + np.flatnonzero(known[a:b]), n[a:b][~known[a:b]]) for row, a, b in zip(range(size), cuts, cuts[1:])]
                for row, common, weight, begun in _begun(index, word, n, [s for s in shared_words if len(s[1])]):
                    best, near = index.nearest(word[common], weight, neighbours, begun)
                    votes = near / (1 - near + 1e-6)
                    score[row] = (votes @ index.toxic[best] + index.prior) / (votes.sum() + 1)
                    toxic = best[(index.toxic[best] == 1) & (near > 0)][:3]
                    like[row] = index.ids[toxic].tolist()
                    telling = common[index.lean[word[common]] >= 2] if len(toxic) else common[:0]
                    found[row] = [words.text(one[i]).decode(errors="replace") for i in telling if index.has(word[i], toxic)]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, size).columns, pa.array(score), pa.array(found, pa.list_(pa.string())), pa.array(like, pa.list_(pa.int64()))], names)

    return kept.mapInArrow(run, f"{fields}, toxicity double, toxic_words array<string>, toxic_examples array<bigint>")
