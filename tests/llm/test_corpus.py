"""Repeated lines, differences between sources and the trie of conversations, against plain counting."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from chainhunt.llm import conversation_trie, divergence, repeated_lines
from tests.llm.plain import divergence_of, kept_lines, trie_of


def test_repeated_lines_equal_plain_counting(spark):
    rng = random.Random(4)
    common = [f"Line {i} that many documents repeat, É as it is {i * 'x'}" for i in range(30)] + ["short line"]
    rows = [(i, "\n".join(rng.choice(("  ", "\t", "")) + rng.choice((str.upper, str, str.lower))(rng.choice(common)) + rng.choice((" \r", ""))
                          for _ in range(rng.randrange(6)))) for i in range(120)]
    rows += [(i, f"{common[0]}\nown line {i}\n\n{common[0]}\n") for i in range(120, 200)]  # one line in most documents
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, common[0]), (204, "word " * 50_000), (5, common[1]), (-3, common[2])]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, n_lines string").repartition(5)
    for batches in (2, 4, 7):
        got = repeated_lines.drop_repeated_lines(docs, batches=batches).collect()
        assert sorted((r.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in got) == sorted(kept_lines(rows)), batches
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_documents_without_key(spark):
    line = "the same long line in documents that have no key"
    docs = spark.createDataFrame([(None, line)] * 5 + [(None, f"{line}\nmore"), (7, line)], "doc_id long, text string")
    assert sorted(r.kept_text for r in repeated_lines.drop_repeated_lines(docs).collect()) == [""] * 5 + ["more", line]
    assert {r.kept_text for r in repeated_lines.drop_repeated_lines(docs.where("doc_id is null")).collect()} == {line, f"{line}\nmore"}


def test_divergence_equals_plain_counting(spark, monkeypatch):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        lang, source = rng.choice(("de", "en", "en", None)), rng.choice(("a", "b", "é", None, "ab"))
        names = [f"{c}{d}" for c in "abcdefgh" for d in "xyzü"] + (["only", "Here"] if source == "a" else [])
        rows.append((" ".join(rng.choice(names) + rng.choice((" ", "2", "-")) for _ in range(rng.randrange(40))), lang, source))
    rows += [(None, "en", "quiet"), ("", "fr", "alone"), ("rare words only", "fr", "b"), ("z" * 300_000, "de", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, term int").repartition(3)
    want = sorted(divergence_of(rows, min_docs=30, top=7))
    for cells in (divergence.BLOCK_CELLS, 60):  # the second makes many blocks
        monkeypatch.setattr(divergence, "BLOCK_CELLS", cells)
        assert sorted(map(tuple, divergence.source_divergence(docs, top=7).collect())) == want
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def conversations(rng):
    """Made-up chats that often begin alike, with ties, nulls and one long chat."""
    rows = []
    for c in range(150):
        for t in range(rng.randrange(5)):
            rows.append((c, rng.choice((t, t, None)), rng.choice(("user", None)), rng.choice(("hi", "Hello there", "", None))))
    return rows + [(200, t, "user", "again and again") for t in range(60)] + [(201, t, "user", "again and again") for t in range(45)]


@pytest.mark.parametrize("stretch", [1024, 7])
def test_trie_equals_plain_counting(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_trie, "STRETCH", stretch)
    monkeypatch.setattr(conversation_trie, "ID_BLOCK", 50)
    monkeypatch.setattr(conversation_trie, "HEAVY", 8)
    rows = conversations(random.Random(stretch))
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, depth int").repartition(6)
    chats = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        chats[c].append((role or "", text or ""))
    chats[999], chats[-1] = [], []  # without turns
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    got = conversation_trie.conversation_trie(conversation_trie.turn_hashes(df), ids)
    assert Counter(map(tuple, got.collect())) == Counter(trie_of(chats))
    nothing = conversation_trie.conversation_trie(conversation_trie.turn_hashes(df.limit(0)))
    assert nothing.count() == 0


def test_trie_of_conversations_without_turns(spark):
    turns = conversation_trie.turn_hashes(spark.createDataFrame([(None, 0, "user", "lost")], "conv_id long, turn long, role string, text string"))
    got = conversation_trie.conversation_trie(turns, spark.createDataFrame([(4,), (12,)], "conv_id long")).collect()
    assert [tuple(r) for r in got] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,12").hexdigest())]
