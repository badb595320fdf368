"""Every stage of the corpus pipeline, on documents made up for this test."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_does_its_work(spark, tmp_path):
    rng = random.Random(3)

    def prose(n):
        return " ".join(f"w{rng.randrange(900)}" for _ in range(n))

    rude = ("grumblefoo", "snarkbar", "vexqux")
    texts = [f"{prose(40)} {' '.join(rude)}" if i % 4 == 0 else prose(60) for i in range(300)]
    copied = prose(80)
    texts += [copied, copied, f"{copied} end", "call a.b@mail.test now", None, "", "", "x " * 40_000]
    rows = [(i, t, None if i % 50 == 1 else "en", None if i % 9 == 1 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    folder, kept = str(tmp_path), {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.collect()
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    assert ids["toxicity"] == {i for i in range(len(texts)) if i >= 300 or i % 4}
    assert ids["toxicity"] - ids["near duplicates"] == {301, 302}
    assert ids["personal data"] == ids["near duplicates"]
    call = next(r for r in kept["personal data"] if r.doc_id == 303)
    assert "a.b@mail.test" not in call.text and call.n_chars == len(call.text)
    copies = [r.doc_id for r in kept["source mix"]]
    assert set(copies) <= ids["personal data"] and max(map(copies.count, set(copies))) == 2
    assert len(kept["piece encoding"]) == len(copies) and all(r.exact and r.n_tokens == len(r.piece_ids) // 4 for r in kept["piece encoding"])
