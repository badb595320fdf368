"""Each operator applied to a folder of stored tables: functions of (spark, folder)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhunt.llm import (
    divergence, exact_search, graph_search, jaccard, licenses, mixing, pieces, pseudonyms, repeated_lines, secret_scan, toxicity)
from chainhunt.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return pieces.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text decoded from them, as counts and digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = pieces.encode_texts(docs, piece_model(), decoded="decoded")
    return out.select("doc_id", (F.length("piece_ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(joined(of("assign", "access", "hex")), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
                        F.size(of("entropy")).cast("long").alias("n_entropy"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that turns personal data into pseudonyms: the session's ``spark.chainhunt.pseudonymKey``.

    Without that setting, each run draws a key of its own, so its pseudonyms can't be undone
    and don't match those of other runs.
    """
    return spark.conf.get("spark.chainhunt.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced, and how much of each kind there was."""
    out = pseudonyms.pseudonymise(read_table(spark, folder, "documents"), pseudonym_key(spark))

    def count(kind: str) -> Column:
        return F.size(F.filter("personal", lambda p: p["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return out.select("doc_id", "text", *[count(kind) for kind in pseudonyms.PATTERNS], "lang", "source")


def fold(key: str, folds: int) -> Column:
    """A fixed fold of each row: the CRC-32 of the key's digits, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def toxicity_examples(docs: DataFrame, labels: DataFrame) -> toxicity.Examples:
    """Index of the labelled documents outside fold 0 of 5, which is held out."""
    known = labels.where((fold("doc_id", 5) != 0) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return toxicity.fit_examples(docs, known)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the words and examples that speak for it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    out = toxicity.score_toxicity(docs, toxicity_examples(docs, read_table(spark, folder, "labels")))
    return out.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                      (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_words", "toxic_examples")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to."""
    return jaccard.near_duplicates(read_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, found through graphs."""
    vectors = read_table(spark, folder, "embeddings")
    return graph_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def top_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest whole-number inner products of every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return exact_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = licenses.find_licenses(read_table(spark, folder, "documents"))
    return found.select("doc_id", "licenses", "license_sentences", "unknown_license", "source")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines every document loses because others repeat them, and a digest of what stays."""
    out = repeated_lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
