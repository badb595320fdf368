"""A training corpus from raw documents: rejected, thinned out, pseudonymised, mixed and encoded.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept.
``run`` applies them in turn and writes every stage's documents, so a later stage never
repeats an earlier one's work and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhunt.llm import jaccard, mixing, pieces, pseudonyms, toxicity
from chainhunt.llm.queries import piece_model, pseudonym_key, toxicity_examples
from chainhunt.session import stored
from chainhunt.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are less like toxic labelled examples than like others."""
    examples = toxicity_examples(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, examples).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates: five-word shingles, similarity 0.8 or more."""
    groups = jaccard.near_duplicates(docs, words=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    texts = pseudonyms.pseudonymise(docs, pseudonym_key(spark)).select(docs.columns)
    return texts.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else texts


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents so that sources reach their shares of the corpus."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, packed, with their number and whether decoding gives the text back."""
    out = pieces.encode_texts(docs, piece_model(), exact="exact", keep=("doc_id", "source", "lang"))
    return out.select("doc_id", "source", "lang", "piece_ids", (F.length("piece_ids") / 4).cast("long").alias("n_tokens"), "exact")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
