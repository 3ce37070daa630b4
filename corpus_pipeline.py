"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. Intermediate results are written as Parquet to the
shared directory, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import exact_dedup, packing, queries, secret_scan, simhash, toxicity
from starmart.llm.tasks import store
from starmart.llm.vocabularies import BYTE_BPE, vocabulary_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``docs`` and the labels in ``sf_dir``, then drop toxic documents."""
    return toxicity.train_toxicity(
        docs, queries.read_training_labels(spark, sf_dir)
    ).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the largest id."""
    return exact_dedup.drop_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` where the text changed."""
    return secret_scan.redact_secrets(docs, length_column="n_chars")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the position of each document chunk."""
    tokenizer_path = vocabulary_path(BYTE_BPE)
    return packing.explode_chunks(
        packing.pack_documents(docs, tokenizer_path, queries.END_OF_DOCUMENT_ID)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Null and empty texts count as duplicates of each other, so only one reaches packing. The same
    holds for duplicate rows. Null ids and extra columns pass through. Empty input gives empty output.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
