"""Helpers for the document schema shared by all operators: ``doc_id`` and ``text``.

Both columns are nullable and may contain duplicates. Null text is treated as an empty string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join


def text() -> Column:
    """Return the text column with malformed UTF-8 replaced so that Python can decode it."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def text_bytes() -> Column:
    """Return the text column as raw bytes."""
    return F.coalesce("text", F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    # Keep the hash nullable to match a stored key's schema, avoiding a cast and shuffle on join.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash"))


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in ``row`` to avoid name clashes."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` is in ``decisions``, retaining one row per key marked ``kept``.

    The corpus is shuffled once, or not at all if ``decisions`` is within the broadcast threshold.
    """
    keyed_docs = wrap_with_key(docs)
    keep_keys = decisions.where("kept")
    result = keyed_docs.join(decisions, "key", "left_anti")
    if not keep_keys.isEmpty():
        result = result.union(
            skew_join(keyed_docs, keep_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return result.select("row.*")
