"""Fuzzy matching of strings at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(
    df: DataFrame, id_column: str, block_column: str, text_column: str
) -> DataFrame:
    """Return id pairs ``a``, ``b`` of rows in the same block whose texts have edit distance 1.

    An edit inserts, deletes or substitutes a character. Texts must be unique within a block. Each
    pair is returned once. ``df`` is read several times, so it should be materialized.

    This is the deletion-neighbourhood method of Bocek, Hunt and Stiller (2007). Two texts differ
    by a substitution if they are equal after deleting the same position from both, and by an
    insertion if a deletion from one gives the other. Only matching rows are therefore joined,
    regardless of block size.
    """
    rows = df.select(id_column, block_column, text_column).toDF("id", "block", "text")
    deletion_variants = (
        rows.where(F.length("text") > 0)
        .withColumn("gap", F.explode(F.sequence(F.lit(1), F.length("text"))))
        .withColumn("rest", F.overlay("text", F.lit(""), "gap", F.lit(1)))
        .select("id", "gap", F.xxhash64("block", "rest").alias("signature"))
    )
    originals = rows.select(
        F.col("id").alias("b"), F.xxhash64("block", "text").alias("signature")
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, so it might broadcast these.
    left = deletion_variants.withColumnRenamed("id", "a").hint("merge")
    right = deletion_variants.withColumnRenamed("id", "b")
    substitutions = left.join(right, ["signature", "gap"]).where(
        F.col("a") < F.col("b")
    )
    insertions = left.join(originals, "signature")
    candidates = (
        substitutions.select("a", "b").union(insertions.select("a", "b")).distinct()
    )
    # Verify candidates against the original texts to rule out hash collisions.
    return (
        candidates.join(rows.toDF("a", "block_a", "text_a"), "a")
        .join(rows.toDF("b", "block_b", "text_b"), "b")
        .where(
            (F.col("block_a") == F.col("block_b"))
            & (F.levenshtein("text_a", "text_b", 1) == 1)
        )
        .select("a", "b")
    )
