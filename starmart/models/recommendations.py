"""Item-to-item product recommendations (Linden, Smith and York, 2003)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.analytics.products import (
    baskets,
    count_product_cooccurrences,
    get_transacted_products,
)
from starmart.operators.joins import skew_join
from starmart.operators.ordering import add_row_number
from starmart.operators.tables import union_all
from starmart.scratch import materialize
from starmart.sources.raw import RawSources

TRAINING_CUTOFF = date(2025, 1, 1)
TOP_K = 3

_PRODUCT_COLUMNS = ("product_id", "popularity")


def rank_products_by_popularity(
    cooccurrences: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every product with its ``users`` count and 1-based ``popularity`` rank."""
    user_counts = cooccurrences.where(F.col("product_a") == F.col("product_b")).select(
        "product_a", "users"
    )
    product_ids = products.select("product_id").distinct()
    product_usage = product_ids.join(
        user_counts.toDF("product_id", "users"), "product_id", "left"
    )
    return add_row_number(
        product_usage, [F.desc_nulls_last("users"), "product_id"], "popularity"
    )


def compute_cosine_similarities(
    cooccurrences: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Compute the ``cosine`` similarity of each ``used`` product to those it shares a user with.

    Each product is also paired with itself.
    """
    pair_counts = cooccurrences.toDF("used", "product_id", "both")
    reversed_pairs = pair_counts.where(F.col("used") != F.col("product_id")).select(
        "product_id", "used", "both"
    )
    user_counts = ranked_products.select("product_id", "users").toDF(
        "used", "own_users"
    )
    pairs = (
        pair_counts.union(reversed_pairs)
        .join(user_counts, "used")
        .join(ranked_products, "product_id")
    )
    cosine = F.col("both") / F.sqrt(F.col("own_users").cast("double") * F.col("users"))
    # Decimal sums are order-independent, so ties don't depend on the partitioning.
    return pairs.select(
        "used", *_PRODUCT_COLUMNS, cosine.cast("decimal(13,12)").alias("cosine")
    )


def recommend(
    raw: RawSources, learn_before: date = TRAINING_CUTOFF, top_k: int = TOP_K
) -> DataFrame:
    """Recommend the unused products most similar to each customer's, breaking ties by popularity.

    Each distinct basket is scored once. To scale to any catalogue size, candidates are limited to
    products that share a user with one in the basket, plus just enough of the most popular products
    to return ``top_k`` results.
    """
    usage = get_transacted_products(raw, only=F.col("txn_date") < learn_before)
    basket_id = F.unhex(F.sha2(F.to_json("basket"), 256))
    customers = materialize(
        baskets(usage, raw).withColumn("basket_id", basket_id), "baskets"
    )
    distinct_baskets = materialize(
        customers.groupBy("basket_id", "basket").count(), "distinct-baskets"
    )
    cooccurrences = materialize(
        count_product_cooccurrences(distinct_baskets), "overlap"
    )
    ranked_products = rank_products_by_popularity(cooccurrences, raw.products)

    basket_items = distinct_baskets.select(
        "basket_id", F.explode("basket").alias("used")
    )
    similar_candidates = skew_join(
        basket_items,
        materialize(
            compute_cosine_similarities(cooccurrences, ranked_products), "similar"
        ),
        "used",
    )
    top_ranks = F.explode(F.sequence(F.lit(1).cast("long"), F.size("basket") + top_k))
    fallback_ranks = distinct_baskets.select("basket_id", top_ranks.alias("popularity"))
    popular_candidates = skew_join(
        fallback_ranks, ranked_products.select(*_PRODUCT_COLUMNS), "popularity"
    )

    rank_window = Window.partitionBy("basket_id").orderBy(
        F.desc_nulls_last("score"), "popularity"
    )
    is_used = F.bool_or(F.col("used").eqNullSafe(F.col("product_id")))
    top_products = (
        union_all([similar_candidates, popular_candidates], fill_columns=True)
        .groupBy("basket_id", *_PRODUCT_COLUMNS)
        .agg(F.sum("cosine").alias("score"), is_used.alias("is_used"))
        .where(~F.col("is_used"))
        .select(
            "basket_id", F.row_number().over(rank_window).alias("place"), "product_id"
        )
        .where(F.col("place") <= top_k)
    )
    recommendations = skew_join(
        customers, materialize(top_products, "picks"), "basket_id"
    )
    return recommendations.select("customer_id", "place", "product_id")


def next_product_recommendation(
    spark: SparkSession, source_dir: str, learn_before: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend three products that each customer doesn't use yet, by collaborative filtering."""
    return recommend(RawSources.from_parquet(spark, source_dir), learn_before)
