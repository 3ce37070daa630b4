"""Product affinity (market basket) analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join, keep_matched
from starmart.plans import entities
from starmart.scratch import materialize
from starmart.sources.raw import RawSources


def get_transacted_products(raw: RawSources, only: Column | None = None) -> DataFrame:
    """Return the account owner's ``customer_id`` and the ``product_id`` per booked transaction."""
    transactions = raw.transactions if only is None else raw.transactions.where(only)
    owners = entities.accounts(raw).select("account_id", "customer_id")
    return skew_join(transactions, owners, "account_id").select(
        "customer_id", "product_id"
    )


def baskets(customer_products: DataFrame, raw: RawSources) -> DataFrame:
    """Build each known customer's sorted ``basket`` of known products, bounded by catalogue size."""
    return (
        keep_matched(customer_products, raw.products, "product_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
        .join(entities.get_customer_ids(raw), "customer_id")
    )


def count_product_cooccurrences(basket_counts: DataFrame) -> DataFrame:
    """Count ``users`` for each product pair with ``product_a <= product_b``.

    Expects one row per distinct basket with its customer ``count``. Pairs are aggregated map-side,
    so each task shuffles at most one row per product pair in the catalogue.
    """
    basket_suffix = F.slice("basket", F.col("at") + 1, F.size("basket"))
    return (
        basket_counts.select("*", F.posexplode("basket").alias("at", "product_a"))
        .withColumn("product_b", F.explode(basket_suffix))
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("users"))
    )


def compute_product_lift(raw: RawSources) -> DataFrame:
    """Compute lift per product pair: observed co-occurrence over that expected under independence."""
    loans = raw.loans.where("approved").select("customer_id", "product_id")
    customer_products = get_transacted_products(raw).unionByName(loans)
    basket_counts = materialize(
        baskets(customer_products, raw).groupBy("basket").count(), "baskets"
    )
    total_customers = basket_counts.agg(F.sum("count")).scalar()

    cooccurrences = count_product_cooccurrences(basket_counts)
    is_pair = F.col("product_a") < F.col("product_b")
    product_counts = cooccurrences.where(~is_pair).select("product_a", "users")
    count_a = F.col("customers_a")
    count_b = F.col("customers_b")
    count_both = F.col("customers_both")
    return (
        cooccurrences.where(is_pair)
        .withColumnRenamed("users", "customers_both")
        .join(product_counts.toDF("product_a", "customers_a"), "product_a")
        .join(product_counts.toDF("product_b", "customers_b"), "product_b")
        .select("product_a", "product_b", count_a, count_b, count_both)
        .withColumn(
            "lift",
            count_both.cast("double")
            * total_customers
            / (count_a.cast("double") * count_b),
        )
    )


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products that customers use together, for cross-selling."""
    return compute_product_lift(RawSources.from_parquet(spark, source_dir))
