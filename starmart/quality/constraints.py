"""Key and not-null constraints. Parquet enforces neither, so they are validated with queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import zero_if_null
from starmart.operators.tables import union_all, union_with_label
from starmart.plans.star import Star
from starmart.quality.checks import measure_orphans
from starmart.schemas import FACTS, POSTED_AT
from starmart.scratch import materialize, scratch_path
from starmart.session import map_concurrently
from starmart.sources.raw import RawSources

PRIMARY_KEYS = {
    "dim_customer": "customer_sk",
    "dim_branch": "branch_sk",
    "dim_product": "product_sk",
    "dim_account": "account_sk",
    "dim_date": "date_id",
    "fact_transactions": "transaction_id",
    "fact_loan_applications": "application_id",
}
NATURAL_KEYS = {
    "dim_customer": ["customer_id"],
    "dim_branch": ["branch_id"],
    "dim_product": ["product_id"],
    "dim_account": ["account_id"],
}

# Constraints the jobs rely on in each source: (unique key columns, other required columns).
SOURCE_KEYS = {
    "raw_branches": (["branch_id"], []),
    "raw_products": (["product_id"], []),
    "raw_customers": (["customer_id", POSTED_AT], ["record_date"]),
    "raw_accounts": (["account_id", POSTED_AT], []),
    "raw_transactions": (["transaction_id"], ["txn_date", POSTED_AT]),
    "raw_loan_applications": (["application_id"], ["app_date", POSTED_AT]),
}
NO_DUPLICATE_TABLES = {"raw_loan_applications"}


def count_null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return one row per column with its null count."""
    null_counts = df.agg(
        *(F.count_if(F.col(name).isNull()).alias(name) for name in columns)
    )
    violations_df = null_counts.unpivot([], columns, "columns", "violations")
    return violations_df.select(F.lit("not_null").alias("kind"), "*")


def repeats(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Count uniqueness violations: every row beyond the first for each key."""
    duplicate_counts = (
        df.groupBy(*key_columns)
        .count()
        .agg(zero_if_null(F.sum(F.col("count") - 1)).alias("rows"))
    )
    return _build_violation_row(duplicate_counts, "unique", key_columns, "rows")


def count_fk_violations(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count rows with a non-null foreign key that has no match in ``parent_df``."""
    orphan_counts = measure_orphans(df.dropna(subset=key), parent_df, key)
    return _build_violation_row(orphan_counts, "foreign_key", [key], "orphan_rows")


def _build_violation_row(
    metrics_df: DataFrame, kind: str, columns: list[str], count_column: str
) -> DataFrame:
    labels = F.lit(kind).alias("kind"), F.lit(",".join(columns)).alias("columns")
    return metrics_df.select(*labels, F.col(count_column).alias("violations"))


def check_star_constraints(spark: SparkSession, star: Star) -> DataFrame:
    """Validate each table's primary and natural keys, and the fact tables' foreign keys."""
    tables = star.tables()
    dimensions_by_key = {
        key: tables[name] for name, key in PRIMARY_KEYS.items() if name not in FACTS
    }

    def check_table(name: str) -> DataFrame:
        df, primary_key = tables[name], PRIMARY_KEYS[name]
        results = [
            count_null_violations(df, [primary_key, *NATURAL_KEYS.get(name, [])]),
            repeats(df, [primary_key]),
        ]
        if name in FACTS:
            foreign_keys = [
                column for column in df.columns if column in dimensions_by_key
            ]
            results += [
                count_fk_violations(df, dimensions_by_key[column], column)
                for column in foreign_keys
            ]
        return materialize(union_all(results), "constraints")

    return _combine_check_results(map_concurrently(spark, check_table, tables))


def check_source_constraints(spark: SparkSession, raw: RawSources) -> DataFrame:
    """Validate that required columns are non-null and keys are unique.

    Exact duplicate rows are allowed, except in ``NO_DUPLICATE_TABLES``.
    """

    def check_table(name: str) -> DataFrame:
        df, (key_columns, required_columns) = raw.table(name), SOURCE_KEYS[name]
        key_check_df = df if name in NO_DUPLICATE_TABLES else df.distinct()
        results = [
            count_null_violations(df, [*key_columns, *required_columns]),
            repeats(key_check_df, key_columns),
        ]
        return materialize(union_all(results), "constraints")

    return _combine_check_results(map_concurrently(spark, check_table, SOURCE_KEYS))


def _combine_check_results(results: dict[str, DataFrame]) -> DataFrame:
    return union_with_label(results, "table_name").withColumn(
        "passed", F.col("violations") == 0
    )


def dq_source_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that the raw tables satisfy the constraints that all other jobs rely on."""
    return check_source_constraints(spark, RawSources.from_parquet(spark, source_dir))


def dq_star_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema and count its not-null, unique and foreign key violations."""
    star = Star.build(spark, RawSources.from_parquet(spark, source_dir))
    return check_star_constraints(spark, star.store(scratch_path(spark, "warehouse")))
