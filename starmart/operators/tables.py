"""Combining, counting and comparing whole tables."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(tables: Iterable[DataFrame], fill_columns: bool = False) -> DataFrame:
    """Append tables by column name, keeping repeats; optionally with nulls for absent columns."""
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=fill_columns), tables
    )


def union_labelled(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Append tables, each led by a column ``label`` that holds its name."""
    return union_all(
        df.select(F.lit(name).alias(label), "*") for name, df in tables.items()
    )


def side_by_side(*figures: DataFrame) -> DataFrame:
    """Merge one-row aggregates with different columns into a single row, without a join."""
    stacked = union_all(figures, fill_columns=True)
    return stacked.agg(*(F.max(name).alias(name) for name in stacked.columns))


def count_as(df: DataFrame, name: str) -> DataFrame:
    """The number of rows, as a one-row table."""
    return df.agg(F.count("*").alias(name))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``row_count`` of each table."""
    counts = {name: count_as(df, "row_count") for name, df in tables.items()}
    return union_labelled(counts, "table_name")


def compare_copies(source: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Count, per copy, the source's rows that it lacks and the rows that only it has.

    Rows are equal if all columns are, with null equal to null. Every table is read once.
    """
    tables = [source, *copies.values()]
    tagged = union_all(
        df.withColumn("_side", F.lit(side)) for side, df in enumerate(tables)
    )
    sides = [f"_rows_{side}" for side in range(len(tables))]
    counted = tagged.groupBy(*source.columns).agg(
        *(
            F.count_if(F.col("_side") == side).alias(name)
            for side, name in enumerate(sides)
        )
    )

    def rows_of(side: str, absent_from: str | None = None):
        rows = (
            F.col(side)
            if absent_from is None
            else F.when(F.col(absent_from) == 0, F.col(side))
        )
        return F.coalesce(F.sum(rows), F.lit(0))

    verdicts = [
        F.struct(
            F.lit(name).alias("copy_name"),
            rows_of(sides[0]).alias("source_rows"),
            rows_of(side).alias("copy_rows"),
            rows_of(sides[0], absent_from=side).alias("missing_rows"),
            rows_of(side, absent_from=sides[0]).alias("extra_rows"),
        )
        for name, side in zip(copies, sides[1:])
    ]
    return (
        counted.agg(F.array(*verdicts).alias("verdicts"))
        .select(F.inline("verdicts"))
        .withColumn(
            "identical", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)
        )
    )
