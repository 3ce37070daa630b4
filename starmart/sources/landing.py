"""Parsing and validation of raw CSV files landed as one row per line."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.csv_fields import matches, split_fields
from starmart.functions.measures import zero_if_null
from starmart.operators.joins import skew_join
from starmart.schemas import FEEDS, LANDING_LINE, TRANSACTION
from starmart.scratch import materialize, output_path
from starmart.sources.parquet import read_source, write_parquet

HEADER_LINE = 1

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_AMOUNT_PATTERN = r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"
_BOOLEAN_PATTERN = r"(?i:true|false)"
_TYPE_PATTERNS = {
    "date": _DATE_PATTERN,
    "decimal": _AMOUNT_PATTERN,
    "boolean": _BOOLEAN_PATTERN,
}
# Ordered from narrowest to widest; a column that matches none falls back to string.
_INFERRED_TYPES = {
    "boolean": _BOOLEAN_PATTERN,
    "bigint": r"-?[0-9]{1,18}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
}


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of all feeds from the landing table."""
    return read_source(spark, folder, "landing_lines", LANDING_LINE)


def _split_fields(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add a ``fields`` array, which is null if the quoting is malformed."""
    line_text = F.col("line_text")
    return lines.where(line_text != "").withColumn("fields", split_fields(line_text))


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse the transactions feed, adding typed columns and a ``problem`` to each data line.

    ``problem`` names the first failed validation rule: 'shape', 'id', 'date', 'amount' or
    'flag'. Invalid lines have null in all typed columns. Blank lines and headers are skipped.
    """
    data_lines = lines.where(
        (F.col("feed") == "transactions") & (F.col("line_no") > HEADER_LINE)
    )
    raw_values = {
        name: F.nullif(F.get("fields", i), F.lit(""))
        for i, name in enumerate(TRANSACTION)
    }
    problem = (
        F.when(~F.array_size("fields").eqNullSafe(len(TRANSACTION)), "shape")
        .when(raw_values["transaction_id"].isNull(), "id")
        .when(_strict_cast(raw_values["txn_date"], "date").isNull(), "date")
        .when(~matches(raw_values["amount"], _AMOUNT_PATTERN), "amount")
        .when(~matches(raw_values["is_fraud_flag"], _BOOLEAN_PATTERN), "flag")
    )
    typed_columns = [
        F.when(F.col("problem").isNull(), raw_values[name].try_cast(dtype)).alias(name)
        for name, dtype in TRANSACTION.items()
    ]
    validated = _split_fields(data_lines).withColumn("problem", problem)
    return validated.select(*lines.columns, *typed_columns, "problem")


def parse_by_header(
    lines: DataFrame, feed: str, required: Collection[str]
) -> DataFrame:
    """Add typed columns to a feed's data lines, resolving positions from each file's header.

    ``problem`` is 'header' if a column is missing or duplicated in the header, 'malformed' if the
    line violates the schema or leaves a ``required`` column empty, and otherwise null. Invalid
    lines have null in all typed columns.
    """
    columns = FEEDS[feed]
    headers = _split_fields(lines.where(F.col("line_no") == HEADER_LINE))
    is_valid_header = F.forall(
        F.lit(list(columns)),
        lambda name: F.size("fields") - F.size(F.array_remove("fields", name)) == 1,
    )
    positions = F.array(
        *(F.array_position("fields", name).cast("int") for name in columns)
    )
    layouts = headers.where(is_valid_header).select(
        "file_name", positions, F.size("fields")
    )
    data_lines = lines.where((F.col("feed") == feed) & (F.col("line_no") > HEADER_LINE))
    joined = skew_join(
        data_lines, layouts.toDF("file_name", "places", "width"), "file_name", "left"
    )

    cells = F.transform(
        "places", lambda pos: F.nullif(F.get("fields", pos - 1), F.lit(""))
    )
    raw_values = {name: F.col("cells")[i] for i, name in enumerate(columns)}
    violations = [
        F.isnull(name) & (raw_values[name].isNotNull() | (name in required))
        for name in columns
    ]
    is_malformed = reduce(
        or_, violations, ~F.array_size("fields").eqNullSafe(F.col("width"))
    )
    problem = F.when(F.isnull("places"), "header").when(is_malformed, "malformed")
    typed_columns = [
        F.when(F.isnull("problem"), F.col(name)).alias(name) for name in columns
    ]
    return (
        _split_fields(joined)
        .withColumn("cells", cells)
        .withColumns(
            {
                name: _strict_cast(raw_values[name], dtype)
                for name, dtype in columns.items()
            }
        )
        .withColumn("problem", problem)
        .select(*lines.columns, *typed_columns, "problem")
    )


def _strict_cast(text: Column, dtype: str) -> Column:
    """Cast a string to ``dtype``, returning null unless it matches the type's expected format."""
    pattern = _TYPE_PATTERNS.get(dtype.partition("(")[0])
    return F.when(matches(text, pattern), text.try_cast(dtype)) if pattern else text


def infer_columns(lines: DataFrame) -> DataFrame:
    """Infer each file's schema from its header and all lines with the same field count.

    Values are aggregated by file, field count and position before they are joined to the header,
    so the size of the join is independent of file size.
    """
    join_keys = ["file_name", "width", "position"]
    cells = _split_fields(lines).select(
        "file_name",
        "line_no",
        F.array_size("fields").alias("width"),
        F.posexplode_outer("fields").alias("position", "cell"),
    )
    cell = F.col("cell")
    header_cells = cells.where((F.col("line_no") == HEADER_LINE) & cell.isNotNull())
    column_stats = (
        cells.where((F.col("line_no") > HEADER_LINE) & (cell != ""))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("filled_values"),
            _infer_narrowest_type(cell).alias("inferred_type"),
        )
    )
    return header_cells.join(column_stats, join_keys, "left").select(
        "file_name",
        (F.col("position") + 1).alias("column_no"),
        cell.alias("column_name"),
        zero_if_null("filled_values").alias("filled_values"),
        "inferred_type",
    )


def _infer_narrowest_type(cell: Column) -> Column:
    candidates = [
        F.when(F.bool_and(matches(cell, pattern)), dtype)
        for dtype, pattern in _INFERRED_TYPES.items()
    ]
    return F.coalesce(*candidates, F.lit("string"))


def csv_scan_typed(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Parse landed transaction files against their schema and quarantine invalid lines.

    Invalid lines are written under ``target_dir`` with their file, line number, text and problem.
    """
    parsed = parse_transactions(read_landing_lines(spark, source_dir))
    is_invalid = F.col("problem").isNotNull()
    parsed = materialize(
        parsed.withColumn("line_text", F.when(is_invalid, F.col("line_text")))
    )
    rejects = parsed.where(is_invalid).select(
        "line_id", "file_name", "line_no", "line_text", "problem"
    )
    write_parquet(rejects, output_path(spark, target_dir, "quarantine_lines"))
    return parsed.select("line_id", *TRANSACTION, "problem")


def csv_scan_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer the column names and types of every landed file."""
    return infer_columns(read_landing_lines(spark, source_dir))
