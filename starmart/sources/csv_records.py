"""Parallel reader for large CSV files with multiline records.

A task that starts mid-file can't tell whether it is inside a quoted field. That depends only on
the number of preceding lines with an odd number of quotes, so each file block carries a single
count forward to later blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.csv_fields import (
    split_raw_fields,
    split_fields,
    has_unbalanced_quotes,
    unquote,
)
from starmart.functions.measures import zero_if_null
from starmart.scratch import materialize

FILE_POSITION = "_place"


def file_position() -> Column:
    """Return a sort key of file path and position in the file. Use directly on a file scan."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )


def has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field."""
    return (
        not spark.read.text(path).where(has_unbalanced_quotes(F.col("value"))).isEmpty()
    )


def read_multiline_csv(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    """Read records as string columns plus ``FILE_POSITION``. Unquoted empty fields are null."""
    text = F.col("value")
    fields = split_raw_fields(F.col("value"))

    def raise_parse_error(reason: str) -> Column:
        return F.raise_error(
            F.concat(F.lit(f"{reason} in {path}: "), F.left(text, F.lit(200)))
        )

    matches_header = split_fields(F.lower(text)) == F.lit(
        [name.lower() for name in names]
    )
    is_data = F.when(~F.col("is_header"), text != "").when(matches_header, False)
    valid_fields = F.when(F.array_size(fields) == len(names), fields)
    records = (
        _read_records(spark, path)
        .withColumn("value", F.regexp_replace(text, r"\r\z", ""))
        .where(is_data.otherwise(raise_parse_error("Unexpected header")))
        .select(
            FILE_POSITION,
            valid_fields.otherwise(raise_parse_error("MALFORMED record")).alias(
                "fields"
            ),
        )
    )
    values = (
        unquote(F.nullif(F.col("fields")[i], F.lit(""))) for i in range(len(names))
    )
    return materialize(
        records.select(FILE_POSITION, *values).toDF(FILE_POSITION, *names), "records"
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's raw text as ``value``, reassembling multiline records.

    A line with unbalanced quotes toggles the quote state, so a multiline record runs from one such
    line to the next.
    """
    raw_lines = spark.read.text(path, lineSep="\n").withColumn(
        FILE_POSITION, file_position()
    )
    quote_toggle = has_unbalanced_quotes(F.col("value")).cast("int").alias("toggle")
    lines = materialize(
        raw_lines.select(f"{FILE_POSITION}.*", "value", quote_toggle), "lines"
    )

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_toggles = lines.groupBy("file", "block").agg(F.sum("toggle").alias("own"))
    prefix_sums = block_toggles.withColumn(
        "carried", zero_if_null(F.sum("own").over(preceding_window))
    )
    block_window = Window.partitionBy("file", "block").orderBy("line")
    annotated_lines = lines.join(prefix_sums, ["file", "block"]).select(
        F.struct("file", "block", "line").alias(FILE_POSITION),
        "value",
        ((F.col("block") == 0) & (F.row_number().over(block_window) == 1)).alias(
            "is_header"
        ),
        "toggle",
        (F.col("carried") + F.sum("toggle").over(block_window)).alias("toggles"),
    )

    is_fragment = (F.col("toggle") == 1) | (F.col("toggles") % 2 == 1)
    fragments = F.sort_array(F.collect_list(F.struct(FILE_POSITION, "value")))["value"]
    reassembled = (
        annotated_lines.where(is_fragment)
        .groupBy(f"{FILE_POSITION}.file", F.expr("(toggles + 1) DIV 2"))
        .agg(
            F.min(FILE_POSITION).alias(FILE_POSITION),
            F.array_join(fragments, "\n").alias("value"),
            F.bool_or("is_header").alias("is_header"),
        )
        .select(FILE_POSITION, "value", "is_header")
    )
    return (
        annotated_lines.where(~is_fragment)
        .select(*reassembled.columns)
        .union(reassembled)
    )
