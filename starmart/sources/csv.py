"""Read and write UTF-8 CSV with a header row, round-tripping arbitrary text losslessly.

Fields are comma-separated, embedded quotes are doubled, whitespace is preserved, null is an empty
field, and a quoted value may span lines.
"""

import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import is_broadcastable
from starmart.schemas import Columns, to_ddl
from starmart.sources import files
from starmart.sources.csv_records import (
    FILE_POSITION,
    has_multiline_records,
    file_position,
    read_multiline_csv,
)

# Files above this size are split across tasks.
SMALL_FILE_BYTES = 16 << 20
# Small tables get fewer records per file so that they can still be read in parallel.
RECORDS_PER_FILE = 1_000_000
SMALL_TABLE_RECORDS_PER_FILE = 80_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty field as null unless nullValue is set to something else. That value
# must never occur in the data.
_NULL_SENTINEL = uuid.uuid4().hex


def write_csv(
    df: DataFrame,
    path: str,
    records_per_file: int | None = None,
    compressed: bool = False,
) -> None:
    """Write ``df`` as a folder of CSV files, overwriting the output of any previous run.

    If ``records_per_file`` is 0, each partition is written as one file with no size limit.
    ``compressed`` enables gzip, which needs no special handling on read.
    """
    if records_per_file is None:
        records_per_file = (
            SMALL_TABLE_RECORDS_PER_FILE if is_broadcastable(df) else RECORDS_PER_FILE
        )
    files.check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").options(
        **_DIALECT,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=records_per_file,
    ).csv(path, compression="gzip" if compressed else None)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Columns,
    keep_empty: Collection[str] = (),
    multiline: bool = True,
    null_words: Collection[str] = (),
    placed: bool = False,
) -> DataFrame:
    """Read CSV files with an explicit schema.

    A mismatched header or a value that cannot be cast fails the job instead of producing nulls.
    Empty fields and ``null_words``, such as 'NA', are read as null. In ``keep_empty`` columns, only
    unquoted empty fields are null.

    Large files are split across tasks without breaking records. Pass ``multiline=False`` to skip
    the scan for multiline records when no value contains a line break. ``placed`` adds the
    ``FILE_POSITION`` column.
    """
    raw_df = _read_fields(spark, path, list(columns), multiline)

    def cast_column(name: str) -> Column:
        field, dtype = F.col(name), columns[name]
        value = field
        if dtype != "string":
            error_msg = F.concat(
                F.lit(f"Column {name} holds a value that is no {dtype}: "), field
            )
            value = F.coalesce(field.try_cast(dtype), F.raise_error(error_msg))
        return F.when(~field.isin("", *null_words), value).alias(name)

    exprs = [name if name in keep_empty else cast_column(name) for name in columns]
    if placed:
        exprs.append(
            FILE_POSITION
            if FILE_POSITION in raw_df.columns
            else file_position().alias(FILE_POSITION)
        )
    return raw_df.select(*exprs)


def _read_fields(
    spark: SparkSession, path: str, names: list[str], multiline: bool
) -> DataFrame:
    """Read all fields as strings, using the custom reader for large multiline files.

    Spark's built-in reader cannot split files in multiline mode. Gzipped files are never
    splittable, so their size does not trigger a scan for multiline records.
    """
    sizes = files.file_sizes(spark, path, skip_suffixes=(".gz",))
    if multiline and any(size > SMALL_FILE_BYTES for size in sizes):
        if has_multiline_records(spark, path):
            return read_multiline_csv(spark, path, names)
        multiline = False
    return (
        spark.read.schema(to_ddl(dict.fromkeys(names, "string")))
        .options(**_DIALECT, multiLine=multiline, nullValue=_NULL_SENTINEL)
        .options(mode="FAILFAST", enforceSchema=False)
        .csv(path)
    )


def read_table_csv(
    spark: SparkSession, path: str, columns: Columns, **options
) -> DataFrame:
    """Read a table with ``read_csv``, preserving empty-string IDs so they work as join keys."""
    id_cols = [
        name
        for name, dtype in columns.items()
        if name.endswith("_id") and dtype == "string"
    ]
    return read_csv(spark, path, columns, keep_empty=id_cols, **options)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with schema inference, which costs an extra pass over the data."""
    return spark.read.options(**_DIALECT, multiLine=True, inferSchema=True).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the first file's header."""
    return spark.read.options(**_DIALECT).csv(path).columns
