"""Parquet readers and writers."""

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import Columns, to_ddl
from starmart.sources import files

# Compresses IDs and amounts much better than Spark's default codec.
COMPRESSION = "zstd"


def source_path(folder: str, name: str) -> str:
    """Return the path of a source table, which may be a file or a directory."""
    return files.join(folder, f"{name}.parquet")


def read_source(
    spark: SparkSession, folder: str, name: str, columns: Columns
) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(to_ddl(columns)).parquet(source_path(folder, name))


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table at ``path`` and return a DataFrame that reads it back."""
    files.check_safe_to_overwrite(df.sparkSession, path)
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=COMPRESSION
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
