"""Helpers for running numpy and Arrow code in Spark tasks on size-limited batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

import starmart
from starmart.scratch import materialize, shared_folder
from starmart.sources import files

BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size if no limit is set."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if spark.sparkContext not in _shipped_contexts:
        # Keep the archive outside any scratch scope so executors added later can still fetch it.
        archive_path = files.join(
            shared_folder(spark), f"starmart-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, archive_path, _zip_package())
        spark.sparkContext.addPyFile(files.qualify_path(spark, archive_path))
        _shipped_contexts.add(spark.sparkContext)


def _zip_package() -> bytes:
    package_dir = Path(starmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def make_batch_udf(
    spark: SparkSession, function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorised UDF from a function that operates on Arrow arrays."""
    prepare(spark)
    return F.arrow_udf(lambda *arrays: function(*arrays), return_type)


def make_row_udf(
    spark: SparkSession, function: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a row-at-a-time function. Rows are transferred as Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return make_batch_udf(spark, apply_to_batch, return_type)


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function to each partition's iterator of Arrow batches."""
    prepare(df.sparkSession)
    return df.mapInArrow(function, schema)


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function to each Arrow batch. The function may return any number of rows."""
    return map_partitions(df, lambda batches: map(function, batches), schema)


def store(df: DataFrame, label: str) -> DataFrame:
    """``materialize`` a DataFrame and have Spark delete its shuffle files right after the write."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, True)
    try:
        return materialize(df, label)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type as a string for use in a DDL schema."""
    return df.schema[column].dataType.simpleString()
