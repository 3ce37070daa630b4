"""Shared streaming infrastructure: file sources, checkpointing and exactly-once micro-batches.

Rows can arrive months late and none may be dropped, so a watermark could never evict state. The
jobs therefore persist their state in tables, where it needs no executor memory and a batch writes
only what it changes. Each batch is committed under its batch ID, which makes replay after a
failure idempotent.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.tables import union_all
from starmart.schemas import POSTED_AT, RAW_TABLES, Columns, to_ddl, subset_schema
from starmart.scratch import scratch_scope
from starmart.sources import files
from starmart.sources.parquet import read_source, source_path

BACKFILL_BATCHES = 3

# By default Spark skips a new file whose modification time is a week behind the newest.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, folder: str, columns: Columns, **options
) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared schema.

    Options such as ``maxFilesPerTrigger`` are passed to Spark's file source.
    """
    return (
        spark.readStream.schema(to_ddl(columns))
        .options(**_NO_FILE_AGE_LIMIT | options)
        .parquet(folder)
    )


def build_transaction_sources(*columns: str) -> Mapping[str, Columns]:
    """Build a ``SOURCES`` mapping with only the given transaction columns and the posting time."""
    return {
        "raw_transactions": subset_schema(
            RAW_TABLES["raw_transactions"], *columns, POSTED_AT
        )
    }


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``."""

    # The input tables, in stream order, mapped to the columns that the job reads.
    SOURCES: Mapping[str, Columns]
    # Sources that others depend on. A backfill reads all their files in the first batch, so that
    # no row is buffered waiting for a match that is already available.
    READ_AHEAD: Collection[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return union_all(streams, fill_columns=True)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. It may be replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the query on the given streams, passing the options to ``trigger``."""
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._process_and_tidy)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**(trigger_options or {"processingTime": "1 minute"}))
            .start()
        )

    def _process_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def backfill(self, source_dir: str, num_batches: int = BACKFILL_BATCHES) -> None:
        """Stream the raw tables in place, in roughly ``num_batches`` batches of whole files.

        A rerun processes only new files. Source files must be immutable.
        """

        def read_stream(name: str, columns: Columns) -> DataFrame:
            num_files = len(
                read_source(self.spark, source_dir, name, columns).inputFiles()
            )
            # A glob pattern lets Spark stream a single file as well as a directory.
            pattern = source_path(source_dir, f"{{{name}}}")
            files_per_batch = max(
                (
                    num_files
                    if name in self.READ_AHEAD
                    else math.ceil(num_files / num_batches)
                ),
                1,
            )
            return read_parquet_stream(
                self.spark, pattern, columns, maxFilesPerTrigger=files_per_batch
            )

        self.catch_up(
            *(read_stream(name, columns) for name, columns in self.SOURCES.items())
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job's folder."""
        return files.join(self.folder, name)
