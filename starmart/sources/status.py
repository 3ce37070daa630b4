"""A status marker that records whether all tables in a folder come from one completed run.

Surrogate keys are not stable across runs, so mixing old and new tables would silently produce
incorrect results.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from starmart.sources import files

_STATUS_MARKER = "_STATUS"
_STARTED, _FINISHED = "started", "finished"


class IncompleteRunError(RuntimeError):
    """Raised when a folder's tables are being overwritten or the last run did not complete."""


@contextmanager
def rewriting(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> Iterator[None]:
    """Mark the folder as incomplete so that reads fail until the block has written all tables."""
    run_metadata = [uuid.uuid4().hex, *tables]
    files.write_text(
        spark, files.join(folder, _STATUS_MARKER), "\n".join([*run_metadata, _STARTED])
    )
    yield
    files.write_text(
        spark, files.join(folder, _STATUS_MARKER), "\n".join([*run_metadata, _FINISHED])
    )


@contextmanager
def reading(spark: SparkSession, folder: str) -> Iterator[None]:
    """Raise unless all tables that the block opens in the folder come from one completed run."""
    status_lines = _read_status_file(spark, folder)
    if status_lines[-1:] != [_FINISHED]:
        raise IncompleteRunError(
            f"The run that writes {folder} has not finished; wait, or repeat it"
        )
    yield
    if _read_status_file(spark, folder) != status_lines:
        raise IncompleteRunError(f"{folder} was being replaced while it was opened")


def table_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the table names of the folder's latest run, whether or not it completed."""
    return _read_status_file(spark, folder)[1:-1]


def _read_status_file(spark: SparkSession, folder: str) -> list[str]:
    path = files.join(folder, _STATUS_MARKER)
    return (
        files.read_text(spark, path).splitlines() if files.exists(spark, path) else []
    )
