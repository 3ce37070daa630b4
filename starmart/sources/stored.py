"""Parquet tables updated through atomic, numbered loads.

Plain Parquet can't replace files that a job is reading or publish a write atomically. Each change
is therefore written to a new folder, followed by a small commit file that lists the active folders
of each partition. A job that fails before committing leaves the table unchanged, and replaying a
committed load is a no-op. Files are immutable. A table supports only one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import keep_new_rows
from starmart.schemas import Columns, conform_to_schema, to_ddl
from starmart.sources import files
from starmart.sources.parquet import COMPRESSION

# A partition is compacted once appends have spread it over more than this many folders.
MAX_FOLDERS = 16


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column name and a SQL expression that yields a number or path-safe string."""

    name: str
    expression: str
    # Whether a write can span multiple partitions, in which case rows are rebalanced first.
    mixed: bool = True

    @property
    def value(self) -> Column:
        return F.expr(self.expression)

    def of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {str(row[0]) for row in rows.select(self.value).distinct().collect()}


UNPARTITIONED = PartitionSpec("part", "0", mixed=False)


def partition_by_month(column: str) -> PartitionSpec:
    """Partition by the calendar month of a non-null date or timestamp column."""
    return PartitionSpec("year_month", f"year({column}) * 100 + month({column})")


def partition_by_year(column: str) -> PartitionSpec:
    """Partition by the year of a non-null date or timestamp column."""
    return PartitionSpec("calendar_year", f"year({column})")


@dataclass(frozen=True)
class _Commit:
    layout: str
    number: int = 0
    last_load: int | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_load_folders: list[str] = field(default_factory=list)


class PartitionedTable:
    """A partitioned table at ``path``. Loads must be applied in load number order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partitioning: PartitionSpec = UNPARTITIONED,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partitioning = partitioning
        self._commits = files.join(path, "commits")
        self._known: _Commit | None = None
        self._written: set[str] = set()

    def last_load(self) -> int | None:
        """Return the number of the latest committed load, if any."""
        return self._latest().last_load

    def has_load(self, load_no: int | None) -> bool:
        """Check if this load or a later one is committed. None denotes an unnumbered change."""
        last_load = self.last_load()
        return load_no is not None and last_load is not None and load_no <= last_load

    def folders(self) -> dict[str, list[str]]:
        """Return the active folders of each partition."""
        return {
            partition: [files.join(self.path, folder) for folder in folders]
            for partition, folders in self._latest().folders.items()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later loads."""
        active = self._latest().folders
        selected = active if partitions is None else active.keys() & set(partitions)
        return self._open(
            [folder for partition in sorted(selected) for folder in active[partition]]
        )

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to. The result may include other partitions."""
        return self.read(
            self.partitioning.of(rows) if len(self.folders()) > 1 else None
        )

    def read_last_load(self) -> DataFrame:
        """Read the rows written by the latest load."""
        return self._open(self._latest().last_load_folders)

    def append(self, rows: DataFrame, load_no: int, shuffled: bool = False) -> None:
        """Append rows. See ``replace`` for the meaning of ``shuffled``."""
        self.replace(rows, load_no, partitions=(), shuffled=shuffled)

    def insert_new(self, rows: DataFrame, key: str, load_no: int) -> None:
        """Insert rows whose key is not in the table yet. Rows sharing a key must be identical."""
        if not self.has_load(load_no):
            self.append(keep_new_rows(rows, self.read_near(rows), key), load_no)

    def revise(self, old: DataFrame, new: DataFrame, key: str, load_no: int) -> None:
        """Replace the existing rows ``old`` with ``new`` in a table with a unique key.

        Only partitions with updated or deleted rows are rewritten. The others are appended to.
        """
        if self.has_load(load_no):
            return
        old = conform_to_schema(old, self.columns)
        new = conform_to_schema(new, self.columns)
        stale_rows = old.subtract(new)
        affected_partitions = self.partitioning.of(stale_rows)
        unchanged_rows = self.read(affected_partitions).join(
            stale_rows, key, "left_anti"
        )
        self.replace(
            unchanged_rows.unionByName(new.subtract(old)), load_no, affected_partitions
        )

    def replace(
        self,
        rows: DataFrame,
        load_no: int | None,
        partitions: Collection[str],
        shuffled: bool = False,
    ) -> None:
        """Atomically truncate the given partitions and append the rows.

        Set ``shuffled`` if the rows are already evenly distributed across tasks. This avoids
        another shuffle, at the cost of one file per task in each partition.
        """
        if not self.has_load(load_no):
            active = self._latest().folders
            replaced_folders = {
                folder for key in partitions for folder in active.get(key, [])
            }
            self._commit(rows, load_no, replaced_folders, shuffled)
            self.compact()

    def compact(self, max_folders: int | None = None) -> None:
        """Merge the small folders of fragmented partitions. Runs after every change."""
        limit = max_folders or MAX_FOLDERS
        fragmented = [
            folders
            for folders in self._latest().folders.values()
            if len(folders) > limit
        ]
        if to_merge := [
            folder for folders in fragmented for folder in self._worth_merging(folders)
        ]:
            self._commit(self._open(to_merge), None, set(to_merge))

    def superseded(self) -> list[str]:
        """List folders that only readers of older snapshots may need. Call only between loads."""
        latest = self._latest()
        data_dir = files.join(self.path, "data")
        in_use = set(latest.last_load_folders).union(*latest.folders.values())
        return [
            files.join(data_dir, write_dir, partition)
            for write_dir in files.list_names(self.spark, data_dir)
            for partition in files.list_names(
                self.spark, files.join(data_dir, write_dir)
            )
            if f"data/{write_dir}/{partition}" not in in_use
        ]

    def clear_superseded(self) -> None:
        """Delete the superseded folders written by this instance, keeping those of other runs."""
        for folder in self._written.intersection(self.superseded()):
            files.remove_tree(self.spark, folder)
            self._written.remove(folder)

    def _worth_merging(self, folders: Sequence[str]) -> list[str]:
        """Select the folders to compact.

        The largest folder is excluded while it exceeds the rest combined and more than two
        remain, so that old rows are rarely rewritten.
        """
        sizes = {
            name: files.size(self.spark, files.join(self.path, name))
            for name in folders
        }
        candidates = sorted(sizes, key=sizes.get)
        while len(candidates) > 2 and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates

    def _commit(
        self,
        rows: DataFrame,
        load_no: int | None,
        replaced_folders: Collection[str],
        shuffled: bool = False,
    ) -> None:
        """Write rows to new folders and commit them in place of ``replaced_folders``."""
        previous = self._latest()
        name = self.partitioning.name
        write_dir = f"data/{previous.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        target_path = files.join(self.path, write_dir)
        output_df = conform_to_schema(rows, self.columns).withColumn(
            name, self.partitioning.value
        )
        if self.partitioning.mixed and not shuffled:
            output_df = output_df.hint("rebalance", name)
        output_df.write.partitionBy(name).parquet(target_path, compression=COMPRESSION)
        new_folders = [
            f"{write_dir}/{folder}"
            for folder in files.list_names(self.spark, target_path)
        ]
        self._written.update(files.join(self.path, folder) for folder in new_folders)

        folders: dict[str, list[str]] = {}
        for folder in chain(*previous.folders.values(), new_folders):
            if folder not in replaced_folders:
                folders.setdefault(folder.rpartition("=")[2], []).append(folder)
        commit = dataclasses.replace(
            previous, number=previous.number + 1, folders=folders
        )
        if load_no is not None:
            commit = dataclasses.replace(
                commit, last_load=load_no, last_load_folders=new_folders
            )
        payload = json.dumps(dataclasses.asdict(commit))
        files.write_text_atomically(
            self.spark, self._commits, _commit_file_name(commit.number), payload
        )

    def _open(self, folders: Sequence[str]) -> DataFrame:
        if folders:
            paths = [files.join(self.path, folder) for folder in folders]
            return self.spark.read.schema(to_ddl(self.columns)).parquet(*paths)
        null_columns = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in self.columns.items()
        ]
        return self.spark.range(0).select(*null_columns).where(F.lit(False))

    def _latest(self) -> _Commit:
        """Return the latest commit, listing the log once and then only probing for newer ones."""
        if self._known is None:
            commit_files = files.list_names(self.spark, self._commits)
            empty_commit = _Commit(self.partitioning.expression)
            self._known = (
                self._read_commit(commit_files[-1]) if commit_files else empty_commit
            )
        while True:
            next_file = _commit_file_name(self._known.number + 1)
            if not files.exists(self.spark, files.join(self._commits, next_file)):
                return self._known
            self._known = self._read_commit(next_file)

    def _read_commit(self, name: str) -> _Commit:
        commit = _Commit(
            **json.loads(files.read_text(self.spark, files.join(self._commits, name)))
        )
        layout = self.partitioning.expression
        if commit.layout != layout:
            raise ValueError(
                f"{self.path} is partitioned by {commit.layout}, not by {layout}"
            )
        return commit


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"
