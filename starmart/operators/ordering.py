"""Row numbers and window functions that never put a whole table or key into one task.

The table is sorted into balanced range partitions (slices), so a hot key can span several of them.
Each partition computes a local result, which is combined with one summary row from each of the
neighbouring partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.functions.measures import zero_if_null
from starmart.scratch import materialize

_SLICE = "_slice"
_POSITION = "_position"


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend a consecutive, 1-based row number. ``order_by`` should leave no ties."""
    return SortedRows.of(df, order_by).numbered(output_col)


@dataclass(frozen=True)
class WindowScan:
    """A window function over a key's rows, decomposed so it can be computed per partition."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    descending: bool = False

    def apply(
        self, value: Column, partition_by: Sequence[str], order_by: str
    ) -> Column:
        """Apply the function to ``value``, over a partition's rows or the partition summaries."""
        direction = F.desc if self.descending else F.asc
        return self.over(
            value, Window.partitionBy(*partition_by).orderBy(direction(order_by))
        )


def lag_scan(value: Column) -> WindowScan:
    """Build a scan for the previous row's value within a key; null on the key's first row."""
    return _offset_scan(value, F.lag, F.max_by)


def lead_scan(value: Column) -> WindowScan:
    """Build a scan for the next row's value within a key; null on the key's last row."""
    return _offset_scan(value, F.lead, F.min_by)


def _offset_scan(
    value: Column, offset_fn: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> WindowScan:
    # The struct distinguishes an adjacent row's null value from no adjacent row in the partition.
    return WindowScan(
        F.struct(value.alias("value")),
        over=lambda wrapped, window: offset_fn(wrapped).over(window),
        summarise=lambda wrapped: boundary_agg(wrapped, _POSITION),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def row_number_scan() -> WindowScan:
    """Build a scan for the 1-based row number within a key."""
    return WindowScan(
        F.lit(1),
        over=lambda row_count, window: F.sum(row_count).over(_preceding_frame(window)),
        summarise=F.sum,
        combine=lambda local, carry: zero_if_null(local) + zero_if_null(carry) + 1,
    )


def min_following_scan(value: Column) -> WindowScan:
    """Build a scan for the minimum over a key's following rows; null on the key's last row."""
    return WindowScan(
        value,
        over=lambda values, window: F.min(values).over(_preceding_frame(window)),
        summarise=F.min,
        combine=F.least,
        descending=True,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SortedRows:
    """A table sorted by an optional key and sort columns, stored as balanced range partitions."""

    sliced: DataFrame
    key: str | None
    slice_count: int
    # Each partition's boundary keys, the only ones that can span partitions; None for one partition.
    edge_keys: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[Column | str], key: str | None = None
    ) -> SortedRows:
        """Sort and materialize ``df``. Range bounds are sampled, so they must be fixed before use."""
        sort_cols = [key, *order_by] if key else order_by
        sorted_df = materialize(
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn(_SLICE, F.spark_partition_id())
            .withColumn(_POSITION, F.monotonically_increasing_id()),
            "sorted",
        )
        partition_stats = sorted(
            sorted_df.groupBy(_SLICE).agg(F.min(_POSITION), F.count("*")).collect()
        )
        offsets = [0] * (partition_stats[-1][_SLICE] + 1 if partition_stats else 1)
        start = 1
        for partition_id, first_id, row_count in partition_stats:
            offsets[partition_id] = start - first_id
            start += row_count
        offset_expr = F.expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE}]"
        )

        edge_keys = None
        if key and len(partition_stats) > 1:
            key_bounds = sorted_df.groupBy(_SLICE).agg(
                F.array(F.min(key), F.max(key)).alias("ends")
            )
            edge_keys = key_bounds.select(F.explode("ends").alias(key))
        numbered_df = sorted_df.withColumn(_POSITION, F.col(_POSITION) + offset_expr)
        return cls(numbered_df, key, len(offsets), edge_keys)

    def scan(self, **scans: WindowScan) -> SortedRows:
        """Add one column per scan, computed over all rows of each key. Keys must not be null."""
        if self.key is None:
            raise ValueError("Scans need rows that were sorted with a key")
        partition_cols = [self.key, _SLICE]
        local = {
            name: scan.apply(scan.value, partition_cols, _POSITION)
            for name, scan in scans.items()
        }
        df = self.sliced.repartitionById(self.slice_count, _SLICE)
        carry = dict.fromkeys(scans, F.lit(None))
        if self.edge_keys is not None:
            df = df.join(F.broadcast(self._carried(scans)), partition_cols, "left")
            carry = {name: F.col(f"_far_{name}") for name in scans}
        scan_cols = [
            scan.combine(local[name], carry[name]).alias(name)
            for name, scan in scans.items()
        ]
        return replace(self, sliced=df.select(*self.sliced.columns, *scan_cols))

    def _carried(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Compute boundary keys' carry-over from other partitions: at most two rows per partition."""
        summaries = (
            self.sliced.join(F.broadcast(self.edge_keys), self.key, "left_semi")
            .groupBy(self.key, _SLICE)
            .agg(
                *(
                    scan.summarise(scan.value).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        carry_cols = [
            scan.apply(F.col(name), [self.key], _SLICE).alias(f"_far_{name}")
            for name, scan in scans.items()
        ]
        return summaries.select(self.key, _SLICE, *carry_cols)

    def where(self, condition: Column) -> SortedRows:
        """Filter rows for further scans without re-sorting. Row numbers are preserved."""
        return replace(self, sliced=self.sliced.where(condition))

    def rows(self) -> DataFrame:
        """Return the table, including any columns added by scans."""
        return self.sliced.drop(_SLICE, _POSITION)

    def numbered(self, output_col: str) -> DataFrame:
        """Return ``rows`` with the global, 1-based row number as the first column."""
        return self.sliced.select(
            F.col(_POSITION).alias(output_col), *self.rows().columns
        )
