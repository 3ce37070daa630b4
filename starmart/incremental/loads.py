"""Split source history into date-based load windows for backfilling a table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import start_of
from starmart.schemas import POSTED_AT
from starmart.sources.raw import RawSources

QUARTER_STARTS = (date(2025, 7, 1), date(2025, 10, 1))


@dataclass(frozen=True)
class LoadWindow:
    """The posting date range ``[start, end)`` of one load. None leaves that side unbounded."""

    number: int
    start: date | None
    end: date | None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter a DataFrame to the rows posted within this window."""
        if self.start:
            df = df.where(F.col(POSTED_AT) >= start_of(self.start))
        if self.end:
            df = df.where(F.col(POSTED_AT) < start_of(self.end))
        return df

    def sources(self, raw: RawSources) -> RawSources:
        """Filter all sources to this window. Tables with no posting time go in the first load."""

        def filter_table(name: str) -> DataFrame:
            df = raw.table(name)
            return (
                self.of(df)
                if POSTED_AT in df.columns
                else df.where(F.lit(not self.start))
            )

        return RawSources(filter_table)


def build_load_windows(
    cutoffs: Sequence[date], overlap_days: int = 0
) -> list[LoadWindow]:
    """Build windows split at the cutoffs, numbered from 1, with a lookback of ``overlap_days``."""
    starts = [None, *(cutoff - timedelta(days=overlap_days) for cutoff in cutoffs)]
    ends = [*cutoffs, None]
    return [
        LoadWindow(number, *bounds)
        for number, bounds in enumerate(zip(starts, ends), start=1)
    ]
