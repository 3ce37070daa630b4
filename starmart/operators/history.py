"""SCD Type 2 history: versioning of dated records, and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_index
from starmart.operators.dedup import last_per_key
from starmart.operators.joins import skew_join, sample_for_skew
from starmart.operators.ordering import SortedRows, lead_scan, row_number_scan, lag_scan
from starmart.scratch import materialize

# The maximum number of records that can be in effect for a key during one month.
SHORT_HISTORY_THRESHOLD = 32


def drop_unchanged_records(
    records: SortedRows, tracked_columns: Sequence[str]
) -> SortedRows:
    """Keep each key's first record and any that differ from the previous one in a tracked column.

    The comparison is null-safe. The previous tracked values are added as the struct ``before``,
    which is null for a key's first record.
    """
    state = F.struct(*tracked_columns)
    return records.scan(before=lag_scan(state)).where(
        ~state.eqNullSafe(F.col("before"))
    )


def build_scd2_versions(
    records: SortedRows, date_column: str, number_as: str
) -> DataFrame:
    """Convert each record to an SCD2 version that is valid until the key's next version starts.

    Adds ``version_no``, ``effective_date``, ``expiry_date``, ``is_current`` and a global row
    number named ``number_as``. Ranges are half-open, so two records with the same date produce a
    zero-length version. Only the latest version has a null expiry date.
    """
    effective_date = F.col(date_column)
    versions = records.scan(
        version_no=row_number_scan(), expiry_date=lead_scan(effective_date)
    )
    return versions.numbered(number_as).withColumns(
        {"effective_date": effective_date, "is_current": F.col("expiry_date").isNull()}
    )


def join_as_of(
    events: DataFrame,
    records: DataFrame,
    key: str,
    event_date: str,
    order_by: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join each event to its key's record as of the event date (``then``) and latest (``now``).

    The first ``order_by`` column is the record's effective date; the rest are tie-breakers. Both
    structs are null for an unmatched key, and ``then`` is null before the key's first record.

    A range join would compare each event with every version of its key. Instead, each event
    searches a short array: the key's full history or, if that is long, the records in effect during
    the event's month. Hot keys are detected from one ``sample`` of the events, as in ``skew_join``.
    """
    record_date = order_by[0]
    record_arrays = materialize(
        _collect_record_arrays(records, key, order_by), "record-lists"
    )
    is_monthly = F.col("month").isNotNull()
    monthly_arrays = materialize(
        record_arrays.where(is_monthly).toDF(key, "_month", "_monthly"), "monthly-lists"
    )
    fallback_arrays = (
        record_arrays.where(~is_monthly).drop("month").toDF(key, "_general")
    )

    sample = (
        sample_for_skew(events.select(key, event_date)) if sample is None else sample
    )
    events_with_month, sample = (
        df.withColumn("_month", month_index(event_date)) for df in (events, sample)
    )
    joined = skew_join(
        events_with_month, monthly_arrays, [key, "_month"], "left", sample
    )
    candidates = F.coalesce("_monthly", "_general")
    records_to_date = F.filter(
        candidates, lambda record: record[record_date] <= F.col(event_date)
    )
    return skew_join(joined, fallback_arrays, key, "left", sample).select(
        *events.columns,
        F.try_element_at(records_to_date, F.lit(-1)).alias("then"),
        F.try_element_at("_general", F.lit(-1)).alias("now"),
    )


def _collect_record_arrays(
    records: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Collect each day's last record into sorted arrays per key and ``month``.

    The fallback array (null ``month``) holds all of a short history, or only the latest record of a
    long one.
    """
    record_date = order_by[0]
    attributes = [
        name for name in records.columns if name != key and name not in order_by
    ]
    key_window = Window.partitionBy(key)
    next_date = F.col("_next_day")
    null_month = F.array(F.lit(None).cast("int"))
    effective_months = F.sequence(
        month_index(record_date), month_index(F.coalesce(next_date, record_date))
    )
    months = (
        F.when(F.col("_length") <= SHORT_HISTORY_THRESHOLD, null_month)
        .when(next_date.isNull(), F.concat(effective_months, null_month))
        .otherwise(effective_months)
    )
    return (
        last_per_key(records, [key, record_date], order_by)
        .withColumn(
            "_next_day", F.lead(record_date).over(key_window.orderBy(record_date))
        )
        .withColumn("_length", F.count("*").over(key_window))
        .select(
            key,
            F.explode(months).alias("month"),
            F.struct(record_date, *attributes).alias("record"),
        )
        .groupBy(key, "month")
        .agg(F.sort_array(F.collect_list("record")).alias("records"))
    )
