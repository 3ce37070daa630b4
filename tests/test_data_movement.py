"""Tests for shuffle counts, storage formats and partition sizing."""

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starmart.analytics import branches
from starmart.incremental import repointing, transactions
from starmart.incremental.warehouse import IncrementalWarehouse
from starmart.operators import joins
from starmart.plans import deliveries, facts
from starmart.plans.star import Star, apply_storage_layout, write_tables
from starmart.quality.profiling import profile_columns
from starmart.reports import publishing
from starmart.reports.kpis import KPIS
from starmart.schemas import WAREHOUSE_TABLES, to_ddl
from starmart.sources import csv
from starmart.sources.parquet import write_parquet
from starmart.sources.raw import RawSources
from starmart.streaming import ingest, matching
from starmart.synthetic import defects
from tests.support import (
    account,
    to_multiset,
    customer,
    plan_of,
    get_expected_rows,
    collect_formatted_rows,
    transaction,
)


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written as Parquet."""
    dfs, original_write = [], DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return dfs


@pytest.fixture
def bank(source) -> str:
    """Create sources with a duplicated valid transaction and two with unknown or null accounts."""
    rows = [
        transaction(),
        transaction(),
        transaction("T2", "A9"),
        transaction("T3", None),
    ]
    return source(
        raw_customers=[customer()], raw_accounts=[account()], raw_transactions=rows
    )


def count_shuffles(dfs, column: str) -> int:
    """Count the Exchange nodes that include the column in the DataFrames' physical plans."""

    def count_exchanges(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return count_exchanges(plan.initialPlan())
        is_match = plan.nodeName() == "Exchange" and column in list(
            plan.schema().fieldNames()
        )
        return is_match + sum(
            count_exchanges(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    return sum(count_exchanges(df._jdf.queryExecution().executedPlan()) for df in dfs)


def test_gzipped_csv_round_trips_edge_case_strings(spark, tmp_path):
    rows = list(
        enumerate([None, "", " a ", "a\r\nb", "\r", "\n", '"', "a,\0", "é" * 9000])
    )
    csv.write_csv(
        spark.createDataFrame(rows, "k int, v string"), str(tmp_path), compressed=True
    )
    actual_df = csv.read_csv(
        spark, str(tmp_path), {"k": "int", "v": "string"}, keep_empty=["v"]
    )
    assert to_multiset(actual_df) == to_multiset(rows)


@pytest.fixture
def many_accounts(spark, source):
    """Return a session and sources where branches and products can be broadcast but not accounts."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    ids = range(10_000)
    valid_txns = [transaction(f"T{n}", f"A{n}") for n in ids]
    return session, source(
        raw_customers=[customer(f"C{n}") for n in ids],
        raw_accounts=[account(f"A{n}", f"C{n}") for n in ids],
        raw_transactions=[
            *valid_txns,
            transaction("U", "unknown"),
            transaction("V", None),
        ],
    )


def test_incremental_load_shuffles_transactions_once(many_accounts, tmp_path, written):
    warehouse = IncrementalWarehouse(many_accounts[0], str(tmp_path))
    warehouse.load(RawSources.from_parquet(*many_accounts), 1)
    assert count_shuffles(written, "channel") == 1
    assert sorted(collect_formatted_rows(warehouse.read()[1], "transaction_id")) == [
        ("U",),
        ("V",),
    ]


def test_stream_ingestion_shuffles_batch_once(cluster_like, bank, written):
    job = ingest.stream_ingest_transactions
    assert to_multiset(job(cluster_like, bank)) == to_multiset(
        get_expected_rows(job, bank)
    )
    assert count_shuffles(written, "channel") == 1


@pytest.mark.parametrize("rows_per_task", [50, 10_000])
def test_lookup_distinct_deduplicates_rows_with_skewed_key(
    cluster_like, monkeypatch, rows_per_task
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows_per_task)
    ids_df = cluster_like.range(0, 300, numPartitions=7).selectExpr("id % 100 AS n")
    skewed_df = ids_df.selectExpr(
        "n", "CASE WHEN n < 80 THEN 0 WHEN n < 90 THEN n END AS k", "-n AS v"
    )
    lookup_df = cluster_like.range(85).selectExpr("id AS k", "id + 1 AS found")
    stored_df = skewed_df.where("n < 9")
    new_df = joins.lookup_distinct(
        skewed_df, lookup_df, "k", "found", identity="n", stored=stored_df
    )
    assert count_shuffles([new_df], "v") == 1
    assert to_multiset(new_df.drop("k")) == to_multiset(
        (n, -n, 1 if n < 80 else n + 1 if n < 85 else None) for n in range(9, 100)
    )


def test_branch_and_date_keys_are_added_after_shuffle(many_accounts):
    raw = RawSources.from_parquet(*many_accounts)
    dimensions = facts.build_dimensions(
        many_accounts[0], raw, facts.TRANSACTION_DIMENSIONS
    )
    resolved_dfs = [facts.resolve_transaction_keys(raw.transactions, dimensions)]
    assert [
        count_shuffles(resolved_dfs, name)
        for name in ("channel", "branch_sk", "date_id")
    ] == [1, 0, 0]


@pytest.fixture
def empty_star(spark, tmp_path) -> Star:
    tables = {
        name: spark.createDataFrame([], to_ddl(columns)).limit(0)
        for name, columns in WAREHOUSE_TABLES.items()
    }
    return Star(**tables).store(str(tmp_path / "a"))


def test_stored_reports_share_one_customer_aggregation(
    spark, empty_star, tmp_path, written
):
    write_tables(spark, empty_star.tables(), str(tmp_path / "b"), KPIS)
    assert sum("HashAggregate(keys=[customer_sk" in plan_of(df) for df in written) == 1


def test_joins_do_not_inflate_fact_size_estimate(many_accounts):
    star = Star.build(many_accounts[0], RawSources.from_parquet(*many_accounts))
    assert (
        count_shuffles(
            [apply_storage_layout("fact_transactions", star.fact_transactions)], "lane"
        )
        == 0
    )


def test_delivery_quarantine_does_not_recompute_join(many_accounts, tmp_path, written):
    deliveries.load_delivered_files(*many_accounts, str(tmp_path))
    quarantined_df = many_accounts[0].read.parquet(
        str(tmp_path / "quarantine_transactions")
    )
    assert sorted(collect_formatted_rows(quarantined_df, "transaction_id")) == [
        ("U",),
        ("V",),
    ]
    (written_df,) = (df for df in written if df.columns == quarantined_df.columns)
    assert count_shuffles([written_df], "channel") == 0


def get_compression_codecs(directory: Path) -> set[str]:
    footers = (pq.read_metadata(path) for path in directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_warehouse_tables_use_zstd_compression(spark, tmp_path):
    write_parquet(spark.range(10), str(tmp_path))
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_late_account_match_shuffles_only_early_transactions(many_accounts, written):
    job = matching.stream_late_account_match
    assert to_multiset(job(*many_accounts)) == to_multiset(
        get_expected_rows(job, many_accounts[1])
    )
    outcomes_df = next(df for df in written if "outcome" in df.columns)
    assert count_shuffles([outcomes_df], "channel") == 1


def test_backfill_with_lagging_accounts_matches_reference(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(matching.LateAccountJoin, "READ_AHEAD", ())
    job = matching.stream_late_account_match
    assert to_multiset(job(spark, awkward_dir)) == to_multiset(
        get_expected_rows(job, awkward_dir)
    )


def test_cube_partition_count_scales_with_row_count(cluster_like, source, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1)
    num_partitions = cluster_like.sparkContext.defaultParallelism + 5
    rows = [transaction(f"T{n}", f"A{n % 3}") for n in range(num_partitions)]
    source_dir = source(
        raw_accounts=[account("A1"), account("A2")], raw_transactions=rows
    )
    cube_df = branches.revenue_rollup(cluster_like, source_dir)
    assert re.search(
        rf"hashpartitioning\(account_id#\d+, {num_partitions}\), REPARTITION",
        plan_of(cube_df),
    )
    assert to_multiset(cube_df) == to_multiset(
        get_expected_rows(branches.revenue_rollup, source_dir)
    )


def test_merge_shuffles_each_extract_once_and_uses_zstd(
    cluster_like, bank, tmp_path, written
):
    job = transactions.fact_incremental_merge
    assert to_multiset(job(cluster_like, bank, str(tmp_path))) == to_multiset(
        get_expected_rows(job, bank)
    )
    assert max(count_shuffles([df], "channel") for df in written) == 1
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_replay_shuffles_new_transactions_once(cluster_like, bank, tmp_path, written):
    raw = RawSources.from_parquet(cluster_like, bank)
    replay = transactions.QuarantineReplay(cluster_like, str(tmp_path))
    replay.load(raw.accounts, raw.transactions, 1)
    assert count_shuffles(written, "channel") == 1
    assert sorted(collect_formatted_rows(replay.history(), "transaction_id")) == [
        ("T2",),
        ("T3",),
    ]


def test_receipt_partition_count_scales_with_id_count(
    cluster_like, source, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    num_partitions = cluster_like.sparkContext.defaultParallelism + 5
    source_dir = source(
        raw_transactions=[transaction(f"T{n}") for n in range(num_partitions)] * 2
    )
    raw = RawSources.from_parquet(cluster_like, source_dir)
    replay = transactions.QuarantineReplay(cluster_like, str(tmp_path))
    replay.load(raw.accounts, raw.transactions, 1)
    (receipt_df,) = (df for df in written if "rows" in df.columns)
    repartition_pattern = (
        rf"hashpartitioning\(transaction_id#\d+, {num_partitions}\), REPARTITION"
    )
    assert re.search(repartition_pattern, plan_of(receipt_df))
    assert count_shuffles([receipt_df], "transaction_id") == 1
    replay.load(raw.accounts, raw.transactions, 2)
    assert sorted(collect_formatted_rows(replay.receipts.read())) == [
        (1, num_partitions),
        (2, 0),
    ]
    replay.reconcile()


def test_retry_joins_only_new_accounts(cluster_like, source, monkeypatch):
    joined_accounts = []

    def spy_lookup(df, lookup_df, *columns):
        joined_accounts.append(collect_formatted_rows(lookup_df, "account_id"))
        return joins.lookup(df, lookup_df, *columns)

    monkeypatch.setattr(transactions, "lookup", spy_lookup)
    late_accounts = [
        account(account_id, posted_at="2025-08-01") for account_id in ("A1", "A2")
    ]
    rows = [transaction(), transaction("T2", "A2"), transaction("T3", "A9")]
    source_dir = source(raw_accounts=[account(), *late_accounts], raw_transactions=rows)
    history_df = transactions.quarantine_replay(cluster_like, source_dir)
    assert sorted(
        collect_formatted_rows(history_df, "transaction_id", "released_load")
    ) == [("T2", 2), ("T3", None)]
    assert joined_accounts == [[("A1",)], [("A2",)], []]


def test_kpi_comparison_aggregates_customers_once_per_copy(spark, empty_star, written):
    comparison_df = publishing.compare_kpis(spark, empty_star, {"same": empty_star})
    assert collect_formatted_rows(comparison_df, "identical") == [(True,)] * len(KPIS)
    assert sum("HashAggregate(keys=[customer_sk" in plan_of(df) for df in written) == 2


def test_corrupt_sources_avoids_hash_aggregating_transactions(
    cluster_like, bank, written
):
    corrupted_df = defects.corrupt_sources(
        RawSources.from_parquet(cluster_like, bank)
    ).sources.transactions
    dfs = [*written, corrupted_df]
    assert not re.search(r"Aggregate\(keys=\[[^]]*channel", "".join(map(plan_of, dfs)))
    assert count_shuffles(dfs, "channel") == 1
    assert sorted(collect_formatted_rows(corrupted_df, "transaction_id")) == [
        ("T1",),
        ("T2",),
        ("T3",),
    ]


def test_repointing_writes_fact_with_one_shuffle(cluster_like, bank, written):
    repointing.fact_customer_repoint(cluster_like, bank)
    assert count_shuffles(written, "channel") == 1


def test_profiling_repartitions_only_high_cardinality_columns(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    profile_df = profile_columns(
        cluster_like.range(1000).selectExpr("nullif(id, 5) a", "id % 2 b")
    )
    assert plan_of(profile_df).count("REPARTITION_BY_NUM") == 1
    assert to_multiset(profile_df) == to_multiset(
        [("a", 1000, 1, 999, "0", "999"), ("b", 1000, 0, 2, "0", "1")]
    )
