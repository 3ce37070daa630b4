"""Test crash recovery and out-of-order input in incremental and streaming jobs."""

import os
import threading
from pathlib import Path

import pytest

from starmart.incremental import dimensions, repointing, transactions, warehouse
from starmart.incremental.loads import QUARTER_STARTS, build_load_windows
from starmart.plans import entities
from starmart.sources import files
from starmart.sources.raw import RawSources
from starmart.sources.status import IncompleteRunError
from starmart.streaming import matching, metrics
from starmart.streaming.job import read_parquet_stream
from tests.support import (
    SimulatedCrash,
    account,
    to_multiset,
    branch,
    customer,
    run_reference_query,
    product,
    stop,
    collect_formatted_rows,
    transaction,
    write_file,
)


def test_rerun_ingests_new_source_files(spark, source, tmp_path):
    master_data = {
        "raw_branches": [branch()],
        "raw_products": [product()],
        "raw_accounts": [account()],
    }
    source_dir = source(**master_data, raw_transactions=[transaction("T0")])
    for count in (1, 2, 3):
        totals = metrics.stream_monthly_revenue(spark, source_dir, str(tmp_path))
        assert collect_formatted_rows(totals, "txn_count") == [(count,)]
        new_file = Path(source_dir, "raw_transactions.parquet", f"part-{count}.parquet")
        write_file(new_file, "raw_transactions", [transaction(f"T{count}")])
        # A copied file may retain an old modification time.
        os.utime(new_file, (1e9, 1e9))


def test_repointing_writes_one_row_per_customer_and_month(spark, tmp_path, monkeypatch):
    def make_versions(*rows):
        return spark.createDataFrame(list(rows), "customer_id string, customer_sk long")

    def read_surrogate_keys():
        return set(
            fact.read().where("customer_id < '3'").select("customer_sk").collect()
        )

    fact = repointing.CustomerFact(
        spark, str(tmp_path), {"id": "bigint", "day": "date"}, "day"
    )
    columns = (
        "id",
        "make_date(2024, int(id % 3 + 1), 1) AS day",
        "string(id % 10) AS customer_id",
    )
    fact.append(
        spark.range(30_000).selectExpr(*columns),
        make_versions(("0", 1), ("1", 2)),
        load_no=1,
    )
    initial_folders = fact.table.folders()
    fact.repoint(make_versions(("1", 3), ("2", 4)), load_no=2)
    assert (fact.table.folders(), fact.journal.read().count()) == (initial_folders, 6)
    assert read_surrogate_keys() == {(1,), (3,), (4,)}

    monkeypatch.setattr(repointing, "FOLD_SHARE", 0)
    fact.repoint(make_versions(("1", 5), ("2", 4)), load_no=3)
    assert (
        collect_formatted_rows(
            fact.journal.read_last_load(), "old_sk", "new_sk", "rows"
        )
        == [(3, 5, 1000)] * 3
    )
    assert read_surrogate_keys() == {
        (1,),
        (5,),
        (4,),
    } and fact.journal.folders().keys() == {"folded"}


def test_incomplete_incremental_load_cannot_be_read(
    spark, source, tmp_path, monkeypatch
):
    raw = RawSources.from_parquet(spark, source(raw_transactions=[transaction()] * 2))
    store = warehouse.IncrementalWarehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.quarantine, "replace", stop)
        store.load(raw, 1)
    with pytest.raises(IncompleteRunError):
        store.read()
    for _ in range(2):
        store.load(raw, 1)
    star, quarantined = store.read()
    assert (
        star.dim_date.count(),
        star.fact_transactions.count(),
        quarantined.count(),
    ) == (1, 0, 2)


def test_scd2_merge_matches_rebuild_and_preserves_surrogate_keys(
    cluster_like, awkward_dir, tmp_path
):
    records = RawSources.from_parquet(cluster_like, awkward_dir).customers
    dimension = dimensions.CustomerDimension(cluster_like, str(tmp_path))
    previous_keys = {}
    for load in build_load_windows(QUARTER_STARTS, overlap_days=60):
        dimension.merge(load.of(records), load.number)
        stored_rows = dimension.table.read().collect()
        keys = {
            row.customer_sk: (row.customer_id, row.posted_at) for row in stored_rows
        }
        assert len(keys) == len(stored_rows)
        assert previous_keys.items() < keys.items()
        assert min(keys.keys() - previous_keys.keys()) > max(previous_keys, default=0)
        previous_keys = keys

    rebuild_query = """
        SELECT customer_id, version_no, tidy_name, dob, segment, filled_city, province, record_date,
            expiry_date, is_current,
            1 + (posted_at >= '2025-07-01')::INT + (posted_at >= '2025-10-01')::INT
        FROM versions"""
    for target_dir in (str(tmp_path), None):
        merged = dimensions.scd2_incremental_merge(
            cluster_like, awkward_dir, target_dir
        )
        assert to_multiset(merged.drop("customer_sk")) == to_multiset(
            run_reference_query(awkward_dir, rebuild_query)
        )


def test_late_row_updates_only_its_month_partition(spark, source, tmp_path):
    store = transactions.TransactionStore(spark, str(tmp_path))

    def merge_batch(load_no, *rows):
        source_dir = source(raw_accounts=[account()], raw_transactions=rows)
        raw = RawSources.from_parquet(spark, source_dir)
        store.merge(raw.transactions, entities.accounts(raw), load_no)
        return store.table.folders()

    june_txn = transaction("T1", txn_date="2024-06-01")
    before = merge_batch(1, june_txn, transaction("T2", txn_date="2024-01-01"))
    after = merge_batch(
        2, june_txn, transaction("T3", txn_date="2024-01-31", posted_at="2024-07-01")
    )
    assert after["202406"] == before["202406"]
    assert after["202401"][:-1] == before["202401"]
    booked = collect_formatted_rows(store.booked(), "transaction_id", "load_no")
    assert sorted(booked) == [("T1", 1), ("T2", 1), ("T3", 2)]


@pytest.mark.parametrize("next_load", [2, 3])
def test_accounts_from_interrupted_load_release_quarantined_transactions(
    spark, source, tmp_path, monkeypatch, next_load
):
    source_dir = source(raw_accounts=[account()], raw_transactions=[transaction()])
    raw = RawSources.from_parquet(spark, source_dir)
    empty_accounts = raw.accounts.limit(0)
    empty_transactions = raw.transactions.limit(0)
    interrupted = transactions.QuarantineReplay(spark, str(tmp_path))
    interrupted.load(empty_accounts, raw.transactions, 1)
    monkeypatch.setattr(interrupted.receipts, "append", stop)
    with pytest.raises(SimulatedCrash):
        interrupted.load(raw.accounts, empty_transactions, 2)
    replay = transactions.QuarantineReplay(spark, str(tmp_path))
    replay.load(raw.accounts, empty_transactions, next_load)
    replay.reconcile()
    booked = collect_formatted_rows(
        replay.store.booked(), "transaction_id", "customer_id", "released_load"
    )
    assert booked == [("T1", "C1", next_load)]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to a job's inputs and resumes it from its checkpoint."""

    def run(job, **tables):
        for name in job.SOURCES:
            input_dir = tmp_path / name
            file_index = len(list(input_dir.glob("*.parquet")))
            write_file(input_dir / f"{file_index}.parquet", name, tables.get(name, []))
        job.catch_up(
            *(
                read_parquet_stream(spark, str(tmp_path / n), c)
                for n, c in job.SOURCES.items()
            )
        )
        return sorted(collect_formatted_rows(job.result()))

    return run


def test_late_transaction_merges_two_sessions(spark, source, tmp_path, deliver):
    source_dir = source(raw_accounts=[account()], raw_customers=[customer()])
    job = metrics.ActivitySessions(
        spark, str(tmp_path), RawSources.from_parquet(spark, source_dir)
    )
    days = ["2024-01-01", "2024-03-31", "2024-06-30"]
    assert deliver(
        job, raw_transactions=[transaction(day, txn_date=day) for day in days]
    ) == [
        ("C1", "2024-01-01", "2024-03-31", 2, "20.00"),
        ("C1", "2024-06-30", "2024-06-30", 1, "10.00"),
    ]
    late_txn = transaction(txn_date="2024-04-01", amount=None)
    assert deliver(job, raw_transactions=[late_txn]) == [
        ("C1", "2024-01-01", "2024-06-30", 4, "30.00")
    ]


def test_rows_past_allowed_lateness_go_to_side_output_once(spark, tmp_path, deliver):
    job = metrics.FraudWindows(spark, str(tmp_path))
    rows = [
        transaction("in time", txn_date="2024-06-01", posted_at="2024-07-01 23:59:59"),
        transaction("too late", txn_date="2024-06-01", posted_at="2024-07-02"),
    ]
    windows = deliver(job, raw_transactions=rows)
    assert (len(windows), windows[0]) == (7, ("2024-05-26", "atm", 1, 0, "0.000"))
    assert deliver(job, raw_transactions=rows) == windows
    assert collect_formatted_rows(job.too_late.read(), "transaction_id") == [
        ("too late",)
    ]


def test_early_transactions_wait_expire_and_are_corrected(spark, tmp_path, deliver):
    def run_batch(**tables):
        job = matching.LateAccountJoin(spark, str(tmp_path))
        return [row[2:] for row in deliver(job, **tables)]

    waiting = ("waiting", None, None)
    expired = ("expired", None, None)
    matched_after_week = ("matched", "C1", 604_800)
    matched_after_day = ("matched", "C0", 86_400)
    early_txns = [transaction(f"T{n}", f"A{n}", "2024-06-01") for n in (1, 2)]
    assert run_batch(raw_transactions=early_txns) == [waiting, waiting]
    assert run_batch(raw_accounts=[account("A1", posted_at="2024-06-08")]) == [
        matched_after_week,
        waiting,
    ]
    assert run_batch(raw_accounts=[account("A9", posted_at="2024-06-09")]) == [
        matched_after_week,
        expired,
    ]
    assert run_batch(raw_transactions=early_txns) == [matched_after_week, expired]
    late_accounts = [
        account("A1", "C0", posted_at="2024-06-02"),
        account("A2", posted_at="2024-06-01"),
    ]
    assert run_batch(raw_accounts=late_accounts) == [matched_after_day]


def test_late_account_join_skips_unaffected_month_partitions(spark, tmp_path, deliver):
    job = matching.LateAccountJoin(spark, str(tmp_path))
    days = [f"2024-{month:02}-01" for month in range(1, 7)] + ["2024-06-20"]
    deliver(job, raw_transactions=[transaction(day, day, day) for day in days])
    before = job.early.folders()
    original_read = job.early.read
    scanned_partitions = set()
    job.early.read = lambda partitions=None: scanned_partitions.update(
        partitions or ()
    ) or original_read(partitions)

    deliver(
        job, raw_accounts=[account(day, posted_at="2024-06-30") for day in days[::5]]
    )
    assert scanned_partitions == {"expired-202406", "waiting-202406"}
    assert collect_formatted_rows(
        job.early.read_last_load(), "transaction_id", "outcome"
    ) == [(days[-1], "expired")]
    del before["waiting-202406"]
    assert {
        partition: folders[:1] for partition, folders in job.early.folders().items()
    } == before
