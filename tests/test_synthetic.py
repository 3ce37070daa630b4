"""Test defect injection and sampling on synthetic bank data."""

import math

import pytest

from starmart.extracts.selections import sample_exact
from starmart.sources.raw import RawSources
from starmart.synthetic import defects
from tests.support import to_multiset


def assert_within_binomial_tolerance(observed: int, trials: int, probability: float):
    assert abs(observed - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_injected_defects_match_rates_and_preserve_other_data(
    spark, bank_dir, tmp_path
):
    defect_counts = defects.inject_defects(spark, bank_dir, str(tmp_path)).collect()
    report = {row.defect: row for row in defect_counts}
    for defect, rate in {
        "name_case": 0.1,
        "missing_city": 0.03,
        "orphan_account": 0.002,
    }.items():
        assert_within_binomial_tolerance(
            report[defect].changed_rows, report[defect].eligible_rows, rate
        )
    raw, corrupted = (
        RawSources.from_parquet(spark, source_dir)
        for source_dir in (bank_dir, str(tmp_path))
    )

    originals = {
        (row.customer_id, row.posted_at): row for row in raw.customers.collect()
    }
    records = corrupted.customers.collect()
    assert report["resent_row"][1:] == (len(originals), round(len(originals) / 100))
    assert report["resent_row"][1:] == (
        len(set(records)),
        len(records) - len(set(records)),
    )
    nulled_city_count = 0
    for row in set(records):
        original = originals[row.customer_id, row.posted_at]
        first, space, rest = (original.name or "").partition(" ")
        assert row.name in (original.name, first.upper() + space + rest.lower())
        assert row.city in (original.city, None)
        assert row.asDict() == original.asDict() | {"name": row.name, "city": row.city}
        nulled_city_count += row.city != original.city
    assert nulled_city_count == report["missing_city"].changed_rows

    original_txns = raw.transactions.distinct()
    corrupted_txns = corrupted.transactions
    assert to_multiset(corrupted_txns.drop("account_id")) == to_multiset(
        original_txns.drop("account_id")
    )
    orphaned = corrupted_txns.subtract(original_txns)
    assert orphaned.count() == report["orphan_account"].changed_rows
    assert orphaned.join(raw.accounts, "account_id").isEmpty()


def test_defects_are_independent_of_row_order_and_partitioning(spark, awkward_dir):
    raw = RawSources.from_parquet(spark, awkward_dir)
    shuffled = RawSources.of(
        {name: table.repartition(5) for name, table in raw.tables().items()}
    )
    rates = defects.DefectRates(orphan_account=0.2, resent_row=0.2)
    first, second = (
        defects.corrupt_sources(sources, rates).sources for sources in (raw, shuffled)
    )
    assert to_multiset(first.customers) == to_multiset(second.customers)
    assert to_multiset(first.transactions) == to_multiset(second.transactions)


def test_inject_defects_rejects_overwriting_sources(spark, empty_dir):
    with pytest.raises(ValueError, match="replace their sources"):
        defects.inject_defects(spark, empty_dir, f"{empty_dir}/")


def test_empty_input_yields_no_defects_and_empty_sample(spark, empty_dir):
    assert {row[1:] for row in defects.inject_defects(spark, empty_dir).collect()} == {
        (0, 0)
    }
    assert sample_exact(spark, empty_dir).isEmpty()


def test_sample_is_one_percent_of_distinct_transactions(spark, bank_dir):
    sample = sample_exact(spark, bank_dir)
    population = to_multiset(
        RawSources.from_parquet(spark, bank_dir).transactions.select(*sample.columns)
    )
    sampled_rows = to_multiset(sample)
    assert len(sampled_rows) == sampled_rows.total() == round(len(population) / 100)
    assert sampled_rows <= population
