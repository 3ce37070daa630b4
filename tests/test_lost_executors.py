"""Test that jobs that number, salt or slice rows return the same result after shuffle data loss."""

import pytest

from starmart.analytics import history
from starmart.extracts import lookups
from starmart.operators import joins
from starmart.plans import dimensions, facts
from tests.outages import run_with_shuffle_loss, create_multi_wave_session
from tests.support import to_multiset, get_expected_rows

JOBS = [
    lookups.numbered_transactions,
    dimensions.dim_customer,
    facts.fact_transactions,
    history.fact_customer_as_of,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffle_loss_does_not_drop_duplicate_or_renumber_rows(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    rows = run_with_shuffle_loss(
        spark, lambda: to_multiset(job(create_multi_wave_session(spark), awkward_dir))
    )
    assert rows == to_multiset(get_expected_rows(job, awkward_dir))
