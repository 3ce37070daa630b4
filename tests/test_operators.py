"""Test the generic operators against brute-force results on heavily skewed data."""

import itertools
import math
import random
import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import ordering
from starmart.operators.components import connected_components
from starmart.operators.dedup import first_per_key, last_per_key
from starmart.operators.fuzzy import find_one_edit_pairs
from starmart.operators.history import join_as_of
from starmart.operators.joins import skew_join, keep_new_rows
from starmart.operators.ordering import SortedRows, add_row_number
from starmart.operators.quantiles import compute_exact_quantiles
from starmart.operators.sampling import exact_sample, sample_size
from starmart.operators.tables import diff_tables
from starmart.scratch import materialize
from tests.support import to_multiset, plan_of


@pytest.fixture
def skewed(cluster_like):
    """Return 6,000 rows in 16 partitions: 60% with key 50, the rest spread over keys 0 to 99."""
    id_hash = F.pmod(F.xxhash64("id"), F.lit(1000))
    return cluster_like.range(6000, numPartitions=16).select(
        "id",
        F.when(F.col("id") % 5 < 3, 50).otherwise(id_hash % 100).alias("key"),
        F.when(id_hash % 3 > 0, id_hash).alias("value"),
    )


def get_max_partition_size(df):
    sizes = df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    return sizes.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(cluster_like, skewed, how):
    left = skewed.withColumn("key", F.when(F.col("id") % 7 > 0, F.col("key")))
    right = cluster_like.range(150).select(
        (F.col("id") % 75).alias("key"), F.col("id").alias("r")
    )
    joined = skew_join(left, right, "key", how)
    assert "_salt" in plan_of(joined)
    assert to_multiset(joined) == to_multiset(left.join(right, "key", how))


@pytest.mark.parametrize("hot", [50, None])
def test_skew_join_spreads_identical_hot_key_rows_across_partitions(
    cluster_like, skewed, hot
):
    left = skewed.select(
        F.when(F.col("key") != 50, F.col("key")).otherwise(hot).alias("key")
    )
    right = cluster_like.range(100).select(F.col("id").alias("key"))
    assert get_max_partition_size(left.join(right, "key", "left")) > 3600
    assert get_max_partition_size(skew_join(left, right, "key", "left")) < 2500


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, "key", "full")


def test_keep_new_rows_broadcasts_small_batch(spark):
    batch = spark.range(-2, 2).union(spark.range(-2, 2))
    new_df = keep_new_rows(batch, spark.range(5_000_000), "id")
    assert re.search("BroadcastHashJoin .* LeftSemi", plan_of(new_df))
    assert sorted(new_df.collect()) == [(-2,), (-1,)]


def test_deduplication_keeps_one_whole_row_per_key(spark):
    first = ("k", 1, None, "a")
    last = ("k", 2, "b", None)
    df = spark.createDataFrame(
        [last, first, last], "k string, at int, x string, y string"
    )
    assert first_per_key(df, ["k"], ["at"]).collect() == [first]
    assert last_per_key(df, ["k"], ["at"]).collect() == [last]


def test_add_row_number_is_consecutive_and_avoids_window(skewed):
    numbered = add_row_number(skewed.repartition(5), ["key", "id"], "n")
    sorted_rows = sorted(skewed.collect(), key=lambda row: (row.key, row.id))
    assert sorted(numbered.collect()) == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]
    assert "Window" not in plan_of(numbered)


@pytest.mark.parametrize("kept", ["true", "id < 300 OR id > 5700"])
def test_scans_match_window_functions_when_key_spans_slices(skewed, kept):
    value = F.col("value")
    sorted_rows = SortedRows.of(skewed, ["id"], key="key").where(F.expr(kept))
    scanned = sorted_rows.scan(
        before=ordering.lag_scan(value),
        after=ordering.lead_scan(value),
        place=ordering.row_number_scan(),
        least=ordering.min_following_scan(value),
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = skewed.where(kept).select(
        "*",
        F.lag(value).over(window),
        F.lead(value).over(window),
        F.row_number().over(window),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert to_multiset(scanned.rows()) == to_multiset(expected)
    assert scanned.sliced.where("key = 50").select("_slice").distinct().count() > 1


def test_as_of_join_finds_latest_record_on_or_before_each_day(cluster_like):
    rng = random.Random(3)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(330)]
    record_days = days[45:100] + days[200:260]
    records = [
        (rng.choice("hhhhhhab"), rng.choice(record_days), n, f"v{n}")
        for n in range(150)
    ]
    events = list(itertools.product(["h", "a", "b", "unknown", None], days))
    joined = join_as_of(
        cluster_like.createDataFrame(events, "k string, day date"),
        cluster_like.createDataFrame(
            records, "k string, since date, posted int, v string"
        ),
        "k",
        "day",
        ["since", "posted"],
    )

    def value_as_of(key, day):
        return max((r for r in records if r[0] == key and r[1] <= day), default=[None])[
            -1
        ]

    expected = [
        (key, day, value_as_of(key, day), value_as_of(key, date.max))
        for key, day in events
    ]
    assert to_multiset(joined.select("k", "day", "then.v", "now.v")) == to_multiset(
        expected
    )


def test_as_of_join_handles_hot_key_with_long_history(spark):
    def add_key_and_day(df, day):
        day = F.date_from_unix_date(day.cast("int"))
        return df.select(F.lit("busy").alias("k"), day.alias("day"), "id")

    records = add_key_and_day(spark.range(10_000), F.col("id") * 2)
    events = add_key_and_day(spark.range(400_000), F.col("id") % 20_000)
    joined = join_as_of(events, records, "k", "day", ["day"])
    assert (
        joined.where("then.id = id % 20000 DIV 2 AND now.id = 9999").count() == 400_000
    )


@pytest.mark.parametrize("parts, accuracy", [(2, 10), (5, 50), (5, 10_000)])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(skewed, parts, accuracy):
    high_precision_value = (
        F.lit(Decimal("9000000000000000")) + F.col("value").cast("decimal(5,0)") / 100
    )
    df = skewed.select("key", high_precision_value.cast("decimal(18,2)").alias("value"))
    groups = itertools.groupby(sorted(df.dropna().collect()), key=lambda row: row.key)
    expected = [
        (key, cut, values[math.ceil(len(values) * cut / parts) - 1].value)
        for key, values in ((key, list(group)) for key, group in groups)
        for cut in range(1, parts)
    ]
    assert to_multiset(
        compute_exact_quantiles(df, ["key"], "value", parts, accuracy)
    ) == to_multiset(expected)


def test_sample_size_rounds_half_to_even():
    assert [sample_size(n, 0.01) for n in (0, 50, 51, 150, 250, 350)] == [
        0,
        0,
        1,
        2,
        2,
        4,
    ]


def test_exact_sample_is_deterministic_for_given_seed(skewed):
    sample = to_multiset(exact_sample(skewed, ["id"], 0.1, seed=1))
    shuffled = skewed.union(skewed.where("key = 50")).repartition(3)
    assert len(sample) == sample.total() == 600
    assert sample <= to_multiset(skewed)
    assert abs(sum(key == 50 for _, key, _ in sample) - 360) < 5 * math.sqrt(360)
    assert to_multiset(exact_sample(shuffled, ["id"], 0.1, seed=1)) == sample
    assert to_multiset(exact_sample(skewed, ["id"], 0.1, seed=2)) != sample
    assert [
        exact_sample(skewed, ["id"], fraction, seed=1).count() for fraction in (0, 1)
    ] == [0, 6000]


def test_one_edit_pairs_match_brute_force(cluster_like):
    letters = "aé\U0001d49c"
    words = [
        "".join(word) for n in range(5) for word in itertools.product(letters, repeat=n)
    ]
    words += ["x" * 300 + suffix for suffix in ("", "y", "z", "yz")]
    entries = [
        (n, block, word)
        for n, (block, word) in enumerate(itertools.product((1, 2), words))
    ]
    df = materialize(
        cluster_like.createDataFrame(entries, "n int, block int, word string")
    )
    all_pairs = df.toDF("a", "block", "x").join(df.toDF("b", "block", "y"), "block")
    expected = all_pairs.where("a < b AND levenshtein(x, y) = 1").select("a", "b")
    pairs = find_one_edit_pairs(df, "n", "block", "word")
    assert to_multiset(
        pairs.select(F.least("a", "b"), F.greatest("a", "b"))
    ) == to_multiset(expected)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(300), 300)
    star = [(2000, leaf) for leaf in range(1000, 1400)]
    cycle = [(3001, 3002), (3002, 3003), (3003, 3001), (3002, 3001), (3003, 3003)]
    edges = [*itertools.pairwise(chain), *star, *cycle]
    expected = dict.fromkeys(chain, 0)
    expected |= {node: 1000 for edge in star for node in edge}
    expected |= {node: 3001 for edge in cycle for node in edge}
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert to_multiset(components) == to_multiset(expected.items())


def test_diff_tables_uses_null_safe_equality(spark):
    def make_df(*values):
        return spark.createDataFrame([(value,) for value in values], "v int")

    copies = {
        "same": make_df(None, 2, 1),
        "other": make_df(None, 3, 3, 1),
        "none": make_df(),
    }
    assert diff_tables(make_df(1, 2, None), copies).collect() == [
        ("same", 3, 3, 0, 0, True),
        ("other", 3, 4, 1, 2, False),
        ("none", 3, 0, 3, 0, False),
    ]
