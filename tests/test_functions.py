"""Tests comparing column expressions with Python equivalents. Edge-case strings are synthetic."""

import csv
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from starmart.functions import csv_fields, dates, draws, measures, text


def evaluate(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "v string")
    return [row[0] for row in df.select(expression).collect()]


def test_strip_and_title_case_match_python(spark):
    rng = random.Random(1)
    alphabet = "aBzÉñЖжßǆ中3'- \t\n\N{NO-BREAK SPACE}"
    names = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    expression = F.array(text.strip("v"), text.title_case("v"))
    assert evaluate(spark, expression, names) == [
        [name.strip(), name.title()] for name in names
    ]


def test_normalization_preserves_nulls_and_inner_whitespace(spark):
    spaces = " " * 200_000
    normalized = text.title_case(text.strip("v"))
    values = ["\tANN o'neil-roy\n", None, " ", f"a{spaces}b "]
    assert evaluate(spark, normalized, values) == [
        "Ann O'Neil-Roy",
        None,
        "",
        f"A{spaces}B",
    ]


def test_letters_only_keeps_accents(spark):
    assert evaluate(spark, text.letters_only("v"), ["É. O'Ñ-3 Ж", "42"]) == ["éoñж", ""]


def test_calendar_arithmetic_across_a_leap_year(spark):
    days = [date(2023, 12, 25) + timedelta(days=n) for n in range(380)]
    df = spark.createDataFrame([(day,) for day in days], "v date")
    actual_df = df.withColumn("key", dates.date_key("v")).select(
        "key",
        dates.date_from_key("key"),
        dates.month_start(dates.month_index("v")),
        dates.day_name("v"),
        dates.is_weekend("v"),
    )
    assert actual_df.collect() == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.replace(day=1),
            f"{day:%A}",
            day.isoweekday() > 5,
        )
        for day in days
    ]


def test_ratio_rounds_half_up_without_double_rounding(spark):
    rng = random.Random(1)
    just_below_half = (Decimal("49999.99"), 10_000_000)
    cases = [
        (Decimal("2.01"), 2),
        (Decimal("-2.01"), 2),
        just_below_half,
        (Decimal("9" * 26), 7),
    ]
    cases += [
        (Decimal(rng.randint(-9999, 9999)) / 100, rng.randint(1, 40))
        for _ in range(2000)
    ]
    df = spark.createDataFrame([*cases, (Decimal(1), 0)], "n decimal(28,2), d bigint")
    with localcontext(prec=60):
        expected = [(n / d).quantize(Decimal("0.01"), ROUND_HALF_UP) for n, d in cases]
    actual = df.select(measures.ratio(F.col("n"), F.col("d"))).collect()
    assert [row[0] for row in actual] == [*expected, None]


def test_split_fields_matches_csv_reader_and_rejects_malformed_quoting(spark):
    valid_lines = [
        "a,b",
        ",",
        '"a,b",""',
        '"say ""hi""", x ',
        '"' + 'x""' * 20_000 + '"',
        '"",' * 20_000,
    ]
    malformed_lines = ['a"b', '"open', '"a"b', ' "a"', '"a" ,b']
    actual = evaluate(
        spark, csv_fields.split_fields(F.col("v")), valid_lines + malformed_lines
    )
    assert actual == [*csv.reader(valid_lines), *[None] * len(malformed_lines)]


def test_field_count_ignores_quoted_commas(spark):
    lines = ["a,b", '"a,b",c', 'a"b,c"d,e', '"a,b']
    assert evaluate(spark, csv_fields.field_count(F.col("v")), lines) == [2, 2, 2, None]


def test_draws_are_uniform_and_independent(spark):
    a = draws.uniform(1, "a", "id")
    b = draws.uniform(1, "b", "id")
    choice = draws.weighted_choice(a, {"x": 3, "y": 1})
    aggregates = [F.avg(a), F.corr(a, b), F.corr(a, draws.uniform(2, "a", "id"))]
    aggregates.append(F.avg((choice == "x").cast("int")))
    actual = tuple(spark.range(100_000).agg(*aggregates).first())
    assert actual == pytest.approx((0.5, 0, 0, 0.75), abs=0.015)
