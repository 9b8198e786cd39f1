"""Tests comparing column expressions with plain Python reference results."""

import random
import unicodedata
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from lendlake.functions.dates import parse_date
from lendlake.functions.numbers import plain_decimal, rounded_mean
from lendlake.functions.text import clean_title
from tests.support import make_df, in_order


def apply_column_function(spark, function, dtype: str, values) -> list:
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return [result for (result,) in in_order(df.select(function(F.col("value"))))]


def test_parse_date_requires_valid_iso_date_prefix(spark):
    # Synthetic date strings, most of them deliberately malformed.
    valid = ["2024-02-29", "2024-02-29 14:30:00", "2024-02-29T09:05", "2024-02-299"]
    invalid = [None, "", "2023-02-29", "2024-13-01", "0000-01-01"]
    invalid += ["2024-2-9", " 2024-02-29", "２０２４-02-29"]
    expected = [date(2024, 2, 29)] * len(valid) + [None] * len(invalid)
    assert (
        apply_column_function(spark, parse_date, "string", valid + invalid) == expected
    )


def test_clean_title_matches_python(spark):
    rng = random.Random(0)
    alphabet = (
        "АаЁёЕеИиİΣß😀 \t\n\N{NBSP}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{NEXT LINE}"
    )
    alphabet += "\N{COMBINING DIAERESIS}\N{COMBINING BREVE}\N{ZERO WIDTH SPACE}"
    titles = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(500)]
    expected = [
        " ".join(unicodedata.normalize("NFC", title).lower().split())
        for title in titles
    ]
    assert apply_column_function(spark, clean_title, "string", [*titles, None]) == [
        *expected,
        None,
    ]


def test_plain_decimal_returns_shortest_representation(spark):
    rng = random.Random(0)
    values = [1.0, 4 / 3, 9_999_999.5, 1e7, 2.0**53, 2.82879384806159e17]
    totals = [rng.randrange(10 ** rng.randint(1, 13)) for _ in range(2000)]
    values += [1 + total / rng.randint(1, 99) for total in totals]
    expected = [np.format_float_positional(value, trim="0") for value in values]
    assert apply_column_function(spark, plain_decimal, "double", values) == expected


def test_rounded_mean_is_exact_and_rounds_half_away_from_zero(spark):
    cases = {3: [2, 3], -3: [-2, -3], 0: [0, 0, 1, None], None: [None]}
    cases[2**60 + 1] = [2**60, 2**60 + 1]
    values = [(mean, value) for mean, group in cases.items() for value in group]
    means = (
        make_df(spark, "mean long, value long", values)
        .groupBy("mean")
        .agg(rounded_mean("value"))
    )
    assert dict(in_order(means)) == {mean: mean for mean in cases}
