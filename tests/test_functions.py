"""Tests for scalar expressions against Python reference implementations and edge cases."""

import csv
import math
import random
import re
import sys

import pytest
from pyspark.sql import functions as F

from panelcast.functions import csv_text, dates, display, growth, names, numbers
from tests.builders import make_df


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [row[0] for row in df.orderBy("place").select(expression).collect()]


def reference_normalize_key(name, replacement):
    return " ".join(re.sub("[^A-Z0-9 ]", replacement, (name or "").upper()).split())


@pytest.mark.parametrize(
    "key, replacement", [(names.city_key, ""), (names.search_key, " ")]
)
def test_key_normalization_matches_python_unicode_uppercasing(spark, key, replacement):
    cased_chars = [
        chr(code) for code in range(sys.maxunicode) if chr(code).upper() != chr(code)
    ]
    texts = [f"a{char}b" for char in cased_chars] + [
        " St.  Birch ",
        "a\tb",
        "a - b",
        "?",
        "",
        None,
    ]
    keys = evaluate(spark, "string", texts, key("value"))
    assert keys == [reference_normalize_key(text, replacement) for text in texts]
    assert evaluate(spark, "string", keys, key("value")) == keys


def test_has_text_treats_unicode_whitespace_as_blank(spark):
    texts = [None, "", " \t\n", "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\x85", " x"]
    actual = evaluate(spark, "string", texts, names.has_text(F.col("value")))
    assert actual == [False, False, False, False, True]


def test_to_number_parses_only_finite_decimals(spark):
    expected = {"+12": 12.0, " 1.2e2 ": 120.0, ".5": 0.5, "5.": 5.0, "-1E-2": -0.01}
    invalid = [
        "45%",
        "1,234",
        "12f",
        "1d",
        "0x10",
        "NaN",
        "inf",
        "1e999",
        ".",
        "e5",
        "1\n",
        "",
        None,
    ]
    actual = evaluate(
        spark, "string", [*expected, *invalid], numbers.to_number(F.col("value"))
    )
    assert actual == [*expected.values(), *[None] * len(invalid)]


def test_split_csv_line_matches_csv_module(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choices('a,"\\ ', k=rng.randint(1, 9))) for _ in range(3000)]
    fields = F.transform(csv_text.split_csv_line(F.col("value")), csv_text.unquote)
    assert evaluate(spark, "string", lines, fields) == [
        next(csv.reader([line])) for line in lines
    ]


def test_long_quoted_field_is_not_truncated(spark):
    text = 'say "hi", ' * 50_000
    line = 'a,"' + text.replace('"', '""') + '",b'
    field = csv_text.get_field(csv_text.split_csv_line(F.col("value")), F.lit(1))
    assert evaluate(spark, "string", [line], field) == [text]


def test_extracts_year_from_filename(spark):
    paths = [
        "a_2018-2019.csv",
        "2004/b.csv",
        "v120200815.csv",
        "c.2019",
        "d_2017.csv.bak",
        "2021",
    ]
    actual = evaluate(
        spark, "string", paths, dates.extract_year_from_filename(F.col("value"))
    )
    assert actual == [2018, None, 2020, None, 2017, 2021]


def test_compound_growth_requires_positive_prices(spark):
    rate = growth.compound_growth(F.lit(100.0), F.col("value"), 3)
    actual = evaluate(spark, "double", [133.1, 100.0, 0.0, -5.0, None], rate)
    assert actual == [pytest.approx(0.1), 0.0, None, None, None]


def test_band_lower_bounds_are_inclusive(spark):
    rates = [-0.06, -0.05, 0.0, 0.03, math.nextafter(0.08, 0), 0.08, 0.2]
    marker_bands = evaluate(
        spark, "double", rates, growth.MARKER_BANDS.number(F.col("value"))
    )
    heat_bands = evaluate(
        spark, "double", rates, growth.HEAT_BANDS.number(F.col("value"))
    )
    assert (marker_bands, heat_bands) == ([0, 1, 2, 3, 5, 6, 6], [0, 0, 0, 1, 2, 2, 4])
    with pytest.raises(ValueError):
        growth.Bands(edges=(0.1, 0.0), colors=("a", "b", "c"))


def test_formatting_rounds_half_away_from_zero_and_preserves_sign(spark):
    fractions = [0.0725, 0.00125, -0.00001, -0.0, 12.5, None]
    actual = evaluate(
        spark, "double", fractions, display.format_percent(F.col("value"), 2)
    )
    assert actual == ["7.25%", "0.13%", "-0.00%", "0.00%", "1250.00%", "N/A"]
    prices = evaluate(
        spark, "double", [1234566.5, -2.5, -0.4], display.price_text(F.col("value"))
    )
    assert prices == ["1,234,567", "-3", "-0"]
