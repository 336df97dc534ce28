"""Test the column expressions on hand-picked values."""

import math
import statistics
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfline.functions import series, stock, text
from shelfline.functions.dates import date_array, utc_date, week_start
from tests.support import days_before_yesterday, settings


@pytest.fixture
def evaluate(spark):
    return lambda column: spark.sql("VALUES (0)").select(column).first()[0]


def number(value):
    return F.lit(value).cast("double")


def numbers(values):
    return F.array(*map(number, values)).cast("array<double>")


@pytest.mark.parametrize(
    "units, demand, days",
    [
        (10, 4, 2.5),
        (1000, 1, 1000),
        (5, 0, 91),
        (0, 0, 0),
        (0, None, 0),
        (-5, 0, None),
        (None, 1, None),
        (5, None, None),
    ],
)
def test_coverage(evaluate, units, demand, days):
    assert evaluate(stock.coverage(number(units), number(demand))) == days


@pytest.mark.parametrize(
    "mean, deviation, days",
    [
        (2, 1, 0.5),
        (1, 9, 7),
        (0, 1, 7),
        (0, 0, 0),
        (3, None, 0),
        (None, None, 0),
        (-1, 9, -9),
    ],
)
def test_volatility(evaluate, mean, deviation, days):
    assert evaluate(stock.volatility(number(mean), number(deviation))) == days


@pytest.mark.parametrize(
    "spread, volatility, days",
    [(3, 4, 5), (None, -2, 2), (None, None, 0), (3, None, None)],
)
def test_safety_stock(evaluate, spread, volatility, days):
    assert evaluate(stock.safety_stock(number(spread), number(volatility))) == days


@pytest.mark.parametrize(
    "safety, lead_time, days", [(2, 5, 10), (2, None, 5), (None, 5, None)]
)
def test_reorder_point(evaluate, safety, lead_time, days):
    assert evaluate(stock.reorder_point(number(safety), number(lead_time))) == days


@pytest.mark.parametrize(
    "in_progress, cover, point, advice",
    [
        (False, 9, 8, "no"),
        (False, 8, 8, "yes"),
        (False, 8 + 1e-12, 8, "yes"),
        (False, None, 8, "yes"),
        (False, 9, None, "yes"),
        (True, 0, 8, "no"),
        (True, None, None, "no"),
    ],
)
def test_recommendation(evaluate, in_progress, cover, point, advice):
    assert (
        evaluate(stock.recommendation(F.lit(in_progress), number(cover), number(point)))
        == advice
    )


@pytest.mark.parametrize(
    "sales, demand",
    [
        ([], None),
        ([7], 7),
        ([1] * 9 + [50], 1),
        ([0.1] * 30, 0.1),
        ([0] * 20 + [10, 1000], 10 / 21),
        ([0] * 9 + [1e18], 0),
    ],
)
def test_trimmed_mean_removes_spikes_in_single_pass(evaluate, sales, demand):
    assert evaluate(series.trimmed_mean(numbers(sales))) == pytest.approx(demand)


def test_spike_limit_is_numerically_stable_for_large_low_variance_sales(evaluate):
    sales = [1e9 + offset for offset in (0, 1, 2, 3)]
    expected = statistics.mean(sales) + 2 * statistics.stdev(sales)
    assert math.isclose(
        evaluate(series.spike_limit(numbers(sales))), expected, rel_tol=1e-15
    )


@pytest.mark.parametrize(
    "values, middle", [([], None), ([3], 3), ([9, 1, 2], 2), ([9, 1, 2, 4], 3)]
)
def test_median(evaluate, values, middle):
    assert evaluate(series.median(numbers(values))) == middle


@pytest.mark.parametrize("ages", [[], [4], [9, 8, 5, 1, 0]])
def test_trailing_windows_use_calendar_days(evaluate, ages):
    dates = date_array([days_before_yesterday(age) for age in ages]).cast("array<date>")
    daily_records = F.zip_with(
        dates,
        numbers(ages),
        lambda day, age: F.struct(day.alias("grass_date"), age.alias("age")),
    )
    indexed_series = series.index_by_date(
        daily_records, "age", F.lit(days_before_yesterday(0)), 10
    )
    end_offsets = range(-6, 14)
    windows = F.transform(
        date_array([days_before_yesterday(end) for end in end_offsets]),
        lambda end_date: series.trailing_values(indexed_series, end_date, 4),
    )
    assert evaluate(windows) == [
        [age for age in ages if end <= age < end + 4] for end in end_offsets
    ]


@pytest.mark.parametrize(
    "key, item",
    [
        ("12_3", 12),
        ("12", 12),
        ("007_1_2", 7),
        ("BUNDLE-1", None),
        ("+1_0", None),
        ("1\n", None),
        ("9" * 20, None),
    ],
)
def test_item_id(evaluate, key, item):
    assert evaluate(text.item_id(F.lit(key))) == item


def test_decode_utf8_replaces_invalid_bytes(evaluate):
    # Synthetic bytes, deliberately corrupted with a truncated multi-byte character and an invalid start byte.
    data = "ร้าน".encode()[:-1] + b" \xff"
    assert evaluate(text.decode_utf8(F.lit(data))) == data.decode(errors="replace")


def test_strip_control_characters_preserves_whitespace(evaluate):
    assert (
        evaluate(text.strip_control_characters(F.lit(" a\x00\x0b\x1f\t\r\nb\x7f")))
        == " a\t\r\nb\x7f"
    )


@pytest.mark.parametrize("zone", ["Asia/Jakarta", "America/Los_Angeles"])
def test_utc_date_ignores_session_time_zone(spark, evaluate, zone):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        dates = evaluate(
            F.array(*(utc_date(F.lit(seconds)) for seconds in (-1, 0, 86_399, 86_400)))
        )
    assert dates == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_weeks_start_on_monday(evaluate):
    assert evaluate(week_start(F.lit(date(2024, 5, 19)))) == date(2024, 5, 13)
