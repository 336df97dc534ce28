"""Statistics over a SKU's daily time series, stored as an array column.

The outlier threshold depends on the same window it filters, which a window aggregate cannot express.
Once a SKU's series is collected into one row, any number of windows can be sliced and trimmed without
another shuffle. The arrays hold one entry per day with data, so duplicate rows do not increase their size.

These functions reference their input array several times. To avoid recomputing it, pass a column
reference or bind the expression with :func:`let`.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfline.functions.dates import within_days

SPIKE_DEVIATIONS = 2

# Comparisons ignore differences up to this size as floating-point error.
TOLERANCE = 1e-9


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def collect_daily_series(*fields: str | Column, where: Column | None = None) -> Column:
    """Aggregate a SKU's rows into an array of ``(grass_date, *fields)``, oldest first.

    Rows with the same SKU and date are exact duplicates. They are deduplicated before the shuffle,
    so each date takes one entry regardless of how often its row is repeated.
    """
    entry = F.struct("grass_date", *fields)
    return F.sort_array(F.collect_set(entry if where is None else F.when(where, entry)))


def entry_on_date(series: str | Column, day: Column | date) -> Column:
    """Return the entry of ``series`` for ``day``, or null if there is none."""
    return F.get(F.filter(series, lambda entry: entry["grass_date"] == day), 0)


def index_by_date(
    series: Column, field: str, end_date: Column, lookback_days: int
) -> Column:
    """Index ``field`` of a date-ascending ``series`` so that :func:`trailing_values` can slice it without a search.

    ``before[k]`` is the number of values dated earlier than the first date plus ``k`` days. Only the
    ``lookback_days`` days ending on ``end_date`` are indexed, so an outlier date cannot inflate the index.
    """

    def build_index(dates: Column, values: Column) -> Column:
        cumulative_counts = F.transform(
            dates,
            lambda day, i: F.array_repeat(
                i + 1, F.coalesce(F.datediff(F.get(dates, i + 1), day), F.lit(1))
            ),
        )
        return F.struct(
            F.get(dates, 0).alias("start"),
            F.concat(F.array(F.lit(0)), F.flatten(cumulative_counts)).alias("before"),
            values.alias("values"),
        )

    return let(
        F.filter(
            series,
            lambda entry: within_days(entry["grass_date"], end_date, lookback_days),
        ),
        lambda entries: let(
            entries["grass_date"], lambda dates: build_index(dates, entries[field])
        ),
    )


def trailing_values(series: Column, end_date: Column, window_days: int) -> Column:
    """Return the values of an indexed series in the ``window_days`` calendar days ending on ``end_date``."""
    prefix_counts = series["before"]

    def count_before(offset: Column) -> Column:
        return F.get(
            prefix_counts,
            F.least(F.greatest(offset, F.lit(0)), F.size(prefix_counts) - 1),
        )

    end_offset = F.datediff(end_date, series["start"]) + 1
    start_index = count_before(end_offset - window_days)
    return F.slice(
        series["values"], start_index + 1, count_before(end_offset) - start_index
    )


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def mean(values: Column) -> Column:
    """Return the mean of an array, or null if it is empty. The array must not contain nulls."""
    return F.try_divide(total(values), F.size(values))


def median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty. The array must not contain nulls."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) / 2

    return let(F.sort_array(values), median_of_sorted)


def with_mean_stddev(
    values: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Return ``body(mean, stddev)``. The sample standard deviation is null with fewer than two values."""
    size = F.size(values)
    return let(
        mean(values),
        lambda avg: F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, value: acc + (value - avg) ** 2,
            lambda sum_squares: body(
                avg, F.when(size > 1, F.sqrt(sum_squares / (size - 1)))
            ),
        ),
    )


def spike_limit(values: Column) -> Column:
    """Return the outlier threshold above which a day's sales count as a campaign spike."""
    return with_mean_stddev(values, lambda avg, stddev: avg + SPIKE_DEVIATIONS * stddev)


def exceeds(value: Column, limit: Column) -> Column:
    """Check whether ``value`` exceeds ``limit`` by more than ``TOLERANCE``; null if either is null."""
    return value > limit + TOLERANCE


def remove_spikes(values: Column) -> Column:
    """Filter out values above the spike limit. A single value has no limit and is kept."""
    upper_bound = F.coalesce(spike_limit(values) + TOLERANCE, F.lit(float("inf")))
    return let(
        upper_bound, lambda limit: F.filter(values, lambda value: value <= limit)
    )


def trimmed_mean(values: Column) -> Column:
    """Return the mean after a single pass of spike removal."""
    return let(remove_spikes(values), mean)
