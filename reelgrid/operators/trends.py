"""Demand trend detection using the seasonal Kendall test (Hirsch, Slack and Smith, 1982)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    collect_list,
    datediff,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    signum,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelgrid.operators.forecast import DAYS_PER_WEEK
from reelgrid.operators.grid import CITY_MONTH_CUBE, Cube, clip_to_cube
from reelgrid.operators.hotspots import SIGNIFICANCE_THRESHOLD


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _pairwise_slopes(series: Column) -> Column:
    """Return the change per week between every pair of counts in one weekday's series."""

    def slopes_from_earlier_weeks(later: Column, week: Column) -> Column:
        return transform(
            F.slice(series, 1, week), lambda earlier, i: (later - earlier) / (week - i)
        )

    return flatten(transform(series, slopes_from_earlier_weeks))


def _mann_kendall_variance_times_18(series: Column) -> Column:
    """Return ``n(n - 1)(2n + 5)`` minus the same term for each group of ties, summed element by element."""

    def per_element_term(size: Column) -> Column:
        return (size - 1) * (2 * size + 5)

    def tie_corrected_term(count: Column) -> Column:
        return per_element_term(F.size(series)) - per_element_term(
            F.size(series) - F.size(array_remove(series, count))
        )

    return _total(transform(series, tie_corrected_term))


def demand_trends(
    pickups_df: DataFrame, first_day: date, last_day: date, cube: Cube = CITY_MONTH_CUBE
) -> DataFrame:
    """Return ``x, y, pickups, s, score, weekly_change, trend`` for each grid cell with pickups in the period.

    Only dates of the same weekday are compared, and a day without pickups counts as 0. ``s`` is the
    number of increasing pairs minus decreasing pairs, ``score`` its z-score, and ``weekly_change`` the median
    slope. Pickups are pre-aggregated by cell and day, so a cell's row holds one count per day.
    """
    num_days = (last_day - first_day).days + 1
    day = col("day")
    s = col("s")
    slopes = col("slopes")
    cell_counts_df = (
        clip_to_cube(pickups_df, cube)
        .withColumn("day", datediff(col("pickup_time").cast("date"), lit(first_day)))
        .filter(day.between(0, num_days - 1))
        .groupBy("x", "y", "day")
        .count()
        .groupBy("x", "y")
        .agg(
            F.sum("count").alias("pickups"),
            map_from_entries(collect_list(struct("day", "count"))).alias("by_day"),
        )
    )
    weekday_series = transform(
        sequence(lit(0), lit(min(DAYS_PER_WEEK, num_days) - 1)),
        lambda offset: transform(
            sequence(offset, lit(num_days - 1), lit(DAYS_PER_WEEK)),
            lambda i: zeroifnull(col("by_day")[i]),
        ),
    )
    pairwise_stats = struct(
        sort_array(flatten(transform(weekday_series, _pairwise_slopes))).alias(
            "slopes"
        ),
        (_total(transform(weekday_series, _mann_kendall_variance_times_18)) / 18).alias(
            "variance"
        ),
    )
    stats_df = cell_counts_df.select("x", "y", "pickups", inline(array(pairwise_stats)))
    stats_df = stats_df.withColumn(
        "s", _total(transform(slopes, lambda slope: signum(slope)))
    )
    z_score = when(s == 0, 0.0).otherwise((s - signum(s)) / sqrt("variance"))
    middle_slopes = [get(slopes, shiftright(F.size(slopes) - i, 1)) for i in (0, 1)]
    trend = (
        when(z_score >= SIGNIFICANCE_THRESHOLD, "rising")
        .when(z_score <= -SIGNIFICANCE_THRESHOLD, "falling")
        .otherwise("steady")
    )
    return stats_df.select(
        "x",
        "y",
        "pickups",
        s.cast("bigint"),
        z_score.alias("score"),
        (sum(middle_slopes) / 2).alias("weekly_change"),
        trend.alias("trend"),
    )
