"""Forecast daily pickups per grid cell from the cell's level, its weekly seasonality and the citywide trend."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    when,
    zeroifnull,
)

from reelgrid.functions.buckets import require_positive_int
from reelgrid.operators.grid import CITY_MONTH_CUBE, Cube, clip_to_cube
from reelgrid.runtime import materialize

DAYS_PER_WEEK = 7
# Prior strength: a cell's own weekly seasonality outweighs the city's once it exceeds this many pickups.
SEASONALITY_PRIOR = 100


def _cap_outliers(history: DataFrame, num_days: int) -> DataFrame:
    """Cap each count at a Poisson-style upper limit based on the cell's median for that weekday.

    One-off spikes, such as a concert, do not predict future demand. Missing days count as 0.
    """
    weekday_window = Window.partitionBy("x", "y", "weekday")
    counts = sort_array(collect_list("pickups").over(weekday_window), asc=False)
    median = zeroifnull(
        get(
            counts,
            floor(_count_weekday_occurrences(col("weekday"), num_days) / 2).cast("int"),
        )
    )
    return history.withColumn(
        "pickups", least("pickups", median + 3 * sqrt(median) + 3)
    )


def _count_weekday_occurrences(weekday: Column, num_days: int) -> Column:
    """Count a weekday's occurrences in the training period, where weekday 0 is the first training day."""
    return ceil((num_days - weekday) / DAYS_PER_WEEK)


def _fit_seasonality_and_trend(
    history: DataFrame, num_days: int
) -> tuple[list[float], float]:
    """Return each weekday's share of all pickups and the daily growth rate relative to the mean."""
    daily_totals = dict(history.groupBy("day").agg(F.sum("pickups")).collect())
    total = sum(daily_totals.values()) or 1.0
    shares, covariance, variance = [], 0.0, 0.0
    for weekday in range(DAYS_PER_WEEK):
        day_offsets = range(weekday, num_days, DAYS_PER_WEEK)
        mean_day = sum(day_offsets) / len(day_offsets)
        shares.append(sum(daily_totals.get(day, 0) for day in day_offsets) / total)
        covariance += sum(
            (day - mean_day) * daily_totals.get(day, 0) for day in day_offsets
        )
        variance += sum((day - mean_day) ** 2 for day in day_offsets)
    # Counts are noisy, so shrink the slope by the fraction attributable to Poisson noise.
    mean = total / num_days
    noise_variance = mean * variance
    if covariance**2 <= noise_variance:
        return shares, 0.0
    return shares, (1 - noise_variance / covariance**2) * covariance / variance / mean


def forecast_demand(
    pickups: DataFrame,
    first_day: date,
    last_day: date,
    horizon: int = DAYS_PER_WEEK,
    cube: Cube = CITY_MONTH_CUBE,
) -> DataFrame:
    """Return the ``forecast`` and actual ``pickups`` for the ``horizon`` days after the training period.

    The result has one row per forecast day for each cell with a pickup between ``first_day`` and
    ``last_day``. Data after ``last_day`` never leaks into the forecast.
    """
    require_positive_int(horizon, "the horizon")
    num_days = (last_day - first_day).days + 1
    if num_days < DAYS_PER_WEEK:
        raise ValueError("the training period must cover at least a week")
    day = col("day")
    daily_counts = materialize(
        clip_to_cube(pickups, cube)
        .withColumn("day", datediff(col("pickup_time").cast("date"), lit(first_day)))
        .filter(day.between(0, num_days + horizon - 1))
        .groupBy("x", "y", "day")
        .agg(count("*").alias("pickups"))
    )
    history = _cap_outliers(
        daily_counts.filter(day < num_days).withColumn("weekday", day % DAYS_PER_WEEK),
        num_days,
    )
    city_shares, growth_rate = _fit_seasonality_and_trend(history, num_days)

    weekday_sums = [
        F.sum(when(col("weekday") == i, col("pickups"))) for i in range(DAYS_PER_WEEK)
    ]
    cells = history.groupBy("x", "y").agg(
        F.sum("pickups").alias("total"), array(weekday_sums).alias("by_weekday")
    )
    weekday = day % DAYS_PER_WEEK
    total = col("total")
    smoothed_count = (
        zeroifnull(col("by_weekday")[weekday])
        + SEASONALITY_PRIOR * lit(city_shares)[weekday]
    )
    baseline = (
        total
        * smoothed_count
        / (total + SEASONALITY_PRIOR)
        / _count_weekday_occurrences(weekday, num_days)
    )
    trend = greatest(1 + growth_rate * (day - (num_days - 1) / 2), lit(0.0))
    return (
        cells.withColumn(
            "day", explode(sequence(lit(num_days), lit(num_days + horizon - 1)))
        )
        .join(daily_counts.filter(day >= num_days), ["x", "y", "day"], "left")
        .select(
            "x",
            "y",
            date_add(lit(first_day), "day").alias("pickup_date"),
            zeroifnull("pickups").alias("pickups"),
            (baseline * trend).alias("forecast"),
        )
    )
