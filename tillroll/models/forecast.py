"""Forecast daily spend per category using OLS with weekday intercepts and a linear trend.

The regressors depend only on the calendar, so the closed-form solution needs just two sums per
category and weekday. One aggregation over the line items computes them exactly, without having to
fill in rows for days with no spend.
"""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    get,
    lit,
    sequence,
    when,
)

from tillroll.functions.amounts import sum_or_zero
from tillroll.functions.categories import is_category
from tillroll.operators.tickets import filter_dated_tickets, explode_lines, with_money

DAYS_PER_WEEK = 7


def fit_spend_trends(tickets: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Fit each category's ``daily_trend`` and Monday-first ``weekday_levels`` at ``first_day``."""
    n_days = (last_day - first_day).days + 1
    if n_days <= DAYS_PER_WEEK:
        raise ValueError("a trend needs more than a week of history")
    first_offsets = (
        (weekday - first_day.weekday()) % DAYS_PER_WEEK
        for weekday in range(DAYS_PER_WEEK)
    )
    offsets_by_weekday = [
        range(first, n_days, DAYS_PER_WEEK) for first in first_offsets
    ]
    mean_offsets = [fmean(days) for days in offsets_by_weekday]
    sum_of_squares = sum(
        (day - mean) ** 2
        for days, mean in zip(offsets_by_weekday, mean_offsets)
        for day in days
    )

    history_df = filter_dated_tickets(tickets).filter(
        col("day").between(first_day, last_day)
    )
    daily_spend_df = (
        with_money(explode_lines(history_df, "total_price", "category"), "total_price")
        .filter(is_category(col("category")))
        .groupBy("category", "day")
        .agg(F.sum("total_price").alias("spent"))
        .filter("spent IS NOT NULL")
        .withColumn("weekday", F.weekday("day"))
    )
    # Mean offsets are multiples of 0.5, so one decimal place keeps the sum exact.
    centered_offset = datediff("day", lit(first_day)) - get(
        lit(mean_offsets), col("weekday")
    )
    slope = (
        F.sum(centered_offset.cast("decimal(8,1)") * col("spent")).cast("double")
        / sum_of_squares
    )
    intercepts = (
        sum_or_zero(when(col("weekday") == weekday, col("spent"))).cast("double")
        / len(days)
        - slope * mean
        for weekday, (days, mean) in enumerate(zip(offsets_by_weekday, mean_offsets))
    )
    return daily_spend_df.groupBy("category").agg(
        lit(first_day).alias("first_day"),
        slope.alias("daily_trend"),
        array(*intercepts).alias("weekday_levels"),
    )


def forecast_spend(trends: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Forecast spend per category for ``days`` days from ``first_day``. Values may be negative."""
    horizon = sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
    intercept = get("weekday_levels", F.weekday("day"))
    forecast = intercept + col("daily_trend") * datediff("day", "first_day")
    return trends.withColumn("day", explode(horizon)).select(
        "category", "day", forecast.alias("forecast"), "daily_trend"
    )
