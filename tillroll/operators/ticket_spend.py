"""Ticket-level reports on the silver table: spend by time, store and payment method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    percentile_approx,
    translate,
    trunc,
    unix_date,
    upper,
    when,
)

from tillroll.functions.amounts import money, safe_divide, stored_money, sum_or_zero
from tillroll.functions.dates import (
    hour_of,
    to_month_index,
    format_month,
    format_quarter,
    valid_date,
)
from tillroll.functions.text import nullify_missing, strip_whitespace
from tillroll.operators.tickets import (
    filter_dated_tickets,
    entries,
    line_count,
    with_doubles,
)
from tillroll.scaling.joins import Lookup
from tillroll.scaling.medians import with_median_markers
from tillroll.scaling.reuse import materialize
from tillroll.schemas import TAX_FIELDS

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _total() -> Column:
    return stored_money(col("total"))


def _ticket_spend_measures(spend_alias: str = "total_spent") -> list[Column]:
    return [count("*").alias("tickets"), sum_or_zero(_total()).alias(spend_alias)]


def spend_by_month(silver: DataFrame) -> DataFrame:
    """Return spend per printed month, with month-over-month and year-over-year changes.

    A change is null if the comparison month has no spend. The unpartitioned window is safe
    because there is only one row per month.
    """
    monthly_spend = (
        filter_dated_tickets(silver)
        .groupBy(format_month(col("day")).alias("month"))
        .agg(*_ticket_spend_measures())
    )

    def compute_change(lag_months: int) -> Column:
        prior_spend = F.sum("total_spent").over(
            Window.orderBy("number").rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(col("total_spent"), prior_spend) - 1

    return with_doubles(
        monthly_spend.withColumn("number", to_month_index(col("month")))
        .withColumns(
            {"month_change": compute_change(1), "year_change": compute_change(12)}
        )
        .drop("number")
    )


def rolling_daily_spend(silver: DataFrame) -> DataFrame:
    """Return daily spend per supermarket, with 7-day, 30-day and month-to-date totals."""
    daily_spend = (
        filter_dated_tickets(silver.filter("supermarket IS NOT NULL"))
        .groupBy("supermarket", "day")
        .agg(*_ticket_spend_measures("day_spent"))
        .withColumn("number", unix_date("day"))
    )
    supermarket_window = Window.partitionBy("supermarket").orderBy("number")
    month_window = Window.partitionBy("supermarket", trunc("day", "month")).orderBy(
        "number"
    )
    spend_sum = F.sum("day_spent")
    totals = {
        "spent_7d": spend_sum.over(supermarket_window.rangeBetween(-6, 0)),
        "spent_30d": spend_sum.over(supermarket_window.rangeBetween(-29, 0)),
    }
    rolling = daily_spend.withColumns(totals).withColumn(
        "month_to_date", spend_sum.over(month_window)
    )
    return with_doubles(rolling.drop("number"))


def store_basket_profile(silver: DataFrame) -> DataFrame:
    """Return each store's basket size and value statistics, and its share of chain spend."""
    store_keys = ["supermarket", "location"]
    histogram = (
        silver.filter("supermarket IS NOT NULL")
        .select(*store_keys, _total().alias("total"), line_count(silver).alias("lines"))
        .groupBy(*store_keys, "total")
        .agg(
            count("*").alias("tickets"),
            count("total").alias("count"),
            count("lines").alias("listed"),
            F.sum("lines").alias("lines"),
            F.sum("total").alias("spent"),
        )
    )
    lower_median = F.max(when(col("is_lower_middle"), col("total")))
    upper_median = F.max(when(col("is_upper_middle"), col("total")))
    store_stats = materialize(
        with_median_markers(histogram, store_keys, "total")
        .groupBy(*store_keys)
        .agg(
            F.sum("tickets").alias("tickets"),
            safe_divide(F.sum("lines"), F.sum("listed")).alias("mean_lines"),
            safe_divide(F.sum("spent"), F.sum("count")).alias("mean_total"),
            safe_divide(lower_median + upper_median, lit(2)).alias("median_total"),
            sum_or_zero(col("spent")).alias("spent"),
        )
    )
    chain_totals = store_stats.groupBy("supermarket").agg(
        F.sum("spent").alias("chain_spent")
    )
    return (
        Lookup(chain_totals, "supermarket")
        .join(store_stats)
        .withColumn("chain_share", safe_divide(col("spent"), col("chain_spent")))
        .drop("spent", "chain_spent")
    )


def shopping_hours(silver: DataFrame) -> DataFrame:
    """Return ticket count and mean total by weekday (1 is Monday) and hour (null if unparsable)."""
    weekday = (F.weekday("day") + 1).alias("weekday")
    return (
        filter_dated_tickets(silver)
        .withColumn("total", _total())
        .groupBy(weekday, hour_of(col("time")).alias("hour"))
        .agg(
            count("*").alias("tickets"),
            safe_divide(F.sum("total"), count("total")).alias("mean_total"),
        )
    )


def payment_mix(silver: DataFrame) -> DataFrame:
    """Break down monthly tickets and spend by payment method, ignoring case."""
    method = coalesce(
        nullify_missing(lower(strip_whitespace(col("payment_method")))), lit("unknown")
    )
    method_totals = materialize(
        filter_dated_tickets(silver)
        .groupBy(format_month(col("day")).alias("month"), method.alias("method"))
        .agg(*_ticket_spend_measures())
    )
    # Safe to broadcast: there is only one row per month.
    monthly_counts = method_totals.groupBy("month").agg(
        F.sum("tickets").alias("month_tickets")
    )
    return with_doubles(
        method_totals.join(broadcast(monthly_counts), "month")
        .withColumn("ticket_share", safe_divide(col("tickets"), col("month_tickets")))
        .drop("month_tickets")
    )


def tax_breakdown(silver: DataFrame) -> DataFrame:
    """Sum taxes by quarter, supermarket and normalized name (``I.V.A. 10%`` becomes ``IVA10%``)."""
    taxes = silver.withColumn(
        "quarter", format_quarter(valid_date(col("date")))
    ).select(
        "quarter",
        "supermarket",
        explode(entries(silver, "taxes", TAX_FIELDS)).alias("tax"),
    )
    normalized_name = translate(upper("tax.name"), ". ", "")
    return with_doubles(
        taxes.filter("tax IS NOT NULL")
        .withColumn("amount", money(col("tax.amount")))
        .groupBy("quarter", "supermarket", normalized_name.alias("tax_name"))
        .agg(
            count("*").alias("entries"),
            count_if(col("amount").isNull()).alias("unreadable"),
            F.sum("amount").alias("tax_paid"),
        )
    )


def ticket_quantiles(silver: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of totals per supermarket, with relative rank error ``1 / accuracy``."""
    valid_tickets = silver.filter(
        col("supermarket").isNotNull() & (F.abs("total") < float("inf"))
    )
    estimates = percentile_approx("total", list(QUANTILES.values()), accuracy)
    return valid_tickets.groupBy("supermarket").agg(
        count("*").alias("tickets"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
