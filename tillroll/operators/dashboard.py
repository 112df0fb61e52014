"""Queries for the dashboard's charts and ticket table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    desc,
    lit,
    row_number,
    struct,
    when,
)

from tillroll.functions.amounts import safe_divide, stored_money, sum_or_zero
from tillroll.functions.dates import printed_month
from tillroll.functions.display import DISPLAY_LINE_FIELDS, format_items, format_taxes
from tillroll.operators.tickets import entries, explode_lines, with_doubles
from tillroll.scaling.ordering import ranked
from tillroll.schemas import LIST_FIELDS, TAX_FIELDS

EURO_NAMES = ("EUR", "€")


def filter_by_months(
    silver: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Filter tickets to the given ``yyyy-MM`` months, adding a ``month`` column if needed.

    If ``months`` is ``None``, all tickets with a non-null month are kept. A table that is already
    partitioned by ``month`` is filtered on that column to enable partition pruning.
    """
    if "month" not in silver.columns:
        silver = silver.withColumn("month", printed_month(col("date")))
    month = col("month")
    return silver.filter(
        month.isNotNull() if months is None else month.isin(list(months))
    )


def tickets_per_month(
    silver: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Count tickets per selected month, oldest first, omitting months with no tickets."""
    counts = (
        filter_by_months(silver, months)
        .groupBy("month")
        .agg(F.count("*").alias("tickets"))
    )
    return number_months(counts)


def number_months(counts: DataFrame) -> DataFrame:
    """Add a chronological ``position`` to monthly ticket counts.

    The unpartitioned window is safe because there is only one row per month.
    """
    position = row_number().over(Window.orderBy("month"))
    return counts.select("month", position.alias("position"), "tickets")


def spend_by_supermarket(silver: DataFrame) -> DataFrame:
    """Sum ticket totals per non-null supermarket, with a subtotal of those not stated in euros.

    This differs from gold, which sums line prices: totals include tax and tickets without lines.
    """
    tickets = silver.filter("supermarket IS NOT NULL")
    return _number_shops(tickets.groupBy("supermarket").agg(*_shop_measures()))


def _shop_measures() -> list[Column]:
    total = stored_money(col("total"))
    non_euro_total = when(col("currency").isin(*EURO_NAMES), None).otherwise(total)
    return [
        F.count("*").alias("tickets"),
        sum_or_zero(total).alias("total_spent"),
        sum_or_zero(non_euro_total).alias("other_currency_spent"),
    ]


def _number_shops(shops: DataFrame) -> DataFrame:
    return with_doubles(ranked(shops, [asc("supermarket")])).select(
        "supermarket",
        col("position").cast("int"),
        "tickets",
        "total_spent",
        "other_currency_spent",
    )


def summarize(silver: DataFrame) -> DataFrame:
    """Aggregate ticket-level dashboard metrics by month and supermarket in a single scan."""
    non_null_counts = struct(
        *(F.count(name).alias(name) for name in _scalar_columns(silver))
    )
    by_month_and_shop = silver.groupBy(
        printed_month(col("date")).alias("month"), "supermarket"
    )
    return by_month_and_shop.agg(*_shop_measures(), non_null_counts.alias("filled"))


def tickets_per_month_from_summary(summary: DataFrame) -> DataFrame:
    """Compute :func:`tickets_per_month` from the output of :func:`summarize`."""
    return number_months(
        filter_by_months(summary)
        .groupBy("month")
        .agg(F.sum("tickets").alias("tickets"))
    )


def spend_by_supermarket_from_summary(summary: DataFrame) -> DataFrame:
    """Compute :func:`spend_by_supermarket` from the output of :func:`summarize`."""
    sums = (
        F.sum(name).alias(name)
        for name in ("tickets", "total_spent", "other_currency_spent")
    )
    return _number_shops(
        summary.dropna(subset="supermarket").groupBy("supermarket").agg(*sums)
    )


def blank_columns(summary: DataFrame) -> list[str]:
    """List the all-null columns that :func:`display_table` drops, from :func:`summarize` output."""
    counts = summary.select("filled.*")
    return [
        name
        for name, n in zip(counts.columns, counts.groupBy().sum().first())
        if n == 0
    ]


def _scalar_columns(silver: DataFrame) -> list[str]:
    """Return the columns that can be null in the ticket table. Lists always render as text."""
    return [name for name in silver.columns if name not in LIST_FIELDS]


def line_categories(tickets: DataFrame) -> DataFrame:
    """Return the category of each line, dropping nulls."""
    return explode_lines(tickets, "category").select("category").dropna()


def category_counts(tickets: DataFrame) -> DataFrame:
    """Count lines (not quantities) per raw category value."""
    return line_categories(tickets).groupBy("category").agg(F.count("*").alias("lines"))


def category_share(tickets: DataFrame) -> DataFrame:
    """Return each category's count and share of the categorised lines, largest first."""
    order = [desc("lines"), asc("category")]
    return ranked(category_counts(tickets), order, running_sum="lines").select(
        "category",
        col("position").cast("int"),
        "lines",
        safe_divide(col("lines"), col("sum_of_all")).alias("share"),
    )


def format_tickets(silver: DataFrame) -> DataFrame:
    """Render each ticket's lines and taxes as text."""
    decoded = silver.withColumns(
        {
            "items": entries(silver, "items", DISPLAY_LINE_FIELDS),
            "taxes": entries(silver, "taxes", TAX_FIELDS),
        }
    )
    return decoded.withColumns(
        {"items": format_items(col("items")), "taxes": format_taxes(col("taxes"))}
    )


def display_table(silver: DataFrame) -> DataFrame:
    """Format tickets for display and drop all-null columns."""
    return drop_empty_columns(format_tickets(silver))


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row. An empty DataFrame keeps all its columns."""
    total, *counts = df.agg(F.count("*"), *map(F.count, df.columns)).first()
    return df.drop(
        *(name for name, count in zip(df.columns, counts) if total and not count)
    )


def column_usage(silver: DataFrame) -> DataFrame:
    """Report which columns have non-null values, overall and per supermarket."""
    aliases = {name: f"filled_{name}" for name in silver.columns}
    shops = silver.groupBy("supermarket").agg(
        F.count("*").alias("tickets"),
        *(F.count(name).alias(alias) for name, alias in aliases.items()),
    )
    overall = shops.agg(
        *(sum_or_zero(col(name)).alias(name) for name in shops.columns[1:])
    )

    def list_columns(populated: bool) -> Column:
        names = (
            when((col(alias) > 0) == populated, name) for name, alias in aliases.items()
        )
        return concat_ws(",", *names)

    return (
        shops.withColumn("scope", lit("supermarket"))
        .unionByName(overall.withColumn("scope", lit("all")), allowMissingColumns=True)
        .withColumns({"kept": list_columns(True), "dropped": list_columns(False)})
        .select("scope", "supermarket", "tickets", "kept", "dropped")
    )
