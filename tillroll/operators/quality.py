"""Data quality checks that detect extraction errors and late-arriving messages."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    least,
    lit,
    row_number,
    to_date,
    transform,
    trunc,
    when,
    xxhash64,
)

from tillroll.functions.amounts import lenient_number, money, number, sum_or_zero
from tillroll.functions.dates import lenient_date, format_month, valid_date
from tillroll.functions.text import nullify_missing, strip_whitespace
from tillroll.operators.tickets import (
    explode_lines,
    parse_messages,
    with_doubles,
    with_money,
)
from tillroll.scaling.reuse import materialize

# Tolerances for point-of-sale rounding differences.
TICKET_TOLERANCE = Decimal("0.02")
LINE_TOLERANCE = Decimal("0.01")

VALIDATED_PATHS = ("supermarket", "date", "items.name", "total")


def validate_messages(messages: DataFrame, *paths: str) -> DataFrame:
    """Parse and validate messages for reporting, adding ``accepted`` and rejection ``reasons``.

    If ``paths`` restricts the parsed fields, it must include ``VALIDATED_PATHS``.
    """
    rejection_rules = {
        "no_supermarket": nullify_missing(
            strip_whitespace(col("supermarket"))
        ).isNull(),
        "bad_date": valid_date(col("date")).isNull(),
        "no_lines": coalesce(array_size("items"), lit(0)) == 0,
        "bad_total": number(col("total")).isNull(),
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    return (
        parse_messages(messages, *paths)
        .withColumn("reasons", when(col("is_object"), reasons).otherwise("unparsable"))
        .withColumn("accepted", col("reasons") == "")
    )


def repair_dates_and_totals(messages: DataFrame) -> DataFrame:
    """Parse each message's date and total leniently, and flag the values this recovers."""
    date, total = col("date"), col("total")
    parsed = parse_messages(messages, "date", "total").withColumns(
        {"ticket_date": lenient_date(date), "amount": lenient_number(total)}
    )
    return parsed.select(
        "msg_offset",
        "ticket_date",
        col("amount").alias("total"),
        (col("ticket_date").isNotNull() & valid_date(date).isNull()).alias(
            "date_repaired"
        ),
        (col("amount").isNotNull() & number(total).isNull()).alias("total_repaired"),
    )


def reconcile_ticket_totals(messages: DataFrame) -> DataFrame:
    """Reconcile each ticket's line and tax sums with its totals; flags are null if unknown.

    Shops print lines with or without tax, so the lines may match the total or the subtotal.
    """
    tickets = parse_messages(
        messages, "items.total_price", "subtotal", "taxes.amount", "total"
    )
    ticket_sums = tickets.filter("is_object").withColumns(
        {
            "line_sum": _sum_numeric_array(col("items.total_price")),
            "tax_sum": _sum_numeric_array(col("taxes.amount")),
        }
    )
    subtotal = money(col("subtotal"))
    total = money(col("total"))
    line_diff = least(F.abs(col("line_sum") - total), F.abs(col("line_sum") - subtotal))
    tax_diff = F.abs(subtotal + col("tax_sum") - total)
    return with_doubles(
        ticket_sums.select(
            "msg_offset",
            number(col("subtotal")).alias("subtotal"),
            number(col("total")).alias("total"),
            "line_sum",
            "tax_sum",
            (line_diff <= TICKET_TOLERANCE).alias("lines_match"),
            (tax_diff <= TICKET_TOLERANCE).alias("taxes_match"),
        )
    )


def _sum_numeric_array(values: Column) -> Column:
    """Return the exact sum of the numeric strings in an array, or null if there are none."""
    sum_type = "decimal(28,4)"
    return aggregate(
        transform(values, money),
        lit(None).cast(sum_type),
        lambda acc, amount: coalesce(acc + amount, acc, amount).cast(sum_type),
    )


def line_arithmetic_errors(messages: DataFrame) -> DataFrame:
    """Return lines whose price is not quantity times unit price, with or without the discount."""
    amount_fields = ("quantity", "unit_price", "total_price", "discount")
    tickets = parse_messages(
        messages, *(f"items.{field}" for field in ("name", *amount_fields))
    )
    lines = with_money(explode_lines(tickets, "name", *amount_fields), *amount_fields)

    expected = col("quantity") * col("unit_price")
    charged = col("total_price")
    before_discount = charged + F.abs("discount")
    price_diff = least(F.abs(expected - charged), F.abs(expected - before_discount))
    return with_doubles(
        lines.filter(price_diff > LINE_TOLERANCE).select(
            "msg_offset",
            "line_no",
            "product_name",
            expected.alias("expected_price"),
            charged,
        )
    )


def arrival_delay(messages: DataFrame) -> DataFrame:
    """Summarize tickets by sent month and delay since purchase, including prior-month spend."""
    tickets = parse_messages(messages, "date", "total").select(
        to_date("sent_at").alias("sent"),
        valid_date(col("date")).alias("day"),
        money(col("total")).alias("total"),
    )
    delay = datediff("sent", "day")
    band = (
        when(delay.isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay == 0, "same_day")
        .when(delay <= 7, "week")
        .when(delay <= 30, "month")
        .otherwise("later")
    )
    earlier_month_spend = when(col("day") < trunc("sent", "month"), col("total"))
    return with_doubles(
        tickets.groupBy(
            format_month(col("sent")).alias("sent_month"), band.alias("band")
        ).agg(
            count("*").alias("tickets"),
            F.max(delay).alias("max_delay_days"),
            sum_or_zero(col("total")).alias("total_spent"),
            sum_or_zero(earlier_month_spend).alias("earlier_month_spent"),
        )
    )


def review_sample(
    messages: DataFrame, sample_size: int = 5, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` tickets per supermarket for manual review.

    Sampling uses a seeded hash of the offset, so it is independent of file layout and row order.
    """
    parsed = parse_messages(messages, "supermarket").filter("is_object")
    tickets = materialize(parsed.select("supermarket", "msg_offset"))
    # Spark applies the limit in each task before the shuffle, so large groups shuffle few rows.
    sort_key = xxhash64(lit(seed), "msg_offset")
    sample_rank = row_number().over(
        Window.partitionBy("supermarket").orderBy(sort_key, "msg_offset")
    )
    sampled = tickets.withColumn("draw_no", sample_rank).filter(
        col("draw_no") <= sample_size
    )
    ticket_counts = tickets.groupBy("supermarket").count().toDF("shop", "population")
    return sampled.join(
        ticket_counts, col("supermarket").eqNullSafe(col("shop"))
    ).select("supermarket", "draw_no", "population", "msg_offset")
