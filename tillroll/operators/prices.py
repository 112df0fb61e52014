"""Product price reports by supermarket and over time.

A product's usual price is always the lower median of its unit prices, because that is an observed
price and is robust to a few misread lines.
"""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lag,
    lead,
    log,
    struct,
    to_date,
    when,
)

from tillroll.functions.amounts import safe_divide
from tillroll.functions.categories import is_category
from tillroll.functions.dates import to_month_index, format_month
from tillroll.operators.tickets import (
    filter_dated_tickets,
    parse_messages,
    priced_lines,
    with_doubles,
)
from tillroll.scaling.joins import Lookup
from tillroll.scaling.medians import lower_medians
from tillroll.scaling.ordering import with_previous
from tillroll.scaling.reuse import materialize

SHOP_PRODUCT = ("supermarket", "product_name")
# Message field paths required by `shop_prices`.
PRICE_PATHS = ("supermarket", "date", "items.name", "items.unit_price")


def shop_prices(tickets: DataFrame, *other_fields: str) -> DataFrame:
    """Return priced lines from tickets with a supermarket and a valid ``day``, adding ``month``."""
    valid_tickets = filter_dated_tickets(tickets.filter("supermarket IS NOT NULL"))
    return priced_lines(
        valid_tickets.withColumn("month", format_month(col("day"))), *other_fields
    )


def price_history(tickets: DataFrame) -> DataFrame:
    """Build SCD2 daily price history per supermarket and product; ``valid_to`` is exclusive."""
    daily_prices = lower_medians(
        shop_prices(tickets), [*SHOP_PRODUCT, "day"], "unit_price"
    )
    window = Window.partitionBy(*SHOP_PRODUCT).orderBy("day")
    price_changed = ~lag("unit_price").over(window).eqNullSafe(col("unit_price"))
    periods = (
        daily_prices.withColumn("change_day", when(price_changed, col("day")))
        .withColumn("valid_from", F.max("change_day").over(window))
        .groupBy(*SHOP_PRODUCT, "valid_from", "unit_price")
        .agg(count("*").alias("days_seen"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy(*SHOP_PRODUCT).orderBy("valid_from")
    )
    return with_doubles(periods).select(
        *SHOP_PRODUCT,
        "valid_from",
        valid_to.alias("valid_to"),
        "unit_price",
        "days_seen"
    )


def monthly_price_range(*sources: DataFrame) -> DataFrame:
    """Return the exact min and max usual price across supermarkets, per product and month."""
    keys = [*SHOP_PRODUCT, "month"]
    source_prices = (
        shop_prices(tickets).select(*keys, "unit_price") for tickets in sources
    )
    return (
        lower_medians(reduce(DataFrame.union, source_prices), keys, "unit_price")
        .groupBy("product_name", "month")
        .agg(
            count("*").alias("supermarkets"),
            F.min(struct("unit_price", "supermarket"))["supermarket"].alias("cheapest"),
            F.min("unit_price").alias("lowest_price"),
            F.max("unit_price").alias("highest_price"),
        )
    )


def cheapest_supermarket(tickets: DataFrame) -> DataFrame:
    """Return the cheapest supermarket per product and month, where at least two sold it."""
    return with_doubles(monthly_price_range(tickets).filter("supermarkets >= 2"))


def category_price_index(tickets: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per category from matched supermarket-product pairs.

    A month's ``link`` is the geometric mean of its price ratios to the previous calendar month.
    """
    keys = ["category", *SHOP_PRODUCT]
    lines = shop_prices(tickets, "category").filter(is_category(col("category")))
    monthly_prices = lower_medians(lines, [*keys, "month"], "unit_price")

    window = Window.partitionBy(*keys).orderBy("month")
    month_index = to_month_index(col("month"))
    is_consecutive = lag(month_index).over(window) == month_index - 1
    log_ratio = log(safe_divide(col("unit_price"), lag("unit_price").over(window)))
    links = (
        monthly_prices.withColumn("growth", when(is_consecutive, log_ratio))
        .filter("growth IS NOT NULL")
        .groupBy("category", "month")
        .agg(count("*").alias("matched_pairs"), avg("growth").alias("growth"))
    )
    cumulative_growth = F.sum("growth").over(
        Window.partitionBy("category").orderBy("month")
    )
    index_cols = {"link": exp("growth"), "price_index": 100 * exp(cumulative_growth)}
    return links.withColumns(index_cols).drop("growth")


def misread_prices(
    silver: DataFrame, messages: DataFrame, factor: int = 5, min_observations: int = 3
) -> DataFrame:
    """Return message lines with outlier unit prices, e.g. from a missing decimal point.

    Outliers differ from the product's usual price by a ratio of at least ``factor``. The usual
    price is computed from silver and the messages combined.
    """
    parsed = parse_messages(messages, "items.name", "items.unit_price")
    columns = ("msg_offset", "line_no", "product_name", "unit_price")
    incoming = materialize(priced_lines(parsed).select(*columns))
    history = priced_lines(silver).select("product_name", "unit_price")
    all_prices = history.union(incoming.select(*history.columns))
    median_prices = (
        lower_medians(all_prices, ["product_name"], "unit_price")
        .filter(col("observations") >= min_observations)
        .withColumnRenamed("unit_price", "usual_price")
    )
    high_case = when(col("unit_price") >= factor * col("usual_price"), "high")
    direction = high_case.when(factor * col("unit_price") <= col("usual_price"), "low")
    return with_doubles(
        Lookup(median_prices, "product_name")
        .join(incoming, "inner", costly=True)
        .select(*columns, "usual_price", "observations", direction.alias("direction"))
        .filter("direction IS NOT NULL")
    )


def latest_prices(messages: DataFrame) -> DataFrame:
    """Return the latest price per supermarket and product from batch or streaming messages.

    Prices are ordered by printed date, so a late-arriving receipt cannot overwrite a newer price.
    Receipts dated after the day they were sent are treated as extraction errors and ignored.
    """
    lines = shop_prices(parse_messages(messages, *PRICE_PATHS))
    latest = F.max(struct("day", "msg_offset", "line_no", "unit_price"))
    return (
        lines.filter(col("day") <= to_date("sent_at"))
        .groupBy(*SHOP_PRODUCT)
        .agg(
            latest["unit_price"].cast("double").alias("unit_price"),
            latest["day"].alias("price_date"),
            latest["msg_offset"].alias("msg_offset"),
            count("*").alias("observations"),
        )
    )


def price_quotes(messages: DataFrame) -> DataFrame:
    """Return the minimum unit ``price`` of each product in each message."""
    tickets = parse_messages(messages, "supermarket", "items.name", "items.unit_price")
    return (
        priced_lines(tickets.filter("supermarket IS NOT NULL"))
        .groupBy("msg_offset", *SHOP_PRODUCT)
        .agg(F.min("unit_price").alias("price"))
    )


def price_drops(
    quotes: DataFrame, last_prices: DataFrame, min_drop_ratio: Decimal
) -> DataFrame:
    """Return quotes at least ``min_drop_ratio`` below the same supermarket's previous quote."""
    lagged_quotes = with_previous(
        quotes, last_prices, SHOP_PRODUCT, "msg_offset", "price"
    )
    drops = lagged_quotes.filter(col("price") <= col("previous") * (1 - min_drop_ratio))
    return with_doubles(drops.withColumnRenamed("previous", "previous_price"))
