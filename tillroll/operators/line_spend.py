"""Line item reports: spend by product and category, discounts and distinct product counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    xxhash64,
)

from tillroll.functions.amounts import safe_divide, sum_or_zero
from tillroll.functions.dates import format_month, printed_month
from tillroll.operators import gold
from tillroll.operators.tickets import (
    filter_dated_tickets,
    explode_lines,
    explode_lines_by,
    with_doubles,
    with_money,
)
from tillroll.scaling.ordering import ranked
from tillroll.scaling.reuse import materialize

# 2 ** 14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_BITS = 14


def spend_by_product(tickets: DataFrame) -> DataFrame:
    """Rank all products by spend and compute their cumulative share of total spend."""
    products = _aggregate_spend_and_tickets(tickets, "name").filter(
        "product_name IS NOT NULL"
    )
    sort_order = [desc_nulls_last("total_spent"), asc("product_name")]
    return ranked(products, sort_order, running_sum="total_spent").select(
        "product_name",
        "position",
        "num_items",
        "tickets",
        col("total_spent").cast("double"),
        safe_divide(col("sum_so_far"), col("sum_of_all")).alias("cumulative_share"),
    )


def spend_by_category(tickets: DataFrame) -> DataFrame:
    """Return spend and share of total spend per raw category value, including null."""
    categories = materialize(_aggregate_spend_and_tickets(tickets, "category"))
    grand_total = categories.agg(F.sum("total_spent")).scalar()
    return with_doubles(
        categories.withColumn(
            "spend_share", safe_divide(col("total_spent"), grand_total)
        )
    )


def _aggregate_spend_and_tickets(tickets: DataFrame, key: str) -> DataFrame:
    other_fields = (field for field in gold.SPEND_FIELDS if field != key)
    lines = with_money(explode_lines_by(tickets, key, *other_fields), "total_price")
    ticket_count = count_if("is_first").alias("tickets")
    return lines.groupBy(lines.columns[0]).agg(*gold.spend_measures(), ticket_count)


def spend_cube(tickets: DataFrame) -> DataFrame:
    """Aggregate spend for every grouping set of supermarket, category and month.

    The ``by_*`` flags distinguish subtotals from groups with null keys. Lines are pre-aggregated
    at the finest grain, so the cube does not expand the raw lines eightfold.
    """
    dimensions = ("supermarket", "category", "month")
    base_spend = gold.line_spend(
        tickets.withColumn("month", printed_month(col("date"))), *dimensions
    )
    flags = {f"by_{name}": grouping(name) == 0 for name in dimensions}
    cube = base_spend.cube(*dimensions).agg(
        *(flag.alias(name) for name, flag in flags.items()), *gold.combined_measures()
    )
    return with_doubles(cube).select(*flags, *dimensions, "total_spent", "num_items")


def top_products(tickets: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by spend for each supermarket and category."""
    keys = ["supermarket", "category", "product_name"]
    products = (
        gold.spend_lines(tickets.filter("supermarket IS NOT NULL"))
        .dropna(subset=[*keys, "total_price"])
        .groupBy(*keys)
        .agg(F.sum("total_price").alias("total_spent"), count("*").alias("num_items"))
    )
    # Spark applies the limit in each task before the shuffle, so large groups shuffle few rows.
    window = Window.partitionBy("supermarket", "category")
    position = row_number().over(window.orderBy(desc("total_spent"), "product_name"))
    top_ranked = products.withColumn("position", position).filter(
        col("position") <= top_n
    )
    return with_doubles(top_ranked).select(
        "supermarket",
        "category",
        "position",
        "product_name",
        "total_spent",
        "num_items",
    )


def discount_savings(tickets: DataFrame) -> DataFrame:
    """Sum absolute discounts on lines with a positive price, by supermarket and category."""
    lines = explode_lines(tickets, "total_price", "discount", "category")
    savings = (
        with_money(lines, "total_price", "discount")
        .filter("total_price > 0")
        .withColumn("saving", F.abs("discount"))
        .groupBy("supermarket", "category")
        .agg(
            count("*").alias("lines"),
            count_if(col("saving") > 0).alias("discounted_lines"),
            F.sum("total_price").alias("total_spent"),
            sum_or_zero(col("saving")).alias("total_saved"),
        )
    )
    rate = safe_divide(col("total_saved"), col("total_spent") + col("total_saved"))
    return with_doubles(savings.withColumn("saving_rate", rate))


def product_sketches(tickets: DataFrame) -> DataFrame:
    """Count named lines and build a HyperLogLog sketch of the names, per supermarket and month."""
    monthly = filter_dated_tickets(tickets).withColumn(
        "month", format_month(col("day"))
    )
    # Hash the names first: sketches ignore the empty string, which is a valid name here.
    sketch = hll_sketch_agg(xxhash64("product_name"), SKETCH_BITS)
    return (
        explode_lines(monthly, "name")
        .filter("supermarket IS NOT NULL AND product_name IS NOT NULL")
        .groupBy("supermarket", "month")
        .agg(count("*").alias("lines"), sketch.alias("sketch"))
    )


def estimate_distinct_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct products per supermarket, for each month and for the period ``all``."""
    monthly = sketches.withColumnRenamed("month", "period")
    overall = sketches.groupBy("supermarket", lit("all").alias("period")).agg(
        F.sum("lines").alias("lines"), hll_union_agg("sketch").alias("sketch")
    )
    return monthly.unionByName(overall).select(
        "supermarket",
        "period",
        "lines",
        hll_sketch_estimate("sketch").alias("products"),
    )
