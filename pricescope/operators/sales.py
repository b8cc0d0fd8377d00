"""Daily sales roll-ups and the seasonality tables built on them.

The daily table has one row per product and order day.  It is a single
hash aggregation keyed by ``(prod_id, date_order)``: Spark combines lines
map-side before the shuffle, so a product holding a large share of all lines
still sends at most one partial row per day and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricescope.functions import day_ordinal, month_number, month_start, weekday_name
from pricescope.sources.tables import order_days


def unit_price(revenue: str = "revenue", qty: str = "qty_order"):
    """Revenue over quantity of the day's sums; null if either is null or qty is 0."""
    return F.when(F.col(qty) != 0, F.col(revenue) / F.col(qty))


def with_calendar(df: DataFrame, day: str = "date_order") -> DataFrame:
    """Adds ``day_week`` (lower-case weekday) and ``month`` (1-12)."""
    return df.withColumns({"day_week": weekday_name(day), "month": month_number(day)})


def calendar_columns(order_lines: DataFrame, strict: bool = True) -> DataFrame:
    """Order lines with the parsed day and its weekday, weekday number, month
    and first day of month.  Every line is kept, repeats included."""
    parsed = order_days(order_lines, strict)
    return parsed.withColumns({
        "day_week": weekday_name("date_order"),
        "day_ordinal": day_ordinal("date_order"),
        "month": month_number("date_order"),
        "month_start": month_start("date_order"),
    })


def day_lines(order_lines: DataFrame) -> DataFrame:
    """The units and revenue of each line, with its order day; lines whose date text names no day are left out."""
    return order_days(order_lines).where(F.col("date_order").isNotNull()).select("prod_id", "date_order", "qty_order", "revenue")


def day_sums(lines: DataFrame) -> DataFrame:
    """Per product and order day: summed quantity and revenue, of lines or of sums of lines.

    Nulls are skipped and a sum over only nulls stays null.
    """
    return lines.groupBy("prod_id", "date_order").agg(F.sum("qty_order").alias("qty_order"), F.sum("revenue").alias("revenue"))


def daily_totals(order_lines: DataFrame) -> DataFrame:
    """Per product and named order day: summed quantity and revenue.

    Identical lines are separate sales and all count.
    """
    return day_sums(day_lines(order_lines))


def priced_days(totals: DataFrame) -> DataFrame:
    """The daily product table from the sums of each day: quantity, revenue, unit price, weekday, month."""
    return with_calendar(totals.withColumn("price", unit_price())).select(
        "prod_id", "date_order", "qty_order", "revenue", "price", "day_week", "month")


def daily_sales(order_lines: DataFrame) -> DataFrame:
    """The daily product table: quantity, revenue, unit price, weekday, month.

    The unit price is a ratio of the day's sums, not a mean of line prices.
    """
    return priced_days(daily_totals(order_lines))


def monthly_mean_qty(order_lines: DataFrame) -> DataFrame:
    """Mean daily quantity per product and month over days that had sales."""
    return (daily_totals(order_lines)
            .groupBy("prod_id", month_start("date_order").alias("year_month"))
            .agg(F.avg("qty_order").alias("qty_order")))


def weekday_mean_qty(order_lines: DataFrame) -> DataFrame:
    """Mean daily quantity per product and weekday over days that had sales."""
    daily = daily_totals(order_lines).withColumns({
        "day_week": weekday_name("date_order"), "day_ordinal": day_ordinal("date_order")})
    return (daily.groupBy("prod_id", "day_week", "day_ordinal")
            .agg(F.avg("qty_order").alias("qty_order")))


def first_rows(df: DataFrame, order_cols: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given ascending, nulls-last order, with a
    1-based ``rank``.  Spark runs this as a per-partition top-k, so only ``n``
    rows per task travel to the final merge."""
    order = [F.asc_nulls_last(c) for c in order_cols]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def order_lines_preview(order_lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` order lines by product, parsed day, units and revenue, with their rank."""
    parsed = order_days(order_lines).select("prod_id", "date_order", "qty_order", "revenue")
    top = first_rows(parsed, ["prod_id", "date_order", "qty_order", "revenue"], n)
    return top.select("rank", "prod_id", "date_order", "qty_order", "revenue")


def daily_sales_preview(order_lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` daily rows by product and day, with their rank."""
    top = first_rows(daily_totals(order_lines), ["prod_id", "date_order"], n)
    return top.select("rank", "prod_id", "date_order", "qty_order", "revenue")


def daily_qty_series(order_lines: DataFrame) -> DataFrame:
    """Daily units per product in day order, gaps left unfilled."""
    return daily_totals(order_lines).select("prod_id", "date_order", "qty_order").orderBy(
        "prod_id", "date_order")


def promotion_days(order_lines: DataFrame, discount: float = 0.1) -> DataFrame:
    """Sales days on which the product's unit price was at least ``discount``
    below its median daily price, with that day's units beside the product's
    median daily units (the lift a price cut bought).  Medians are exact,
    linearly interpolated, over the product's days with a price and units."""
    daily = daily_totals(order_lines).withColumn("price", unit_price()).where(
        F.col("price").isNotNull() & F.col("qty_order").isNotNull())
    per_product = Window.partitionBy("prod_id")
    typical = daily.withColumns({
        "median_price": F.percentile("price", 0.5).over(per_product),
        "median_qty": F.percentile("qty_order", 0.5).over(per_product),
    })
    cut = 1 - F.col("price") / F.col("median_price")
    return (typical.where((F.col("median_price") > 0) & (cut >= discount))
            .select("prod_id", "date_order", "price", "median_price", cut.alias("discount"),
                    "qty_order", "median_qty",
                    F.when(F.col("median_qty") != 0, F.col("qty_order") / F.col("median_qty")).alias("qty_lift")))
