"""Own prices of other products on a focal product's sales days.

Dates have few distinct values, so a join on the date alone would put very
many products' rows into each task.  The other products are therefore spread
over buckets, and the focal side, a few products with one row per day each,
is repeated once per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope import CATALOGUE
from pricescope.operators.sales import daily_totals, unit_price, with_calendar

BUCKETS = 32
"""Buckets of other products per date."""


def daily_prices(order_lines: DataFrame) -> DataFrame:
    """Daily units, revenue and unit price per product and day."""
    return daily_totals(order_lines).withColumn("price", unit_price())


def cross_product_prices(order_lines: DataFrame, focal: Sequence[str] = ("P1",)) -> DataFrame:
    """Each focal daily row beside every product's daily price that day,
    the focal product itself included."""
    daily = daily_prices(order_lines)
    focal_rows = daily.where(F.col("prod_id").isin(list(focal))).select(
        "prod_id", "date_order", "qty_order", "price", F.explode(F.sequence(F.lit(0), F.lit(BUCKETS - 1))).alias("_bucket"))
    others = daily.select(F.col("prod_id").alias("other_prod_id"), "date_order",
                          F.col("price").alias("other_price"), F.pmod(F.hash("prod_id"), F.lit(BUCKETS)).alias("_bucket"))
    joined = others.join(focal_rows, ["date_order", "_bucket"])
    return joined.select("prod_id", "date_order", "qty_order", "price", "other_prod_id", "other_price")


def _prices_by_date(order_lines: DataFrame, products: Sequence[str]) -> DataFrame:
    """One row per date on which any of ``products`` has a daily row, with
    one price column per product."""
    daily = daily_prices(order_lines).where(F.col("prod_id").isin(list(products)))
    return daily.groupBy("date_order").agg(
        *[F.max(F.when(F.col("prod_id") == p, F.col("price"))).alias(p) for p in products])


def product_pair_wide(order_lines: DataFrame, focal: str = "P1",
                      others: Sequence[str] = ("P6", "P9")) -> DataFrame:
    """Focal daily rows on whose date one of ``others`` has a daily row, with
    those products' daily prices as columns."""
    focal_rows = with_calendar(daily_prices(order_lines).where(F.col("prod_id") == focal))
    wide = _prices_by_date(order_lines, others)
    return focal_rows.join(wide, "date_order").select(
        "prod_id", "date_order", "qty_order", "price", "day_week", *others)


def other_product_features(order_lines: DataFrame, focal: str = "P1",
                           catalogue: Sequence[str] = CATALOGUE) -> DataFrame:
    """Every focal daily row with the other catalogue products' daily prices
    that day as columns (null where a product has no row or no price)."""
    others = [p for p in catalogue if p != focal]
    focal_rows = daily_prices(order_lines).where(F.col("prod_id") == focal)
    wide = _prices_by_date(order_lines, others)
    return focal_rows.join(wide, "date_order", "left").select(
        "prod_id", "date_order", "qty_order", "price", *others)
