"""Jobs over the typed order and quote tables of one folder.

Each function takes a session and the folder holding ``order_lines.parquet``
and ``price_quotes.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricescope.operators import competition, sales
from pricescope.sources.tables import read_order_lines, read_price_quotes


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units, revenue and unit price per product and order day, with weekday and month."""
    return sales.daily_sales(read_order_lines(spark, folder))


def order_calendar_columns(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every order line with its parsed day, weekday name and number, month and month start."""
    cols = sales.calendar_columns(read_order_lines(spark, folder), strict)
    return cols.select("prod_id", "date_order_str", "qty_order", "revenue", "date_order",
                       "day_week", "day_ordinal", "month", "month_start")


def quote_dates(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Every quote with its extraction day and matching order day; NaN prices as null."""
    return competition.quote_dates(read_price_quotes(spark, folder), strict)


def bad_date_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored date text that names no day, per table, with how many rows carry it."""
    return competition.bad_date_texts(read_order_lines(spark, folder),
                                      read_price_quotes(spark, folder))


def min_competitor_price(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest immediate-payment price per product, quote day and competitor."""
    return competition.min_competitor_price(read_price_quotes(spark, folder))


def competitor_price_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lowest immediate-payment prices, one column per competitor."""
    return competition.competitor_price_wide(read_price_quotes(spark, folder))


def master_table(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales beside each competitor's lowest immediate-payment price that day."""
    return competition.master_table(read_order_lines(spark, folder),
                                    read_price_quotes(spark, folder))


def monthly_mean_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily units per product and month, over days with sales."""
    return sales.monthly_mean_qty(read_order_lines(spark, folder))


def weekday_mean_qty(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily units per product and weekday, over days with sales."""
    return sales.weekday_mean_qty(read_order_lines(spark, folder))


def order_lines_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five order lines by product, day, units and revenue."""
    return sales.order_lines_preview(read_order_lines(spark, folder))


def daily_sales_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five daily rows by product and day."""
    return sales.daily_sales_preview(read_order_lines(spark, folder))


def quotes_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five quotes by product, day, competitor, price and pay type."""
    return competition.quotes_preview(read_price_quotes(spark, folder))


def most_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """The five product-day-competitor-pay type groups with the most quotes."""
    return competition.most_quoted(read_price_quotes(spark, folder))


def least_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """The five product-day-competitor groups with the fewest quotes."""
    return competition.least_quoted(read_price_quotes(spark, folder))


def absent_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the competitors with no price on any of its sales days."""
    return competition.absent_competitors(master_table(spark, folder))


def priced_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows with at least one competitor price, the rows models can use."""
    rows = competition.priced_sales_days(master_table(spark, folder))
    return rows.drop("day_week", "month")


def row_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per master row, the number of missing competitor prices and the mean of the rest."""
    return competition.row_price_summary(master_table(spark, folder))


def quotes_with_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each competitor's daily lowest price beside the product's sales that day."""
    return competition.quotes_with_sales(read_order_lines(spark, folder),
                                         read_price_quotes(spark, folder))


def price_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Own price against each competitor's, with the gap, the cheaper side and log units."""
    return competition.price_parity(read_order_lines(spark, folder),
                                    read_price_quotes(spark, folder))


def daily_qty_series(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units per product in day order."""
    return sales.daily_qty_series(read_order_lines(spark, folder))


def price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Own daily price over the competitors' mean lowest price that day."""
    return competition.price_index(master_table(spark, folder))


def competitor_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The days a competitor's daily lowest price moved, and by how much."""
    return competition.competitor_price_changes(read_price_quotes(spark, folder))


def promotion_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days priced at least 10% under the product's median price, with their unit lift."""
    return sales.promotion_days(read_order_lines(spark, folder))


def undercut_share(spark: SparkSession, folder: str) -> DataFrame:
    """How often each competitor was cheaper than, equal to or dearer than own price, per product."""
    return competition.undercut_share(read_order_lines(spark, folder), read_price_quotes(spark, folder))
