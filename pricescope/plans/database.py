"""Database jobs through Spark's JDBC source; the caller supplies the URL.

These need a reachable database, so the connection details always come
from the caller and nothing here starts one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.sources import feeds, jdbc
from pricescope.functions import day_of_text
from pricescope.sources.tables import read_order_lines, read_table

ORDER_COLUMN_TYPES = "prod_id VARCHAR(64), date_order VARCHAR(64)"
QUOTE_COLUMN_TYPES = "prod_id VARCHAR(64), date_extraction VARCHAR(64), competitor VARCHAR(64)"


def load_feeds_to_database(spark: SparkSession, folder: str, url: str, namespace: str = "pricing",
                           properties: dict[str, str] | None = None) -> DataFrame:
    """Parses both feeds and replaces ``<namespace>.sales`` and
    ``<namespace>.comp_prices`` with their data rows, inserted in batches
    from every partition; returns the order rows as inserted.  A file listed
    twice is inserted once; failures raise."""
    orders = feeds.data_rows_as_text(read_table(spark, folder, "order_feed_lines"), feeds.ORDER_FEED)
    orders = orders.withColumnRenamed("date_order_str", "date_order")
    quotes = feeds.data_rows_as_text(read_table(spark, folder, "quote_feed_lines"), feeds.QUOTE_FEED)
    quotes = quotes.withColumnRenamed("date_extraction_str", "date_extraction")
    jdbc.write_table(orders, url, f"{namespace}.sales", properties, ORDER_COLUMN_TYPES)
    jdbc.write_table(quotes, url, f"{namespace}.comp_prices", properties, QUOTE_COLUMN_TYPES)
    return orders


def order_lines_round_trip(spark: SparkSession, folder: str, url: str, table: str = "order_lines",
                           partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Writes the order lines to ``table`` (replacing it) with a row number
    to split on, then reads them back in ``partitions`` parallel range scans."""
    lines = read_order_lines(spark, folder).withColumn("row_id", F.monotonically_increasing_id())
    jdbc.write_table(lines, url, table, properties, "prod_id VARCHAR(64), date_order_str VARCHAR(64)")
    bounds = lines.agg(F.min("row_id"), F.max("row_id")).first()
    back = jdbc.read_table(spark, url, table, "row_id", bounds[0], bounds[1] + 1, partitions, properties)
    return back.drop("row_id")


def min_prices_from_database(spark: SparkSession, folder: str, url: str, table: str = "comp_prices",
                             properties: dict[str, str] | None = None) -> DataFrame:
    """Loads the quotes with their parsed quote day into ``table`` and reads
    the daily lowest immediate-payment prices grouped inside the database."""
    quotes = read_table(spark, folder, "price_quotes").select(
        "prod_id", day_of_text("date_extraction_str").alias("date_order"), "competitor",
        F.nanvl("competitor_price", F.lit(None).cast("double")).alias("competitor_price"), "pay_type")
    jdbc.write_table(quotes, url, table, properties, "prod_id VARCHAR(64), competitor VARCHAR(64)")
    return jdbc.read_query(spark, url, jdbc.min_price_query(table), properties)
