"""Load jobs over the raw CSV feeds: parse, validate and refresh the tables.

``nightly_load`` is the full refresh: it reads both feeds with fixed
schemas, quarantines malformed lines, replaces the typed sales and quote
tables and writes the daily product table partitioned by month.  In strict
mode a single malformed line fails the job before anything is written, so
the previous tables stay as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.operators.sales import daily_sales
from pricescope.session import scratch_folder, work_folder
from pricescope.sources import feeds
from pricescope.sources.tables import read_table


def order_feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order rows from the raw order feed, with file and line."""
    return feeds.parse_orders(read_table(spark, folder, "order_feed_lines"))


def quote_feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quotes from the raw quote feed, with file and line."""
    return feeds.parse_quotes(read_table(spark, folder, "quote_feed_lines"))


def feed_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every malformed feed line with the first rule it breaks."""
    return feeds.validation_report(read_table(spark, folder, "order_feed_lines"),
                                   read_table(spark, folder, "quote_feed_lines"))


def _write_run(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def _point_table(spark: SparkSession, name: str, location: str, partitioned: bool) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def nightly_load(spark: SparkSession, order_lines: DataFrame, quote_lines: DataFrame,
                 warehouse: str, namespace: str = "pricing", strict: bool = True) -> DataFrame:
    """Refreshes ``sales``, ``comp_prices``, ``quarantine`` and ``sales_agg``
    in ``namespace`` (stored under ``warehouse``) and returns the daily table.

    The typed sales table keeps the parsed ``date_order``; the quote table
    holds ``date_extraction`` and ``date_order``, both the quote day.  Each feed
    is parsed once, into files by kind of line that all tables are made from.  Every
    table is first written in full to a new run folder; only when all four
    writes have succeeded are the catalog entries pointed at them, so a
    failed run leaves the previous tables as they were.  The namespace is
    created when missing, so a rerun succeeds.
    """
    with scratch_folder(spark, "parsed-feeds") as parsed:
        orders = feeds.write_classified(order_lines, feeds.ORDER_FEED, f"{parsed}/orders")
        quotes = feeds.write_classified(quote_lines, feeds.QUOTE_FEED, f"{parsed}/quotes")
        quarantine = feeds.quarantine_rows(orders, feeds.ORDER_FEED).unionByName(feeds.quarantine_rows(quotes, feeds.QUOTE_FEED)).distinct()
        if strict:
            bad = quarantine.limit(1).collect()
            if bad:
                row = bad[0]
                raise ValueError(f"malformed {row['feed']} line {row['file_name']}:{row['line_no']} "
                                 f"({row['reason']}); nothing was loaded")
        base = warehouse.rstrip("/")
        run = f"run-{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{base}'")
        sales = feeds.order_rows(orders).distinct().withColumn("prod_id", F.trim("prod_id"))
        prices = feeds.quote_rows(quotes).distinct().withColumn("prod_id", F.trim("prod_id"))
        locations = {t: f"{base}/{t}/{run}" for t in ("quarantine", "sales", "comp_prices", "sales_agg")}
        _write_run(quarantine, locations["quarantine"])
        _write_run(sales.select("prod_id", "date_order", "qty_order", "revenue"), locations["sales"])
        _write_run(prices.select("prod_id", "date_extraction", "date_order", "competitor",
                                 "competitor_price", "pay_type"), locations["comp_prices"])
    typed = spark.read.parquet(locations["sales"]).select(
        "prod_id", F.col("date_order").cast("string").alias("date_order_str"), "qty_order", "revenue")
    _write_run(daily_sales(typed), locations["sales_agg"], ["month"])
    for table, location in locations.items():
        _point_table(spark, f"{namespace}.{table}", location, table == "sales_agg")
    return spark.table(f"{namespace}.sales_agg").select(
        "prod_id", "date_order", "qty_order", "revenue", "price", "day_week", "month")


def nightly_load_rollup(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """The nightly load over the feeds of ``folder``, into a fresh warehouse
    folder under the session's shared work folder."""
    return nightly_load(spark, read_table(spark, folder, "order_feed_lines"),
                        read_table(spark, folder, "quote_feed_lines"),
                        work_folder(spark, "warehouse"), strict=strict)
