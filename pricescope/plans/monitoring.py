"""Data-quality and monitoring jobs over one folder of tables.  Each also writes a report under ``output``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.operators import competition, monitoring, quotes
from pricescope.session import work_folder, work_root
from pricescope.sources.tables import read_order_lines, read_price_quotes


def quote_cleaning(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every distinct quote with its status, after writing usable quotes to ``table=clean`` and others to ``table=quarantine``."""
    work_root(spark)  # sets the checkpoint folder if there is none
    output = output or work_folder(spark, "quotes")
    judged = quotes.clean_quotes(read_price_quotes(spark, folder))
    table = F.when(F.col("status") == "ok", "clean").otherwise("quarantine")
    judged.withColumn("table", table).write.partitionBy("table").parquet(output)
    return spark.read.parquet(output).select(*judged.columns)


def competitor_response_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How soon each competitor follows the price changes of each other one, per product."""
    return competition.competitor_response_lag(read_price_quotes(spark, folder))


def revenue_bridge(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """What changed each product's monthly revenue, after writing the sums over all products to ``output/totals``."""
    output = output or work_folder(spark, "revenue-bridge")
    monitoring.revenue_bridge(read_order_lines(spark, folder)).write.parquet(f"{output}/products")
    bridge = spark.read.parquet(f"{output}/products")
    monitoring.monthly_effects(bridge).write.option("header", True).csv(f"{output}/totals")
    return bridge


def sales_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which selling products sold nothing, with the units and revenue that this cost."""
    return monitoring.sales_gaps(read_order_lines(spark, folder))


def scrape_monitor(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Products that each competitor's prices lost or gained within a week, after writing the lost ones to ``output``."""
    price_quotes = read_price_quotes(spark, folder)
    monitoring.lost_products(price_quotes).write.parquet(output or work_folder(spark, "lost-products"))
    return monitoring.scrape_monitor(price_quotes)
