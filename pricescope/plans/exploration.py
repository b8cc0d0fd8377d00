"""Exploration jobs: distribution statistics, smoothers and the whole
exploration report over one folder of tables.

Every statistic runs on daily tables (one value per product, competitor
and day) except the two raw-quote variants, which use mergeable sketches
or binned sums so that a product holding a large share of all quotes is
still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricescope.operators import competition, crossprice, stats
from pricescope.operators.sales import daily_totals, unit_price
from pricescope.sources.tables import IMMEDIATE_PAYMENT, immediate_payment, quote_days, read_order_lines, read_price_quotes, table_path

PRODUCT_COMPETITOR = ["prod_id", "competitor"]


def daily_min_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null daily lowest immediate-payment prices."""
    prices = competition.min_competitor_price(read_price_quotes(spark, folder))
    return prices.where(F.col("competitor_price").isNotNull())


def raw_immediate_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every priced immediate-payment quote on a named day, repeats included."""
    quotes = quote_days(read_price_quotes(spark, folder))
    return quotes.where(immediate_payment() & F.col("competitor_price").isNotNull())


def competitor_price_boxplot(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of daily lowest prices per product and competitor."""
    return stats.boxplot_stats(daily_min_prices(spark, folder), PRODUCT_COMPETITOR, "competitor_price")


def competitor_price_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles of all raw immediate-payment quotes per product and competitor."""
    return stats.approx_quartiles(raw_immediate_prices(spark, folder), PRODUCT_COMPETITOR,
                                  "competitor_price")


def competitor_price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Gaussian kernel density of daily lowest prices on a 512-point grid."""
    return stats.kernel_density(daily_min_prices(spark, folder), PRODUCT_COMPETITOR,
                                "competitor_price", ["prod_id"])


def raw_quote_price_density_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Binned Gaussian kernel density of all raw immediate-payment quotes."""
    return stats.binned_kernel_density(raw_immediate_prices(spark, folder), PRODUCT_COMPETITOR,
                                       "competitor_price", ["prod_id"])


def demand_curve(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS curve of daily units on own price per product, 80 grid points."""
    daily = daily_totals(read_order_lines(spark, folder)).withColumn("price", unit_price())
    curve = stats.loess_curve(daily, ["prod_id"], "price", "qty_order")
    return curve.select("prod_id", "point", F.col("x").alias("price"), F.col("fit").alias("qty_fit"))


def cross_price_curve(spark: SparkSession, folder: str, focal=("P1",)) -> DataFrame:
    """LOESS curves of focal units on other prices and of other prices on the focal price."""
    pairs = crossprice.cross_product_prices(read_order_lines(spark, folder), focal)
    on_other = pairs.select("prod_id", "other_prod_id", F.lit("qty_on_other_price").alias("curve"),
                            F.col("other_price").alias("x"), F.col("qty_order").alias("y"))
    on_price = pairs.select("prod_id", "other_prod_id", F.lit("other_price_on_price").alias("curve"),
                            F.col("price").alias("x"), F.col("other_price").alias("y"))
    return stats.loess_curve(on_other.unionByName(on_price), ["prod_id", "other_prod_id", "curve"], "x", "y")


def monthly_sales_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units per product, the series behind the sales-over-time chart."""
    from pricescope.operators.sales import daily_sales
    return daily_sales(read_order_lines(spark, folder)).select("prod_id", "date_order", "qty_order")


def exploration_charts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables behind each exploration chart, by chart name."""
    from pricescope.plans import features, tables
    return {
        "daily_units": monthly_sales_chart(spark, folder),
        "monthly_mean_units": tables.monthly_mean_qty(spark, folder),
        "weekday_mean_units": tables.weekday_mean_qty(spark, folder),
        "competitor_price_boxplot": competitor_price_boxplot(spark, folder),
        "competitor_price_density": competitor_price_density(spark, folder),
        "demand_curve": demand_curve(spark, folder),
        "cross_price_curve": cross_price_curve(spark, folder),
        "product_pair_prices": features.product_pair_wide(spark, folder),
        "units_against_competitor_price": tables.quotes_with_sales(spark, folder),
        "price_parity": tables.price_parity(spark, folder),
        "predicted_against_actual": predicted_against_actual(spark, folder),
    }


def predicted_against_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and actual hold-out units of both demand models, stacked,
    with the model ('MLR' or 'GBR') beside each row."""
    from pricescope.plans.boosted_model import holdout_predictions_by_model
    rows = holdout_predictions_by_model(spark, folder)
    return rows.unpivot(["prod_id", "date_order", "model"], ["Y_pred", "Y_test"], "obs_type", "qty_sold")


def write_daily_tables(spark: SparkSession, folder: str, output: str) -> str:
    """Writes the tables of ``folder`` to ``output`` with one order line per
    product and day and one quote per product, day and competitor.

    Sums of daily sums and lowest of lowest prices are what they were, so jobs
    on daily tables give the same there, without reading every line again."""
    totals = daily_totals(read_order_lines(spark, folder))
    prices = competition.min_competitor_price(read_price_quotes(spark, folder))
    day = F.col("date_order").cast("string")
    totals.select("prod_id", day.alias("date_order_str"), "qty_order", "revenue").write.parquet(table_path(output, "order_lines"))
    prices.select("prod_id", day.alias("date_extraction_str"), "competitor", "competitor_price",
                  F.lit(IMMEDIATE_PAYMENT).alias("pay_type")).write.parquet(table_path(output, "price_quotes"))
    return output


def write_exploration_report(spark: SparkSession, folder: str, output: str, parallel_jobs: int = 4) -> DataFrame:
    """Writes every chart table as Parquet under ``output/<chart>`` and
    returns one row per chart: its name, row count and location.  The
    charts are independent, so up to ``parallel_jobs`` of them run as
    concurrent Spark jobs.  They all show daily values, which are worked out
    once, in the shared work folder."""
    from concurrent.futures import ThreadPoolExecutor

    from pricescope.session import work_folder

    charts = exploration_charts(spark, write_daily_tables(spark, folder, work_folder(spark, "daily-tables")))

    def write(chart: str) -> str:
        path = f"{output.rstrip('/')}/{chart}"
        charts[chart].write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        paths = dict(zip(charts, pool.map(write, charts)))
    written = [spark.read.parquet(path).groupBy().count()
               .select(F.lit(chart).alias("chart"), F.col("count").alias("n_rows"), F.lit(path).alias("path"))
               for chart, path in paths.items()]
    report = written[0]
    for part in written[1:]:
        report = report.unionByName(part)
    return report


def exploration_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every exploration chart table under the shared work folder and lists them."""
    from pricescope.session import work_folder
    return write_exploration_report(spark, folder, work_folder(spark, "exploration"))
