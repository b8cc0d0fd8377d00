"""Cleaning of scraped competitor quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.functions import names_a_day, nan_to_null
from pricescope.operators.stats import exact_quantiles

OFF_SCALE_TIMES = 5
"""A price this many times above or below its product's median is a slipped decimal point."""

QUOTE_COLUMNS = ["prod_id", "date_extraction_str", "competitor", "competitor_price", "pay_type"]


def count_copies(price_quotes: DataFrame) -> DataFrame:
    """Each distinct quote once, with ``n_copies``.

    Quotes are dealt out before they are counted: nearly all differ, so a task
    that counted what it reads would hold all of its part of a file."""
    return (price_quotes.withColumn("competitor_price", nan_to_null("competitor_price"))
            .repartition("prod_id", "date_extraction_str", "competitor", "pay_type")
            .groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies")))


def clean_quotes(price_quotes: DataFrame, times: float = OFF_SCALE_TIMES) -> DataFrame:
    """Each distinct quote once, with ``n_copies`` and a ``status``.

    The status is the first that applies of 'no_day' (its date text names no
    day), 'no_price', 'off_scale' (more than ``times`` the product's median
    price, or less than that part of it) and 'ok'.  The median is exact: each
    price of a product is counted first and only the counts are ranked, so a
    product with very many quotes is never gathered."""
    quotes = count_copies(price_quotes).checkpoint()
    medians = exact_quantiles(quotes, ["prod_id"], "competitor_price", [0.5]).select("prod_id", F.col("q_0").alias("_median"))
    price, median = F.col("competitor_price"), F.col("_median")
    status = (F.when(~names_a_day("date_extraction_str"), "no_day").when(price.isNull(), "no_price")
              .when((price > times * median) | (price < median / times), "off_scale").otherwise("ok"))
    # One small row per product: sent to every task, so that no product's quotes are gathered and sorted.
    return quotes.join(F.broadcast(medians), "prod_id", "left").select(*QUOTE_COLUMNS, "n_copies", status.alias("status"))
