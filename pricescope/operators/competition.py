"""Competitor prices and how they line up with own sales.

The lowest immediate-payment price per product, day and competitor is the
building block.  The wide table keeps one column per competitor; it is
aggregated straight from the quotes with one conditional ``min`` per
competitor, so no pivot discovery job and only one shuffle are needed.

The master table puts each product's daily sales beside those prices.  It is
computed as one aggregation over the union of order lines and quotes keyed by
``(prod_id, date_order)``: one shuffle of map-side partial aggregates instead
of two aggregations and a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType
from pyspark.sql.window import Window

from pricescope import COMPETITORS
from pricescope.functions import log_positive, row_mean, row_null_count
from pricescope.operators.sales import daily_totals, day_lines, first_rows, unit_price, with_calendar
from pricescope.sources.tables import immediate_payment, order_days, quote_days


def quote_dates(price_quotes: DataFrame, strict: bool = True) -> DataFrame:
    """Quotes with the extraction day and the matching order day (the same day)."""
    q = quote_days(price_quotes, strict)
    return q.select("prod_id", "competitor", "competitor_price", "pay_type",
                    F.col("date_order").alias("date_extraction"), "date_order")


def immediate_prices(price_quotes: DataFrame) -> DataFrame:
    """The day, competitor and price of each immediate-payment quote on a named day; NaN prices are null."""
    return quote_days(price_quotes).where(immediate_payment()).select("prod_id", "date_order", "competitor", "competitor_price")


def lowest_prices(prices: DataFrame) -> DataFrame:
    """Lowest price per product, day and competitor, of quotes or of lowest prices.

    Nulls are ignored; a group of only unpriced quotes keeps a null price.
    Repeated quotes change nothing, because ``min`` is idempotent.
    """
    return prices.groupBy("prod_id", "date_order", "competitor").agg(F.min("competitor_price").alias("competitor_price"))


def min_competitor_price(price_quotes: DataFrame) -> DataFrame:
    """Lowest immediate-payment price per product, quote day and competitor."""
    return lowest_prices(immediate_prices(price_quotes))


def _competitor_mins(competitors: Sequence[str]) -> list:
    return [F.min(F.when(F.col("competitor") == c, F.col("competitor_price"))).alias(c)
            for c in competitors]


def competitor_price_wide(price_quotes: DataFrame,
                          competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """One row per product and quote day, one lowest-price column per competitor."""
    return (quote_days(price_quotes).where(immediate_payment())
            .groupBy("prod_id", "date_order")
            .agg(*_competitor_mins(competitors)))


SUMMED_COLUMNS = ["prod_id", "date_order", "has_sales", "qty_order", "revenue"]
"""The columns of ``master_rows`` before those of the competitors."""


def master_rows(order_lines: DataFrame, price_quotes: DataFrame, competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """Order lines and immediate-payment quotes stacked, each with its day; a quote's price stands in its competitor's column."""
    no_number = F.lit(None).cast(DoubleType())
    sales = day_lines(order_lines).select(
        "prod_id", "date_order", F.lit(1).alias("has_sales"), "qty_order", "revenue", *[no_number.alias(c) for c in competitors])
    quotes = immediate_prices(price_quotes).select(
        "prod_id", "date_order", F.lit(0).alias("has_sales"), no_number.alias("qty_order"), no_number.alias("revenue"),
        *[F.when(F.col("competitor") == c, F.col("competitor_price")).alias(c) for c in competitors])
    return sales.unionByName(quotes)


def master_sums(rows: DataFrame) -> DataFrame:
    """Per product and day: sums of sales and each competitor's lowest price, of ``master_rows`` or of such sums."""
    competitors = [c for c in rows.columns if c not in SUMMED_COLUMNS]
    return rows.groupBy("prod_id", "date_order").agg(
        F.max("has_sales").alias("has_sales"), F.sum("qty_order").alias("qty_order"), F.sum("revenue").alias("revenue"),
        *[F.min(c).alias(c) for c in competitors])


def master_days(sums: DataFrame) -> DataFrame:
    """The master table from ``master_sums``: the days with sales, with unit price, weekday and month."""
    competitors = [c for c in sums.columns if c not in SUMMED_COLUMNS]
    priced = sums.where(F.col("has_sales") == 1).withColumn("price", unit_price())
    return with_calendar(priced).select("prod_id", "date_order", "qty_order", "revenue", "price", "day_week", "month", *competitors)


def master_table(order_lines: DataFrame, price_quotes: DataFrame,
                 competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """Daily sales beside each competitor's lowest immediate-payment price.

    Every sales day survives; quote days without sales give no row.
    """
    return master_days(master_sums(master_rows(order_lines, price_quotes, competitors)))


def priced_sales_days(master: DataFrame, competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """Master rows on which at least one competitor has a price."""
    return master.dropna(how="all", subset=list(competitors))


def row_price_summary(master: DataFrame, competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """How many competitor prices are missing per row and the mean of the rest."""
    return master.select("prod_id", "date_order",
                         row_null_count(competitors).alias("n_missing"),
                         row_mean(competitors).alias("comp_mean"))


def absent_competitors(master: DataFrame, competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """Per product, the competitors whose price is null on all of its sales days."""
    counts = master.groupBy("prod_id").agg(*[F.count(c).alias(c) for c in competitors])
    stacked = counts.unpivot("prod_id", list(competitors), "competitor", "n_priced")
    return stacked.where(F.col("n_priced") == 0).select("prod_id", "competitor")


def quotes_with_sales(order_lines: DataFrame, price_quotes: DataFrame) -> DataFrame:
    """Each competitor's daily lowest price beside the product's sales that day.

    Quote days without sales survive with null sales columns.  The daily sales
    side has at most one row per product and day, so the join never fans out.
    """
    prices = min_competitor_price(price_quotes)
    sales = daily_totals(order_lines).withColumn("price", unit_price())
    return (prices.join(sales, ["prod_id", "date_order"], "left")
            .select("prod_id", "date_order", "competitor", "competitor_price",
                    "qty_order", "revenue", "price"))


def price_parity(order_lines: DataFrame, price_quotes: DataFrame) -> DataFrame:
    """Own daily price against each competitor's, with gap, side and log units."""
    paired = quotes_with_sales(order_lines, price_quotes).where(
        F.col("price").isNotNull() & F.col("competitor_price").isNotNull())
    gap = F.col("price") - F.col("competitor_price")
    return paired.select(
        "prod_id", "date_order", "competitor", "price", "competitor_price",
        gap.alias("price_gap"),
        F.signum(gap).cast("int").alias("position"),
        "qty_order", log_positive("qty_order").alias("log_qty"))


def quotes_preview(price_quotes: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` quotes by product, quote day, competitor, price and pay type, with their rank."""
    q = quote_dates(price_quotes, strict=False)
    top = first_rows(q, ["prod_id", "date_order", "competitor", "competitor_price", "pay_type"], n)
    return top.select("rank", "prod_id", "competitor", "competitor_price", "pay_type",
                      "date_extraction", "date_order")


def _quote_counts(price_quotes: DataFrame, keys: list[str]) -> DataFrame:
    return quote_days(price_quotes).groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def most_quoted(price_quotes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product-day-competitor-pay type groups with the most quotes."""
    keys = ["prod_id", "date_order", "competitor", "pay_type"]
    order = [F.desc("cnt")] + [F.asc_nulls_last(k) for k in keys]
    top = _quote_counts(price_quotes, keys).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keys, "cnt")


def least_quoted(price_quotes: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product-day-competitor groups with the fewest quotes."""
    keys = ["prod_id", "date_order", "competitor"]
    order = [F.asc("cnt")] + [F.asc_nulls_last(k) for k in keys]
    top = _quote_counts(price_quotes, keys).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keys, "cnt")


def bad_date_texts(order_lines: DataFrame, price_quotes: DataFrame) -> DataFrame:
    """Each distinct stored date text that names no day, with its row count."""
    orders = (order_days(order_lines).where(F.col("date_order").isNull())
              .select(F.lit("order_lines").alias("source"),
                      F.col("date_order_str").alias("date_text")))
    quotes = (quote_days(price_quotes).where(F.col("date_order").isNull())
              .select(F.lit("price_quotes").alias("source"),
                      F.col("date_extraction_str").alias("date_text")))
    return (orders.unionByName(quotes).groupBy("source", "date_text")
            .agg(F.count(F.lit(1)).cast(LongType()).alias("n_rows")))


def price_index(master: DataFrame, competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """Own daily price over the mean of the competitors' lowest prices that
    day: above 1 means dearer than the competition on average."""
    mean = row_mean(competitors)
    return master.select("prod_id", "date_order", "price", mean.alias("comp_mean"),
                         F.when(mean != 0, F.col("price") / mean).alias("price_index"))


def competitor_price_changes(price_quotes: DataFrame) -> DataFrame:
    """Each time a competitor's daily lowest immediate-payment price for a
    product differs from its previous priced day: the day, the previous day,
    both prices, the change and the relative change.  Shows who moves prices
    and how often.  The window runs over daily rows of one product and
    competitor, at most one row per day."""
    daily = min_competitor_price(price_quotes).where(F.col("competitor_price").isNotNull())
    order = Window.partitionBy("prod_id", "competitor").orderBy("date_order")
    with_prev = daily.withColumns({
        "previous_date": F.lag("date_order").over(order),
        "previous_price": F.lag("competitor_price").over(order),
    })
    change = F.col("competitor_price") - F.col("previous_price")
    return (with_prev.where(F.col("previous_price").isNotNull() & (change != 0))
            .select("prod_id", "competitor", "date_order", "previous_date", "previous_price",
                    "competitor_price", change.alias("price_change"),
                    F.when(F.col("previous_price") != 0, change / F.col("previous_price")).alias("relative_change")))


def competitor_response_lag(price_quotes: DataFrame) -> DataFrame:
    """Per product and ordered pair of competitors: how often and how soon the
    second follows a price change of the first.

    A change is followed by the second one's first change in the same
    direction on the same day or later.  Each change is handed to every
    competitor of the product; a running minimum, from the last day backwards,
    then finds that competitor's next own change, so changes are never paired
    with each other."""
    changes = competitor_price_changes(price_quotes).select(
        "prod_id", F.col("competitor").alias("leader"), "date_order", (F.col("price_change") > 0).alias("rise"))
    followers = F.collect_set("leader").over(Window.partitionBy("prod_id"))
    asked = changes.withColumn("_all", followers).select("*", F.explode("_all").alias("follower")).drop("_all")
    onward = (Window.partitionBy("prod_id", "follower", "rise").orderBy(F.desc("date_order"))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    own_change = F.when(F.col("leader") == F.col("follower"), F.col("date_order"))
    lag = F.datediff(F.min(own_change).over(onward), "date_order")
    return (asked.withColumn("_lag", lag).where(F.col("leader") != F.col("follower"))
            .groupBy("prod_id", "leader", "follower")
            .agg(F.count(F.lit(1)).alias("n_changes"), F.count("_lag").alias("n_followed"), F.avg("_lag").alias("mean_lag_days")))


def undercut_share(order_lines: DataFrame, price_quotes: DataFrame) -> DataFrame:
    """Per product and competitor: on how many days both prices exist, and
    the share of those days the competitor's lowest immediate-payment price
    was below, equal to and above the own unit price."""
    paired = price_parity(order_lines, price_quotes)
    days = F.count(F.lit(1))
    return paired.groupBy("prod_id", "competitor").agg(
        days.alias("n_days"),
        (F.sum((F.col("position") == 1).cast("int")) / days).alias("share_cheaper"),
        (F.sum((F.col("position") == 0).cast("int")) / days).alias("share_equal"),
        (F.sum((F.col("position") == -1).cast("int")) / days).alias("share_dearer"))
