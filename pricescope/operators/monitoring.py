"""What changed: revenue from month to month, products that stopped selling, products that the scraper lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricescope.functions import month_start, nan_to_null
from pricescope.operators.sales import daily_sales, daily_totals
from pricescope.sources.tables import immediate_payment, order_days, quote_days

RATE_DAYS = 28
"""Days before a gap whose sales tell what the gap cost."""
SCRAPE_DAYS = 7
"""A competitor prices a product as long as its last price is less than this many days old."""


def revenue_bridge(order_lines: DataFrame) -> DataFrame:
    """Each product's revenue per month beside the month before, split into what changed it.

    ``volume_effect`` is the change in units at the old price, ``price_effect``
    the change in price at the new units.  If the product had no units in one
    of the months, the whole change is ``range_effect``.  A product's month
    counts towards itself and the month after in one aggregation, so products
    that left are there too."""
    span = order_days(order_lines).agg(F.min(month_start("date_order")), F.max(month_start("date_order"))).first()
    daily = daily_totals(order_lines).select("prod_id", month_start("date_order").alias("month"), "qty_order", "revenue")
    monthly = daily.groupBy("prod_id", "month").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("qty_order", "revenue")])
    both = monthly.select("prod_id", "month", "qty_order", "revenue",
                          F.explode(F.array("month", F.add_months("month", 1))).alias("year_month"))

    def total(column: str, of_month: bool):
        own = F.col("month") == F.col("year_month")
        return F.sum(F.when(own if of_month else ~own, F.col(column)).otherwise(0.0))

    pairs = (both.where((F.col("year_month") > F.lit(span[0])) & (F.col("year_month") <= F.lit(span[1])))
             .groupBy("prod_id", "year_month").agg(total("revenue", True).alias("revenue"), total("revenue", False).alias("prev_revenue"),
                                                   total("qty_order", True).alias("_qty"), total("qty_order", False).alias("_prev_qty")))
    sold = (F.col("_qty") > 0) & (F.col("_prev_qty") > 0)
    old_price = F.when(sold, F.col("prev_revenue") / F.col("_prev_qty"))
    return pairs.select(
        "prod_id", "year_month", "revenue", "prev_revenue",
        F.when(sold, (F.col("_qty") - F.col("_prev_qty")) * old_price).otherwise(0.0).alias("volume_effect"),
        F.when(sold, F.col("revenue") - old_price * F.col("_qty")).otherwise(0.0).alias("price_effect"),
        F.when(sold, 0.0).otherwise(F.col("revenue") - F.col("prev_revenue")).alias("range_effect"))


def monthly_effects(bridge: DataFrame) -> DataFrame:
    """The effects of ``revenue_bridge`` summed over all products, per month."""
    sums = ["revenue", "prev_revenue", "volume_effect", "price_effect", "range_effect"]
    return bridge.groupBy("year_month").agg(*[F.sum(c).alias(c) for c in sums]).orderBy("year_month")


def sales_gaps(order_lines: DataFrame) -> DataFrame:
    """Runs of days on which a product that had sold before sold nothing, and what it lost at its recent rate.

    The rate is the units of the 28 days before the gap (or of the days since
    the first sale, if fewer) per day.  The last gap of a product lasts until
    the latest order day of the whole table."""
    last_day = order_days(order_lines).agg(F.max("date_order")).first()[0]
    selling = daily_sales(order_lines).where("qty_order > 0").withColumn("_day", F.unix_date("date_order"))
    days = Window.partitionBy("prod_id").orderBy("_day")
    known = F.least(F.lit(RATE_DAYS), F.col("_day") - F.min("_day").over(days) + 1)
    rated = selling.select(
        "prod_id", "price", F.date_add("date_order", 1).alias("gap_start"),
        F.date_sub(F.coalesce(F.lead("date_order").over(days), F.date_add(F.lit(last_day), 1)), 1).alias("gap_end"),
        (F.sum("qty_order").over(days.rangeBetween(1 - RATE_DAYS, 0)) / known).alias("daily_qty"))
    length = (F.datediff("gap_end", "gap_start") + 1).cast("long")
    lost = length * F.col("daily_qty")
    return rated.where("gap_end >= gap_start").select("prod_id", "gap_start", "gap_end", length.alias("n_days"), "daily_qty",
                                                      lost.alias("lost_qty"), (lost * F.col("price")).alias("lost_revenue"))


def _priced_spans(price_quotes: DataFrame) -> DataFrame:
    """When each competitor's products come and go: (competitor, prod_id, change, start, end), days as numbers.

    A product is 'lost' or 'gained' against the week before from ``start`` to
    ``end``.  It has a current price from the day of 'priced' on, and none from
    the day of 'left' on."""
    priced = (quote_days(price_quotes).where(immediate_payment() & F.col("competitor_price").isNotNull())
              .select("competitor", "prod_id", F.unix_date("date_order").alias("day")).distinct())
    days = Window.partitionBy("competitor", "prod_id").orderBy("day")
    near = priced.withColumns({"_before": F.lag("day").over(days), "_next": F.lead("day").over(days)})
    day, week = F.col("day"), SCRAPE_DAYS
    begins = F.col("_before").isNull() | (day - F.col("_before") > week)
    ends = F.col("_next").isNull() | (F.col("_next") - day > week)

    def span(change: str, start, end):
        return F.struct(F.lit(change).alias("change"), start.alias("start"), end.alias("end"))

    begun = F.array(span("priced", day, day),
                    span("gained", F.greatest(day, F.coalesce(F.col("_before") + 2 * week, day)), day + week - 1))
    ended = F.array(span("left", day + week, day + week),
                    span("lost", day + week, F.least(day + 2 * week - 1, F.coalesce(F.col("_next") - 1, day + 2 * week - 1))))
    none = F.array().cast("array<struct<change:string,start:int,end:int>>")
    changes = F.concat(F.when(begins, begun).otherwise(none), F.when(ends, ended).otherwise(none))
    return near.select("competitor", "prod_id", F.inline(changes)).where("start <= end")


def scrape_monitor(price_quotes: DataFrame) -> DataFrame:
    """Per competitor and day: products with a price in the last 7 days, in the 7 days before, and those lost and gained between.

    Only the days on which a product comes or goes are counted; running sums
    give the days between, also those without any quote."""
    last_day = _last_priced_day(price_quotes)
    spans = _priced_spans(price_quotes)
    week = SCRAPE_DAYS

    def step(day, current=0, previous=0, lost=0, gained=0):
        values = {"day": day, "n_current": current, "n_previous": previous, "n_lost": lost, "n_gained": gained}
        return F.struct(*[(F.lit(v) if isinstance(v, int) else v).cast("long").alias(k) for k, v in values.items()])

    start, after = F.col("start"), F.col("end") + 1
    steps = (F.when(F.col("change") == "priced", F.array(step(start, current=1), step(start + week, previous=1)))
             .when(F.col("change") == "left", F.array(step(start, current=-1), step(start + week, previous=-1)))
             .when(F.col("change") == "lost", F.array(step(start, lost=1), step(after, lost=-1)))
             .otherwise(F.array(step(start, gained=1), step(after, gained=-1))))
    counts = ["n_current", "n_previous", "n_lost", "n_gained"]
    changes = spans.select("competitor", F.inline(steps)).groupBy("competitor", "day").agg(*[F.sum(c).alias(c) for c in counts])
    order = Window.partitionBy("competitor").orderBy("day")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.least(F.coalesce(F.lead("day").over(order) - 1, F.col("day")), F.lit(last_day).cast("long"))
    levels = changes.select("competitor", "day", until.alias("until"), *[F.sum(c).over(running).alias(c) for c in counts])
    held = levels.where("until >= day and n_current + n_previous > 0")
    return held.select("competitor", F.explode(F.sequence("day", "until")).alias("day"), *counts).select(
        "competitor", F.date_from_unix_date(F.col("day").cast("int")).alias("date_order"), *counts)


def lost_products(price_quotes: DataFrame) -> DataFrame:
    """The products behind ``n_lost`` of ``scrape_monitor``: one row per competitor, day and lost product."""
    last_day = _last_priced_day(price_quotes)
    lost = _priced_spans(price_quotes).where("change = 'lost'").withColumn("end", F.least("end", F.lit(last_day).cast("int")))
    days = F.explode(F.sequence("start", "end")).alias("day")
    return lost.where("start <= end").select("competitor", "prod_id", days).select(
        "competitor", F.date_from_unix_date("day").alias("date_order"), "prod_id")


def _last_priced_day(price_quotes: DataFrame) -> int | None:
    """The last day with any price, as a number."""
    priced = quote_days(price_quotes).where(immediate_payment() & nan_to_null("competitor_price").isNotNull())
    return priced.agg(F.max(F.unix_date("date_order"))).first()[0]
