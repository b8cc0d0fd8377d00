"""The price board: each competitor's latest price beside the own latest price, kept current by two streams.

Quotes and order lines are summed up together.  The keys are a product and a
slot: a competitor, whose latest quote is kept, or an order day, whose units
and revenue are summed.  Latest means latest by the quote's own time, so the
order of arrival changes nothing, and repeated quotes do not either.  The
board is read from the sums that the stream has written; it is current after
every micro-batch of either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricescope.functions import day_of_text
from pricescope.operators.sales import day_lines, unit_price
from pricescope.sources.tables import immediate_payment, quote_days
from pricescope.streaming import rollups, versioned

SLOT_KEYS = ["prod_id", "side", "slot"]


def moment_of_text(text: str) -> Column:
    """The moment a date text names: its day, and the time of day after it if that is a valid one, else midnight."""
    rest = F.regexp_extract(F.btrim(F.col(text), F.lit(" ")), r"(?s)^[^ T]*[ T](.*)\z", 1)
    time = F.btrim(rest, F.lit(" "))
    valid = time.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.concat(day_of_text(text).cast("string"), F.lit(" "), F.when(valid, time).otherwise("00:00:00")).cast("timestamp_ntz")


def slot_rows(order_lines: DataFrame, price_quotes: DataFrame) -> DataFrame:
    """Usable quotes and order lines stacked, each with its product and slot."""
    none = F.lit(None)
    quotes = quote_days(price_quotes).where(immediate_payment() & F.col("competitor_price").isNotNull()).select(
        "prod_id", F.lit("quote").alias("side"), F.col("competitor").alias("slot"), moment_of_text("date_extraction_str").alias("quoted_at"),
        "competitor_price", none.cast("double").alias("qty_order"), none.cast("double").alias("revenue"))
    orders = day_lines(order_lines).select(
        "prod_id", F.lit("order").alias("side"), F.col("date_order").cast("string").alias("slot"), none.cast("timestamp_ntz").alias("quoted_at"),
        none.cast("double").alias("competitor_price"), "qty_order", "revenue")
    return quotes.unionByName(orders)


def slot_sums(rows: DataFrame) -> DataFrame:
    """Per slot, the latest quote or the sums of the order day, of ``slot_rows`` or of such sums.

    The latest moment of each slot is found first, then the lowest price at it.
    Both are aggregations of plain numbers, so no task sorts all quotes that it reads."""
    sums = rows.groupBy(*SLOT_KEYS).agg(
        F.max("quoted_at").alias("quoted_at"), F.sum("qty_order").alias("qty_order"), F.sum("revenue").alias("revenue"))
    quotes = rows.where(F.col("quoted_at").isNotNull()).select(*SLOT_KEYS, "quoted_at", "competitor_price")
    return sums.join(quotes, [*SLOT_KEYS, "quoted_at"], "left").groupBy(*SLOT_KEYS, "quoted_at", "qty_order", "revenue").agg(
        F.min("competitor_price").alias("competitor_price"))


def latest_by_slot(order_lines: DataFrame, price_quotes: DataFrame) -> DataFrame:
    """Per product, the latest usable quote of each competitor and the sums of each order day."""
    return slot_sums(slot_rows(order_lines, price_quotes))


def price_board(latest: DataFrame) -> DataFrame:
    """The board from the rows of ``latest_by_slot``: one row per product and competitor with a usable quote.

    The own price is that of the latest order day that has one."""
    priced = latest.where("side = 'order'").withColumn("price", unit_price()).where("price is not null")
    own = priced.groupBy("prod_id").agg(F.max_by(F.struct("slot", "price"), "slot").alias("own"))
    return latest.where("side = 'quote'").join(own, "prod_id", "left").select(
        "prod_id", F.col("slot").alias("competitor"), F.col("quoted_at").cast("string").alias("quoted_at"), "competitor_price",
        F.col("own.slot").cast("date").alias("own_date"), F.col("own.price").alias("own_price"))


def start_price_board(order_lines: DataFrame, price_quotes: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      snapshot_every: int = rollups.SNAPSHOT_EVERY) -> StreamingQuery:
    """Keeps the board current while order lines and quotes arrive; a restart goes on from ``checkpoint``."""
    return rollups.start_rollup(slot_rows(order_lines, price_quotes), slot_sums, sink, checkpoint, "price_board", available_now, snapshot_every)


def current_price_board(spark: SparkSession, sink: str) -> DataFrame:
    """The board as of the last micro-batch."""
    return price_board(versioned.current_sums(spark, sink, slot_sums))
