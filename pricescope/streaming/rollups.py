"""Live daily roll-ups with Structured Streaming.

Each micro-batch is summed up by the batch operators, per product and day
(and competitor), and its sums are added to a log (see ``versioned``).  The
current table is what the logged sums of each key add up to.  So a micro-batch
costs as much as its own rows, however large the table has grown, and a line
counts however late it comes.  A batch that is run again after a restart
replaces its own sums.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricescope import COMPETITORS
from pricescope.operators import competition, sales
from pricescope.sources.tables import ORDER_LINES_SCHEMA, PRICE_QUOTES_SCHEMA
from pricescope.streaming import versioned


def read_order_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Order lines arriving as Parquet files in ``landing``."""
    return (spark.readStream.schema(ORDER_LINES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def read_quote_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Competitor quotes arriving as Parquet files in ``landing``."""
    return (spark.readStream.schema(PRICE_QUOTES_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


SNAPSHOT_EVERY = 100
"""Micro-batches between full snapshots of a roll-up's row log."""


def start_rollup(rows: DataFrame, add_up: Callable[[DataFrame], DataFrame], sink: str, checkpoint: str, name: str,
                 available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Adds the sums of each micro-batch of ``rows`` to the log in ``sink``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.write_sums(batch.sparkSession, batch, sink, add_up, batch_id, snapshot_every)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_daily_sales(orders: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                      snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keeps the daily sales table current as order lines arrive."""
    return start_rollup(sales.day_lines(orders), sales.day_sums, sink, checkpoint, "daily_sales", available_now, snapshot_every)


def start_min_competitor_price(quotes: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                               snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keeps daily lowest immediate-payment prices current as quotes arrive."""
    return start_rollup(competition.immediate_prices(quotes), competition.lowest_prices, sink, checkpoint,
                        "min_competitor_price", available_now, snapshot_every)


def start_master_table(orders: DataFrame, quotes: DataFrame, sink: str, checkpoint: str,
                       competitors: Sequence[str] = COMPETITORS, available_now: bool = True,
                       snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Keeps the master table current while both streams arrive.

    Both streams are summed up together, so a quote arriving before or after
    its day's sales is added to the same row.
    """
    return start_rollup(competition.master_rows(orders, quotes, competitors), competition.master_sums, sink, checkpoint,
                        "master_table", available_now, snapshot_every)


def current_daily_sales(spark: SparkSession, sink: str) -> DataFrame | None:
    """The daily sales table as kept current by the stream; None before its first batch."""
    sums = versioned.current_sums(spark, sink, sales.day_sums)
    return None if sums is None else sales.priced_days(sums)


def current_min_competitor_price(spark: SparkSession, sink: str) -> DataFrame | None:
    """The daily lowest prices as kept current by the stream; None before its first batch."""
    return versioned.current_sums(spark, sink, competition.lowest_prices)


def current_master_table(spark: SparkSession, sink: str) -> DataFrame | None:
    """The master table as kept current by the stream; None before its first batch."""
    sums = versioned.current_sums(spark, sink, competition.master_sums)
    return None if sums is None else competition.master_days(sums)
