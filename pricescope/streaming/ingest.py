"""Incremental loads of the raw CSV feeds as delivered files land.

``start_feed_ingest`` appends typed rows and quarantined lines per
micro-batch.  A file listed twice is loaded once: a batch drops keys it
holds twice and keys already loaded by earlier batches.  That check reads
only the target partitions of the arrival days present in the batch
(copies of a file share its arrival time), so it stays cheap as the table
grows.

``start_daily_upsert`` merges each batch of order files into the daily
product table: it adds the batch's product-day sums to the latest values of
the keys it touches and writes those keys' new rows.  A ledger of applied
lines makes every line count once, also across restarts and replays.  Both are
partitioned, the table by month and the ledger by arrival day, and a batch
reads only its own months and days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from pricescope.operators.sales import unit_price, with_calendar
from pricescope.sources import feeds
from pricescope.streaming import versioned

FEED_LINE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("received_at", TimestampType()),
    StructField("line", StringType()),
])

DAILY_KEYS = ["prod_id", "date_order"]
SNAPSHOT_EVERY = 100
"""Micro-batches between full snapshots of the daily table's row log."""
FILE_ROWS = 1_000_000
"""About this many rows of an arrival day share a file."""


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Feed lines arriving as Parquet files of ``(file_name, line_no,
    received_at, line)`` in ``landing``."""
    return (spark.readStream.schema(FEED_LINE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _new_lines(spark: SparkSession, lines: DataFrame, rows_path: str, quarantine_path: str, batch_id: int) -> DataFrame:
    """Lines of this batch whose ``(file_name, line_no)`` no earlier batch loaded or quarantined."""
    batch = feeds.dedupe_lines(lines).withColumn("received_date", F.to_date("received_at"))
    quarantined = versioned.read_if_exists(spark, quarantine_path)
    if quarantined is not None:
        batch = batch.join(quarantined.where(F.col("batch_id") != batch_id).select("file_name", "line_no"),
                           ["file_name", "line_no"], "left_anti")
    loaded = versioned.read_if_exists(spark, rows_path)
    if loaded is None:
        return batch
    days = _values(lines.select(F.to_date("received_at").alias("received_date")), "received_date")
    earlier = (loaded.where(F.col("received_date").isin(days) & (F.col("batch_id") != batch_id))
               .select("file_name", "line_no"))
    return batch.join(earlier, ["file_name", "line_no"], "left_anti")


def _by_day(rows: DataFrame) -> DataFrame:
    """Deals whole arrival days out to all tasks for a write partitioned by them; only large days are split.

    Opening files takes longest in small batches of many days, so one task must not write them all."""
    parts = rows.groupBy("received_date").agg(F.ceil(F.count(F.lit(1)) / FILE_ROWS).alias("_parts"))  # a row per day
    part = F.pmod(F.hash("file_name", "line_no"), F.coalesce("_parts", F.lit(1)))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.join(F.broadcast(parts), "received_date", "left").repartition(tasks, "received_date", part).drop("_parts")


def apply_feed_batch(spark: SparkSession, lines: DataFrame, batch_id: int, layout: feeds.FeedLayout,
                     target: str) -> None:
    """Loads one micro-batch of feed lines into ``target/rows`` and
    ``target/quarantine``; replaying the same batch id gives the same result."""
    rows_path, quarantine_path = f"{target}/rows", f"{target}/quarantine"
    fresh = _new_lines(spark, lines, rows_path, quarantine_path, batch_id).drop("received_date")
    # A cached frame would be computed again after the first write, as it has read the folder written to.
    read = feeds.classify_lines(fresh, layout).localCheckpoint()
    rows = feeds.order_rows(read) if layout is feeds.ORDER_FEED else feeds.quote_rows(read)
    typed = rows.withColumns({"received_date": F.to_date("received_at"), "batch_id": F.lit(batch_id)})
    (_by_day(typed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("received_date", "batch_id").parquet(rows_path))
    versioned.write_batch(feeds.quarantine_rows(read, layout), quarantine_path, batch_id)


def start_feed_ingest(spark: SparkSession, lines: DataFrame, layout: feeds.FeedLayout, target: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts loading feed lines as they land: typed rows and quarantined lines per micro-batch."""
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: apply_feed_batch(spark, batch, batch_id, layout, target))
              .queryName(f"{layout.name}_ingest"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(spark: SparkSession, target: str) -> DataFrame:
    """The typed table loaded so far."""
    return spark.read.parquet(f"{target}/rows").drop("received_date", "batch_id")


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """The malformed lines set aside so far."""
    return spark.read.parquet(f"{target}/quarantine").drop("batch_id")


def _null_aware_add(old: str, inc: str):
    both_null = F.col(old).isNull() & F.col(inc).isNull()
    return F.when(~both_null, F.coalesce(F.col(old), F.lit(0.0)) + F.coalesce(F.col(inc), F.lit(0.0)))


def _values(frame: DataFrame, column: str) -> list:
    """The distinct values of a column with few of them."""
    return [row[0] for row in frame.select(column).distinct().collect()]


def applied_lines(spark: SparkSession, target: str, days: list, before_batch: int) -> DataFrame | None:
    """Lines that arrived on ``days`` and that earlier batches have merged into the daily table."""
    ledger = versioned.read_if_exists(spark, f"{target}/lines")
    if ledger is None:
        return None
    return ledger.where(F.col("received_date").isin(days) & (F.col("batch_id") < before_batch)).select("file_name", "line_no")


def merged_days(spark: SparkSession, target: str, months: list[int] | None = None, before_batch: int | None = None) -> DataFrame | None:
    """The daily table as merged so far, or only the given months (like 201503) as they were before a batch."""
    within = None if months is None else F.col("year_month").isin(months)
    return versioned.current_rows(spark, f"{target}/daily", DAILY_KEYS, before_batch, within)


def apply_upsert_batch(spark: SparkSession, lines: DataFrame, batch_id: int, target: str,
                       snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Merges one micro-batch of order-feed lines into the daily table."""
    batch = feeds.dedupe_lines(lines).withColumn("received_date", F.to_date("received_at")).cache()
    applied = applied_lines(spark, target, _values(batch, "received_date"), batch_id)
    fresh = batch if applied is None else batch.join(applied, ["file_name", "line_no"], "left_anti")
    read = feeds.classify_lines(fresh, feeds.ORDER_FEED).localCheckpoint()
    month = (F.year("date_order") * 100 + F.month("date_order")).alias("year_month")
    increments = feeds.order_rows(read).groupBy(*DAILY_KEYS, month).agg(
        F.sum("qty_order").alias("_inc_qty"), F.sum("revenue").alias("_inc_rev")).cache()
    before = merged_days(spark, target, _values(increments, "year_month"), batch_id)
    if before is None:
        merged = increments.withColumnsRenamed({"_inc_qty": "qty_order", "_inc_rev": "revenue"})
    else:
        merged = (increments.join(before.select(*DAILY_KEYS, "qty_order", "revenue"), DAILY_KEYS, "left")
                  .withColumns({"qty_order": _null_aware_add("qty_order", "_inc_qty"), "revenue": _null_aware_add("revenue", "_inc_rev")}))
    daily = with_calendar(merged.withColumn("price", unit_price())).select(
        *DAILY_KEYS, "qty_order", "revenue", "price", "day_week", "month", "year_month")
    versioned.write_changes(spark, daily, f"{target}/daily", DAILY_KEYS, batch_id, snapshot_every, ["year_month"])
    counted = read.select("file_name", "line_no", "received_date", F.lit(batch_id).alias("batch_id"))
    (_by_day(counted).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("received_date", "batch_id").parquet(f"{target}/lines"))
    increments.unpersist()
    batch.unpersist()


def start_daily_upsert(spark: SparkSession, lines: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True, snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Starts merging arriving order files into the daily table."""
    writer = (lines.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: apply_upsert_batch(spark, batch, batch_id, target,
                                                                       snapshot_every))
              .queryName("daily_sales_upsert"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def upserted_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """The daily table as merged so far, one row per product and day."""
    return merged_days(spark, target).drop("year_month")
