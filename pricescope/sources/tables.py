"""Typed order-line and quote tables.

Both tables are read with fixed schemas (no inference) and only the columns
an operator needs survive Catalyst's column pruning, so a Parquet scan reads
just those columns.  ``order_days`` and ``quote_days`` add the parsed day and
turn NaN prices into null; they are the common inputs of the daily roll-ups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from pricescope.functions import day_of_text, nan_to_null

ORDER_LINES_SCHEMA = StructType([
    StructField("prod_id", StringType()),
    StructField("date_order_str", StringType()),
    StructField("qty_order", DoubleType()),
    StructField("revenue", DoubleType()),
])

PRICE_QUOTES_SCHEMA = StructType([
    StructField("prod_id", StringType()),
    StructField("date_extraction_str", StringType()),
    StructField("competitor", StringType()),
    StructField("competitor_price", DoubleType()),
    StructField("pay_type", IntegerType()),
])

IMMEDIATE_PAYMENT = 2
"""Pay type of quotes paid at once; the only type the price tables use."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of a folder of Parquet tables, by name."""
    return spark.read.parquet(table_path(folder, name))


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line table of ``folder`` with its fixed schema."""
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(table_path(folder, "order_lines"))


def read_price_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The competitor-quote table of ``folder`` with its fixed schema."""
    return spark.read.schema(PRICE_QUOTES_SCHEMA).parquet(table_path(folder, "price_quotes"))


def order_days(order_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Order lines with ``date_order`` parsed from the date text.

    Lines whose text names no day keep a null ``date_order`` (or fail the job
    when ``strict``); the roll-ups drop them.
    """
    return order_lines.withColumn("date_order", day_of_text("date_order_str", strict))


def quote_days(price_quotes: DataFrame, strict: bool = False) -> DataFrame:
    """Quotes with ``date_order`` (the quote day) and NaN prices as null."""
    return (price_quotes
            .withColumn("date_order", day_of_text("date_extraction_str", strict))
            .withColumn("competitor_price", nan_to_null("competitor_price")))


def immediate_payment() -> Column:
    """Filter for quotes with a named day and immediate payment."""
    return (F.col("pay_type") == IMMEDIATE_PAYMENT) & F.col("date_order").isNotNull()


def read_csv_typed(spark: SparkSession, path: str, schema, null_value: str = "") -> DataFrame:
    """A CSV input with a header, bound by position to a fixed schema; the
    read fails on the first row that does not fit, as a bulk load would.
    ``null_value`` is the text of a null field (by default an empty one;
    give a marker such as ``\\N`` to keep empty texts apart from nulls)."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("enforceSchema", True).option("nullValue", null_value).csv(path))
