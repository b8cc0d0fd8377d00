"""Database tables through Spark's JDBC source.

``write_table`` replaces a table and inserts in batches from every
partition in parallel; ``read_table`` reads back split into parallel range
partitions on a numeric column; ``read_query`` pushes a whole query (for
example a grouped minimum) into the database.  Column types of string
columns can be pinned with ``column_types`` so the database does not pick
its own text type.  Connection details always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricescope.sources.tables import IMMEDIATE_PAYMENT


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Drops and re-creates ``table`` with the frame's rows; errors raise."""
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
               partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Reads ``table`` in ``partitions`` parallel range scans over a numeric column."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column).option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Runs ``query`` inside the database and reads its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def min_price_query(table: str) -> str:
    """Lowest immediate-payment price per product, day and competitor,
    grouped inside the database over a table with a parsed ``date_order``."""
    return (f"SELECT prod_id, date_order, competitor, MIN(competitor_price) AS competitor_price "
            f"FROM {table} WHERE pay_type = {IMMEDIATE_PAYMENT} AND date_order IS NOT NULL "
            f"GROUP BY prod_id, date_order, competitor")
