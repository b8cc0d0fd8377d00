"""Model result files: one CSV per product and model, and reading them back.

Rows are partitioned by model and product before the write, so each
``model=<m>/product=<p>/`` folder gets exactly one file with a header row,
no index column and empty fields for nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_results_csv(results: DataFrame, folder: str) -> None:
    """Writes one CSV file per (model, prod_id) under ``folder``."""
    keyed = results.withColumn("product", F.col("prod_id"))
    (keyed.repartition("model", "product").write.mode("overwrite")
     .partitionBy("model", "product").option("header", True).csv(folder))


def list_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file written: prod_id, model, file and its data rows."""
    files = spark.read.option("header", True).csv(folder).select(
        F.col("product").alias("prod_id"), "model", F.col("_metadata.file_path").alias("file"))
    return files.groupBy("prod_id", "model", "file").agg(F.count(F.lit(1)).alias("n_rows"))


def read_results_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Reads result files back with column types inferred from their contents."""
    return spark.read.option("header", True).option("inferSchema", True).csv(folder)
