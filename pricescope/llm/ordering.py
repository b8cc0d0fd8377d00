"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def number_rows(frame: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Adds ``place``, a row's number from 0 within its group in ascending order (nulls first), and ``size``, the group's rows.

    Rows are sorted over all partitions by range, so one large group is spread
    like many small ones.  Only the count of each partition's share of a group
    is gathered.  Give enough columns in ``order`` to settle ties.
    """
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ordered = (frame.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
               .withColumns({"_part": F.spark_partition_id(), "_row": row}).checkpoint())
    runs = ordered.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    parts = runs.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("_part", "_rows", "_first"))).alias("_parts"), F.sum("_rows").alias("size"))
    before = F.aggregate(F.slice("_parts", 1, F.col("_at")), F.lit(0).cast("long"), lambda total, part: total + part["_rows"])
    runs = parts.select(*[F.col(c).alias(f"_{c}") for c in group], "size", "_parts", F.posexplode("_parts").alias("_at", "_run")).select(
        *[f"_{c}" for c in group], "size", F.col("_run._part").alias("_of"), (before - F.col("_run._first")).alias("_shift"))
    same = F.col("_part") == F.col("_of")
    for column in group:
        same &= F.col(column).eqNullSafe(F.col(f"_{column}"))
    return ordered.join(runs, same).select(*frame.columns, (F.col("_row") + F.col("_shift")).alias("place"), "size")
