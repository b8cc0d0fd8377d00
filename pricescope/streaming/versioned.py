"""A keyed table kept as a log of row versions, one folder per micro-batch.

A micro-batch writes the new full value of every key it changed into
``<path>/batch_id=<n>``.  The current table holds, per key, the row from the
highest batch id.  Every ``snapshot_every`` batches the batch instead writes
the whole current table and marks itself as a snapshot; readers then only
read batches from the newest snapshot on (partition pruning on
``batch_id``), so reading stays proportional to recent changes however long
the stream runs.

A log can also hold sums instead of versions.  Then a micro-batch writes the
sums of its own rows only, without reading earlier ones, and a reader adds up
the sums of each key (``write_sums`` and ``current_sums``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def gather(df: DataFrame, *columns: str) -> DataFrame:
    """Brings rows with the same partition values together before a write.

    Without this, every task writes a file into every partition folder.  Small
    partitions share a task and very large ones are split over several."""
    return df.hint("rebalance", *[F.col(c) for c in columns])


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Writes one micro-batch's rows, replacing an earlier attempt of it."""
    if partition_by:
        df = gather(df, *partition_by)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def latest_snapshot(spark: SparkSession, path: str, before_batch: int | None = None) -> int | None:
    """Highest batch id (below ``before_batch``) that holds a full snapshot."""
    marks = read_if_exists(spark, _snapshots(path))
    if marks is None:
        return None
    if before_batch is not None:
        marks = marks.where(F.col("batch_id") < before_batch)
    return marks.agg(F.max("batch_id")).first()[0]


def recent_log(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame | None:
    """The rows written since the newest snapshot, that one included (optionally
    only those from before ``before_batch``); None when nothing has been written yet."""
    log = read_if_exists(spark, path)
    if log is None:
        return None
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    start = latest_snapshot(spark, path, before_batch)
    return log if start is None else log.where(F.col("batch_id") >= start)


def current_rows(spark: SparkSession, path: str, keys: Sequence[str],
                 before_batch: int | None = None, within: Column | None = None) -> DataFrame | None:
    """The latest version of every key (optionally only versions written
    before ``before_batch``, or keys that meet ``within``, a condition on
    partition columns); None when nothing has been written yet."""
    log = recent_log(spark, path, before_batch)
    if log is None:
        return None
    if within is not None:
        log = log.where(within)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def _is_snapshot(batch_id: int, snapshot_every: int) -> bool:
    return bool(snapshot_every) and batch_id > 0 and batch_id % snapshot_every == 0


def _mark_snapshot(spark: SparkSession, path: str, batch_id: int) -> None:
    marker = spark.range(1).select(F.lit(batch_id).alias("batch_id"))
    marker.write.mode("overwrite").parquet(f"{_snapshots(path)}/at={batch_id}")


def write_changes(spark: SparkSession, changes: DataFrame, path: str, keys: Sequence[str], batch_id: int,
                  snapshot_every: int = 0, partition_by: Sequence[str] = ()) -> None:
    """Writes a batch's changed rows; on every ``snapshot_every``-th batch
    the batch holds the full table (earlier rows overlaid with the changes)
    and is recorded as a snapshot."""
    if _is_snapshot(batch_id, snapshot_every):
        before = current_rows(spark, path, keys, before_batch=batch_id)
        changes = changes.persist()
        full = changes
        if before is not None:
            kept = before.join(changes.select(*keys), list(keys), "left_anti")
            full = kept.unionByName(changes.select(*before.columns))
        write_batch(full, path, batch_id, partition_by)
        changes.unpersist()
        _mark_snapshot(spark, path, batch_id)
        return
    write_batch(changes, path, batch_id, partition_by)


def current_sums(spark: SparkSession, path: str, add_up: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The sums of every key over all batches; None when nothing has been written yet."""
    log = recent_log(spark, path)
    return None if log is None else add_up(log.drop("batch_id"))


def write_sums(spark: SparkSession, rows: DataFrame, path: str, add_up: Callable[[DataFrame], DataFrame], batch_id: int,
               snapshot_every: int = 0) -> None:
    """Writes the sums of a batch's rows; every ``snapshot_every``-th batch adds
    all earlier sums to its own and is recorded as a snapshot.

    ``add_up`` gives one row per key, and takes such rows as well as new ones."""
    snapshot = _is_snapshot(batch_id, snapshot_every)
    before = recent_log(spark, path, batch_id) if snapshot else None
    if before is not None:
        rows = rows.unionByName(before.drop("batch_id"))
    write_batch(add_up(rows), path, batch_id)
    if snapshot:
        _mark_snapshot(spark, path, batch_id)
