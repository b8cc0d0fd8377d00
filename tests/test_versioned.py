"""The row-version log behind the streaming sinks."""

from __future__ import annotations

from pyspark.sql import functions as F

from pricescope.streaming import versioned

SCHEMA = "k string, v double"


def current(spark, path):
    return sorted(tuple(r) for r in versioned.current_rows(spark, path, ["k"]).collect())


def test_latest_version_wins_and_snapshots_prune(spark, tmp_path):
    path = str(tmp_path / "log")
    batches = [
        [("a", 1.0), ("b", 1.0)],
        [("b", 2.0)],
        [("c", 3.0)],
        [("a", 4.0)],
        [("d", 5.0)],
    ]
    for batch_id, rows in enumerate(batches):
        changes = spark.createDataFrame(rows, SCHEMA)
        versioned.write_changes(spark, changes, path, ["k"], batch_id, snapshot_every=2)
    assert current(spark, path) == [("a", 4.0), ("b", 2.0), ("c", 3.0), ("d", 5.0)]
    assert versioned.latest_snapshot(spark, path) == 4
    snapshot = spark.read.parquet(f"{path}/batch_id=4").collect()
    assert sorted(tuple(r) for r in snapshot) == [("a", 4.0), ("b", 2.0), ("c", 3.0), ("d", 5.0)]
    before = versioned.current_rows(spark, path, ["k"], before_batch=3)
    assert sorted(tuple(r) for r in before.collect()) == [("a", 1.0), ("b", 2.0), ("c", 3.0)]


def test_replayed_batch_replaces_itself(spark, tmp_path):
    path = str(tmp_path / "log")
    versioned.write_changes(spark, spark.createDataFrame([("a", 1.0)], SCHEMA), path, ["k"], 0)
    versioned.write_changes(spark, spark.createDataFrame([("a", 2.0)], SCHEMA), path, ["k"], 1)
    versioned.write_changes(spark, spark.createDataFrame([("a", 2.0)], SCHEMA), path, ["k"], 1)
    assert current(spark, path) == [("a", 2.0)]
    assert spark.read.parquet(path).count() == 2


def test_sums_add_up_over_batches_replays_and_snapshots(spark, tmp_path):
    path = str(tmp_path / "log")

    def add_up(rows):
        return rows.groupBy("k").agg(F.sum("v").alias("v"))

    def write(batch_id, *rows):
        versioned.write_sums(spark, spark.createDataFrame(rows, SCHEMA), path, add_up, batch_id, snapshot_every=2)

    write(0, ("a", 1.0), ("a", 2.0))
    write(1, ("b", 4.0), ("c", None))
    assert spark.read.parquet(f"{path}/batch_id=1").count() == 2  # only the keys of its own rows
    write(2, ("a", 8.0))
    write(2, ("a", 8.0))
    write(3, ("b", 16.0))
    assert sorted(tuple(r) for r in versioned.current_sums(spark, path, add_up).collect()) == [("a", 11.0), ("b", 20.0), ("c", None)]
    assert spark.read.parquet(f"{path}/batch_id=2").count() == 3
