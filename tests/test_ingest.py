"""Daily upsert and feed ingest when files arrive in parts or twice."""

from __future__ import annotations

import datetime as dt

from pricescope.sources import feeds
from pricescope.streaming import ingest

ARRIVED = dt.datetime(2015, 3, 2)
HEADER = ("orders-1.csv", 1, ARRIVED, "prod_id,date_order_str,qty_order,revenue")


def _lines(spark, *numbered):
    rows = [HEADER] + [("orders-1.csv", n, ARRIVED, text) for n, text in numbered]
    return spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string")


def _daily(spark, target):
    return {(r.prod_id, str(r.date_order)): r.qty_order for r in ingest.upserted_daily_sales(spark, target).collect()}


def test_upsert_adds_the_rest_of_a_file_that_arrives_in_parts(spark, tmp_path):
    target = str(tmp_path / "daily")
    first, second = (2, "P1,2015-03-01,1,10"), (3, "P1,2015-03-01,2,20")
    ingest.apply_upsert_batch(spark, _lines(spark, first), 0, target)
    ingest.apply_upsert_batch(spark, _lines(spark, second), 1, target)
    assert _daily(spark, target) == {("P1", "2015-03-01"): 3.0}
    ingest.apply_upsert_batch(spark, _lines(spark, second), 1, target)  # the batch is replayed
    ingest.apply_upsert_batch(spark, _lines(spark, first, second), 2, target)  # the file is listed again
    assert _daily(spark, target) == {("P1", "2015-03-01"): 3.0}


def test_malformed_line_listed_again_is_quarantined_once(spark, tmp_path):
    target = str(tmp_path / "feed")
    lines = _lines(spark, (2, "P1,2015-03-01,1,10"), (3, "junk"))
    for batch in range(2):
        ingest.apply_feed_batch(spark, lines, batch, feeds.ORDER_FEED, target)
    assert ingest.quarantined_lines(spark, target).count() == 1
    assert ingest.ingested_rows(spark, target).count() == 1


def test_a_batch_reads_only_its_months_and_arrival_days(spark, tmp_path):
    target = str(tmp_path / "daily")
    for batch, month in enumerate(["01", "02", "03"]):
        day = dt.datetime(2015, int(month), 20)
        rows = [(f"orders-{month}.csv", n, day, f"P1,2015-{month}-0{n},1,10") for n in range(1, 4)]
        ingest.apply_upsert_batch(spark, spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string"), batch, target)
    assert len(_daily(spark, target)) == 9

    def files_read(frame):
        frame.collect()
        plan = frame._jdf.queryExecution().executedPlan()
        scans, found = [plan], []
        while scans:
            node = scans.pop()
            if node.nodeName().startswith("Scan parquet"):
                found.append(node.metrics().apply("numFiles").value())
            scans += [node.executedPlan()] if node.nodeName() == "AdaptiveSparkPlan" else [node.plan()] if "QueryStage" in node.nodeName() else [
                node.children().apply(i) for i in range(node.children().size())]
        return sum(found)

    def files_in(pattern):
        return len(list((tmp_path / "daily").glob(f"{pattern}/*.parquet")))

    assert files_read(ingest.applied_lines(spark, target, [dt.date(2015, 2, 20)], 3)) == files_in("lines/received_date=2015-02-20/*")
    assert files_read(ingest.merged_days(spark, target, [201501], 3)) == files_in("daily/*/year_month=201501")
    assert files_in("lines/received_date=2015-02-20/*") < files_in("lines/*/*") and files_in("daily/*/year_month=201501") < files_in("daily/*/*")


def _many_lines(spark, texts):
    """Each text on many lines of two files that arrived on different days."""
    rows = [(f"file-{day}.csv", n, dt.datetime(2015, 3, day), texts[n % len(texts)]) for day in (2, 3) for n in range(1, 401)]
    return spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string").repartition(4)


def _files_by_day(folder):
    return {day.name: len(list(day.glob("*/*.parquet"))) for day in folder.iterdir() if day.is_dir()}


ONE_FILE_A_DAY = {"received_date=2015-03-02": 1, "received_date=2015-03-03": 1}


def test_order_ingest_writes_one_file_per_arrival_day(spark, tmp_path):
    ingest.apply_feed_batch(spark, _many_lines(spark, ["P1,2015-03-01,1,10", "P2,2015-03-01,2,20"]), 0, feeds.ORDER_FEED, str(tmp_path))
    assert ingest.ingested_rows(spark, str(tmp_path)).count() == 800
    assert _files_by_day(tmp_path / "rows") == ONE_FILE_A_DAY


def test_quote_ingest_writes_one_file_per_arrival_day(spark, tmp_path):
    ingest.apply_feed_batch(spark, _many_lines(spark, ["P1,2015-03-01,C1,9.5,2", "P2,2015-03-01,C2,8,1"]), 0, feeds.QUOTE_FEED, str(tmp_path))
    assert ingest.ingested_rows(spark, str(tmp_path)).count() == 800
    assert _files_by_day(tmp_path / "rows") == ONE_FILE_A_DAY


def test_upsert_notes_applied_lines_in_one_file_per_arrival_day(spark, tmp_path):
    ingest.apply_upsert_batch(spark, _many_lines(spark, ["P1,2015-03-01,1,10"]), 0, str(tmp_path))
    assert _daily(spark, str(tmp_path)) == {("P1", "2015-03-01"): 800.0}
    assert _files_by_day(tmp_path / "lines") == ONE_FILE_A_DAY


def test_several_tasks_write_the_arrival_days_of_a_batch(spark, tmp_path):
    rows = [(f"orders-{day}.csv", 2, dt.datetime(2015, 3, day), "P1,2015-03-01,1,10") for day in range(1, 29)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, received_at timestamp, line string")
    ingest.apply_feed_batch(spark, lines, 0, feeds.ORDER_FEED, str(tmp_path))
    tasks = {file.name.split("-")[1] for file in (tmp_path / "rows").glob("*/*/*.parquet")}
    assert ingest.ingested_rows(spark, str(tmp_path)).count() == 28
    assert len(tasks) > 1
