"""File sources: raw feed files and typed CSV inputs, by exact round trip."""

from __future__ import annotations

import datetime

import pytest

from pricescope.sources import feeds
from pricescope.sources.tables import ORDER_LINES_SCHEMA, read_csv_typed, read_order_lines


def test_feed_files_round_trip(spark, tmp_path):
    # Made-up delivered files: a header, CR line ends, a blank line and a junk line.
    first = ["prod_id,date_order_str,qty_order,revenue", "P1,2015-03-01,1,10\r", "", "P2,2015/3/2,2,"]
    second = ["﻿PROD_ID,DATE_ORDER_STR,QTY_ORDER,REVENUE", "junk without commas", "P1,2015-03-02,,5"]
    (tmp_path / "a.csv").write_text("\n".join(first) + "\n", encoding="utf-8", newline="")
    (tmp_path / "b.csv").write_text("\n".join(second), encoding="utf-8", newline="")
    lines = feeds.read_feed_files(spark, str(tmp_path)).collect()
    got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in lines}
    want = {("a.csv", i + 1): t for i, t in enumerate(first)}
    want.update({("b.csv", i + 1): t for i, t in enumerate(second)})
    assert got == want
    assert all(isinstance(r.received_at, datetime.datetime) for r in lines)
    parsed = feeds.parse_orders(feeds.read_feed_files(spark, str(tmp_path))).collect()
    assert sorted((r.prod_id, r.qty_order if r.qty_order is not None else -1.0) for r in parsed) == [
        ("P1", -1.0), ("P1", 1.0), ("P2", 2.0)]


def test_typed_csv_round_trip(spark, small, tmp_path):
    lines = read_order_lines(spark, small)
    (lines.write.option("header", True).option("nullValue", "\\N").option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "orders")))
    back = read_csv_typed(spark, str(tmp_path / "orders"), ORDER_LINES_SCHEMA, null_value="\\N")
    assert back.exceptAll(lines).count() == 0 and lines.exceptAll(back).count() == 0


def test_typed_csv_fails_on_a_bad_row(spark, tmp_path):
    (tmp_path / "bad.csv").write_text("prod_id,date_order_str,qty_order,revenue\nP1,2015-03-01,two,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_csv_typed(spark, str(tmp_path / "bad.csv"), ORDER_LINES_SCHEMA).collect()


def test_feed_files_match_the_feed_table(spark, odd, tmp_path):
    import duckdb

    lines = duckdb.sql(
        f"SELECT DISTINCT file_name, line_no, line FROM '{odd}/order_feed_lines.parquet' ORDER BY 1, 2").fetchall()
    files = {}
    for name, number, text in lines:
        files.setdefault(name, []).append((number, text))
    for name, numbered in files.items():
        assert [n for n, _ in numbered] == list(range(1, len(numbered) + 1))
        target = tmp_path / name.replace("/", "_")
        target.write_text("\n".join(t for _, t in numbered) + "\n", encoding="utf-8", newline="")
    from_files = feeds.parse_orders(feeds.read_feed_files(spark, str(tmp_path))).collect()
    from_table = feeds.parse_orders(spark.read.parquet(f"{odd}/order_feed_lines.parquet")).collect()

    got = {(r.file_name.rsplit("/", 1)[-1], r.line_no): (r.prod_id, r.date_order, r.qty_order, r.revenue)
           for r in from_files}
    want = {(r.file_name.replace("/", "_"), r.line_no): (r.prod_id, r.date_order, r.qty_order, r.revenue)
            for r in from_table}
    assert got == want


def test_large_feed_files_are_read_in_parts(spark, tmp_path):
    texts = {"a.csv": "﻿head\r\n" + "".join(f"line {i} é\n" if i % 7 else "\n" for i in range(5000)), "b.csv": "only\rone", "c.csv": "﻿\n\n", "d.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        lines = feeds.read_feed_files(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        found = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = {(name, i + 1): line for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n")) if text}
    assert found == expected
