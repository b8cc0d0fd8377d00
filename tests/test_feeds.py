"""Feed parsing and validation against a plain-Python reading of the rule."""

from __future__ import annotations

import collections
import datetime
import os
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from pricescope.plans import load
from pricescope.sources import feeds

DATE = re.compile(r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})([ T].*)?$", re.S)
NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]+$")


def day(text):
    m = DATE.match(text.strip(" ")) if text is not None else None
    if not m:
        return None
    try:
        return datetime.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def clean(field):
    field = re.sub(r"[ \t\r]+$", "", re.sub(r"^[ \t]+", "", field))
    return field[1:-1] if len(field) >= 2 and field[0] == field[-1] == '"' else field


def classify(line, layout):
    bare = line[1:] if line.startswith("﻿") else line
    bare = bare[:-1] if bare.endswith("\r") else bare
    if bare.lower() == layout.header:
        return "header", None, None
    if line.strip(" \t\r\n") == "":
        return "blank", None, None
    fields = line.split(",")
    if len(fields) != len(layout.columns):
        return "malformed", "field_count", None
    fields = [clean(f) for f in fields]
    values = dict(zip(layout.columns, fields))
    if values["prod_id"] == "":
        return "malformed", "prod_id", None
    parsed = day(values[layout.date_column])
    if parsed is None:
        return "malformed", "date", None
    for c in layout.decimal_columns:
        if values[c] and not NUM.match(values[c]):
            return "malformed", "number", None
    for c in layout.integer_columns:
        if values[c] and not INT.match(values[c]):
            return "malformed", "number", None
    return "data", None, (values, parsed)


def expected(folder, table, layout):
    rows = duckdb.sql(f"SELECT DISTINCT file_name, line_no, line FROM '{folder}/{table}.parquet'").fetchall()
    bad, data = {}, {}
    for file_name, line_no, line in rows:
        kind, reason, value = classify(line, layout)
        if kind == "malformed":
            bad[(file_name, line_no)] = reason
        elif kind == "data":
            data[(file_name, line_no)] = value
    return bad, data


def number(text, cast=float):
    return cast(text) if text else None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_orders_match_rule(spark, data_root, which):
    folder = os.path.join(data_root, which)
    bad, data = expected(folder, "order_feed_lines", feeds.ORDER_FEED)
    report = load.feed_validation_report(spark, folder).where("feed = 'orders'").collect()
    assert {(r.file_name, r.line_no): r.reason for r in report} == bad
    got = {(r.file_name, r.line_no): r for r in load.order_feed_parse(spark, folder).collect()}
    assert set(got) == set(data)
    for key, (values, parsed) in data.items():
        row = got[key]
        assert (row.prod_id, row.date_order) == (values["prod_id"], parsed)
        assert row.qty_order == number(values["qty_order"])
        assert row.revenue == number(values["revenue"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_quotes_match_rule(spark, data_root, which):
    folder = os.path.join(data_root, which)
    bad, data = expected(folder, "quote_feed_lines", feeds.QUOTE_FEED)
    report = load.feed_validation_report(spark, folder).where("feed = 'quotes'").collect()
    assert {(r.file_name, r.line_no): r.reason for r in report} == bad
    got = {(r.file_name, r.line_no): r for r in load.quote_feed_parse(spark, folder).collect()}
    assert set(got) == set(data)
    for key, (values, parsed) in data.items():
        row = got[key]
        assert (row.prod_id, row.competitor, row.date_order, row.date_extraction) == (
            values["prod_id"], values["competitor"], parsed, parsed)
        assert row.competitor_price == number(values["competitor_price"])
        assert row.pay_type == number(values["pay_type"], int)


def test_hand_made_lines(spark):
    # Made-up feed lines covering each rule.
    lines = [
        "﻿PROD_ID,DATE_ORDER_STR,QTY_ORDER,REVENUE",
        '"P1", 2015/3/1 10:00:00 ,2,"19.5"\r',
        "P1,2015-02-30,1,1",
        " ,2015-03-01,1,1",
        "P1,2015-03-01,one,1",
        "P1,2015-03-01,1e,1",
        "P1,2015-03-01,1",
        "   \t\r",
        "P2,2015-03-02,,",
        "P3,2015-03-02,+1.5e2,-3",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, datetime.datetime(2015, 3, 3), t) for i, t in enumerate(lines)],
                               "file_name string, line_no long, received_at timestamp, line string")
    doubled = df.unionByName(df)
    kinds = {r.line_no: (r.kind, r.reason) for r in
             feeds.classify_lines(feeds.dedupe_lines(doubled), feeds.ORDER_FEED).collect()}
    assert kinds == {1: ("header", None), 2: ("data", None), 3: ("malformed", "date"),
                     4: ("malformed", "prod_id"), 5: ("malformed", "number"), 6: ("malformed", "number"),
                     7: ("malformed", "field_count"), 8: ("blank", None), 9: ("data", None),
                     10: ("data", None)}
    rows = {r.line_no: r for r in feeds.parse_orders(doubled).collect()}
    assert collections.Counter(r.line_no for r in feeds.parse_orders(doubled).collect()) == {2: 1, 9: 1, 10: 1}
    assert (rows[2].prod_id, rows[2].date_order, rows[2].qty_order, rows[2].revenue) == (
        "P1", datetime.date(2015, 3, 1), 2.0, 19.5)
    assert rows[9].qty_order is None and rows[9].revenue is None
    assert rows[10].qty_order == 150.0 and rows[10].revenue == -3.0


def test_nightly_load_strict_and_lenient(spark, small, tmp_path):
    orders = spark.read.parquet(f"{small}/order_feed_lines.parquet")
    quotes = spark.read.parquet(f"{small}/quote_feed_lines.parquet")
    with pytest.raises(ValueError):
        load.nightly_load(spark, orders, quotes, str(tmp_path / "strict"), namespace="strict_ns", strict=True)
    assert not (tmp_path / "strict" / "sales").exists()
    target = str(tmp_path / "wh")
    daily = load.nightly_load(spark, orders, quotes, target, namespace="lenient_ns", strict=False)
    again = load.nightly_load(spark, orders, quotes, target, namespace="lenient_ns", strict=False)
    parsed = load.order_feed_parse(spark, small).withColumn("prod_id", F.trim("prod_id"))
    want = (parsed.groupBy("prod_id", "date_order")
            .agg(F.sum("qty_order").alias("q"), F.sum("revenue").alias("r")))
    got = {(r.prod_id, r.date_order): (r.qty_order, r.revenue) for r in daily.collect()}
    assert got == {(r.prod_id, r.date_order): (r.q, r.r) for r in want.collect()}
    assert again.count() == len(got)
    assert spark.table("lenient_ns.quarantine").count() == load.feed_validation_report(spark, small).count()


def test_rows_as_text_keep_the_date_text(spark, odd):
    _, data = expected(odd, "order_feed_lines", feeds.ORDER_FEED)
    lines = spark.read.parquet(f"{odd}/order_feed_lines.parquet")
    got = collections.Counter(
        (r.prod_id, r.date_order_str, r.qty_order, r.revenue)
        for r in feeds.data_rows_as_text(lines, feeds.ORDER_FEED).collect())
    want = collections.Counter(
        (v["prod_id"], v["date_order_str"], number(v["qty_order"]), number(v["revenue"])) for v, _ in data.values())
    assert got == want
