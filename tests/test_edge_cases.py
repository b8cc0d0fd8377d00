"""Hand-made edge cases: repeated lines, both date separators, a gap in
dates, zero quantity, repeated quotes, a cheaper quote of the other pay
type, a day without quotes and a quote without a sale."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricescope.functions import day_of_text
from pricescope.operators import competition, crossprice, features, linear, sales
from pricescope.sources.tables import ORDER_LINES_SCHEMA, PRICE_QUOTES_SCHEMA

D = datetime.date

# Made up for the test.
ORDERS = [
    ("P1", "2015-02-28", 2.0, 200.0),
    ("P1", "2015-03-01", 1.0, 100.0),
    ("P1", "2015/03/01", 3.0, 260.0),
    ("P1", "2015-03-04", 5.0, 400.0),
    ("P2", "2015-03-01", 4.0, 40.0),
    ("P2", "2015-03-02", 0.0, 0.0),
]
QUOTES = [
    ("P1", "2015-03-01 08:00:00", "C1", 95.0, 2),
    ("P1", "2015/03/01 20:00:00", "C1", 91.0, 2),
    ("P1", "2015-03-01 08:00:00", "C1", 80.0, 1),
    ("P1", "2015-03-01 08:00:00", "C2", 99.0, 2),
    ("P1", "2015-03-04 08:00:00", "C3", 70.0, 2),
    ("P1", "2015-03-05 08:00:00", "C1", 75.0, 2),
    ("P2", "2015-03-01 08:00:00", "C4", 9.0, 2),
]
COMPS = ["C1", "C2", "C3", "C4"]


@pytest.fixture(scope="module")
def orders(spark):
    return spark.createDataFrame(ORDERS, ORDER_LINES_SCHEMA)


@pytest.fixture(scope="module")
def quotes(spark):
    return spark.createDataFrame(QUOTES, PRICE_QUOTES_SCHEMA)


@pytest.fixture(scope="module")
def master(orders, quotes):
    return competition.master_table(orders, quotes, COMPS)


def by_key(df):
    return {(r.prod_id, r.date_order): r for r in df.collect()}


def test_master_table(master):
    rows = by_key(master)
    assert set(rows) == {("P1", D(2015, 2, 28)), ("P1", D(2015, 3, 1)), ("P1", D(2015, 3, 4)),
                         ("P2", D(2015, 3, 1)), ("P2", D(2015, 3, 2))}
    r = rows[("P1", D(2015, 3, 1))]
    assert (r.qty_order, r.revenue, r.price, r.day_week, r.C1, r.C2, r.C3, r.C4) == (
        4.0, 360.0, 90.0, "sunday", 91.0, 99.0, None, None)
    assert rows[("P1", D(2015, 3, 4))].C3 == 70.0
    assert rows[("P2", D(2015, 3, 1))].C4 == 9.0
    zero = rows[("P2", D(2015, 3, 2))]
    assert (zero.qty_order, zero.price, zero.day_week) == (0.0, None, "monday")


def test_codes_and_lag(master):
    rows = by_key(features.qty_lag(features.label_codes(master)))
    got = {k: (r.day_code, r.month_code, r.qty_lag_1) for k, r in rows.items()}
    assert got == {("P1", D(2015, 2, 28)): (0, 0, 2.0), ("P1", D(2015, 3, 1)): (1, 1, 2.0),
                   ("P1", D(2015, 3, 4)): (2, 1, 4.0), ("P2", D(2015, 3, 1)): (1, 0, 4.0),
                   ("P2", D(2015, 3, 2)): (0, 0, 4.0)}
    unfilled = by_key(features.qty_lag(master, fill_first=False))
    assert unfilled[("P1", D(2015, 2, 28))].qty_lag_1 is None


def test_drop_unpriced_and_fill(master):
    priced = features.drop_unpriced_rows(features.qty_lag(master), COMPS).where("prod_id = 'P1'")
    rows = by_key(features.fill_competitor_prices(priced, COMPS))
    assert set(rows) == {("P1", D(2015, 3, 1)), ("P1", D(2015, 3, 4))}
    assert rows[("P1", D(2015, 3, 1))].qty_lag_1 == 2.0
    assert rows[("P1", D(2015, 3, 1))].C3 == pytest.approx(95.0)
    assert (rows[("P1", D(2015, 3, 4))].C1, rows[("P1", D(2015, 3, 4))].C2) == (70.0, 70.0)
    assert rows[("P1", D(2015, 3, 4))].C4 is None


def test_drop_empty_columns(master):
    kept, names = features.drop_empty_columns(master.where("prod_id = 'P1'"), COMPS)
    assert names == ["C1", "C2", "C3"] and "C4" not in kept.columns


def test_linear_slope(master):
    rows = features.drop_unpriced_rows(master, COMPS).where("prod_id = 'P1'")
    coef = linear.price_coefficients(rows).first().coef
    assert coef == pytest.approx(760 / 14500)


def test_quotes_with_sales(orders, quotes):
    rows = competition.quotes_with_sales(orders, quotes).collect()
    assert len(rows) == 5
    unsold = [r for r in rows if r.qty_order is None]
    assert [(r.prod_id, r.date_order, r.competitor) for r in unsold] == [("P1", D(2015, 3, 5), "C1")]


def test_cross_product_prices_all_products(orders):
    assert crossprice.cross_product_prices(orders, ["P1", "P2"]).count() == 7


def test_monthly_mean(orders):
    rows = {(r.prod_id, r.year_month): r.qty_order for r in sales.monthly_mean_qty(orders).collect()}
    assert rows[("P1", D(2015, 3, 1))] == 4.5


def test_most_quoted(quotes):
    first = competition.most_quoted(quotes).where("rank = 1").first()
    assert (first.prod_id, first.date_order, first.competitor, first.pay_type, first.cnt) == (
        "P1", D(2015, 3, 1), "C1", 2, 2)


def test_split_of_210_rows(spark):
    rows = spark.createDataFrame([("P", D(2015, 1, 1) + datetime.timedelta(days=i)) for i in range(210)],
                                 "prod_id string, date_order date")
    split = features.train_test_split(rows)
    assert split.where("is_train").count() == 168
    again = features.train_test_split(rows.repartition(7))
    assert sorted(split.where("is_train").collect()) == sorted(again.where("is_train").collect())
    held = features.holdout_complement(rows, split.where("is_train"))
    assert held.count() == 42


def test_strict_dates(spark):
    df = spark.createDataFrame([("2015-02-30",), ("junk",), ("2015-3-1 10:00",)], "s string")
    lenient = [r.d for r in df.select(day_of_text("s").alias("d")).collect()]
    assert lenient == [None, None, D(2015, 3, 1)]
    with pytest.raises(PySparkException):
        df.select(day_of_text("s", strict=True)).collect()
    assert df.where(F.col("s") == "2015-3-1 10:00").select(day_of_text("s", strict=True)).first()[0] == D(2015, 3, 1)


def test_select_features(master):
    picked, names = features.select_features(master, "qty_order", drop=["revenue", "day_week"])
    assert names == ["prod_id", "date_order", "price", "month", "C1", "C2", "C3", "C4"]
    picked, names = features.select_features(master, "qty_order", keep=["price", "qty_order"])
    assert names == ["price"] and picked.columns == ["qty_order", "price"]
    with pytest.raises(ValueError):
        features.select_features(master, "qty_order")
