"""Least squares, prices and forecasts against NumPy per product."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricescope import COMPETITORS
from pricescope.operators import forecast, least_squares, pricing
from pricescope.plans import features, tables
from pricescope.plans import pricing as jobs
from pricescope.sources.tables import order_days, read_order_lines


@pytest.fixture(scope="module")
def model_rows(spark, small):
    rows = features.model_feature_table(spark, small).toPandas()
    return rows.assign(m=rows[COMPETITORS].mean(axis=1)).sort_values("date_order")


def _fit(x, y, intercept=True):
    x = np.column_stack([np.ones(len(x)), x]) if intercept else np.asarray(x)
    return np.linalg.lstsq(x, y, rcond=None)[0]


@pytest.mark.parametrize("intercept", [True, False])
def test_fit_equals_numpy(spark, intercept):
    draw, names = np.random.default_rng(3), ["x0", "x1", "x2", "x3"]
    data = pd.DataFrame((1e4 if intercept else 3) + draw.normal(size=(300, 4)) * [1, 5, 0.1, 30], columns=names).assign(prod_id=["a", "b", "c"] * 100)
    data["y"] = data[names] @ [1.0, -2.0, 30.0, 0.01] + draw.normal(size=300)
    data.loc[data.prod_id == "c", "x3"] = data.x1 * 2 + 1  # one feature follows another
    frame = spark.createDataFrame(data).union(spark.createDataFrame([(None, 1.0, 1.0, 1.0, "a", 5.0)], "x0 double, x1 double, x2 double, x3 double, prod_id string, y double"))
    found = {r.prod_id: r for r in least_squares.fit(frame, "y", names, intercept=intercept).collect()}
    for prod in "ab":
        part = data[data.prod_id == prod]
        expected = _fit(part[names], part.y, intercept)
        got = [found[prod].intercept] * intercept + [found[prod][f"coef_{n}"] for n in names]
        np.testing.assert_allclose(got, expected, rtol=1e-6, atol=1e-6)
        assert found[prod].n_rows == 100
    assert not intercept or (found["c"].coef_x0 is None and found["c"].r2 is None)


def test_elasticities_equal_numpy(spark, small, model_rows):
    found = jobs.price_elasticity(spark, small).toPandas().set_index("prod_id")
    usable = model_rows[(model_rows[["qty_order", "price", "m"]] > 0).all(axis=1)]
    assert set(found.index) == set(usable.prod_id)
    for prod, part in usable.groupby("prod_id"):
        y, x, row = np.log(part.qty_order), np.log(part[["price", "m"]]), found.loc[prod]
        assert row.n_rows == len(part)
        if len(part) < 4 or np.ptp(y) == 0 or np.linalg.matrix_rank(x - x.mean(), tol=1e-4) < 2:
            assert np.isnan(row.own_elasticity) and np.isnan(row.r2)
            continue
        c, own, others = _fit(x, y)
        rest = y - c - x @ [own, others]
        np.testing.assert_allclose([row.own_elasticity, row.competitor_elasticity, row.r2],
                                   [own, others, 1 - (rest ** 2).sum() / ((y - y.mean()) ** 2).sum()], rtol=1e-6, atol=1e-9)


def test_recommended_prices_earn_most(spark, small, model_rows):
    found = jobs.price_recommendation(spark, small).toPandas().set_index("prod_id")
    assert set(found.index) == set(model_rows.prod_id)
    for prod, part in model_rows.groupby("prod_id"):
        row = found.loc[prod]
        assert row.current_price == part.price.iloc[-1] and row.comp_mean == pytest.approx(part.m.iloc[-1])
        if np.isnan(row.recommended_price):
            assert len(part) < 4 or part.price.std() < 0.002 or part.m.std() < 0.002 or abs(part.price.corr(part.m)) > 0.999999
            continue
        a, b, c = _fit(part[["price", "m"]], part.qty_order)
        prices = np.linspace(part.price.min(), part.price.max(), 20_001)
        revenue = prices * (a + b * prices + c * row.comp_mean)
        assert row.expected_revenue == pytest.approx(revenue.max(), rel=1e-5, abs=1e-6)
        assert row.expected_revenue >= row.current_revenue
        assert row.recommended_price * (a + b * row.recommended_price + c * row.comp_mean) == pytest.approx(row.expected_revenue, rel=1e-6, abs=1e-6)


def test_recommendation_without_a_top_inside(spark):
    def rows(prod, prices, units):
        return [(prod, dt.date(2015, 1, i + 1), float(p), float(u), 10.0 + i % 3, *[None] * 5) for i, (p, u) in enumerate(zip(prices, units))]

    given = [*rows("rises", [1, 2, 3, 4, 5], [1, 2, 3, 4, 5]), *rows("falls", [5, 6, 7, 8, 9], [20, 15, 10, 5, 0]), *rows("few", [1, 2, 3], [3, 2, 1]),
             *rows("fixed", [2] * 5, [1, 2, 3, 4, 5]), *rows("unsold", [1, 2, 3, 4, 5], [0] * 5)]
    frame = spark.createDataFrame(given, "prod_id string, date_order date, price double, qty_order double, " + ", ".join(f"{c} double" for c in COMPETITORS))
    found = {r.prod_id: r.recommended_price for r in pricing.price_recommendation(frame).collect()}
    assert found == {"rises": 5.0, "falls": 5.0, "few": None, "fixed": None, "unsold": 1.0}


def test_backtest_equals_refits(spark, small, model_rows):
    found = jobs.demand_model_backtest(spark, small).toPandas()
    months = model_rows.assign(month=pd.to_datetime(model_rows.date_order).dt.to_period("M"))
    expected = {}
    for prod, part in months.groupby("prod_id"):
        for month in sorted(part.month.unique())[1:]:
            train, test = part[part.month < month], part[part.month == month]
            usual = (test.qty_order - train.qty_order.mean()).abs().mean()
            mae = np.nan
            if len(train) >= 4 and min(train.price.std(ddof=0), train.m.std(ddof=0)) >= 0.001 and train.price.corr(train.m) ** 2 <= 0.999999:
                a, b, c = _fit(train[["price", "m"]], train.qty_order)
                mae = (test.qty_order - a - b * test.price - c * test.m).abs().mean()
            expected[prod, str(month)] = (len(train), len(test), mae, usual)
    assert len(found) == len(expected)
    for r in found.itertuples():
        np.testing.assert_allclose((r.n_train, r.n_test, r.mae, r.mean_mae), expected[r.prod_id, str(r.year_month)[:7]], rtol=1e-5)


def test_forecast_beats_the_last_week_and_sees_no_later_line(spark, small, tmp_path):
    rows = jobs.demand_forecast(spark, small, output=str(tmp_path / "out")).toPandas()
    daily = tables.daily_sales(spark, small).toPandas()
    cutoff = daily.date_order.max() - dt.timedelta(days=28)
    known = daily[daily.date_order <= cutoff]
    assert len(rows) == 28 * known.prod_id.nunique() and np.isfinite(rows.forecast_qty).all()
    units = daily.fillna({"qty_order": 0}).set_index(["prod_id", "date_order"]).qty_order.to_dict()
    assert all(r.actual_qty == units.get((r.prod_id, r.date_order), 0) for r in rows.itertuples())
    weeks_back = [dt.timedelta(weeks=-(-(day - cutoff).days // 7)) for day in rows.date_order]
    plain = [units.get((prod, day - back), 0) for prod, day, back in zip(rows.prod_id, rows.date_order, weeks_back)]
    assert (rows.actual_qty - rows.forecast_qty).abs().mean() < (rows.actual_qty - plain).abs().mean()
    errors = spark.read.option("header", True).csv(str(tmp_path / "out" / "errors")).toPandas()
    assert len(errors) == known.prod_id.nunique() and errors.mae.str.fullmatch(r"\d+\.\d{4}").all()
    orders = read_order_lines(spark, small)
    later = spark.createDataFrame([("P1", str(cutoff + dt.timedelta(days=1)), 1e6, 1.0)], orders.schema)
    altered = order_days(orders).where(F.col("date_order") <= F.lit(cutoff)).drop("date_order").union(later)
    again = forecast.demand_forecast(altered, cutoff).toPandas().set_index(["prod_id", "date_order"]).forecast_qty
    pd.testing.assert_series_equal(again.sort_index(), rows.set_index(["prod_id", "date_order"]).forecast_qty.sort_index())


def test_forecast_of_an_empty_table(spark, small):
    assert forecast.default_cutoff(read_order_lines(spark, small).limit(0)) is None
    assert forecast.demand_forecast(read_order_lines(spark, small).limit(0), dt.date(2015, 5, 1)).count() == 0
