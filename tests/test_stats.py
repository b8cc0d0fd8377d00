"""Statistics jobs against brute-force NumPy versions on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pricescope.operators import stats
from pricescope.plans import exploration
from pricescope.plans import tables as plans
from pricescope.sources import tables

PHI = 1.0 / math.sqrt(2.0 * math.pi)


def interp_quantile(values, p):
    xs = np.sort(np.asarray(values, dtype=float))
    pos = 1 + p * (len(xs) - 1)
    lo, hi = int(math.floor(pos)), int(math.ceil(pos))
    return xs[lo - 1] + (pos - lo) * (xs[hi - 1] - xs[lo - 1])


def silverman(values):
    xs = np.asarray(values, dtype=float)
    sd = xs.std(ddof=1)
    spread = min(sd, (interp_quantile(xs, 0.75) - interp_quantile(xs, 0.25)) / 1.34)
    if not spread > 0:
        spread = sd if sd > 0 else (abs(xs[0]) if xs[0] != 0 else 1.0)
    return 0.9 * spread * len(xs) ** -0.2


def density(values, grid, h):
    xs = np.asarray(values, dtype=float)
    z = (np.asarray(grid)[:, None] - xs[None, :]) / h
    return (PHI * np.exp(-0.5 * z * z)).sum(axis=1) / (len(xs) * h)


def loess(xs, ys, grid, span=0.75):
    xs, ys = np.asarray(xs, float), np.asarray(ys, float)
    q = int(math.floor(span * len(xs)))
    out = []
    for g in grid:
        d = np.abs(xs - g)
        D = np.sort(d)[q - 1]
        w = np.where(d < D, (1 - (d / D) ** 3) ** 3, 0.0) if D > 0 else np.zeros_like(d)
        pos = w > 0
        if not pos.any():
            out.append(ys[d <= D].mean())
            continue
        k = len(np.unique(xs[pos]))
        u = (xs - g) / D
        deg = 2 if k >= 3 else (1 if k == 2 else 0)
        A = np.vander(u, deg + 1, increasing=True)
        sw = np.sqrt(w)
        coef, *_ = np.linalg.lstsq(A * sw[:, None], ys * sw, rcond=None)
        out.append(coef[0])
    return np.array(out)


def groups(pdf, keys, value):
    return {k: g[value].to_numpy() for k, g in pdf.groupby(keys)}


def test_boxplot_example(spark):
    df = spark.createDataFrame([("P", "C", float(v)) for v in (1, 2, 3, 4, 100)],
                               "prod_id string, competitor string, competitor_price double")
    row = stats.boxplot_stats(df, ["prod_id", "competitor"], "competitor_price").first()
    assert (row.n_values, row.q1, row.median, row.q3) == (5, 2.0, 3.0, 4.0)
    assert (row.whisker_low, row.whisker_high, row.n_outliers) == (1.0, 4.0, 1)


def test_density_of_prices_a_cent_apart(spark):
    """A kernel far wider than the grid covers all of its points."""
    prices = [("A", 2000.0), ("A", 2000.0), ("B", 2000.01), ("B", 2000.0)]
    df = spark.createDataFrame([("P", *p) for p in prices], "prod_id string, competitor string, competitor_price double")
    out = stats.kernel_density(df, ["prod_id", "competitor"], "competitor_price", ["prod_id"])
    assert {r["competitor"]: r["count"] for r in out.groupBy("competitor").count().collect()} == {"A": 512, "B": 512}


def test_bandwidth_example(spark):
    df = spark.createDataFrame([("P", "C", float(v)) for v in (1, 2, 3, 4, 100)],
                               "prod_id string, competitor string, competitor_price double")
    out = stats.kernel_density(df, ["prod_id", "competitor"], "competitor_price", ["prod_id"]).toPandas()
    assert len(out) == 512
    assert out.bandwidth.iloc[0] == pytest.approx(0.973584, abs=1e-6)


def test_boxplot_matches_numpy(spark, small):
    values = groups(exploration.daily_min_prices(spark, small).toPandas(), ["prod_id", "competitor"],
                    "competitor_price")
    got = exploration.competitor_price_boxplot(spark, small).toPandas()
    assert len(got) == len(values)
    for r in got.itertuples():
        xs = values[(r.prod_id, r.competitor)]
        q1, q3 = interp_quantile(xs, 0.25), interp_quantile(xs, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r.n_values == len(xs)
        assert r.median == pytest.approx(interp_quantile(xs, 0.5))
        assert (r.q1, r.q3) == (pytest.approx(q1), pytest.approx(q3))
        assert r.whisker_low == xs[xs >= lo].min() and r.whisker_high == xs[xs <= hi].max()
        assert r.n_outliers == int(((xs < lo) | (xs > hi)).sum())


def test_density_matches_numpy(spark, small):
    daily = exploration.daily_min_prices(spark, small).toPandas()
    got = exploration.competitor_price_density(spark, small).toPandas()
    by_group = groups(daily, ["prod_id", "competitor"], "competitor_price")
    assert set(zip(got.prod_id, got.competitor)) == {k for k, v in by_group.items() if len(v) >= 2}
    for (prod, comp), part in got.groupby(["prod_id", "competitor"]):
        xs = by_group[(prod, comp)]
        prod_values = daily.loc[daily.prod_id == prod, "competitor_price"]
        lo, hi = prod_values.min(), prod_values.max()
        part = part.sort_values("point")
        grid = lo + np.arange(512) * (hi - lo) / 511
        h = silverman(xs)
        assert part.bandwidth.iloc[0] == pytest.approx(h, rel=1e-9)
        np.testing.assert_allclose(part.x.to_numpy(), grid, rtol=1e-12)
        np.testing.assert_allclose(part.density.to_numpy(), density(xs, grid, h), rtol=1e-7, atol=1e-300)


def test_raw_density_within_one_percent(spark, small):
    raw = exploration.raw_immediate_prices(spark, small).toPandas()
    got = exploration.raw_quote_price_density_approx(spark, small).toPandas()
    by_group = groups(raw, ["prod_id", "competitor"], "competitor_price")
    assert set(zip(got.prod_id, got.competitor)) == {k for k, v in by_group.items() if len(v) >= 2}
    for (prod, comp), part in got.groupby(["prod_id", "competitor"]):
        xs = by_group[(prod, comp)]
        prod_values = raw.loc[raw.prod_id == prod, "competitor_price"]
        grid = prod_values.min() + np.arange(512) * (prod_values.max() - prod_values.min()) / 511
        h = silverman(xs)
        assert part.bandwidth.iloc[0] == pytest.approx(h, rel=1e-9)
        exact = density(xs, grid, h)
        err = np.abs(part.sort_values("point").density.to_numpy() - exact).max()
        assert err <= 0.01 * exact.max()


def test_approx_quartiles_rank_error(spark, small):
    raw = exploration.raw_immediate_prices(spark, small).toPandas()
    got = exploration.competitor_price_quartiles_approx(spark, small).toPandas()
    by_group = groups(raw, ["prod_id", "competitor"], "competitor_price")
    assert len(got) == len(by_group)
    for r in got.itertuples():
        xs = np.sort(by_group[(r.prod_id, r.competitor)])
        n = len(xs)
        assert r.n_quotes == n and r.q1 <= r.median <= r.q3
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = np.nonzero(xs == q)[0] + 1
            assert len(ranks) and np.abs(ranks - p * n).min() <= max(1.0, 0.01 * n)


def test_exact_quantiles_on_repeated_values(spark):
    rows = [("a", float(v)) for v in [5, 1, 1, 1, 3, 9, 9, 2]] + [("b", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in stats.exact_quantiles(df, ["k"], "v", [0.1, 0.25, 0.5, 0.9]).collect()}
    xs = [5, 1, 1, 1, 3, 9, 9, 2]
    for i, p in enumerate([0.1, 0.25, 0.5, 0.9]):
        assert got["a"][f"q_{i}"] == pytest.approx(interp_quantile(xs, p))
        assert got["b"][f"q_{i}"] == 7.0


def test_demand_curve_matches_numpy(spark, small):
    from pricescope.operators.sales import daily_totals, unit_price
    from pricescope.sources.tables import read_order_lines
    daily = (daily_totals(read_order_lines(spark, small)).withColumn("price", unit_price())
             .dropna(subset=["price", "qty_order"]).toPandas())
    got = exploration.demand_curve(spark, small).toPandas()
    for prod, part in got.groupby("prod_id"):
        rows = daily[daily.prod_id == prod]
        grid = rows.price.min() + np.arange(80) * (rows.price.max() - rows.price.min()) / 79
        part = part.sort_values("point")
        want = loess(rows.price.to_numpy(), rows.qty_order.to_numpy(), grid)
        np.testing.assert_allclose(part.qty_fit.to_numpy(), want, rtol=2e-5, atol=1e-6)
    single = {p for p, g in daily.groupby("prod_id") if g.price.nunique() < 2}
    assert set(got.prod_id) == set(daily.prod_id) - single


def test_loess_reproduces_a_quadratic(spark):
    xs = np.linspace(0, 10, 40)
    df = spark.createDataFrame([("g", float(x), float(3 - x + 0.5 * x * x)) for x in xs], "k string, x double, y double")
    out = stats.loess_curve(df, ["k"], "x", "y").toPandas().sort_values("point")
    np.testing.assert_allclose(out.fit.to_numpy(), 3 - out.x + 0.5 * out.x ** 2, rtol=1e-8, atol=1e-8)


def test_smoothers_make_no_row_per_value_and_grid_point(spark):
    df = spark.createDataFrame([("a", float(i % 7), float(i)) for i in range(50)], "k string, x double, y double")
    for out in (stats.kernel_density(df, ["k"], "x", ["k"]), stats.loess_curve(df, ["k"], "x", "y")):
        assert "explode" not in out._jdf.queryExecution().toString()


def test_daily_tables_give_the_same_daily_values(spark, tmp_path):
    lines = [("P1", "2015/3/1", 2.0, 10.0), ("P1", "2015-03-01 08:00", 1.0, 8.0), ("P1", "2015-03-02", None, None), ("P1", "none", 5.0, 5.0)]
    quotes = [("P1", "2015-03-01", "C1", 7.0, 2), ("P1", "2015/03/01", "C1", 6.0, 2), ("P1", "2015-03-01", "C1", 1.0, 1), ("P1", "2015-03-02", "C2", None, 2)]
    folder = str(tmp_path / "raw")
    spark.createDataFrame(lines, tables.ORDER_LINES_SCHEMA).write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame(quotes, tables.PRICE_QUOTES_SCHEMA).write.parquet(f"{folder}/price_quotes.parquet")
    daily = exploration.write_daily_tables(spark, folder, str(tmp_path / "daily"))
    assert tables.read_order_lines(spark, daily).count() == 2 and tables.read_price_quotes(spark, daily).count() == 2
    for job in (plans.daily_sales, plans.min_competitor_price, plans.quotes_with_sales, plans.master_table):
        assert sorted(map(str, job(spark, daily).collect())) == sorted(map(str, job(spark, folder).collect()))


def test_cross_price_curve_matches_numpy(spark, small):
    from pricescope.plans import features
    pairs = features.cross_product_prices(spark, small).toPandas()
    got = exploration.cross_price_curve(spark, small).toPandas()
    expected_groups = 0
    for (prod, other), rows in pairs.groupby(["prod_id", "other_prod_id"]):
        for curve, xcol, ycol in (("qty_on_other_price", "other_price", "qty_order"),
                                  ("other_price_on_price", "price", "other_price")):
            sub = rows.dropna(subset=[xcol, ycol])
            part = got[(got.prod_id == prod) & (got.other_prod_id == other) & (got.curve == curve)]
            if sub[xcol].nunique() < 2:
                assert part.empty
                continue
            expected_groups += 1
            grid = sub[xcol].min() + np.arange(80) * (sub[xcol].max() - sub[xcol].min()) / 79
            want = loess(sub[xcol].to_numpy(), sub[ycol].to_numpy(), grid)
            np.testing.assert_allclose(part.sort_values("point").fit.to_numpy(), want, rtol=2e-5, atol=1e-6)
    assert len(got) == 80 * expected_groups


@pytest.mark.parametrize("name", ["competitor_price_boxplot", "competitor_price_density"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_statistics_match_sql(spark, data_root, name, which):
    import os

    from pricescope.plans import expected_sql
    from tests.helpers import assert_same_rows, duckdb_frame
    folder = os.path.join(data_root, which)
    actual = getattr(exploration, name)(spark, folder).toPandas()
    expected = duckdb_frame(folder, expected_sql.BY_QUERY[name])
    expected = expected.astype({c: actual[c].dtype for c in actual.columns if c in ("n_values", "n_outliers")})
    assert_same_rows(actual, expected, rel=1e-7)
