"""Invariants of the boosted demand models, and the booster on planted signals."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricescope.operators import boosting, pooled
from pricescope.plans import boosted_model, features, linear_model


def test_booster_learns_a_planted_signal():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(300, 5))
    y = 3 * X[:, 0] + np.sin(2 * X[:, 1]) + 0.3 * rng.normal(size=300)
    Xt = rng.normal(size=(100, 5))
    yt = 3 * Xt[:, 0] + np.sin(2 * Xt[:, 1])
    staged, importance = boosting.boost(X, y, Xt, 300, 3, stages=(50, 300))
    assert boosting.r2_score(yt, staged[300]) > 0.9
    assert boosting.r2_score(yt, staged[300]) > boosting.r2_score(yt, staged[50])
    assert importance.sum() == pytest.approx(1.0) and importance.argmax() == 0


def test_booster_splits_adjacent_doubles():
    a = 486.69
    X = np.array([[a], [np.nextafter(a, 1e9)], [a], [np.nextafter(a, 1e9)]])
    y = np.array([1.0, 5.0, 1.0, 5.0])
    staged, _ = boosting.boost(X, y, X, 20, 1, learning_rate=1.0)
    np.testing.assert_allclose(staged[20], y)


def test_constant_target_scores():
    assert boosting.r2_score(np.array([2.0, 2.0]), np.array([2.0, 2.0])) == 1.0
    assert boosting.r2_score(np.array([2.0, 2.0]), np.array([1.0, 2.0])) == 0.0


@pytest.fixture(scope="module")
def run(spark, small):
    return boosted_model.demand_model_run(spark, small)


def test_grid_has_one_best_per_product(spark, small, run):
    grid = boosted_model.gbt_grid_search(spark, small).toPandas()
    for prod, part in grid.groupby("prod_id"):
        assert len(part) == 12
        assert set(zip(part.n_trees, part.max_depth)) == {(t, d) for t in (50, 100, 300, 500) for d in (2, 3, 4)}
        assert part.is_best.sum() == 1
        best = part[part.is_best].iloc[0]
        assert best.mean_r2 == part.mean_r2.max()
        assert np.isfinite(part.mean_r2).all() and (part.mean_r2 <= 1).all()


def test_predictions_share_the_baseline_holdout(spark, small, run):
    boosted = boosted_model.gbt_demand_model(spark, small).toPandas()
    baseline = linear_model.linear_demand_model(spark, small).where(
        F.col("prod_id").isin(sorted(set(boosted.prod_id)))).toPandas()
    assert sorted(zip(boosted.prod_id, boosted.date_order)) == sorted(zip(baseline.prod_id, baseline.date_order))
    assert np.isfinite(boosted.Y_pred).all()


def test_boosted_beats_baseline_on_large_products(spark, small, run):
    metrics = boosted_model.model_comparison_metrics(spark, small).toPandas()
    sizes = features.model_feature_table(spark, small).groupBy("prod_id").count().toPandas()
    large = set(sizes[sizes["count"] >= 300].prod_id)
    picked = metrics[metrics.prod_id.isin(large)]
    weighted = {m: (g.mae * g.n_holdout).sum() / g.n_holdout.sum() for m, g in picked.groupby("model")}
    assert weighted["GBR"] < weighted["MLR"]


def test_importances_sum_to_one(spark, small, run):
    imp = boosted_model.gbt_feature_importance(spark, small).toPandas()
    for prod, part in imp.groupby("prod_id"):
        assert part.importance.sum() == pytest.approx(1.0)
        assert (part.importance >= 0).all()
        assert sorted(part["rank"]) == list(range(1, len(part) + 1))
        assert {"price", "day_code", "month_code", "qty_lag_1"} <= set(part.feature)


def test_export_writes_one_file_per_product_and_model(spark, small, run, tmp_path):
    listing = boosted_model.export_model_results(spark, small, str(tmp_path / "out")).toPandas()
    baseline = linear_model.linear_demand_model(spark, small).select("prod_id").distinct().collect()
    assert set(listing[listing.model == "MLR"].prod_id) == {r.prod_id for r in baseline}
    split = features.train_test_split(spark, small).toPandas()
    holdout = split[~split.is_train].groupby("prod_id").size()
    assert set(listing.model) == {"MLR", "GBR"}
    for r in listing.itertuples():
        assert r.n_rows == holdout[r.prod_id]
    files = list((tmp_path / "out").rglob("*.csv"))
    assert len(files) == len(listing)
    header = files[0].read_text().splitlines()[0].split(",")
    assert header[:2] == ["prod_id", "date_order"] and header[-2:] == ["Y_test", "Y_pred"]


@pytest.mark.parametrize("job", [linear_model.linear_demand_model, boosted_model.gbt_demand_model])
def test_a_model_run_writes_files_and_errors(spark, small, run, tmp_path, job):
    rows = job(spark, small, str(tmp_path / "run")).toPandas()
    files = list((tmp_path / "run" / "files").rglob("*.csv"))
    assert len(files) == rows.prod_id.nunique()
    assert sum(len(f.read_text().splitlines()) - 1 for f in files) == len(rows)
    errors = {r.prod_id: r for r in spark.read.option("header", True).csv(str(tmp_path / "run" / "errors")).collect()}
    for prod, part in rows.groupby("prod_id"):
        miss = part.Y_test - part.Y_pred
        assert float(errors[prod].mae) == pytest.approx(miss.abs().mean(), abs=6e-5)
        assert float(errors[prod].mse) == pytest.approx((miss ** 2).mean(), abs=6e-5)
        assert len(errors[prod].mae.split(".")[1]) == 4


def test_a_boosted_run_keeps_scores_and_importances(spark, small, run, tmp_path):
    boosted_model.gbt_demand_model(spark, small, str(tmp_path / "run"))
    for name, job in (("grid_scores", boosted_model.gbt_grid_search), ("importances", boosted_model.gbt_feature_importance)):
        expected = job(spark, small)
        written = spark.read.schema(expected.schema).option("header", True).csv(str(tmp_path / "run" / name))
        assert sorted(written.collect()) == sorted(expected.collect())


def test_results_read_back_keep_types_and_values(spark, small, run):
    found = boosted_model.inferred_csv_read(spark, small)
    rows = boosted_model.holdout_predictions_by_model(spark, small)
    kinds = dict(found.dtypes)
    assert (kinds["prod_id"], kinds["date_order"], kinds["price"], kinds["day_code"], kinds["Y_pred"]) == ("string", "date", "double", "int", "double")
    names = ["model", "prod_id", "date_order", "price", "day_code", "Y_test", "Y_pred"]
    assert sorted(map(tuple, found.select(*names).collect())) == sorted(map(tuple, rows.select(*names).collect()))


def test_pooled_model_scores_every_holdout_row(spark, small):
    pooled = boosted_model.pooled_gbt_demand_model(spark, small).toPandas()
    baseline = linear_model.linear_holdout_rows(spark, small).toPandas()
    assert sorted(zip(pooled.prod_id, pooled.date_order)) == sorted(zip(baseline.prod_id, baseline.date_order))
    assert np.isfinite(pooled.Y_pred).all()
    assert (pooled.Y_test - pooled.Y_pred).abs().mean() < (baseline.Y_test - baseline.Y_pred).abs().mean()


def test_training_rows_lie_in_few_partitions(spark):
    assert pooled._partitions(spark.range(100, numPartitions=50)) == 1
    assert pooled._partitions(spark.range(pooled.ROWS_PER_TASK * 100)) == spark.sparkContext.defaultParallelism


def test_exploration_report_lists_every_chart(spark, small, run, tmp_path):
    from pricescope.plans import exploration
    report = {r.chart: r for r in exploration.write_exploration_report(spark, small, str(tmp_path / "r")).collect()}
    charts = exploration.exploration_charts(spark, small)
    assert set(report) == set(charts)
    for name in ("monthly_mean_units", "competitor_price_boxplot", "predicted_against_actual"):
        assert report[name].n_rows == charts[name].count()
    both = charts["predicted_against_actual"].groupBy("model").count().collect()
    assert {r.model for r in both} == {"MLR", "GBR"}
