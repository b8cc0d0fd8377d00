"""Feature, cross-price and linear-model jobs compared with DuckDB SQL."""

from __future__ import annotations

import pytest

from pricescope.plans import features, linear_model, expected_sql
from tests.helpers import assert_same_rows, duckdb_frame

JOBS = {
    "label_codes": features.label_codes,
    "qty_lag": features.qty_lag,
    "qty_lag_n": features.qty_lag_n,
    "qty_lag_sum": features.qty_lag_sum,
    "fill_competitor_prices": features.fill_competitor_prices,
    "prepare_features": features.prepare_features,
    "model_feature_table": features.model_feature_table,
    "train_test_split": features.train_test_split,
    "cross_product_prices": features.cross_product_prices,
    "product_pair_wide": features.product_pair_wide,
    "other_product_features": features.other_product_features,
    "fill_with_min": features.fill_with_min,
    "linear_demand_model": linear_model.linear_demand_model,
    "linear_price_coefficients": linear_model.linear_price_coefficients,
    "linear_holdout_metrics": linear_model.linear_holdout_metrics,
    "predictions_long": linear_model.predictions_long,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, small, name):
    actual = JOBS[name](spark, small).toPandas()
    expected = duckdb_frame(small, expected_sql.BY_QUERY[name])
    assert_same_rows(actual, expected, rel=1e-7)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql_on_odd_rows(spark, odd, name):
    actual = JOBS[name](spark, odd).toPandas()
    expected = duckdb_frame(odd, expected_sql.BY_QUERY[name])
    assert_same_rows(actual, expected, rel=1e-7)
