"""Physical plans: the table jobs stay JVM-side, never build all pairs and
keep their shuffles few and their filters at the scan."""

from __future__ import annotations

import pytest

from pricescope.plans import exploration, features, linear_model, load, tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "master_table": tables.master_table,
    "daily_sales": tables.daily_sales,
    "competitor_price_wide": tables.competitor_price_wide,
    "quotes_with_sales": tables.quotes_with_sales,
    "most_quoted": tables.most_quoted,
    "prepare_features": features.prepare_features,
    "model_feature_table": features.model_feature_table,
    "linear_holdout_rows": linear_model.linear_holdout_rows,
    "competitor_price_boxplot": exploration.competitor_price_boxplot,
    "competitor_price_density": exploration.competitor_price_density,
    "demand_curve": exploration.demand_curve,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_udf_or_pairs(spark, small, name):
    plan = plan_of(JOBS[name](spark, small))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, (name, operator)


def test_master_table_is_one_shuffle_with_pushed_filter(spark, small):
    df = tables.master_table(spark, small)
    plan = plan_of(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan
    assert "EqualTo(pay_type,2)" in plan


def test_cross_product_prices_spreads_each_date(spark, small):
    plan = plan_of(features.cross_product_prices(spark, small))
    join = next(line for line in plan.splitlines() if "Join [" in line)
    assert "date_order" in join and "_bucket" in join


def test_linear_model_reads_each_table_once(spark, small):
    assert plan_of(linear_model.linear_holdout_rows(spark, small)).count("FileScan") == 2


def test_feed_parsing_needs_no_sort_and_reports_only_malformed_lines(spark, small):
    for job in (load.order_feed_parse, load.quote_feed_parse, load.feed_validation_report):
        assert "Sort" not in plan_of(job(spark, small))
    shuffled = plan_of(load.feed_validation_report(spark, small)).split("Exchange hashpartitioning")[1:]
    assert len(shuffled) == 2 and all("Filter" in below for below in shuffled)


def test_windows_are_partitioned_by_product(spark, small):
    plan = plan_of(features.model_feature_table(spark, small))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("prod_id" in line for line in windows)
