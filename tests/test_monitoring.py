"""Monitoring jobs compared with DuckDB SQL, and the reports they write."""

from __future__ import annotations

import pytest

from pricescope.operators import competition
from pricescope.operators.quotes import count_copies
from pricescope.plans import expected_sql, monitoring
from pricescope.sources.tables import PRICE_QUOTES_SCHEMA
from tests.helpers import assert_same_rows, duckdb_frame

JOBS = ["competitor_response_lag", "quote_cleaning", "revenue_bridge", "sales_gaps", "scrape_monitor"]


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(monitoring, name)(spark, folder).toPandas(), duckdb_frame(folder, expected_sql.BY_QUERY[name]), rel=1e-7)


def test_quotes_go_to_two_tables(spark, odd, tmp_path):
    quotes = monitoring.quote_cleaning(spark, odd, str(tmp_path / "q")).toPandas()
    assert quotes.n_copies.sum() == spark.read.parquet(f"{odd}/price_quotes.parquet").count()
    parts = {t: spark.read.parquet(str(tmp_path / "q" / f"table={t}")).toPandas() for t in ("clean", "quarantine")}
    assert set(parts["clean"].status) == {"ok"} and set(parts["quarantine"].status) == {"no_day", "no_price", "off_scale"}
    assert len(parts["clean"]) + len(parts["quarantine"]) == len(quotes)


def test_reports(spark, small, tmp_path):
    monitor = monitoring.scrape_monitor(spark, small, str(tmp_path / "lost")).toPandas()
    lost = spark.read.parquet(str(tmp_path / "lost")).toPandas().groupby(["competitor", "date_order"]).prod_id.nunique()
    assert lost.to_dict() == monitor[monitor.n_lost > 0].set_index(["competitor", "date_order"]).n_lost.to_dict()
    bridge = monitoring.revenue_bridge(spark, small, str(tmp_path / "bridge")).toPandas()
    totals = spark.read.option("header", True).csv(str(tmp_path / "bridge" / "totals")).toPandas()
    assert len(totals) == bridge.year_month.nunique()
    assert totals.price_effect.astype(float).sum() == pytest.approx(bridge.price_effect.sum(), rel=1e-6, abs=1e-3)


def test_a_follower_on_the_same_day_and_none(spark):
    days = {"C1": [10, 12, 12, 9], "C2": [10, 12, 15, 15]}
    rows = [("P1", f"2015-01-0{i + 1}", c, float(p), 2) for c, prices in days.items() for i, p in enumerate(prices)]
    found = {(r.leader, r.follower): tuple(r)[3:] for r in competition.competitor_response_lag(spark.createDataFrame(rows, PRICE_QUOTES_SCHEMA)).collect()}
    assert found == {("C1", "C2"): (2, 1, 0.0), ("C2", "C1"): (2, 1, 0.0)}


def test_quotes_are_dealt_out_before_copies_are_counted(spark):
    rows = [("P1", "2015-03-01", "C1", 9.0, 2), ("P1", "2015-03-01", "C1", 9.0, 2), ("P1", None, "C1", float("nan"), None)]
    counted = count_copies(spark.createDataFrame(rows, PRICE_QUOTES_SCHEMA))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Exchange") > plan.rindex("HashAggregate")
    assert sorted(r.n_copies for r in counted.collect()) == [1, 2]
