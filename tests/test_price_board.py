"""The price board: against DuckDB SQL, and fed in any order with a restart."""

from __future__ import annotations

import pytest

from pricescope.plans import expected_sql
from pricescope.sources.tables import ORDER_LINES_SCHEMA, PRICE_QUOTES_SCHEMA, read_order_lines, read_price_quotes
from pricescope.streaming import price_board, rollups
from tests.helpers import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("which", ["small", "odd"])
def test_board_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    latest = price_board.latest_by_slot(read_order_lines(spark, folder), read_price_quotes(spark, folder))
    assert_same_rows(price_board.price_board(latest).toPandas(), duckdb_frame(folder, expected_sql.PRICE_BOARD))


def test_late_quotes_and_lines_after_a_restart(spark, tmp_path):
    landing, sink = {k: str(tmp_path / k) for k in ("orders", "quotes")}, str(tmp_path / "sink")

    def run(orders, quotes):
        spark.createDataFrame(orders, ORDER_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing["orders"])
        spark.createDataFrame(quotes, PRICE_QUOTES_SCHEMA).coalesce(1).write.mode("append").parquet(landing["quotes"])
        price_board.start_price_board(rollups.read_order_stream(spark, landing["orders"]), rollups.read_quote_stream(spark, landing["quotes"]),
                                      sink, str(tmp_path / "checkpoint"), snapshot_every=2).awaitTermination()
        return {r.competitor: (r.quoted_at, r.competitor_price, str(r.own_date), r.own_price) for r in price_board.current_price_board(spark, sink).collect()}

    first = run([("P1", "2015-03-02", 2.0, 20.0), ("P1", "2015/3/5", 0.0, 5.0)],
                [("P1", "2015-03-02 10:00:00", "C1", 9.0, 2), ("P1", "2015-03-02T25:00:00", "C2", 8.0, 2), ("P1", "2015-03-09", "C2", 1.0, 1)])
    assert first == {"C1": ("2015-03-02 10:00:00", 9.0, "2015-03-02", 10.0), "C2": ("2015-03-02 00:00:00", 8.0, "2015-03-02", 10.0)}
    late = ("P1", "2015-03-02 09:59:59", "C1", 1.0, 2)
    second = run([("P1", "2015-03-02", 2.0, 0.0), ("P1", "2015-03-01", 1.0, 1.0)], [late, ("P1", "2015-03-02", "C2", 7.0, 2)])
    assert second == {"C1": ("2015-03-02 10:00:00", 9.0, "2015-03-02", 5.0), "C2": ("2015-03-02 00:00:00", 7.0, "2015-03-02", 5.0)}
    assert run([("P1", "2015-03-06", 1.0, 4.0)], [late])["C1"] == ("2015-03-02 10:00:00", 9.0, "2015-03-06", 4.0)


def test_no_quotes_are_sorted_before_they_are_shuffled(spark, small):
    rows = price_board.slot_rows(read_order_lines(spark, small), read_price_quotes(spark, small))
    plan = price_board.slot_sums(rows)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
