"""What the live roll-ups write per micro-batch: the sums of its own rows, so no batch costs more than its rows."""

from __future__ import annotations

from pricescope.sources.tables import ORDER_LINES_SCHEMA, PRICE_QUOTES_SCHEMA
from pricescope.streaming import rollups


def _land(spark, folder, schema, *rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _logged(spark, sink, batch_id, *columns):
    return sorted(tuple(r) for r in spark.read.parquet(f"{sink}/batch_id={batch_id}").select(*columns).collect())


def test_lowest_prices_of_a_batch(spark, tmp_path):
    landing, sink = str(tmp_path / "quotes"), str(tmp_path / "sink")
    for price in (5.0, 9.0):
        _land(spark, landing, PRICE_QUOTES_SCHEMA, ("P1", "2015-03-02 10:00:00", "C1", price, 2))
        rollups.start_min_competitor_price(rollups.read_quote_stream(spark, landing), sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert _logged(spark, sink, 1, "prod_id", "competitor_price") == [("P1", 9.0)]
    assert [r.competitor_price for r in rollups.current_min_competitor_price(spark, sink).collect()] == [5.0]


def test_master_rows_of_a_batch(spark, tmp_path):
    orders, quotes, sink = (str(tmp_path / name) for name in ("orders", "quotes", "sink"))
    for units in (2.0, 3.0):
        _land(spark, orders, ORDER_LINES_SCHEMA, ("P1", "2015-03-02", units, 10.0 * units))
        _land(spark, quotes, PRICE_QUOTES_SCHEMA, ("P1", "2015-03-02 10:00:00", "C1", 5.0 + units, 2))
        rollups.start_master_table(rollups.read_order_stream(spark, orders), rollups.read_quote_stream(spark, quotes), sink,
                                   str(tmp_path / "checkpoint")).awaitTermination()
    assert _logged(spark, sink, 1, "prod_id", "qty_order", "C1") == [("P1", 3.0, 8.0)]
    assert [(r.qty_order, r.price, r.C1) for r in rollups.current_master_table(spark, sink).collect()] == [(5.0, 10.0, 7.0)]


def test_daily_sums_of_a_batch(spark, tmp_path):
    landing, sink = str(tmp_path / "orders"), str(tmp_path / "sink")
    for units in (2.0, 3.0):
        _land(spark, landing, ORDER_LINES_SCHEMA, ("P1", "2015-03-02", units, 10.0 * units))
        rollups.start_daily_sales(rollups.read_order_stream(spark, landing), sink, str(tmp_path / "checkpoint")).awaitTermination()
    assert _logged(spark, sink, 1, "prod_id", "qty_order", "revenue") == [("P1", 3.0, 30.0)]
    assert [(r.qty_order, r.price) for r in rollups.current_daily_sales(spark, sink).collect()] == [(5.0, 10.0)]
