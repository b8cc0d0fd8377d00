"""The date-text rule: which texts name a day, and at what cost."""

from __future__ import annotations

import datetime as dt

import pytest

from pricescope.functions import day_of_text
from pricescope.sources.tables import order_days

DAY = dt.date(2015, 3, 2)
NAMES_A_DAY = ["2015-03-02", "2015/3/2", "2015-3/02", "  2015-03-02  ", "2015-03-02 10:00", "2015-03-02T", "2015-03-02 1/2\n"]
NAMES_NONE = [None, "", " ", "2015", "2015-03", "2015-03 ", "2015-03\t", "12015-03-02", "+2015-03-02", "-2015-03-02", "2015-03-02\t",
              "\t2015-03-02", "2015-02-30", "2015-003-02", "2015-03-002", "2015-03-02x", "2015-03-02-1", "2015-03- 2", "201-03-02"]


@pytest.mark.parametrize("texts, day", [(NAMES_A_DAY, DAY), (NAMES_NONE, None)])
def test_which_texts_name_a_day(spark, texts, day):
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", day_of_text("text").alias("day")).collect()
    assert [r.text for r in rows if r.day != day] == []


def _plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_order_days_are_parsed_without_regular_expressions(spark):
    lines = spark.range(3).selectExpr("'P1' as prod_id", "concat('2015-03-0', id) as date_order_str")
    assert "date_order_str" in _plan(order_days(lines)) and "regexp" not in _plan(order_days(lines))
