"""Properties: the date-text rule against a plain-Python reading of it, and
results that do not depend on how the input is partitioned."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pricescope.functions import day_of_text
from pricescope.operators import competition, features
from pricescope.sources.tables import read_order_lines, read_price_quotes
from tests.helpers import assert_same_rows

RULE = re.compile(r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})([ T].*)?$", re.S)


def python_day(text):
    if text is None:
        return None
    m = RULE.match(text.strip(" "))
    if not m:
        return None
    try:
        return datetime.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


digits = st.text(alphabet="0123456789", min_size=1, max_size=5)
separator = st.sampled_from(["-", "/", ".", " ", ""])
tail = st.sampled_from(["", " 12:30:00", "T08:00", "x", " ", "\n1", "\t"])
pad = st.sampled_from(["", " ", "  ", "\t"])
date_like = st.builds(lambda p1, y, s1, m, s2, d, t, p2: p1 + y + s1 + m + s2 + d + t + p2,
                      pad, digits, separator, digits, separator, digits, tail, pad)
texts = st.lists(st.one_of(date_like, st.text(max_size=12), st.none()), min_size=1, max_size=40)


@settings(max_examples=25, deadline=None)
@given(texts)
def test_date_rule_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(day_of_text("s").alias("d")).collect()]
    assert got == [python_day(v) for v in values]


def test_results_do_not_depend_on_partitioning(spark, odd):
    orders, quotes = read_order_lines(spark, odd), read_price_quotes(spark, odd)
    base = competition.master_table(orders, quotes)
    shuffled = competition.master_table(orders.repartition(7), quotes.repartition(5))
    # Sums of doubles depend on the order of addition, so values match to rounding.
    assert_same_rows(base.toPandas(), shuffled.toPandas(), rel=1e-9)
    split = features.train_test_split(features.model_feature_table(base)).select("prod_id", "date_order", "is_train")
    again = features.train_test_split(features.model_feature_table(shuffled.repartition(3))).select(
        "prod_id", "date_order", "is_train")
    assert split.exceptAll(again).count() == 0
