"""DuckDB SQL stating what the table jobs return, used to test them.

Each constant is a complete query over views named after the tables
(``order_lines``, ``price_quotes``).  ``DAY_OF`` renders the date-text rule
for a column: trim spaces, match year, month and day with an optional time
part, and keep only real calendar dates.
"""

from __future__ import annotations

DATE_TEXT_RE = r"(?s)^(\d{4})[-/](\d{1,2})[-/](\d{1,2})([ T].*)?$"


def day_of(column: str) -> str:
    """SQL for the day a date-text column names, null when it names none."""
    t = f"trim({column}, ' ')"
    parts = " || '-' || ".join(f"regexp_extract({t}, '{DATE_TEXT_RE}', {i})" for i in (1, 2, 3))
    return f"(CASE WHEN regexp_matches({t}, '{DATE_TEXT_RE}') THEN try_cast({parts} AS DATE) END)"


ORDERS = f"(SELECT *, {day_of('date_order_str')} AS date_order FROM order_lines)"
QUOTES = (f"(SELECT prod_id, competitor, pay_type, "
          f"CASE WHEN isnan(competitor_price) THEN NULL ELSE competitor_price END AS competitor_price, "
          f"{day_of('date_extraction_str')} AS date_order FROM price_quotes)")

DAILY = f"""(SELECT prod_id, date_order, sum(qty_order) AS qty_order, sum(revenue) AS revenue,
  CASE WHEN sum(qty_order) <> 0 THEN sum(revenue) / sum(qty_order) END AS price
  FROM {ORDERS} WHERE date_order IS NOT NULL GROUP BY prod_id, date_order)"""

MIN_PRICE = f"""(SELECT prod_id, date_order, competitor, min(competitor_price) AS competitor_price
  FROM {QUOTES} WHERE pay_type = 2 AND date_order IS NOT NULL
  GROUP BY prod_id, date_order, competitor)"""

WIDE = f"""(SELECT prod_id, date_order,
  {", ".join(f"min(CASE WHEN competitor = 'C{k}' THEN competitor_price END) AS C{k}" for k in range(1, 7))}
  FROM {QUOTES} WHERE pay_type = 2 AND date_order IS NOT NULL GROUP BY prod_id, date_order)"""

CALENDAR = "lower(dayname(d.date_order)) AS day_week, CAST(month(d.date_order) AS INTEGER) AS month"

DAILY_SALES = f"""SELECT d.prod_id, d.date_order, d.qty_order, d.revenue, d.price, {CALENDAR}
FROM {DAILY} d"""

MASTER_TABLE = f"""SELECT d.prod_id, d.date_order, d.qty_order, d.revenue, d.price, {CALENDAR},
  w.C1, w.C2, w.C3, w.C4, w.C5, w.C6
FROM {DAILY} d LEFT JOIN {WIDE} w USING (prod_id, date_order)"""

MIN_COMPETITOR_PRICE = f"SELECT * FROM {MIN_PRICE}"

COMPETITOR_PRICE_WIDE = f"SELECT * FROM {WIDE}"

MONTHLY_MEAN_QTY = f"""SELECT prod_id, date_trunc('month', date_order)::DATE AS year_month,
  avg(qty_order) AS qty_order FROM {DAILY} GROUP BY ALL"""

WEEKDAY_MEAN_QTY = f"""SELECT prod_id, lower(dayname(date_order)) AS day_week,
  CAST(isodow(date_order) AS INTEGER) AS day_ordinal, avg(qty_order) AS qty_order
FROM {DAILY} GROUP BY ALL"""

BAD_DATE_TEXTS = f"""SELECT 'order_lines' AS source, date_order_str AS date_text, count(*) AS n_rows
FROM {ORDERS} WHERE date_order IS NULL GROUP BY ALL
UNION ALL
SELECT 'price_quotes', date_extraction_str, count(*)
FROM (SELECT date_extraction_str, {day_of('date_extraction_str')} AS d FROM price_quotes)
WHERE d IS NULL GROUP BY ALL"""

ORDER_CALENDAR_COLUMNS = f"""SELECT prod_id, date_order_str, qty_order, revenue, date_order,
  lower(dayname(date_order)) AS day_week, CAST(isodow(date_order) AS INTEGER) AS day_ordinal,
  CAST(month(date_order) AS INTEGER) AS month, date_trunc('month', date_order)::DATE AS month_start
FROM {ORDERS}"""

QUOTE_DATES = f"""SELECT prod_id, competitor, competitor_price, pay_type,
  date_order AS date_extraction, date_order FROM {QUOTES}"""

MASTER = f"({MASTER_TABLE})"

PRICED_SALES_DAYS = f"""SELECT prod_id, date_order, qty_order, revenue, price, C1, C2, C3, C4, C5, C6
FROM {MASTER} m WHERE coalesce(C1, C2, C3, C4, C5, C6) IS NOT NULL"""

ROW_PRICE_SUMMARY = f"""SELECT prod_id, date_order,
  CAST((C1 IS NULL)::INT + (C2 IS NULL)::INT + (C3 IS NULL)::INT + (C4 IS NULL)::INT
       + (C5 IS NULL)::INT + (C6 IS NULL)::INT AS INTEGER) AS n_missing,
  (coalesce(C1, 0) + coalesce(C2, 0) + coalesce(C3, 0) + coalesce(C4, 0) + coalesce(C5, 0) + coalesce(C6, 0))
   / nullif((C1 IS NOT NULL)::INT + (C2 IS NOT NULL)::INT + (C3 IS NOT NULL)::INT + (C4 IS NOT NULL)::INT
       + (C5 IS NOT NULL)::INT + (C6 IS NOT NULL)::INT, 0) AS comp_mean
FROM {MASTER} m"""

ABSENT_COMPETITORS = f"""SELECT prod_id, competitor FROM (
  UNPIVOT (SELECT prod_id, count(C1) AS C1, count(C2) AS C2, count(C3) AS C3, count(C4) AS C4,
                  count(C5) AS C5, count(C6) AS C6 FROM {MASTER} m GROUP BY prod_id)
  ON C1, C2, C3, C4, C5, C6 INTO NAME competitor VALUE n) WHERE n = 0"""

QUOTES_WITH_SALES = f"""SELECT p.prod_id, p.date_order, p.competitor, p.competitor_price,
  d.qty_order, d.revenue, d.price
FROM {MIN_PRICE} p LEFT JOIN {DAILY} d USING (prod_id, date_order)"""

PRICE_PARITY = f"""SELECT prod_id, date_order, competitor, price, competitor_price,
  price - competitor_price AS price_gap, CAST(sign(price - competitor_price) AS INTEGER) AS position,
  qty_order, CASE WHEN qty_order > 0 THEN ln(qty_order) END AS log_qty
FROM ({QUOTES_WITH_SALES}) WHERE price IS NOT NULL AND competitor_price IS NOT NULL"""

ORDER_LINES_PREVIEW = f"""SELECT CAST(row_number() OVER (ORDER BY prod_id, date_order NULLS LAST,
  qty_order NULLS LAST, revenue NULLS LAST) AS INTEGER) AS rank, prod_id, date_order, qty_order, revenue
FROM {ORDERS} ORDER BY rank LIMIT 5"""

DAILY_SALES_PREVIEW = f"""SELECT CAST(row_number() OVER (ORDER BY prod_id, date_order) AS INTEGER) AS rank,
  prod_id, date_order, qty_order, revenue FROM {DAILY} ORDER BY rank LIMIT 5"""

QUOTES_PREVIEW = f"""SELECT CAST(row_number() OVER (ORDER BY prod_id, date_order NULLS LAST, competitor,
  competitor_price NULLS LAST, pay_type NULLS LAST) AS INTEGER) AS rank, prod_id, competitor,
  competitor_price, pay_type, date_order AS date_extraction, date_order
FROM {QUOTES} ORDER BY rank LIMIT 5"""

MOST_QUOTED = f"""SELECT CAST(row_number() OVER (ORDER BY cnt DESC, prod_id, date_order NULLS LAST,
  competitor, pay_type NULLS LAST) AS INTEGER) AS rank, prod_id, date_order, competitor, pay_type, cnt
FROM (SELECT prod_id, date_order, competitor, pay_type, count(*) AS cnt FROM {QUOTES} GROUP BY ALL)
ORDER BY rank LIMIT 5"""

LEAST_QUOTED = f"""SELECT CAST(row_number() OVER (ORDER BY cnt, prod_id, date_order NULLS LAST,
  competitor) AS INTEGER) AS rank, prod_id, date_order, competitor, cnt
FROM (SELECT prod_id, date_order, competitor, count(*) AS cnt FROM {QUOTES} GROUP BY ALL)
ORDER BY rank LIMIT 5"""

BY_QUERY = {
    "daily_sales": DAILY_SALES,
    "order_calendar_columns": ORDER_CALENDAR_COLUMNS,
    "quote_dates": QUOTE_DATES,
    "bad_date_texts": BAD_DATE_TEXTS,
    "min_competitor_price": MIN_COMPETITOR_PRICE,
    "competitor_price_wide": COMPETITOR_PRICE_WIDE,
    "master_table": MASTER_TABLE,
    "monthly_mean_qty": MONTHLY_MEAN_QTY,
    "weekday_mean_qty": WEEKDAY_MEAN_QTY,
    "order_lines_preview": ORDER_LINES_PREVIEW,
    "daily_sales_preview": DAILY_SALES_PREVIEW,
    "quotes_preview": QUOTES_PREVIEW,
    "most_quoted": MOST_QUOTED,
    "least_quoted": LEAST_QUOTED,
    "absent_competitors": ABSENT_COMPETITORS,
    "priced_sales_days": PRICED_SALES_DAYS,
    "row_price_summary": ROW_PRICE_SUMMARY,
    "quotes_with_sales": QUOTES_WITH_SALES,
    "price_parity": PRICE_PARITY,
}
"""SQL per job, keyed by the job's function name."""

# Feature and model tables ------------------------------------------------

CODES = f"""(SELECT m.*,
  CAST(dense_rank() OVER (PARTITION BY prod_id ORDER BY day_week) - 1 AS INTEGER) AS day_code,
  CAST(dense_rank() OVER (PARTITION BY prod_id ORDER BY month) - 1 AS INTEGER) AS month_code,
  row_number() OVER (PARTITION BY prod_id ORDER BY date_order) AS rn,
  first_value(qty_order) OVER (PARTITION BY prod_id ORDER BY date_order) AS first_qty,
  lag(qty_order, 1) OVER (PARTITION BY prod_id ORDER BY date_order) AS lag1,
  lag(qty_order, 2) OVER (PARTITION BY prod_id ORDER BY date_order) AS lag2,
  lag(qty_order, 3) OVER (PARTITION BY prod_id ORDER BY date_order) AS lag3
FROM {MASTER} m)"""

LABEL_CODES = f"SELECT prod_id, date_order, day_week, month, day_code, month_code FROM {CODES}"

QTY_LAG = f"""SELECT prod_id, date_order, qty_order,
  CASE WHEN rn > 1 THEN lag1 ELSE first_qty END AS qty_lag_1 FROM {CODES}"""

QTY_LAG_N = f"""SELECT prod_id, date_order, qty_order,
  CASE WHEN rn > 2 THEN lag2 ELSE first_qty END AS qty_lag_2,
  CASE WHEN rn > 3 THEN lag3 ELSE first_qty END AS qty_lag_3 FROM {CODES}"""

QTY_LAG_SUM = f"""SELECT prod_id, date_order, qty_order,
  coalesce(CASE WHEN rn > 2 THEN lag2 ELSE first_qty END, 0)
  + coalesce(CASE WHEN rn > 3 THEN lag3 ELSE first_qty END, 0) AS cumsum_lag_3 FROM {CODES}"""

PREPARED = f"""(SELECT prod_id, date_order, qty_order, revenue, price, day_code, month_code,
  C1, C2, C3, C4, C5, C6, CASE WHEN rn > 1 THEN lag1 ELSE first_qty END AS qty_lag_1 FROM {CODES})"""

PREPARE_FEATURES = f"SELECT * FROM {PREPARED}"

_ROW_MEAN = ("((coalesce(C1, 0) + coalesce(C2, 0) + coalesce(C3, 0) + coalesce(C4, 0) + coalesce(C5, 0)"
             " + coalesce(C6, 0)) / nullif((C1 IS NOT NULL)::INT + (C2 IS NOT NULL)::INT"
             " + (C3 IS NOT NULL)::INT + (C4 IS NOT NULL)::INT + (C5 IS NOT NULL)::INT"
             " + (C6 IS NOT NULL)::INT, 0))")


def _filled(source: str, extra: str) -> str:
    fills = ", ".join(
        f"CASE WHEN count(C{k}) OVER (PARTITION BY prod_id) > 0 THEN coalesce(C{k}, {_ROW_MEAN}) END AS C{k}"
        for k in range(1, 7))
    return (f"SELECT prod_id, date_order, qty_order, revenue, price, {extra}{fills} "
            f"FROM {source} s WHERE coalesce(C1, C2, C3, C4, C5, C6) IS NOT NULL")


FILL_COMPETITOR_PRICES = _filled(MASTER, "")

MODEL_ROWS = f"""(SELECT prod_id, date_order, qty_order, revenue, price, day_code, month_code,
  C1, C2, C3, C4, C5, C6, qty_lag_1 FROM ({_filled(PREPARED, "day_code, month_code, qty_lag_1, ")})
  WHERE price IS NOT NULL AND qty_order IS NOT NULL)"""

MODEL_FEATURE_TABLE = f"SELECT * FROM {MODEL_ROWS}"

SPLIT = f"""(SELECT r.*, row_number() OVER (PARTITION BY prod_id
    ORDER BY md5(concat_ws('|', '200', prod_id, CAST(date_order AS VARCHAR))), date_order)
  <= round(0.8 * count(*) OVER (PARTITION BY prod_id)) AS is_train FROM {MODEL_ROWS} r)"""

TRAIN_TEST_SPLIT = f"SELECT prod_id, date_order, is_train FROM {SPLIT}"

LINEAR_DEMAND_MODEL = f"""SELECT s.prod_id, s.date_order, s.price, s.qty_order AS Y_test, c.coef * s.price AS Y_pred
FROM {SPLIT} s LEFT JOIN (SELECT prod_id, CASE WHEN sum(price * price) <> 0
  THEN sum(price * qty_order) / sum(price * price) END AS coef FROM {SPLIT} WHERE is_train GROUP BY prod_id) c
USING (prod_id) WHERE NOT s.is_train"""

LINEAR_PRICE_COEFFICIENTS = f"""SELECT prod_id, count(*) AS n_rows, CASE WHEN sum(price * price) <> 0
  THEN sum(price * qty_order) / sum(price * price) END AS coef FROM {MODEL_ROWS} GROUP BY prod_id"""

LINEAR_HOLDOUT_METRICS = f"""SELECT prod_id, count(*) AS n_holdout,
  avg(CASE WHEN Y_pred IS NOT NULL THEN abs(Y_test - Y_pred) END) AS mae,
  avg(CASE WHEN Y_pred IS NOT NULL THEN (Y_test - Y_pred) * (Y_test - Y_pred) END) AS mse
FROM ({LINEAR_DEMAND_MODEL}) GROUP BY prod_id"""

PREDICTIONS_LONG = f"""SELECT prod_id, date_order, 'Y_pred' AS obs_type, Y_pred AS qty_sold FROM ({LINEAR_DEMAND_MODEL})
UNION ALL SELECT prod_id, date_order, 'Y_test', Y_test FROM ({LINEAR_DEMAND_MODEL})"""

CROSS_PRODUCT_PRICES = f"""SELECT f.prod_id, f.date_order, f.qty_order, f.price, o.prod_id AS other_prod_id,
  o.price AS other_price FROM {DAILY} f JOIN {DAILY} o USING (date_order) WHERE f.prod_id = 'P1'"""

PRODUCT_PAIR_WIDE = f"""SELECT f.prod_id, f.date_order, f.qty_order, f.price, lower(dayname(f.date_order)) AS day_week,
  o.P6, o.P9 FROM {DAILY} f JOIN (SELECT date_order, max(CASE WHEN prod_id = 'P6' THEN price END) AS P6,
  max(CASE WHEN prod_id = 'P9' THEN price END) AS P9 FROM {DAILY} WHERE prod_id IN ('P6', 'P9') GROUP BY 1) o
USING (date_order) WHERE f.prod_id = 'P1'"""

_OTHERS = ", ".join(f"max(CASE WHEN prod_id = 'P{k}' THEN price END) AS P{k}" for k in range(2, 10))

OTHER_PRODUCT_FEATURES = f"""SELECT f.prod_id, f.date_order, f.qty_order, f.price,
  {", ".join(f"o.P{k}" for k in range(2, 10))}
FROM {DAILY} f LEFT JOIN (SELECT date_order, {_OTHERS} FROM {DAILY} GROUP BY 1) o USING (date_order)
WHERE f.prod_id = 'P1'"""

FILL_WITH_MIN = f"""SELECT prod_id, date_order, qty_order, price,
  {", ".join(f"coalesce(P{k}, min(P{k}) OVER ()) AS P{k}" for k in range(2, 10))}
FROM ({OTHER_PRODUCT_FEATURES})"""

BY_QUERY.update({
    "label_codes": LABEL_CODES,
    "qty_lag": QTY_LAG,
    "qty_lag_n": QTY_LAG_N,
    "qty_lag_sum": QTY_LAG_SUM,
    "fill_competitor_prices": FILL_COMPETITOR_PRICES,
    "prepare_features": PREPARE_FEATURES,
    "model_feature_table": MODEL_FEATURE_TABLE,
    "train_test_split": TRAIN_TEST_SPLIT,
    "linear_demand_model": LINEAR_DEMAND_MODEL,
    "linear_price_coefficients": LINEAR_PRICE_COEFFICIENTS,
    "linear_holdout_metrics": LINEAR_HOLDOUT_METRICS,
    "predictions_long": PREDICTIONS_LONG,
    "cross_product_prices": CROSS_PRODUCT_PRICES,
    "product_pair_wide": PRODUCT_PAIR_WIDE,
    "other_product_features": OTHER_PRODUCT_FEATURES,
    "fill_with_min": FILL_WITH_MIN,
})

DAILY_QTY_SERIES = f"SELECT prod_id, date_order, qty_order FROM {DAILY} ORDER BY prod_id, date_order"

PRICE_INDEX = f"""SELECT prod_id, date_order, price, comp_mean,
  CASE WHEN comp_mean <> 0 THEN price / comp_mean END AS price_index
FROM (SELECT prod_id, date_order, price, {_ROW_MEAN} AS comp_mean FROM {MASTER} m)"""

BY_QUERY.update({"daily_qty_series": DAILY_QTY_SERIES, "price_index": PRICE_INDEX})

# Distribution statistics ---------------------------------------------------

_DAILY_VALUES = f"(SELECT prod_id, competitor, competitor_price AS x FROM {MIN_PRICE} WHERE competitor_price IS NOT NULL)"

COMPETITOR_PRICE_BOXPLOT = f"""WITH v AS {_DAILY_VALUES},
q AS (SELECT prod_id, competitor, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY prod_id, competitor)
SELECT q.prod_id, q.competitor, q.n AS n_values, q.q1, q.med AS median, q.q3,
  min(CASE WHEN v.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.x END) AS whisker_low,
  max(CASE WHEN v.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END) AS whisker_high,
  sum(CASE WHEN v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END) AS n_outliers
FROM q JOIN v USING (prod_id, competitor)
GROUP BY q.prod_id, q.competitor, q.n, q.q1, q.med, q.q3"""

COMPETITOR_PRICE_DENSITY = f"""WITH v AS {_DAILY_VALUES},
s AS (SELECT prod_id, competitor, count(*) AS n, stddev_samp(x) AS sd, quantile_cont(x, 0.25) AS q1,
             quantile_cont(x, 0.75) AS q3, min(x) AS any_x FROM v GROUP BY prod_id, competitor),
r AS (SELECT prod_id, min(x) AS lo, max(x) AS hi FROM v GROUP BY prod_id),
b AS (SELECT s.*, r.lo, r.hi, 0.9 * (CASE WHEN least(sd, (q3 - q1) / 1.34) > 0 THEN least(sd, (q3 - q1) / 1.34)
          WHEN sd > 0 THEN sd WHEN abs(any_x) > 0 THEN abs(any_x) ELSE 1.0 END) * pow(n, -0.2) AS h
      FROM s JOIN r USING (prod_id) WHERE n >= 2),
g AS (SELECT b.*, CAST(p.point AS INTEGER) AS point, lo + p.point * (hi - lo) / 511 AS gx
      FROM b, generate_series(0, 511) AS p(point))
SELECT g.prod_id, g.competitor, g.point, g.gx AS x,
  sum(exp(-0.5 * ((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density,
  g.h AS bandwidth
FROM g JOIN v USING (prod_id, competitor)
GROUP BY g.prod_id, g.competitor, g.point, g.gx, g.n, g.h"""

BY_QUERY.update({"competitor_price_boxplot": COMPETITOR_PRICE_BOXPLOT,
                 "competitor_price_density": COMPETITOR_PRICE_DENSITY})

COMPETITOR_PRICE_CHANGES = f"""SELECT prod_id, competitor, date_order, previous_date, previous_price, competitor_price,
  competitor_price - previous_price AS price_change,
  CASE WHEN previous_price <> 0 THEN (competitor_price - previous_price) / previous_price END AS relative_change
FROM (SELECT *, lag(date_order) OVER w AS previous_date, lag(competitor_price) OVER w AS previous_price
      FROM {MIN_PRICE} WHERE competitor_price IS NOT NULL
      WINDOW w AS (PARTITION BY prod_id, competitor ORDER BY date_order))
WHERE previous_price IS NOT NULL AND competitor_price <> previous_price"""

PROMOTION_DAYS = f"""SELECT prod_id, date_order, price, median_price, 1 - price / median_price AS discount,
  qty_order, median_qty, CASE WHEN median_qty <> 0 THEN qty_order / median_qty END AS qty_lift
FROM (SELECT d.*, quantile_cont(price, 0.5) OVER (PARTITION BY prod_id) AS median_price,
             quantile_cont(qty_order, 0.5) OVER (PARTITION BY prod_id) AS median_qty
      FROM {DAILY} d WHERE price IS NOT NULL AND qty_order IS NOT NULL)
WHERE median_price > 0 AND 1 - price / median_price >= 0.1"""

BY_QUERY.update({"competitor_price_changes": COMPETITOR_PRICE_CHANGES, "promotion_days": PROMOTION_DAYS})

UNDERCUT_SHARE = f"""SELECT prod_id, competitor, count(*) AS n_days,
  sum(CASE WHEN position = 1 THEN 1 ELSE 0 END) / count(*) AS share_cheaper,
  sum(CASE WHEN position = 0 THEN 1 ELSE 0 END) / count(*) AS share_equal,
  sum(CASE WHEN position = -1 THEN 1 ELSE 0 END) / count(*) AS share_dearer
FROM ({PRICE_PARITY}) GROUP BY prod_id, competitor"""

BY_QUERY.update({"undercut_share": UNDERCUT_SHARE})

# Monitoring ----------------------------------------------------------------

COMPETITOR_RESPONSE_LAG = f"""WITH c AS (SELECT prod_id, competitor, date_order, price_change > 0 AS rise FROM ({COMPETITOR_PRICE_CHANGES})),
p AS (SELECT l.prod_id, l.competitor AS leader, f.competitor AS follower, l.date_order, l.rise
      FROM c l JOIN (SELECT DISTINCT prod_id, competitor FROM c) f ON l.prod_id = f.prod_id AND l.competitor <> f.competitor),
n AS (SELECT p.*, (SELECT min(c.date_order) FROM c WHERE c.prod_id = p.prod_id AND c.competitor = p.follower AND c.rise = p.rise
                   AND c.date_order >= p.date_order) - p.date_order AS lag FROM p)
SELECT prod_id, leader, follower, count(*) AS n_changes, count(lag) AS n_followed, avg(lag) AS mean_lag_days FROM n GROUP BY ALL"""

QUOTE_CLEANING = f"""WITH q AS (SELECT prod_id, date_extraction_str, competitor,
    CASE WHEN NOT isnan(competitor_price) THEN competitor_price END AS competitor_price, pay_type, count(*) AS n_copies
  FROM price_quotes GROUP BY ALL),
m AS (SELECT prod_id, median(competitor_price) AS median FROM q GROUP BY prod_id)
SELECT q.*, CASE WHEN {day_of('date_extraction_str')} IS NULL THEN 'no_day' WHEN competitor_price IS NULL THEN 'no_price'
  WHEN competitor_price > 5 * median OR competitor_price < median / 5 THEN 'off_scale' ELSE 'ok' END AS status
FROM q JOIN m USING (prod_id)"""

REVENUE_BRIDGE = f"""WITH d AS (SELECT *, date_trunc('month', date_order)::DATE AS m FROM {DAILY}),
s AS (SELECT prod_id, m, coalesce(sum(qty_order), 0) AS q, coalesce(sum(revenue), 0) AS r FROM d GROUP BY ALL),
k AS (SELECT prod_id, m FROM s UNION SELECT prod_id, (m + INTERVAL 1 MONTH)::DATE FROM s),
b AS (SELECT k.prod_id, k.m, coalesce(a.q, 0) AS q, coalesce(a.r, 0) AS r, coalesce(p.q, 0) AS pq, coalesce(p.r, 0) AS pr
      FROM k LEFT JOIN s a ON a.prod_id = k.prod_id AND a.m = k.m
      LEFT JOIN s p ON p.prod_id = k.prod_id AND p.m + INTERVAL 1 MONTH = k.m
      WHERE k.m > (SELECT min(m) FROM s) AND k.m <= (SELECT max(m) FROM s))
SELECT prod_id, m AS year_month, r AS revenue, pr AS prev_revenue,
  CASE WHEN q > 0 AND pq > 0 THEN (q - pq) * pr / pq ELSE 0 END AS volume_effect,
  CASE WHEN q > 0 AND pq > 0 THEN (r / q - pr / pq) * q ELSE 0 END AS price_effect,
  CASE WHEN q > 0 AND pq > 0 THEN 0 ELSE r - pr END AS range_effect FROM b"""

SALES_GAPS = f"""WITH d AS (SELECT * FROM {DAILY}), s AS (SELECT * FROM d WHERE qty_order > 0),
g AS (SELECT prod_id, price, date_order AS last, min(date_order) OVER (PARTITION BY prod_id) AS first,
        coalesce(lead(date_order) OVER (PARTITION BY prod_id ORDER BY date_order), (SELECT max(date_order) + 1 FROM d)) AS next FROM s),
r AS (SELECT g.*, (SELECT sum(qty_order) FROM s WHERE s.prod_id = g.prod_id AND s.date_order BETWEEN g.last - 27 AND g.last)
        / least(28, last - first + 1) AS daily_qty FROM g WHERE next > last + 1)
SELECT prod_id, last + 1 AS gap_start, next - 1 AS gap_end, next - last - 1 AS n_days, daily_qty,
  daily_qty * (next - last - 1) AS lost_qty, daily_qty * (next - last - 1) * price AS lost_revenue FROM r"""

SCRAPE_MONITOR = f"""WITH p AS (SELECT DISTINCT competitor, prod_id, date_order AS d FROM {MIN_PRICE} WHERE competitor_price IS NOT NULL),
x AS (SELECT competitor, prod_id, d + CAST(i AS INTEGER) AS date_order, max(i < 7) AS cur, max(i >= 7) AS prev
      FROM p, generate_series(0, 13) AS s(i) GROUP BY ALL)
SELECT competitor, date_order, count(*) FILTER (cur) AS n_current, count(*) FILTER (prev) AS n_previous,
  count(*) FILTER (prev AND NOT cur) AS n_lost, count(*) FILTER (cur AND NOT prev) AS n_gained
FROM x WHERE date_order <= (SELECT max(d) FROM p) GROUP BY ALL"""

BY_QUERY.update({"competitor_response_lag": COMPETITOR_RESPONSE_LAG, "quote_cleaning": QUOTE_CLEANING, "revenue_bridge": REVENUE_BRIDGE,
                 "sales_gaps": SALES_GAPS, "scrape_monitor": SCRAPE_MONITOR})

_REST = r"trim(regexp_extract(trim(date_extraction_str, ' '), '(?s)^[^ T]*[ T](.*)$', 1), ' ')"

PRICE_BOARD = f"""WITH q AS (SELECT prod_id, competitor, competitor_price, strftime({day_of('date_extraction_str')}, '%Y-%m-%d') || ' ' ||
    CASE WHEN regexp_full_match({_REST}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN {_REST} ELSE '00:00:00' END AS quoted_at
  FROM price_quotes WHERE pay_type = 2 AND competitor_price IS NOT NULL AND NOT isnan(competitor_price)),
l AS (SELECT * FROM q WHERE quoted_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY prod_id, competitor ORDER BY quoted_at DESC, competitor_price) = 1),
o AS (SELECT prod_id, date_order, price FROM {DAILY} WHERE price IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY prod_id ORDER BY date_order DESC) = 1)
SELECT l.prod_id, l.competitor, l.quoted_at, l.competitor_price, o.date_order AS own_date, o.price AS own_price FROM l LEFT JOIN o USING (prod_id)"""

BY_QUERY.update({"live_price_board": PRICE_BOARD})
