"""How demand responds to prices, and which price would earn most.

Units are explained by the own price and the competitors' mean price of the
day, by least squares per product over the rows that the demand models use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricescope import COMPETITORS
from pricescope.functions import month_start, row_mean
from pricescope.operators import least_squares

LEAST_ROWS = 4
LEAST_PRICE_DEVIATION = 0.001


def with_competitor_mean(rows: DataFrame, competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """Adds ``comp_mean``, the mean of the competitors' prices on the row."""
    return rows.withColumn("comp_mean", row_mean(competitors))


def price_elasticity(rows: DataFrame) -> DataFrame:
    """Per product: by how many percent units change when the own price, or the competitors' mean price, rises by one percent.

    Coefficients of the logarithms, over rows on which units and both prices
    are finite and above 0.  They are null with fewer than four rows, if units
    or a price never change, or if the two prices move together."""
    names = {"qty_order": "_units", "price": "_own", "comp_mean": "_others"}
    usable = with_competitor_mean(rows)
    for name in names:
        usable = usable.where((F.col(name) > 0) & (F.col(name) < float("inf")))
    logs = usable.select("prod_id", *[F.ln(name).alias(log) for name, log in names.items()])
    fitted = least_squares.fit(logs, "_units", ["_own", "_others"], least_rows=LEAST_ROWS, least_deviation=1e-6)
    varies = F.col("r2").isNotNull()
    return fitted.select("prod_id", "n_rows", F.when(varies, F.col("coef__own")).alias("own_elasticity"),
                         F.when(varies, F.col("coef__others")).alias("competitor_elasticity"), "r2")


def price_recommendation(rows: DataFrame) -> DataFrame:
    """Per product: the price with the highest expected daily revenue, within the prices it has had.

    Expected units are linear in the own price, so expected revenue is a
    parabola in it.  Its top counts if it opens downwards and the top lies
    between the lowest and the highest price; else the better end does, the
    lower one if both are equal.  Competitors stay at their latest mean."""
    rows = with_competitor_mean(rows)
    sums = rows.groupBy("prod_id").agg(
        F.max_by(F.struct("price", "comp_mean"), "date_order").alias("latest"), F.min("price").alias("low"), F.max("price").alias("high"),
        *[c.alias(name) for name, c in least_squares.moments("qty_order", ["price", "comp_mean"]).items()])
    fitted = least_squares.solve(sums, ["price", "comp_mean"], least_rows=LEAST_ROWS, least_deviation=LEAST_PRICE_DEVIATION)
    base, slope = F.col("intercept") + F.col("coef_comp_mean") * F.col("latest.comp_mean"), F.col("coef_price")

    def revenue(price):
        return price * (base + slope * price)

    better_end = F.when(revenue(F.col("high")) > revenue(F.col("low")), F.col("high")).otherwise(F.col("low"))
    top = F.least(F.greatest(-base / (2 * slope), F.col("low")), F.col("high"))
    best = F.when(slope < 0, top).when(slope >= 0, better_end)
    priced = fitted.withColumn("recommended_price", best).withColumn("current_revenue", revenue(F.col("latest.price")))
    expected = F.when(F.col("recommended_price").isNotNull(), F.greatest(revenue(F.col("recommended_price")), "current_revenue"))
    return priced.select("prod_id", F.col("latest.price").alias("current_price"), F.col("latest.comp_mean").alias("comp_mean"),
                         "recommended_price", "current_revenue", expected.alias("expected_revenue"))


def demand_model_backtest(rows: DataFrame) -> DataFrame:
    """Per product and month: the error of the model behind ``price_recommendation``, fitted on earlier months only.

    ``mean_mae`` is the error of always predicting the mean units of those
    months.  Fits grow with a running window over a product's days, so a month
    costs no new pass over the months before it."""
    month = F.year("date_order") * 12 + F.month("date_order")
    earlier = Window.partitionBy("prod_id").orderBy("_month").rangeBetween(Window.unboundedPreceding, -1)
    features = ["price", "comp_mean"]
    dated = with_competitor_mean(rows).select("prod_id", "date_order", "qty_order", *features, month.alias("_month"))
    sums = dated.withColumns(least_squares.moments("qty_order", features, over=lambda aggregate: aggregate.over(earlier)))
    sums = sums.withColumn("usual_qty", F.avg("qty_order").over(earlier)).where("n_rows > 0")
    fitted = least_squares.solve(sums, features, least_rows=LEAST_ROWS, least_deviation=LEAST_PRICE_DEVIATION)
    error = F.col("qty_order") - F.col("intercept") - F.col("coef_price") * F.col("price") - F.col("coef_comp_mean") * F.col("comp_mean")
    return fitted.groupBy("prod_id", month_start("date_order").alias("year_month")).agg(
        F.max("n_rows").alias("n_train"), F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(error)).alias("mae"),
        F.avg(error * error).alias("mse"), F.avg(F.abs(F.col("qty_order") - F.col("usual_qty"))).alias("mean_mae"))
