"""Demand-model features over the master table, for all products at once.

Windows here are always partitioned by product and run on daily rows, so a
partition holds at most one row per calendar day of the product, however
many order lines the product has.  The order of steps matters and follows
the modelling recipe: codes and lags on all master rows, then drop unpriced
days, fill competitor prices, drop rows without label or own price, split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricescope import COMPETITORS
from pricescope.functions import row_mean



def by_product():
    """All of a product's rows."""
    return Window.partitionBy("prod_id")


def by_product_date():
    """A product's rows in day order."""
    return Window.partitionBy("prod_id").orderBy("date_order")


def label_codes(master: DataFrame) -> DataFrame:
    """0-based ranks of weekday name (alphabetical) and month (numeric) among
    the values each product's rows show; codes differ between products."""
    return master.withColumns({
        "day_code": (F.dense_rank().over(Window.partitionBy("prod_id").orderBy("day_week")) - 1).cast("int"),
        "month_code": (F.dense_rank().over(Window.partitionBy("prod_id").orderBy("month")) - 1).cast("int"),
    })


def _lag_back(k: int, fill_first: bool) -> Column:
    """qty_order of the row k sales days back; on the first k rows the
    product's first quantity when ``fill_first``, else null."""
    lagged = F.lag("qty_order", k).over(by_product_date())
    if not fill_first:
        return lagged
    row = F.row_number().over(by_product_date())
    first = F.first("qty_order", ignorenulls=False).over(
        by_product_date().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.when(row > k, lagged).otherwise(first)


def qty_lag(master: DataFrame, fill_first: bool = True) -> DataFrame:
    """Quantity of the previous sales day (row), per product."""
    return master.withColumn("qty_lag_1", _lag_back(1, fill_first))


def qty_lag_n(master: DataFrame, lags: Sequence[int] = (2, 3)) -> DataFrame:
    """Quantities k sales days back, back-filled with the first quantity."""
    return master.withColumns({f"qty_lag_{k}": _lag_back(k, True) for k in lags})


def qty_lag_sum(master: DataFrame) -> DataFrame:
    """Lag 2 plus lag 3 (back-filled), a null term counting as 0."""
    lags = qty_lag_n(master, (2, 3))
    total = F.coalesce(F.col("qty_lag_2"), F.lit(0.0)) + F.coalesce(F.col("qty_lag_3"), F.lit(0.0))
    return lags.withColumn("cumsum_lag_3", total).drop("qty_lag_2", "qty_lag_3")


def drop_unpriced_rows(df: DataFrame, competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """Drops rows on which every competitor price is null."""
    return df.dropna(how="all", subset=list(competitors))


def fill_competitor_prices(priced: DataFrame, competitors: Sequence[str] = COMPETITORS) -> DataFrame:
    """Fills a null competitor price with the mean of the prices present on
    the row before any filling, but only for competitors the product has on
    at least one of its rows; others stay null.  Present prices are kept."""
    mean = row_mean(competitors)
    fills = {c: F.when(F.count(c).over(by_product()) > 0, F.coalesce(F.col(c), mean)).otherwise(F.col(c))
             for c in competitors}
    return priced.withColumns(fills)


def prepare_features(master: DataFrame) -> DataFrame:
    """Codes and previous-day quantity on every master row, all six
    competitor columns kept; codes replace the weekday and month columns."""
    coded = qty_lag(label_codes(master))
    return coded.select("prod_id", "date_order", "qty_order", "revenue", "price",
                        "day_code", "month_code", *COMPETITORS, "qty_lag_1")


def model_feature_table(master: DataFrame) -> DataFrame:
    """The rows the demand models train and score on: prepared features,
    unpriced days dropped, competitor prices filled, then rows without own
    price or quantity dropped.  Lags are not recomputed after the drops."""
    prepared = prepare_features(master)
    filled = fill_competitor_prices(drop_unpriced_rows(prepared))
    return filled.where(F.col("price").isNotNull() & F.col("qty_order").isNotNull())


def split_order(seed: int) -> Column:
    """A seeded pseudo-random sort key for a product's days, stable under any
    partitioning because it depends only on the row's key."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), F.col("prod_id"), F.col("date_order").cast("string")))


def train_test_split(rows: DataFrame, frac: float = 0.8, seed: int = 200) -> DataFrame:
    """Adds ``is_train``: exactly round(frac * n) of each product's n rows.

    Rows are ranked per product by a hash of (seed, product, day), ties by
    day; the first round(frac * n) train and the rest are held out.
    """
    ordered = Window.partitionBy("prod_id").orderBy(split_order(seed), F.col("date_order"))
    n = F.count(F.lit(1)).over(by_product())
    n_train = F.round(F.lit(frac) * n)
    return rows.withColumn("is_train", F.row_number().over(ordered) <= n_train)


def holdout_complement(rows: DataFrame, train: DataFrame,
                       keys: Sequence[str] = ("prod_id", "date_order")) -> DataFrame:
    """Rows that are not training rows, as an anti-join on the key."""
    return rows.join(train.select(*keys), list(keys), "left_anti")


def drop_empty_columns(df: DataFrame, candidates: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Drops candidate columns that are null on every row (one small
    aggregation job); returns the frame and the kept candidate names."""
    counts = df.agg(*[F.count(c).alias(c) for c in candidates]).first()
    kept = [c for c in candidates if counts[c] > 0]
    dropped = [c for c in candidates if c not in kept]
    return df.drop(*dropped), kept


def fill_with_min(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fills nulls in each column with that column's minimum over the
    product's rows; all-null columns stay null."""
    return df.withColumns({c: F.coalesce(F.col(c), F.min(c).over(by_product())) for c in cols})


def select_features(df: DataFrame, label: str, keep: Sequence[str] = (),
                    drop: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """The label and the model's feature columns, picked by a keep-list or a
    drop-list.  A drop-list wins over a keep-list and always removes the
    label from the features; giving neither is an error."""
    if drop:
        names = [c for c in df.columns if c not in set(drop) and c != label]
    elif keep:
        names = [c for c in keep if c != label]
    else:
        raise ValueError("give the feature columns to keep or to drop")
    return df.select(label, *names), names
