"""Mixing of sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the output over its
share of the input.  Each document is repeated as often as a Poisson variable
with that mean says, read off a uniform number that the document's id fixes,
so a rerun or a lost executor repeats the same documents.  The copies are
then spread over all output partitions in random order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sources up to this number are joined by broadcast (a few hundred bytes each); more are joined by a shuffle.
BROADCAST_SOURCES = 20_000


def poisson_table(rate: float) -> tuple[int, list[float]]:
    """The counts whose probability matters for ``rate``: the first of them and the
    probabilities of at most that count, one more, and so on."""
    if not rate > 0:
        return 0, [1.0]
    spread = 9 * math.sqrt(rate) + 20
    first, last = max(0, int(rate - spread)), int(rate + spread)
    total, table = 0.0, []
    for k in range(first, last + 1):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        table.append(total)
    return first, table


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) fixed by the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_rates(documents: DataFrame, weights: dict[str | None, float] | None = None,
                 flatten: float = 0.5) -> DataFrame:
    """Bytes of text and mean repetitions per source: (source, bytes, rate).

    ``weights`` gives each source's relative share of the output's bytes; a
    source it lacks gets none.  Without it, a source's share is its input
    share to the power ``flatten``, which lifts small sources.  The rates keep
    the total size.  A source without any text has rate 1.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("bytes").cast("double"), F.lit(flatten)))
    else:
        given = sizes.sparkSession.createDataFrame(list(weights.items()) or [(None, 0.0)], "name string, weight double")
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select(
            "source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    totals = weighted.agg(F.sum("bytes").alias("all_bytes"),
                          F.sum(F.when(F.col("bytes") > 0, F.col("weight"))).alias("all_weight")).first()
    scale = float(totals["all_bytes"] or 0) / (totals["all_weight"] or 1.0)
    rate = F.when(F.col("bytes") > 0, F.col("weight") * scale / F.col("bytes")).otherwise(1.0)
    return weighted.select("source", "bytes", rate.alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = 0.5,
                seed: int = 7) -> DataFrame:
    """Repeats or thins the documents of each source to its target weight, in random order.

    Takes rows with doc_id, text and source; returns all their columns and
    ``copy`` (from 1), in place of a column of that name.  Rows with equal
    doc_id and source are repeated equally often; each row without a doc_id
    draws its own number.  Null is a source like any other; null texts count as empty.
    """
    tabled = F.udf(poisson_table, "first int, upto array<double>")
    rates = source_rates(documents, weights, flatten).select(
        F.col("source").alias("_source"), tabled("rate").alias("_counts")).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())  # a null leaves a hash as it is
    draw = uniform(F.lit(seed), F.lit("count"), "doc_id", "source", "_row")
    times = F.col("_counts.first") + F.size(F.filter("_counts.upto", lambda p: p <= F.col("_draw")))
    rest = [c for c in documents.columns if c != "copy"]
    copies = (documents.select(*rest).withColumn("_row", row).withColumn("_draw", draw)
              .join(rates, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_times", times).where("_times > 0")
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times")))))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "doc_id", "copy", "_row")
    return (copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
            .select(*rest, "copy"))
