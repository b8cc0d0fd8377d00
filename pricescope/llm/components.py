"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.session import work_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node's smallest reachable node: (node, component), from links (a, b) of longs.

    Each pass lets every node join the first of its neighbours in an order
    drawn anew, and merges the joined nodes, until no links are left.  Only
    links between merged nodes go on, so passes shrink quickly whatever the
    shape of the graph.  A node with very many links is pre-aggregated before
    the shuffle.  Links with a null end are ignored; a link from a node to
    itself makes it a component of its own.
    """
    spark, draw = links.sparkSession, random.Random(5)
    folder = work_folder(spark, "components")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        # A table knows its size.  A checkpoint estimates it from the joins before it, ever more wrongly with each pass.
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = saved(links.select("a", "b").where("a is not null and b is not null"), "links")
    steps: list[DataFrame] = []
    while not steps or not links.isEmpty():
        order = F.lit(draw.getrandbits(63))
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(order)).alias("rank"))
        step = saved(nearest.select(F.col("a").alias("node"), F.least("rank", F.col("a").bitwiseXOR(order)).bitwiseXOR(order).alias("joined")),
                     f"step-{len(steps)}")
        steps.append(step)
        to = step.select(F.col("node").alias("b"), F.col("joined").alias("end"))
        links = saved(links.join(step.withColumnRenamed("node", "a"), "a").join(to, "b").where("joined <> end")
                      .select(F.least("joined", "end").alias("a"), F.greatest("joined", "end").alias("b")).distinct(),
                      f"links-{len(steps)}")
    found = steps[0]
    for number, step in enumerate(steps[1:]):
        onward = step.select(F.col("node").alias("joined"), F.col("joined").alias("next"))
        found = saved(found.join(onward, "joined", "left").select("node", F.coalesce("next", "joined").alias("joined")), f"found-{number}")
    smallest = found.groupBy("joined").agg(F.min("node").alias("component"))
    result = found.join(smallest, "joined").select("node", "component").checkpoint()
    made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
    return result
