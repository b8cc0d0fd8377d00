"""Approximate nearest neighbours by largest inner product.

Vectors are put into lists around centroids and turned by a random rotation.
A query scans the vectors of its nearest lists a few rotated dimensions at a
time: from the distance over those it tests whether a vector can still be
among the nearest, and gives up most vectors after the first dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricescope.session import ship_package

#: The centroids and the number of lists to probe are fitted on about this many vectors.
SAMPLE_ROWS = 20_000
#: Vectors per list, and the most lists.
LIST_ROWS, MOST_LISTS = 500, 4096
#: Vectors and queries of a list that one task step compares.
BLOCK_ROWS = 4096
#: Vectors that are held against all centroids at once.
ASSIGN_ROWS = 1024
#: Rotated dimensions per step, and how sure the test is before it gives a vector up.
STEP, SURENESS = 16, 2.1


def fit_lists(sample: np.ndarray, lists: int, k: int, recall: float) -> tuple[np.ndarray, int]:
    """Centroids, and how many lists find a share ``recall`` of the k nearest on the sample itself.

    Equal vectors give one centroid at most, and centroids without a vector are
    left out, so there can be fewer than ``lists``.
    """
    draw = np.random.default_rng(3)
    centroids = draw.permutation(np.unique(sample, axis=0))[:lists]
    for _ in range(8):
        own = assign(sample, centroids)
        for c in range(len(centroids)):
            if (own == c).any():
                centroids[c] = sample[own == c].mean(axis=0)
    filled, own = np.unique(assign(sample, centroids), return_inverse=True)
    centroids = centroids[filled]
    queries = draw.permutation(len(sample))[:300]
    products = sample[queries] @ sample.T
    products[np.arange(len(queries)), queries] = -np.inf
    nearest = np.argsort(-products, axis=1)[:, :min(k, max(len(sample) - 1, 1))]
    rank = np.argsort(np.argsort(-(sample[queries] @ centroids.T), axis=1), axis=1)
    needed = np.take_along_axis(rank, own[nearest], axis=1)
    return centroids, int(np.quantile(needed, recall)) + 1


def assign(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def slices(frames: Iterator[pd.DataFrame], rows: int = ASSIGN_ROWS) -> Iterator[pd.DataFrame]:
    """The frames cut into ones of at most ``rows`` rows, which bounds what a task holds for all lists."""
    for frame in frames:
        for start in range(0, len(frame), rows):
            yield frame.iloc[start:start + rows]


def choose_lists(queries: np.ndarray, centroids: np.ndarray, held: np.ndarray, probes: int, k: int) -> list[np.ndarray]:
    """The lists each query searches: its ``probes`` nearest, and further ones until they hold more than ``k`` vectors.

    ``held`` is the number of vectors in each list; empty lists are passed over.
    """
    filled = np.flatnonzero(held)
    order = filled[np.argsort(-(queries @ centroids[filled].T), axis=1)]
    before = np.cumsum(held[order], axis=1) - held[order]
    wanted = (np.arange(len(filled)) < probes) | (before <= k)
    return [lists[chosen].astype(np.int32) for lists, chosen in zip(order, wanted)]


def scan(query: np.ndarray, turned: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
    """Rows of a block that may be among the ``k`` nearest to a rotated query.

    ``turned`` is the rotated query and ``columns`` holds a rotated dimension
    per row.  The first vectors set the distance to beat, and the ``k`` nearest
    of them always stay, so that a block never yields fewer if it has them.
    """
    size = len(turned)
    first = ((columns[:, :4 * k] - turned[:, None]) ** 2).sum(axis=0)
    if columns.shape[1] <= 4 * k:
        return np.arange(columns.shape[1])
    nearest = np.argpartition(first, k - 1)[:k]
    limit = first[nearest].max()
    alive, partial = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
    for start in range(0, size, STEP):
        end = min(start + STEP, size)
        partial = partial + ((columns[start:end, alive] - turned[start:end, None]) ** 2).sum(axis=0)
        sure = (1 + SURENESS / np.sqrt(end)) ** 2 if end < size else 1 + 1e-6
        stays = partial <= limit * sure * end / size
        alive, partial = alive[stays], partial[stays]
    return np.union1d(alive, nearest)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both frames have vec_id and embedding; a vector is no neighbour of the
    query with its own vec_id.  Ties go to the smaller vec_id.  Rows without a
    vec_id, with a null or zero vector, or with a component that is null or not
    finite take no part, nor do vectors whose length is not the commonest one.
    Of rows with the same vec_id, one takes part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    good, asked = (frame.where(finite).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                   .dropDuplicates(["vec_id"]) for frame in (vectors, queries))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = good.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("rows"), F.max(F.aggregate("embedding", F.lit(0.0), lambda t, x: t + x * x)).alias("norm")).orderBy(F.desc("rows"), "size").first()
    if sizes is None:
        return empty
    size, rows, longest = sizes
    good, asked = (frame.where(F.size("embedding") == size) for frame in (good, asked))
    draw = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / rows) * (1 << 30))
    sample = np.array([r[0] for r in good.where(draw).select("embedding").limit(2 * SAMPLE_ROWS).collect()])
    if not len(sample):
        sample = np.array([good.select("embedding").first()[0]])
    centroids, probes = fit_lists(sample, max(1, min(rows // LIST_ROWS, MOST_LISTS, len(sample))), k, recall)
    # One more dimension makes all vectors equally long, so that the nearest have the largest inner product.
    rotation = np.linalg.qr(np.random.default_rng(4).normal(size=(size + 1, size + 1)))[0]
    shared = spark.sparkContext.broadcast((centroids, rotation))

    def matrix(column: pd.Series) -> np.ndarray:
        return np.stack(column.to_numpy()).astype(np.float64)

    def to_lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            if len(frame):
                yield frame.assign(list=assign(matrix(frame["embedding"]), shared.value[0]).astype(np.int32))

    def to_probes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames):
            if len(frame):
                yield frame.assign(lists=choose_lists(matrix(frame["embedding"]), shared.value[0], held, probes, k))

    schema = "vec_id long, embedding array<double>, list int"

    def blocks(frame: DataFrame, name: str) -> DataFrame:
        """Packs the rows of each list into rows of about BLOCK_ROWS vectors, however many it has."""
        counts = frame.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))  # a row per list
        split = frame.join(F.broadcast(counts), "list").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
        return split.groupBy("list", "part").agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("embedding")).alias(name)).drop("part")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = shared.value[1]
        for frame in frames:
            for row in frame.itertuples():
                data, asking = np.asarray(row.data).reshape(-1, size), np.asarray(row.query).reshape(-1, size)
                ids, rest = np.asarray(row.data_ids), np.sqrt(np.maximum(longest - (data ** 2).sum(axis=1), 0))
                columns = np.ascontiguousarray((np.column_stack([data, rest]) @ turn).T)
                # A query is scaled to the vectors' length, which leaves the order as it is.
                scaled = asking * np.sqrt(longest / (asking ** 2).sum(axis=1))[:, None]
                turned = np.column_stack([scaled, np.zeros(len(asking))]) @ turn
                found = []
                for query_id, query, by in zip(row.query_ids, asking, turned):
                    at = scan(query, by, columns, k + 1)
                    at = at[ids[at] != query_id]
                    score = (data[at] * query).sum(axis=1)
                    best = np.lexsort((ids[at], -score))[:k]
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][best], "score": score[best]}))
                yield pd.concat(found)

    listed = good.mapInPandas(to_lists, schema).checkpoint()
    held = np.zeros(len(centroids), dtype=np.int64)
    for number, count in listed.groupBy("list").count().collect():  # a row per list
        held[number] = count
    data = blocks(listed, "data")
    # Spark repeats a query for each of its lists, row by row; a task never holds all the repeats.
    probing = asked.mapInPandas(to_probes, "vec_id long, embedding array<double>, lists array<int>").checkpoint()
    query = blocks(probing.select("vec_id", "embedding", F.explode("lists").alias("list")), "query")
    found = data.join(query, "list").mapInPandas(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
