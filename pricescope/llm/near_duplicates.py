"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

Two documents link when their sets of n-word shingles overlap enough.  Any
two such sets share a signature taken from their prefixes, the first shingles
in an order that puts frequent ones last:

* a rare shingle is a signature by itself;
* frequent shingles are signatures only in pairs, which are much rarer.  A
  prefix that needs them is extended, so that no link is missed.

All documents with a signature in common are compared with one of them, and
where that leaves separate groups, the groups are compared with each other.
So a group of many copies costs a comparison per copy and not per pair.
Every comparison checks the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm import tokens
from pricescope.llm.components import connected_components
from pricescope.session import ship_package

#: A shingle seen this often in different documents is frequent.
FREQUENT = 64
#: The most frequent shingles that tasks are told about (12 bytes each). Beyond it, the less frequent count as rare.
FREQUENT_KEPT = 1 << 17
#: Shingles counted together in a task before it passes on those that repeat.
COUNTED_TOGETHER = 1 << 22
#: Up to this many doc_ids (some 30 MB) are sent to all tasks to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Sets below this size use single shingles only, as their prefixes are short.
SMALL_SET = 32


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that are equal for equal sets."""
    return int(tokens.mix(shingles).sum().view(np.int64)), int(tokens.mix(~shingles).sum().view(np.int64))


def size_bands(percent: int) -> np.ndarray:
    """First set sizes of bands such that linked sets lie in the same or in neighbouring bands."""
    firsts = [1]
    while firsts[-1] < 1 << 40:
        firsts.append(firsts[-1] * 100 // percent + 1)
    return np.array(firsts)


def signatures(shingles: np.ndarray, frequent: np.ndarray, levels: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of a set: any two sets with ``percent`` Jaccard similarity or more share one.

    ``shingles`` and ``frequent`` are sorted; ``levels`` orders the frequent
    shingles, commonest last.  A linked set lacks at most ``need - 1`` of this
    one's shingles.  Taking one away spoils one single signature, and all but
    one in a class of pairs, so a prefix with ``need`` singles and such spares
    keeps one.
    """
    n = len(shingles)
    if not n:
        return shingles
    need = n - -(-percent * n // 100) + 1
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    common = frequent[at] == shingles if len(frequent) else np.zeros(n, dtype=bool)
    rare = shingles[~common][:need]
    if len(rare) == need:
        return rare
    often = shingles[common][np.argsort(levels[at[common]], kind="stable")]
    need -= len(rare)
    found = [rare]
    own = int(np.searchsorted(bands, n, side="right")) - 1
    for band in {own, max(own - 1, 0)}:  # the band of the smaller set of a pair
        if bands[band] < SMALL_SET:
            found.append(often[:need])
            continue
        classes = int(bands[band]) // 16
        kind = (often >> np.uint64(7)) % np.uint64(classes)
        order = np.argsort(kind, kind="stable")
        first = np.zeros(len(often), dtype=bool)  # the first of its class adds no pair
        first[order[np.concatenate([[True], kind[order][1:] != kind[order][:-1]])]] = True
        prefix = int(np.searchsorted(np.cumsum(~first), need)) + 1
        kind, often_here = kind[:prefix], often[:prefix]
        order = np.argsort(kind, kind="stable")
        kind, members = kind[order], often_here[order]
        for step in range(1, prefix):
            same = kind[step:] == kind[:-step]
            if not same.any():
                break
            low, high = members[:-step][same], members[step:][same]
            pair = np.minimum(low, high) * np.uint64(3) + np.maximum(low, high)
            found.append(tokens.mix(pair + np.uint64(band)))
    return np.unique(np.concatenate(found))


def frequent_shingles(documents: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The commonest shingles of all documents, sorted, and their levels (a higher level is commoner).

    Tasks count every shingle of large runs of documents, exact copies once,
    and pass on those that repeat.  The counts only order the shingles; any
    order gives the same links.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[tuple[int, int], np.ndarray] = {}
        held = 0

        def passed_on() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate([*waiting.values(), np.zeros(0, np.uint64)]), return_counts=True)
            again = times > 1
            return pa.RecordBatch.from_arrays([pa.array(found[again].view(np.int64)), pa.array(times[again])], ["shingle", "times"])

        for batch in batches:
            for part in tokens.slices(batch):
                for own in tokens.shingle_sets(part.column("text"), size):
                    waiting[set_key(own)] = own
                    held += len(own)
                if held > COUNTED_TOGETHER:
                    yield passed_on()
                    waiting, held = {}, 0
        yield passed_on()

    counts = documents.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    ranked = counts.where(F.col("times") >= FREQUENT).select("shingle", F.floor(2 * F.log2("times")).alias("level")).checkpoint()
    lowest, room = 1 << 30, FREQUENT_KEPT
    for level, number in sorted(((r["level"], r["count"]) for r in ranked.groupBy("level").count().collect()), reverse=True):
        if number > room:
            break
        lowest, room = level, room - number
    kept = ranked.where(F.col("level") >= lowest).toArrow()
    shingles = kept.column("shingle").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], kept.column("level").to_numpy().astype(np.int64)[order]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with the hashed place of each shingle set, of 1024 bits for each thousand shingles or so."""
    bits = 1 << max(10, int(len(shingles)).bit_length())
    marks = np.zeros(bits, dtype=np.uint8)
    marks[(shingles >> np.uint64(20)) % np.uint64(bits)] = 1
    return np.packbits(marks).view(np.int64)


def linked(pairs: DataFrame, documents: DataFrame, keys: DataFrame, size: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of doc_ids whose shingle sets are similar enough.

    Two sets differ in at least as many shingles as their sketches differ in
    bits, which rules out nearly all unlike pairs.  The rest compare whole sets.
    """
    left, right = ([F.col(c).alias(name + c) for c in ("n_shingles", "sketch")] for name in ("a_", "b_"))
    differ = F.aggregate(F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("long")),
                         F.lit(0).cast("long"), lambda total, x: total + x)
    close = (pairs.join(keys.select(F.col("doc_id").alias("a"), *left), "a")
             .join(keys.select(F.col("doc_id").alias("b"), *right), "b")
             .where(f"100 * a_n_shingles >= {percent} * b_n_shingles and 100 * b_n_shingles >= {percent} * a_n_shingles")
             .where((F.size("a_sketch") != F.size("b_sketch"))
                    | ((100 + percent) * differ <= (100 - percent) * (F.col("a_n_shingles") + F.col("b_n_shingles"))))
             .select("a", "b").distinct().checkpoint())
    needed = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().checkpoint()
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)

    def shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [s.view(np.int64) for s in tokens.shingle_sets(batch.column("text"), size)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), tokens.list_array(sets, pa.int64())],
                                          ["doc_id", "shingles"])

    sets = tokens.map_batches(documents.join(needed, "doc_id", "left_semi"), shingles,
                              "doc_id long, shingles array<long>").checkpoint()
    both = F.size(F.array_intersect("left", "right"))
    return (close.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", (F.size("left") + F.size("right")).alias("sizes"), both.alias("both"))
            .where(f"100 * both >= {percent} * (sizes - both)").select("a", "b").checkpoint())


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents (doc_id, text; other columns are ignored) that are linked by near-duplicate texts.

    Two texts link when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more.  Returns per row its doc_id, n_shingles
    (the size of its set) and component_id, the smallest doc_id that links
    lead to.  Null and empty texts have no shingles and no links.  Rows with
    the same doc_id count as one document with several texts.  Rows without a
    doc_id link with nothing and have no component.
    """
    documents = documents.select("doc_id", "text")
    named = documents.where("doc_id is not null")
    spark = documents.sparkSession

    def key(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = tokens.shingle_sets(batch.column("text"), size)
        columns = zip(*((len(s), *set_key(s)) for s in sets))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns),
             tokens.list_array([sketch(s) for s in sets], pa.int64())], ["doc_id", "n_shingles", "key1", "key2", "sketch"])

    keys = tokens.map_batches(documents, key, "doc_id long, n_shingles long, key1 long, key2 long, sketch array<long>").checkpoint()
    # Documents with equal sets are copies; the one with the smallest doc_id stands for them.
    firsts = keys.where("n_shingles > 0").groupBy("key1", "key2").agg(F.min("doc_id").alias("first"))
    copies = keys.where("n_shingles > 0").join(firsts, ["key1", "key2"]).select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a <> b")

    shared = spark.sparkContext.broadcast((*frequent_shingles(named, size), size_bands(percent)))

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = tokens.shingle_sets(batch.column("text"), size)
        frequent, levels, bands = shared.value
        found = [signatures(s, frequent, levels, bands, percent).view(np.int64) for s in sets]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), tokens.list_array(found, pa.int64())],
                                          ["doc_id", "signatures"])

    signed = tokens.map_batches(named, sign, "doc_id long, signatures array<long>")
    signed = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").checkpoint()
    entries = signed.select("doc_id", F.explode("signatures").alias("signature"))
    hubs = entries.groupBy("signature").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    met = entries.join(hubs.select("signature", "hub"), "signature").checkpoint()

    with_hub = met.where("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    found = linked(with_hub, named, keys, size, percent)

    # Only documents of different groups so far still need comparing.
    groups = connected_components(found).withColumnRenamed("node", "doc_id")
    member = met.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = (member.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("signature"))
    rest = (member.where("doc_id <> hub").join(mixed, "signature", "left_semi").groupBy("doc_id", "component")
            .agg(F.sort_array(F.collect_set("signature")).alias("own"))
            .join(keys.groupBy("doc_id").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")), "doc_id").checkpoint())
    # Two documents meet at the first signature that they share, and only if their sizes allow a link.
    met_at = rest.select("doc_id", "component", "least", "most", "own", F.posexplode("own").alias("at", "signature")).select(
        "signature", "doc_id", "component", "least", "most", F.slice("own", F.lit(1), F.col("at")).alias("before"))
    a, b = met_at.alias("a"), met_at.alias("b")
    across = a.join(b, F.expr("a.signature = b.signature and a.doc_id < b.doc_id and a.component <> b.component "
                              f"and 100 * a.most >= {percent} * b.least and 100 * b.most >= {percent} * a.least "
                              "and not arrays_overlap(a.before, b.before)")).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    links = copies.union(found).union(linked(across, named, keys, size, percent))
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    return keys.drop("sketch").join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` without later near-duplicates: of each group, the smallest doc_id stays.

    Rows without a doc_id stay."""
    groups = near_duplicate_groups(documents, size, percent)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti").select(*documents.columns)
