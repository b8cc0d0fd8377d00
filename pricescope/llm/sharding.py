"""Sharding of documents into files of near equal size, equal texts together.

Texts are ordered by hash and gathered into blocks, which are never split.
A block above a fair share has a shard to itself.  For the others, the
smallest shard size for which consecutive blocks fit into the remaining
shards is found by binary search, and the shards are cut there.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of equal or neighbouring texts; their sizes (some MB) are all that the search needs.
BLOCKS = 1 << 16
#: Parts of a shard that are numbered side by side.
CELLS = 1 << 10
#: Bytes a document takes beside its text.
OVERHEAD = 8


def above_share(sizes: list[int], shards: int) -> list[int]:
    """Places of the ``sizes``, largest first, that exceed an equal share of what the larger ones leave."""
    alone, left = [], sum(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if sizes[at] * (shards - len(alone)) <= left:
            break
        alone.append(at)
        left -= sizes[at]
    return alone


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of ``shards`` runs of consecutive ``sizes`` (one each if they are fewer) whose largest sum is smallest."""
    sums = [0, *accumulate(sizes)]

    def cuts(capacity: int) -> list[int]:
        ends = [0]
        while ends[-1] < len(sizes) and len(ends) <= shards:
            ends.append(bisect_right(sums, sums[ends[-1]] + capacity) - 1)
        return ends[1:]

    low, high = max([0, *sizes, -(-sums[-1] // shards)]), sums[-1]
    while low < high:
        middle = (low + high) // 2
        found = cuts(middle)
        low, high = (low, middle) if not found or found[-1] == len(sizes) else (middle + 1, high)
    ends = cuts(low)
    while len(ends) < min(shards, len(sizes)):  # full runs can need fewer shards: halve the largest
        start, end = max(((a, b) for a, b in zip([0, *ends], ends) if b - a > 1), key=lambda run: sums[run[1]] - sums[run[0]])
        insort(ends, bisect_left(sums, (sums[start] + sums[end]) // 2, start + 1, end - 1))
    return ends


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Places every row of ``documents`` (doc_id, text; other columns are ignored) in a shard from 0 on.

    Returns doc_id, size (bytes of text and overhead), text_crc32, shard and
    slot, the row's gapless place in its shard.  Rows with equal texts share a
    shard, so a text that makes up more than a shard's share fills one beyond
    the others.  Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(OVERHEAD).cast("long")).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BLOCKS)).cast("int").alias("block"),
        F.pmod(F.xxhash64("doc_id", F.lit("cell")), F.lit(CELLS)).cast("int").alias("cell")).checkpoint()
    sizes = rows.groupBy("block").agg(F.sum("size").alias("size")).orderBy("block").collect()  # at most BLOCKS rows
    alone = [sizes[at]["block"] for at in above_share([r["size"] for r in sizes], shards)]
    others = [r for r in sizes if r["block"] not in alone]
    ends = smallest_cuts([r["size"] for r in others], shards - len(alone))
    first_of_next = [others[end]["block"] for end in ends[:-1]]
    shard = sum((F.when(F.col("block") >= first, 1).otherwise(0) for first in first_of_next), F.lit(len(alone)))
    for number, block in enumerate(alone):
        shard = F.when(F.col("block") == block, number).otherwise(shard)
    placed = rows.withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (placed.groupBy("shard", "cell").count()
             .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    return (placed.withColumn("number", F.row_number().over(within)).join(F.broadcast(cells), ["shard", "cell"])  # shards x CELLS rows
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot")))
