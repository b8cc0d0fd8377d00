"""The trie of all conversations: which openings they share, how often, and what sharing them saves.

A node is a distinct sequence of first turns.  Conversations reach the tasks in
batches.  For each batch a task builds a z-fast trie: chains of nodes without a
branch are one compacted node, found in a hash table by its handle, the opening
whose depth is the two-fattest number on the chain.  So a conversation finds the
node where it leaves the trie by a binary search over its depth.  The edges are
then expanded into single nodes again, with counts, and Spark adds up those of
all batches.  An opening that many conversations share thus crosses the shuffle
once for each batch.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.session import ship_package

#: The opening without turns.
ROOT = bytes(16)
NODES = pa.schema([("id", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("n_convs", pa.int64()),
                   ("member", pa.int64()), ("conv_id", pa.int64())])


class Node:
    """A chain of openings from depth ``low`` + 1 to ``high``, the first ``high`` turns of ``path``."""

    __slots__ = ("low", "high", "path", "upto", "parent", "children", "count", "first")

    def __init__(self, low: int, high: int, path: list[bytes], upto: list[int], parent: Node | None):
        self.low, self.high, self.path, self.upto, self.parent = low, high, path, upto, parent
        self.children: dict[bytes, Node] = {}
        self.count, self.first = 0, (1 << 63, None)

    def handle(self) -> bytes:
        return self.path[two_fattest(self.low, self.high)]


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class ZFastTrie:
    """Conversations given as the ids of their openings, from ROOT to the whole."""

    def __init__(self):
        self.root = Node(-1, 0, [ROOT], [0, 0], None)
        self.handles = {ROOT: self.root}

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose chain ``path`` leaves the trie or ends."""
        low, high, node = 0, len(path) - 1, self.root
        while low < high:
            middle = two_fattest(low, high)
            found = self.handles.get(path[middle])
            if found is None:
                high = middle - 1
            else:
                low, node = found.high, found
        if node.high < len(path) - 1 and node.path[node.high] == path[node.high]:
            return node.children.get(path[node.high + 1], node)
        return node

    def insert(self, path: list[bytes], upto: list[int], member: tuple[int, int | None]) -> None:
        node, end = self.exit_node(path), len(path) - 1
        most = min(node.high, end)
        shared = bisect_left(range(node.low + 1, most + 1), True, key=lambda depth: node.path[depth] != path[depth]) + node.low
        if shared < node.high:
            node = self._split(node, shared)
        if shared < end:
            leaf = node.children[path[shared + 1]] = Node(shared, end, path, upto, node)
            self.handles[leaf.handle()] = node = leaf
        node.count, node.first = node.count + 1, min(node.first, member)

    def _split(self, node: Node, depth: int) -> Node:
        """Cuts a chain below ``depth`` and returns its upper part."""
        upper = Node(node.low, depth, node.path, node.upto, node.parent)
        del self.handles[node.handle()]
        node.parent.children[node.path[node.low + 1]] = upper
        upper.children[node.path[depth + 1]] = node
        node.low, node.parent = depth, upper
        self.handles[upper.handle()], self.handles[node.handle()] = upper, node
        return upper

    def expand(self) -> Iterator[tuple]:
        """All openings as rows of NODES."""
        for node in sorted(self.handles.values(), key=lambda n: -n.high):
            for depth in range(node.low + 1, node.high + 1):
                above = node.path[depth - 1] if depth else None
                yield node.path[depth], above, depth, node.upto[depth + 1] - node.upto[depth], node.count, *node.first
            if node.parent:
                node.parent.count, node.parent.first = node.parent.count + node.count, min(node.parent.first, node.first)


def _openings(conversations: DataFrame) -> DataFrame:
    """Each conversation's number in order of conv_id, the ids of its openings, and the bytes of text before each depth."""
    role, text = (lambda turn, name=name: F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    turns = F.coalesce("turns", F.array())
    digest = F.transform(turns, lambda t: F.unhex(F.md5(F.concat(F.octet_length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"))))
    sizes = F.transform(turns, lambda t: F.octet_length(text(t)).cast("long"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [list(accumulate(turns, lambda before, turn: blake2b(before + turn, digest_size=16).digest(), initial=ROOT))
                     for turns in batch["turns"].to_pylist()]
            upto = [[0, *accumulate(sizes, initial=0)] for sizes in batch["sizes"].to_pylist()]
            yield pa.record_batch([batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(upto, pa.list_(pa.int64()))],
                                  ["conv_id", "path", "upto"])

    ordered = (conversations.select("conv_id", digest.alias("turns"), sizes.alias("sizes"))
               .repartitionByRange("conv_id", "turns").sortWithinPartitions("conv_id", "turns"))
    return ordered.mapInArrow(chain, "conv_id long, path array<binary>, upto array<long>").withColumn("member", F.monotonically_increasing_id()).checkpoint()


def _nodes(openings: DataFrame) -> DataFrame:
    """Every opening once: (id, parent, depth, size, n_convs, member, conv_id), the last two of its first conversation."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie = ZFastTrie()
            for path, upto, member, conv_id in zip(*(batch[c].to_pylist() for c in ("path", "upto", "member", "conv_id"))):
                trie.insert(path, upto, (member, conv_id))
            if batch.num_rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*trie.expand()), NODES)], schema=NODES)

    found = openings.mapInArrow(build, "id binary, parent binary, depth long, size long, n_convs long, member long, conv_id long")
    first = F.min(F.struct("member", "conv_id"))
    return (found.groupBy("id").agg(F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.any_value("size").alias("size"),
                                    F.sum("n_convs").alias("n_convs"), first.alias("first"))
            .select("id", "parent", "depth", "size", "n_convs", "first.*").checkpoint())


def _end_digests(openings: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each opening, in order and joined by commas."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = ((node, ids) for batch in batches for node, ids in zip(batch["id"].to_pylist(), batch["ids"].to_pylist()))
        for node, own in groupby(parts, key=lambda part: part[0]):
            whole = sha256(next(own)[1].encode())
            for _, ids in own:
                whole.update(f",{ids}".encode())
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([whole.hexdigest()])], ["id", "ends_sha256"])

    # A partition holds a range of conversations, so its share of an opening's list is a stretch of it.
    part = F.shiftright("member", 33).alias("part")
    own = F.sort_array(F.collect_list(F.struct("member", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"))))
    stretches = (openings.select(F.element_at("path", -1).alias("id"), part, "member", "conv_id").groupBy("id", "part")
                 .agg(F.array_join(F.transform(own, lambda c: c["conv_id"]), ",").alias("ids")))
    return stretches.repartition("id").sortWithinPartitions("id", "part").mapInArrow(digest, "id binary, ends_sha256 string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct opening of ``conversations`` (conv_id, turns: array of role and text; other columns are ignored).

    Returns conv_id (the smallest that opens so), depth, parent_conv_id (its
    parent's conv_id), n_convs, n_children, n_leaves (openings below, itself
    included, that nothing continues), saved_tokens (bytes of text that need no
    second reading if each opening from here on is read once) and ends_sha256
    (digest of the list of conversations that end here).  Null roles and texts
    count as empty.  Null turns are none.  Each row is a conversation of its
    own, also if its conv_id repeats.  An empty table has no root.
    """
    ship_package(conversations.sparkSession)
    openings = _openings(conversations)
    nodes = _nodes(openings)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))).checkpoint()
    # A conversation is the first one from some depth on.  Up to there it repeats others, which saves its text at every opening above.
    firsts = nodes.groupBy("member").agg(F.min("depth").alias("alone"), F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf"))
    repeated = F.col("upto")[F.coalesce(F.col("alone"), F.size("path")).cast("int")]
    share = F.transform("path", lambda id, depth: F.struct(id.alias("id"), F.greatest(repeated - F.col("upto")[depth], F.lit(0)).alias("saved")))
    below = (openings.join(firsts, "member", "left").select(F.explode(share).alias("at"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
             .groupBy("at.id").agg(F.sum("at.saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves")))
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, "id").join(_end_digests(openings), "id", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
