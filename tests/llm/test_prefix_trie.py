"""The conversation trie against plain dictionaries of openings."""

from __future__ import annotations

import random
from hashlib import sha256

from pricescope.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int"


def _expected(rows):
    members, ends = {(): []}, {}
    for conv_id, turns, _ in rows:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    found = []
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(len(n) == len(m) + 1 and n[:-1] == m for n in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        listed = ",".join(map(str, sorted(ends.get(node, []))))
        found.append((min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children), len(leaves), saved,
                      sha256(listed.encode()).hexdigest()))
    return sorted(found)


def _conversations():
    """Made-up turns: random openings over few texts, copies, empty and missing turns, and one long conversation."""
    draw = random.Random(4)
    texts = ["hi", "é", "", None, "tell me more " * 3]
    turns = [[(draw.choice(["user", "assistant", None]), draw.choice(texts)) for _ in range(draw.randrange(7))] for _ in range(60)]
    turns += [turns[5]] * 20 + [None, [], [("user", "ab")], [("userab", "")]]
    long = [("user", "hi")] * 90
    turns += [long, long[:40], [*long[:64], ("user", "other")], [*long[:33], ("user", "other")]]
    return [(i * 3 % 97, t, 5) for i, t in enumerate(turns)]


def _found(frame):
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


def test_trie_equals_plain_dictionaries(spark):
    rows = _conversations()
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for batch in (7, 10_000):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
            assert _found(prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))) == _expected(rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(4, [("user", "hi"), ("assistant", "yes")], 1)] * 3
    conversations = spark.createDataFrame(rows, SCHEMA)
    assert _found(prefix_trie.conversation_trie(conversations)) == _expected(rows)
    assert prefix_trie.conversation_trie(conversations.limit(0)).count() == 0


def test_every_conversation_finds_where_it_leaves_the_trie():
    draw, trie, seen = random.Random(8), prefix_trie.ZFastTrie(), set()
    for number in range(3000):
        path = [prefix_trie.ROOT]
        for _ in range(draw.randrange(40)):
            path.append(path[-1] + bytes([draw.random() < 0.15]))
        node = trie.exit_node(path)
        inside = max((d for d in range(len(path)) if path[d] in seen), default=0)
        assert node.low < inside <= node.high or inside == node.high == 0 or inside == node.high
        trie.insert(path, [0] * (len(path) + 1), (number, number))
        seen.update(path)
    assert {row[0] for row in trie.expand()} == seen
