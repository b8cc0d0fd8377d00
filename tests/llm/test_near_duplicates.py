"""Near-duplicate groups and repeated lines against brute force."""

from __future__ import annotations

import random
import re

import pytest

from pricescope.llm import near_duplicates, quality, repeated_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Invented word sequences with copies, near copies, a common passage and odd rows."""
    draw = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(draw.choices(vocabulary, k=draw.choice([3, 12, 60, 200]))) for _ in range(40)]
    passage = " ".join(draw.choices(vocabulary, k=40))
    texts = base + base[:5] + [None, "", "  \n ", "One two", "one TWO", "x" * 50_000]
    for text in base * 2:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [passage + " " + " ".join(draw.choices(vocabulary, k=5)) for _ in range(30)]
    return list(enumerate(texts))


def _groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = [w.translate({i: i + 32 for i in range(65, 91)}) for w in WORD.findall(text or "")]
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if one and sets[j] and 100 * both >= percent * (len(one) + len(sets[j]) - both):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group):
        first[g] = min(first.get(g, doc_id), doc_id)
    return {doc_id: (len(s), first[g]) for (doc_id, _), s, g in zip(rows, sets, group)}


def test_groups_equal_brute_force_with_single_and_paired_signatures(spark, monkeypatch):
    rows = _texts()
    documents = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, component_id int")
    monkeypatch.setattr(near_duplicates, "FREQUENT", 3)  # most shared shingles then count as frequent
    found = near_duplicates.near_duplicate_groups(documents, size=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _groups(rows, 4, 85)


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(3, text), (2, text), (None, text), (5, None), (6, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in near_duplicates.keep_one_of_each(documents).collect()} == {2, None, 5, 6}
    assert near_duplicates.keep_one_of_each(documents.limit(0)).count() == 0


@pytest.mark.parametrize("size", [15, 70])
def test_removed_lines_equal_brute_force(spark, size):
    rows = [(i, None if t is None else "\n".join(" ".join(t.split(" ")[j:j + size]) for j in range(0, len(t.split(" ")), size)))
            for i, t in _texts()]
    documents = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, line_no int")
    seen, expected = [], {}
    for doc_id, text in rows:
        kept = []
        for line in (text or "").split("\n"):
            own = set(WORD.findall(line))
            judged = len(own) >= 5 or own and len(line) >= 40
            if not judged or not any(100 * len(own & s) >= 80 * len(own | s) for s in seen):
                kept.append(line)
            if judged:
                seen.append(own)
        expected[doc_id] = None if text is None else "\n".join(kept)
    found = repeated_lines.remove_repeated_lines(documents).collect()
    assert {r.doc_id: r.text for r in found} == expected
    assert {r.line_no for r in found} == {7}


def test_copies_of_long_text_without_spaces_go(spark):
    paragraph, padding = "長い段落です。" * 40, " " * 60
    rows = [(i, f"{paragraph}\nshort\n{padding}", 3, "own") for i in range(3)]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, removed_lines int, _doc string"))
    assert found.columns == ["doc_id", "text", "_doc", "removed_lines"]
    assert sorted(map(tuple, found.collect())) == [(0, rows[0][1], "own", 0)] + [(i, f"short\n{padding}", "own", 1) for i in (1, 2)]
    assert repeated_lines.remove_repeated_lines(found.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["Two words", "Just three words"])
def test_a_short_document_alone(spark, text):
    documents = spark.createDataFrame([(7, text)], "doc_id long, text string")
    for size in (4, 5):
        assert [r.doc_id for r in near_duplicates.near_duplicate_groups(documents, size=size).collect()] == [7]
    assert [(r.doc_id, r.n_words, r.n_repeat_words) for r in quality.judge_documents(documents).collect()] == [(7, len(text.split()), 0)]
