"""Quality counts, mixing, languages and packing, each against a plain computation."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricescope.llm import language, mixing, nearest, packing, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for the test, some of it deliberately damaged text.
ODD = ["The quick brown fox jumps over the lazy dog and then it rests.", None, "", " \n\t ", "a\na\n a\n\na", "é ü ñ # $ 日本",
       "one two three four five " * 6, "### $$$ %%% " * 20, "word " * 30_000, "x" * 200_000, "line one here\nline one here\nother", "1 2 3 4 5 6 7 8 9 10 11"]


def _documents(spark, texts=ODD):
    return spark.createDataFrame([(i, t, "s", "extra") for i, t in enumerate(texts)], "doc_id long, text string, source string, kept string")


def _counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            inside.update(range(i, i + 5))
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(inside)


def test_quality_counts_and_verdicts(spark):
    found = {r.doc_id: r for r in quality.judge_documents(_documents(spark)).collect()}
    for i, text in enumerate(ODD):
        row, (words, chars, symbols, lines, repeated) = found[i], _counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (words, chars, symbols, lines, repeated)
        assert row.base_failed == (words < 10 or 100 * repeated > 20 * words)
    assert found[0].kept and not any(found[i].kept for i in (1, 2, 7, 8, 11))
    assert [r.doc_id for r in quality.keep_good(_documents(spark)).collect()] == [i for i in found if found[i].kept]


def test_poisson_table_has_the_right_mean():
    for rate in (0.1, 1.0, 40.0, 5000.0):
        first, upto = mixing.poisson_table(rate)
        mean = first + sum(1 - p for p in upto)
        assert mean == pytest.approx(rate, rel=1e-6)


def test_mix_reaches_the_target_weights(spark):
    rows = [(i, "text", "big" if i % 10 else None) for i in range(5000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("copy", F.lit("old"))
    mixed = mixing.mix_sources(documents, {"big": 1.0, None: 1.0})
    parts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert parts["big"] == pytest.approx(2500, rel=0.1) and parts[None] == pytest.approx(2500, rel=0.15)
    assert mixing.mix_sources(documents.limit(0)).count() == 0


def test_rows_without_ids_draw_on_their_own(spark):
    documents = spark.createDataFrame([(None, "text", "a")] * 2000 + [(1, "", "b")], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(documents).where("doc_id is null")
    assert mixed.count() == pytest.approx(2000, rel=0.1)


def test_language_of_unseen_documents(spark, small):
    documents = spark.read.parquet(os.path.join(small, "documents.parquet"))
    unseen = F.col("doc_id") % 4 == 2
    model = language.train(documents.where(~unseen))
    judged = language.predict(documents, model).join(documents.where(unseen & F.col("lang").isNotNull()), "doc_id")
    assert judged.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language.predict(_documents(spark), model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3, 11)] == ["und"] * 4 and all(0 <= r.score <= 1 for r in odd.values())
    assert {r.lang_pred for r in language.predict(_documents(spark), None).collect()} == {"und"}


def test_copies_do_not_crowd_out_languages(spark):
    rows = [("en", f"text {i % 5}") for i in range(1000)] + [("es", f"texto {i}") for i in range(6)]
    sample = language.labelled_sample(spark.createDataFrame(rows, "lang string, text string"), 20)
    assert Counter(lang for lang, *_ in sample) == {"en": 5, "es": 6}


def test_packed_pieces_restore_every_document(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*ODD[:8], "word. " * 9000, "<|endoftext|>", "One.  <|endoftext|> two<|endoftext|><|endoftext"]
    pieces = packing.pack_documents(_documents(spark, texts), folder).toPandas()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own, at = pieces[pieces.doc_id == i].sort_values("start"), 0
        for row in own.itertuples():
            assert row.start == at and row.doc_tokens == len(ids)
            part = b"".join(n.to_bytes(4, "little") for n in ids[at:at + row.length])
            assert row.ids_crc32 == zlib.crc32(part)
            at += row.length
        assert at == len(ids)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= 2048 and list(own.offset) == [0, *own.length.cumsum()[:-1]]


@pytest.mark.parametrize("text", ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000])
def test_very_long_white_space_is_packed(spark, text):
    folder = os.environ["TOKENIZER_DIR"]
    ids = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    pieces = packing.pack_documents(_documents(spark, [text, "after"]), folder).where("doc_id = 0").orderBy("start").collect()
    assert sum(p.length for p in pieces) == pieces[0].doc_tokens == len(ids) + 1
    data = np.array([*ids, 1], dtype="<u4")
    assert all(p.ids_crc32 == zlib.crc32(data[p.start:p.start + p.length]) for p in pieces)


def test_cuts_cost_least():
    import itertools

    places, costs, limit = np.array([3, 5, 8, 9, 13, 16]), np.array([0, 4, 1, 6, 0, 0]), 8

    def total(cuts):
        starts = [0, *cuts[:-1]]
        if any(end - start > limit for start, end in zip(starts, cuts)):
            return 1 << 30
        return sum(limit - (end - start) + costs[list(places).index(end)] for start, end in zip(starts, cuts))

    best = min(total([*c, 16]) for n in range(6) for c in itertools.combinations(places[:-1].tolist(), n))
    assert total(packing.choose_cuts(places, costs, limit)) == best


def test_queries_are_repeated_for_their_lists_in_bounded_steps():
    frame = pd.DataFrame({"vec_id": range(2500)})
    cut = list(nearest.slices(iter([frame, frame[:0]]), 1000))
    assert [len(part) for part in cut] == [1000, 1000, 500]
    assert pd.concat(cut).equals(frame)
