"""Document quality rules, run as a cascade that stops at the first failure.

Every rule reads a few counts of the text.  Before the full run, each rule's
cost and rejection rate are measured on a sample; the cascade then runs the
rules in order of rejections per cost, each only on the texts that passed the
rules before it.  The order decides the work done and never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm import tokens

SAMPLE_ROWS = 2000

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, failed_rule string")


class Texts:
    """The texts of a slice with the counts that all rules share."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.data, self.offsets = tokens.text_bytes(column)
        self.words = tokens.words(self.data, self.offsets)
        self.n_words = self.words.counts()
        text_start = (self.data & 0xC0) != 0x80
        self.word_chars = _sums(text_start & ~tokens._SPACE[self.data], self.offsets)
        self.n_symbols = _sums(_SYMBOL[self.data], self.offsets)
        self.n_lines, self.n_dup_lines = self._lines()
        self.n_repeat_words = self._repeats(5)

    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text: lines with a word, and those equal to an earlier line of it."""
        breaks = np.flatnonzero(self.data == 10) + 1
        starts = np.unique(np.concatenate([self.offsets[:-1], breaks]))
        starts = starts[starts < len(self.data)]
        # A line counts from the values of all its bytes, white space included, without the line feed.
        hashes = tokens.span_hashes(_LINE_VALUE[self.data], starts)
        text = np.searchsorted(self.offsets, starts, side="right") - 1
        holds = np.diff(np.searchsorted(self.words.starts, np.append(starts, len(self.data)))) > 0
        hashes, text = hashes[holds], text[holds]
        order = np.lexsort((hashes, text))
        same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
        n = len(self.offsets) - 1
        return np.bincount(text, minlength=n), np.bincount(text[order][1:][same], minlength=n)

    def _repeats(self, size: int) -> np.ndarray:
        """Per text: words inside ``size``-word windows that occur twice or more in it."""
        hashes, whole = tokens.windows(self.words, size)
        at = np.flatnonzero(whole)
        text = np.searchsorted(self.words.first, at, side="right") - 1
        order = np.lexsort((hashes[at], text))
        key, own = hashes[at][order], text[order]
        same = (key[1:] == key[:-1]) & (own[1:] == own[:-1])
        repeated = at[order][np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(at) else at
        change = np.zeros(len(hashes) + 1, dtype=np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + size, -1)
        return _sums(np.cumsum(change)[:-1] > 0, self.words.first)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC2, 0xF5)]] = True
_LINE_VALUE = np.random.default_rng(21).integers(1, 1 << 63, 256, dtype=np.uint64)
_LINE_VALUE[10] = 0


def _share_above(part: str, whole: str, percent: int) -> Callable[[Texts, np.ndarray], np.ndarray]:
    return lambda t, rows: 100 * getattr(t, part)[rows] > percent * getattr(t, whole)[rows]


def _word_length(t: Texts, rows: np.ndarray) -> np.ndarray:
    mean = t.word_chars[rows] / np.maximum(t.n_words[rows], 1)
    return (mean < 2) | (mean > 20)


def _letters(t: Texts, rows: np.ndarray) -> np.ndarray:
    """Fewer than three in ten characters of words are letters; all beyond ASCII count as letters."""
    spans = zip(t.offsets[rows].tolist(), t.offsets[rows + 1].tolist())
    return 10 * np.array([np.count_nonzero(_LETTER[t.data[a:b]]) for a, b in spans], dtype=np.int64) < 3 * t.word_chars[rows]


def _one_word(t: Texts, rows: np.ndarray) -> np.ndarray:
    """More than half of the words are the same word."""
    found = np.zeros(len(rows), dtype=bool)
    for i, row in enumerate(rows.tolist()):
        own = np.sort(t.words.hashes[t.words.first[row]:t.words.first[row + 1]])
        half = len(own) // 2
        found[i] = len(own) > 20 and bool((own[half:] == own[:len(own) - half]).any())
    return found


@dataclass
class Rule:
    """``fails`` takes the texts and the row numbers still in play, and says which of them fail."""

    name: str
    fails: Callable[[Texts, np.ndarray], np.ndarray]


RULES = [
    Rule("word_length", _word_length),
    Rule("symbols", _share_above("n_symbols", "n_words", 10)),
    Rule("repeated_lines", _share_above("n_dup_lines", "n_lines", 40)),
    Rule("letters", _letters),
    Rule("one_word", _one_word),
]


def base_failed(texts: Texts) -> np.ndarray:
    """Too few words, or too many of them inside repeated five-word windows."""
    return (texts.n_words < 10) | (100 * texts.n_repeat_words > 20 * texts.n_words)


def rule_order(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, most rejections per second first, measured on at most ``sample_rows`` documents.

    Rejections count one more than seen, so a rule that rejects nothing on the
    sample is ordered by its cost."""
    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column("text"))
        rows = np.flatnonzero(~base_failed(texts))
        seen = []
        for rule in RULES:
            began = time.perf_counter()
            failed = int(rule.fails(texts, rows).sum())
            seen.append((rule.name, failed, time.perf_counter() - began))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*seen)], ["rule", "failed", "seconds"])

    sample = documents.select("text").limit(sample_rows)
    measured = tokens.map_batches(sample, measure, "rule string, failed long, seconds double").groupBy("rule")
    found = measured.agg(F.sum("failed").alias("failed"), F.sum("seconds").alias("seconds")).collect()
    rate = {r["rule"]: (r["failed"] + 1) / max(r["seconds"], 1e-9) for r in found}
    return sorted((r.name for r in RULES), key=lambda name: -rate.get(name, 0))


def judge_documents(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Counts and verdict of every row of ``documents`` (doc_id, text; other columns are ignored).

    ``kept`` is false when the base limits or any rule fails; ``failed_rule``
    names the first failure (``base`` or a rule).  A null or empty text has no
    words, so it fails the base limits.  Repeated rows and null ids are judged
    row by row.
    """
    order = rule_order(documents, sample_rows)

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column("text"))
        failed = base_failed(texts)
        reason = np.where(failed, "base", None).astype(object)
        rows = np.flatnonzero(~failed)
        by_name = {rule.name: rule for rule in RULES}
        for name in order:
            if not len(rows):
                break
            bad = by_name[name].fails(texts, rows)
            reason[rows[bad]] = name
            rows = rows[~bad]
        kept = np.zeros(len(failed), dtype=bool)
        kept[rows] = True
        counts = [texts.n_words, texts.word_chars, texts.n_symbols, texts.n_dup_lines, texts.n_repeat_words]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in counts),
             pa.array(failed), pa.array(kept), pa.array(reason, pa.string())],
            [c.split()[0] for c in SCHEMA.split(", ")])

    return tokens.map_batches(documents.select("doc_id", "text"), judge, SCHEMA)


def keep_good(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``documents`` that pass all rules, with all their columns, without a shuffle."""
    order = rule_order(documents, sample_rows)

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts(batch.column("text"))
        rows = np.flatnonzero(~base_failed(texts))
        by_name = {rule.name: rule for rule in RULES}
        for name in order:
            rows = rows[~by_name[name].fails(texts, rows)]
        return batch.take(pa.array(rows))

    return tokens.map_batches(documents, keep, documents.schema)
