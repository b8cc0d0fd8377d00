"""Removal of repeated and nearly repeated lines across all documents.

A line is its set of distinct words.  The exact set-similarity join orders
words by rarity, so two similar lines must share one of their first, rarest
words; word positions, set sizes and a bitmap of the words rule out nearly all
of the other pairs that do, and the rest compare whole sets.

One match is enough to remove a line.  So each line first meets only the
earlier line whose bitmap is most like its own, and only the lines that this
leaves open meet all their candidates.

Tasks find the words of their documents on Arrow batches with NumPy; Spark
counts, joins and removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricescope.llm import tokens
from pricescope.session import ship_package

#: Words are counted by hash in this many slots; the counts only order the words.
SLOTS = 1 << 18
#: Up to this many first words (some 60 MB) are sent to all tasks to find candidates; more are joined by a shuffle.
BROADCAST_WORDS = 1_000_000
#: Up to this many line numbers and documents (some 60 MB) are sent to all tasks; more are joined by a shuffle.
BROADCAST_NUMBERS = 8_000_000
#: Sets of this many words or more have a bitmap of 128 bits instead of 64.
LONG_SET = 48


def split_words(text: Column) -> Column:
    """The words of a text between ASCII white space, with an empty one for each further space in a row."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(text, " ")  # a single character needs no regular expression


def rarity(documents: DataFrame) -> np.ndarray:
    """A level for each slot of word hashes; words in higher levels are commoner."""
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            for part in tokens.slices(batch):
                slots = tokens.words(*tokens.text_bytes(part.column("text"))).hashes % np.uint64(SLOTS)
                times += np.bincount(slots.astype(np.int64), minlength=SLOTS)
        seen = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(times[seen])], ["slot", "times"])

    counts = documents.select("text").mapInArrow(count, "slot int, times long").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    levels = np.zeros(SLOTS, dtype=np.uint64)
    levels[counts.column("slot").to_numpy()] = np.floor(4 * np.log2(counts.column("times").to_numpy())).astype(np.uint64)
    return levels


class LineSets:
    """The word sets of all lines of some texts that have a word.

    ``words`` holds the distinct words of one line after the other, rarest
    first, as 8 bits of level over 56 bits of hash; ``starts`` and ``sizes``
    tell the lines apart, ``texts`` and ``numbers`` name a line's text and its
    number there, and ``chars`` counts its characters.
    """

    def __init__(self, column: pa.Array, levels: np.ndarray):
        data, offsets = tokens.text_bytes(column)
        breaks = np.flatnonzero(data == ord("\n"))
        text = np.concatenate([np.arange(len(column)), np.searchsorted(offsets, breaks, side="right") - 1])
        begins = np.concatenate([offsets[:-1], breaks + 1])
        order = np.lexsort((begins, text))
        text, begins = text[order], begins[order]
        ends = np.concatenate([begins[1:], offsets[-1:]])
        found = tokens.words(data, np.concatenate([begins, offsets[-1:]]))
        line = np.repeat(np.arange(len(begins)), found.counts())
        words = levels[found.hashes % np.uint64(len(levels))] << np.uint64(56) | found.hashes >> np.uint64(8)
        order = np.lexsort((words, line))
        line, words = line[order], words[order]
        new = np.ones(len(line), dtype=bool)
        new[1:] = (line[1:] != line[:-1]) | (words[1:] != words[:-1])
        line, self.words = line[new], words[new]
        lines, self.starts, self.sizes = np.unique(line, return_index=True, return_counts=True)
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        first_line = np.searchsorted(text, np.arange(len(column)))
        last = np.append(text[1:] != text[:-1], True)[lines]  # no line break follows
        self.texts, self.numbers = text[lines], (lines - first_line[text[lines]]).astype(np.int32)
        self.chars = before[ends[lines]] - before[begins[lines]] - ~last

    def total(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """``operation`` over the values of each line's words."""
        return operation.reduceat(values, self.starts) if len(self.starts) else values[:0]

    def first_words(self, counts: np.ndarray) -> np.ndarray:
        """Whether a word is among the first ``counts`` of its line."""
        return np.arange(len(self.words)) - np.repeat(self.starts, self.sizes) < np.repeat(counts, self.sizes)


def bitmaps(sets: LineSets) -> tuple[np.ndarray, np.ndarray]:
    """Two words of bits per line, each the parity of the words that hash to it.  Short sets use the first only.

    Two sets differ in at least as many words as their bitmaps do in bits."""
    bit, upper = np.uint64(1) << (sets.words & np.uint64(63)), (sets.words & np.uint64(64)) > 0
    low, high = (sets.total(np.bitwise_xor, np.where(half, bit, np.uint64(0))) for half in (~upper, upper))
    short = sets.sizes < LONG_SET
    return np.where(short, low ^ high, low).view(np.int64), np.where(short, np.uint64(0), high).view(np.int64)


def broadcast_small(places: DataFrame, numbers: str) -> DataFrame:
    """``places``, a document's line ``numbers`` per row, to be sent to all tasks if that is little."""
    held = places.agg(F.sum(F.size(numbers) + 8)).first()[0] or 0
    return F.broadcast(places) if held <= BROADCAST_NUMBERS else places


def similar_enough(both: Column, sizes: Column, percent: int) -> Column:
    return 100 * both >= percent * (sizes - both)


def remove_repeated_lines(documents: DataFrame, percent: int = 80, least_words: int = 5, least_chars: int = 40) -> DataFrame:
    """``documents`` without lines that repeat an earlier line, in the order of doc_id and line.

    A line repeats another when the Jaccard similarity of their word sets is
    ``percent`` or more.  Lines with fewer than ``least_words`` distinct words
    and ``least_chars`` characters (braces, bullets, short answers) always stay;
    text without spaces is one long word.  All columns are kept, and
    ``removed_lines``, which replaces a column of that name, counts the lines a
    document lost.  Null texts and rows
    without a doc_id are returned as they are.  Rows with the same doc_id that
    hold equal lines at the same place count as one document.
    """
    named = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    shared = documents.sparkSession.sparkContext.broadcast(rarity(named))
    id_type = named.schema["doc_id"].dataType.simpleString()

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Each line that can repeat another: its place, two hashes of its set, and what candidates are judged by."""
        sets = LineSets(batch.column("text"), shared.value)
        counts = sets.sizes * (100 - percent) // 100 + 1
        first = (sets.words[sets.first_words(counts)] >> np.uint64(7) & np.uint64(0x7FFFFFFF)).astype(np.int32)
        keys = [sets.total(np.add, tokens.mix(w)).view(np.int64) for w in (sets.words, ~sets.words)]
        prefix = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(first))
        columns = [batch.column("doc_id").take(pa.array(sets.texts)), sets.numbers, *keys, sets.sizes, *bitmaps(sets), prefix]
        found = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                           ["doc_id", "line_no", "key1", "key2", "n", "low", "high", "prefix"])
        return found.filter(pa.array((sets.sizes >= least_words) | (sets.chars >= least_chars)))

    sets = tokens.map_batches(named, describe, f"doc_id {id_type}, line_no int, key1 long, key2 long, n long, low long, high long, prefix array<int>")
    # Equal sets count once, at their first line.
    firsts = (sets.groupBy("key1", "key2").agg(F.min(F.struct("doc_id", "line_no", "n", "low", "high", "prefix")).alias("line"))
              .select("line.*").checkpoint())

    def entries(lines: DataFrame) -> DataFrame:
        return lines.select(F.struct("doc_id", "line_no").alias("line"), "n", "low", "high", F.posexplode("prefix").alias("at", "word"))

    def candidates(late: DataFrame, early: DataFrame) -> DataFrame:
        """Pairs of lines (late, early) at each first word they share, if they can still be similar enough."""
        a, b = late.alias("a"), early.alias("b")
        at_most = "(least(a.n - a.at, b.n - b.at) + least(a.at, b.at))"
        differ = (f"if(least(a.n, b.n) >= {LONG_SET}, bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high), "
                  "bit_count(a.low ^ a.high ^ b.low ^ b.high))")
        return a.join(b, F.expr(
            f"a.word = b.word and 100 * a.n >= {percent} * b.n and 100 * b.n >= {percent} * a.n "
            f"and {100 + percent} * {differ} <= {100 - percent} * (a.n + b.n) "
            f"and {100 + percent} * {at_most} >= {percent} * (a.n + b.n) and b.line < a.line")).select(
                F.col("a.line").alias("late"), F.col("b.line").alias("early"), F.expr(differ).alias("differ"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The later lines (late) of those pairs whose whole word sets are similar enough."""
        needed = (pairs.select(F.explode(F.array("early", "late")).alias("line")).groupBy("line.doc_id")
                  .agg(F.collect_set("line.line_no").alias("numbers")).checkpoint())

        def whole_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = LineSets(batch.column("text"), shared.value)
            numbers = batch.column("numbers")
            wanted_text = np.repeat(np.arange(len(numbers)), numbers.value_lengths().to_numpy(zero_copy_only=False))
            wanted = np.isin(sets.texts << 32 | sets.numbers, wanted_text << 32 | numbers.flatten().to_numpy())
            words = sets.words[np.repeat(wanted, sets.sizes)].view(np.int64)
            ends = pa.array(np.concatenate([[0], np.cumsum(sets.sizes[wanted])]), pa.int32())
            return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(sets.texts[wanted])), pa.array(sets.numbers[wanted]),
                                               pa.ListArray.from_arrays(ends, pa.array(words))], ["doc_id", "line_no", "words"])

        whole = tokens.map_batches(named.join(broadcast_small(needed, "numbers"), "doc_id"), whole_sets, f"doc_id {id_type}, line_no int, words array<long>").select(
            F.struct("doc_id", "line_no").alias("line"), "words").checkpoint()
        for end in ("early", "late"):
            pairs = pairs.join(whole.select(F.col("line").alias(end), F.col("words").alias(f"{end}_words")), end)
        both, sizes = F.size(F.array_intersect("early_words", "late_words")), F.size("early_words") + F.size("late_words")
        return pairs.where(similar_enough(both, sizes, percent)).select("late").distinct().checkpoint()

    # The likeliest earlier line: the fewest bits that differ.
    best = (candidates(entries(firsts), entries(firsts)).groupBy("late").agg(F.min(F.struct("differ", "early")).alias("likeliest"))
            .select("late", F.col("likeliest.early").alias("early")).checkpoint())
    matched = confirmed(best)
    place = F.struct("doc_id", "line_no")
    unsettled = best.join(matched, "late", "left_anti").select("late.*")
    open_words = entries(firsts.join(unsettled, ["doc_id", "line_no"], "left_semi")).checkpoint()
    if open_words.count() <= BROADCAST_WORDS:
        open_words = F.broadcast(open_words)
    others = candidates(open_words, entries(firsts)).select("late", "early").distinct().join(best, ["late", "early"], "left_anti").checkpoint()
    repeated = matched.union(confirmed(others))
    stay = (firsts.select("doc_id", "line_no", place.alias("late")).join(repeated, "late", "left_anti")
            .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_stay")).checkpoint())

    text, named_row = F.col("row.text"), F.col("row.doc_id").isNotNull() & F.col("row.text").isNotNull()
    lines = F.split(text, "\n")

    def short(line: Column) -> Column:
        n_words = F.size(F.array_remove(F.array_distinct(split_words(line)), ""))
        return F.when(F.length(line) < least_chars, n_words < least_words).otherwise(~line.rlike(r"[^\x20\x09-\x0D]"))

    kept = F.filter(lines, lambda line, at: F.array_contains(F.coalesce("_stay", F.array().cast("array<int>")), at) | short(line))
    decided = (documents.select(F.struct("*").alias("row")).join(broadcast_small(stay, "_stay"), F.col("row.doc_id") == F.col("_doc"), "left")
               .withColumn("_kept", F.when(named_row, kept)))
    removed = F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).alias("removed_lines")
    cleaned = F.coalesce(F.array_join("_kept", "\n"), text).alias("text")
    columns = [cleaned if c == "text" else F.col("row")[c].alias(c) for c in documents.columns if c != "removed_lines"]
    return decided.select(*columns, removed)
