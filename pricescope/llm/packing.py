"""Packing of tokenised documents into training sequences of bounded length.

Documents keep their order.  A dynamic programme over the places where a
sequence may end (after a document, after a sentence, or inside a long
sentence) picks the cuts with the least padding plus penalties for cut texts.
A monotone queue holds the best earlier cuts within reach, so the work is
linear in the number of places.
"""

from __future__ import annotations

import base64
import functools
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pricescope.llm import tokens
from pricescope.session import ship_package

SEQUENCE_TOKENS = 2048
#: Cost, in tokens of padding, of ending a sequence inside a document after a sentence, and inside a sentence.
SENTENCE_CUT, WORD_CUT = 4, 24
#: Long sentences may be cut this often.
WORD_CUT_EVERY = 32
#: Cuts are chosen over this many tokens at a time; the last sequence stays open and goes on with what follows.
BLOCK_TOKENS = 1 << 20
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_tokens long")

#: Strings that the vocabulary holds as one token beside its merged bytes.
ADDED = {"<|endoftext|>": 50256}
#: How this vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def vocabulary(folder: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of ``byte_bpe_50k.tiktoken`` in ``folder``, and for each id whether it ends a sentence.

    The ids are those of ``byte_bpe_50k.json``, found several times faster.
    """
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    ends = np.zeros(max(*ranks.values(), *ADDED.values()) + 1, dtype=bool)
    for word, rank in ranks.items():
        ends[rank] = word.endswith((b".", b"!", b"?")) or b"\n" in word
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED), ends


@functools.cache
def _patient_encoder(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(text: str, folder: str) -> list[int]:
    """The ids of ``text`` in the vocabulary in ``folder``."""
    try:
        return vocabulary(folder)[0].encode(text, allowed_special="all")
    except ValueError:  # very long white space exceeds what the fast encoder's pattern can search
        return _patient_encoder(folder).encode(text, add_special_tokens=False).ids


def choose_cuts(places: np.ndarray, costs: np.ndarray, limit: int) -> list[int]:
    """Ends of sequences of at most ``limit`` tokens that cover ``places[-1]`` tokens at the least cost.

    ``places`` are rising positions at most ``limit`` apart, the last one the
    end; a sequence costs its padding plus the cost of the place it ends at.
    """
    reach = deque([(0, 0, -1)])  # (cost up to here + position, position, place number), costs rising
    came = []
    for number, (place, cost) in enumerate(zip(places.tolist(), costs.tolist())):
        while reach[0][1] < place - limit:
            reach.popleft()
        came.append(reach[0][2])
        total = reach[0][0] + limit + cost  # the position cancels out
        while reach and reach[-1][0] >= total:
            reach.pop()
        reach.append((total, place, number))
    cuts, at = [], len(came) - 1
    while at >= 0:
        cuts.append(int(places[at]))
        at = came[at]
    return cuts[::-1]


def cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a sequence may end in a run of tokens, and the cost of ending there."""
    sentences = np.flatnonzero(ends_sentence[ids]) + 1
    words = np.arange(WORD_CUT_EVERY, len(ids), WORD_CUT_EVERY)
    cost = np.full(len(ids) + 1, -1, dtype=np.int64)
    for places, price in ((words, WORD_CUT), (sentences, SENTENCE_CUT), (doc_ends, 0)):
        cost[places] = price
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


class Packer:
    """Packs a stream of documents; ``first_id`` is the number of its first sequence."""

    def __init__(self, ends_sentence: np.ndarray, first_id: int, limit: int):
        self.ends_sentence, self.sequence, self.limit = ends_sentence, first_id, limit
        self.waiting: list[tuple[int | None, np.ndarray, int]] = []  # document, all its ids, ids already placed
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, ids, 0))
        self.tokens += len(ids)

    def pack(self, last: bool) -> list[tuple]:
        """Rows of the pieces whose sequences are settled: all of them at the end, else all but the last sequence."""
        if not self.waiting:
            return []
        ids = np.concatenate([ids[done:] for _, ids, done in self.waiting])
        doc_ends = np.cumsum([len(ids) - done for _, ids, done in self.waiting])
        cuts = choose_cuts(*cut_places(ids, doc_ends, self.ends_sentence), self.limit)
        cuts = cuts if last else cuts[:-1]
        rows, at, number, (doc_id, own, done) = [], 0, 0, self.waiting[0]
        for cut in cuts:
            begin = at
            while at < cut:
                take = min(len(own) - done, cut - at)
                piece = zlib.crc32(own[done:done + take])
                rows.append((doc_id, done, take, piece, len(own), self.sequence, at - begin, cut - begin))
                at, done = at + take, done + take
                if done == len(own) and number + 1 < len(self.waiting):
                    number += 1
                    doc_id, own, done = self.waiting[number]
            self.sequence += 1
        self.waiting = [] if last else [(doc_id, own, done), *self.waiting[number + 1:]]
        self.tokens -= at
        return rows


def pack_documents(documents: DataFrame, tokenizer_folder: str, end_id: int = 1,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Packs the texts of ``documents`` (doc_id, text; other columns are ignored) into sequences.

    Returns one row per piece: the document's ids ``start`` to ``start +
    length`` lie in sequence ``sequence_id`` from ``offset`` on.  Each
    document ends with ``end_id``; a null or empty text is that id alone.
    Repeated rows and null ids are packed row by row.  Sequences are made
    within input partitions, which are packed side by side.
    """
    ship_package(documents.sparkSession)
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, ends_sentence = vocabulary(tokenizer_folder)
        packer = Packer(ends_sentence, TaskContext.get().partitionId() << 33, sequence_tokens)
        for batch in batches:
            for part in tokens.slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = encode(text or "", tokenizer_folder)
                    packer.add(doc_id, np.array([*ids, end_id], dtype="<u4"))
                    if packer.tokens >= BLOCK_TOKENS:
                        yield batch_of(packer.pack(last=False))
        yield batch_of(packer.pack(last=True))

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)
