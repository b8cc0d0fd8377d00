"""Conversations as training texts of bounded length, with a mask of what to learn, and back.

A window holds the system turn, a few earlier turns for context, and as many
new turns as its budget of tokens allows.  Only the assistant's new turns are
learned, so each of its texts is learned once however often it is repeated.
Turns are marked by control strings; texts that contain such strings are
escaped, so that reading the windows gives every conversation back.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import accumulate, batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricescope.llm.packing import encode
from pricescope.session import ship_package

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that the marks of a turn take.
MARK_TOKENS = 4
BUDGET_TOKENS = 2048
#: Earlier turns that a window repeats, and the share of its budget that they may take.
HISTORY_TURNS, HISTORY_SHARE = 4, 0.25
#: Turn numbers that one task handles: a longer conversation is split into such stretches.
STRETCH = 1000

Turn = tuple[str, str, int]  # role, text, tokens
WINDOWS = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("n_repeated", pa.int64()),
                     ("n_tokens", pa.int64()), ("learned", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
WINDOWS_DDL = ("conv_id long, stretch long, window long, text string, n_repeated long, n_tokens long, "
               "learned array<struct<start:long,end:long>>")


def escape(text: str) -> str:
    """Breaks up every ``<|`` by a backslash; one that is broken up already gets one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", r"\\").replace("\n", r"\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def choose_spans(tokens: list[int], first: int, system: int, system_at: int, budget: int) -> Iterator[tuple[int, int, int]]:
    """Windows over turns of ``tokens`` each, as (first repeated turn, first new turn, end).

    The turns before ``first`` are history.  Windows after the turn
    ``system_at`` also hold ``system`` tokens.  A new turn that leaves no room
    for history goes without, and one that exceeds the budget is alone."""
    sums, new = [0, *accumulate(tokens)], first
    while new < len(tokens):
        room = budget - (system if new > system_at else 0)
        within_share = bisect_left(sums, sums[new] - int(HISTORY_SHARE * budget))
        beside_next = bisect_left(sums, sums[new + 1] - room)
        repeated = min(new, max(0, new - HISTORY_TURNS, within_share, beside_next))
        end = max(new + 1, bisect_right(sums, sums[repeated] + room) - 1)
        yield repeated, new, end
        new = end


def write_window(context: list[Turn], turns: list[Turn]) -> tuple[str, int, int, list[dict[str, int]]]:
    """The text of a window, its repeated turns, its tokens, and the spans of the assistant's new texts in code points."""
    parts, learned, at = [], [], 0
    for number, (role, text, _) in enumerate([*context, *turns]):
        head, body = f"{BEGIN}{_role_line(role)}\n", escape(text)
        if role == "assistant" and number >= len(context):
            learned.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), len(context), sum(t[2] for t in (*context, *turns)), learned


def _windows(turns: Iterable[tuple[int, Turn]], budget: int) -> Iterator[tuple]:
    """The windows of a stretch, from its turns in order: an earlier system turn (kind 0), earlier turns (1), its own (2)."""
    system: list[Turn] = []
    history: list[Turn] = []
    number = 0
    for kind, run in groupby(turns, key=lambda turn: turn[0]):
        for block in batched((turn for _, turn in run), STRETCH):
            known = [*history, *block]
            if kind == 0:
                system = [block[0]]
                continue
            if kind == 2:
                system_at = -1 if system else next((i for i, turn in enumerate(known) if turn[0] == "system"), len(known))
                system = system or [*known[system_at:system_at + 1]]
                for repeated, new, end in choose_spans([t[2] for t in known], len(history), sum(t[2] for t in system), system_at, budget):
                    retained = system if new > system_at else []
                    context = [*retained, *(turn for turn in known[repeated:new] if turn not in retained)]
                    yield number, *write_window(context, known[new:end])
                    number += 1
            history = known[-HISTORY_TURNS:]


def format_windows(conversations: DataFrame, tokenizer_folder: str, budget: int = BUDGET_TOKENS) -> DataFrame:
    """Training windows of ``conversations`` (conv_id, turn, role, text; other columns are ignored).

    Returns conv_id, stretch and window (together their order), text, n_repeated
    (its leading turns that are there for context only), n_tokens, and learned
    (spans of the text to learn, in code points).  Turns are ordered by number
    (null first), then role and text.  Null roles and texts are empty.  The
    first system turn is repeated in all later windows.  A turn longer than the
    budget is kept whole, in a window that exceeds it.
    """
    ship_package(conversations.sparkSession)
    stretch = F.floor(F.coalesce("turn", F.lit(0)) / STRETCH).cast("long")
    turns = conversations.select("conv_id", stretch.alias("stretch"), F.lit(2).alias("kind"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    before = turns.where(F.pmod("turn", F.lit(STRETCH)) >= STRETCH - HISTORY_TURNS).withColumns({"stretch": F.col("stretch") + 1, "kind": F.lit(1)})
    first = turns.where("role = 'system'").groupBy("conv_id").agg(F.min(F.struct("stretch", "turn", "role", "text")).alias("first"))
    reached = turns.select("conv_id", "stretch").distinct()
    system = (reached.join(first, "conv_id").where("stretch > first.stretch")
              .select("conv_id", "stretch", F.lit(0).alias("kind"), "first.turn", "first.role", "first.text"))
    before = before.join(reached, ["conv_id", "stretch"], "left_semi")
    parts = turns.unionByName(before).unionByName(system)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "stretch", "kind", "role", "text"))))
        found, held = [], 0
        for (conv_id, number), own in groupby(rows, key=lambda row: row[:2]):
            counted = ((kind, (role, text, len(encode(text, tokenizer_folder)) + MARK_TOKENS)) for *_, kind, role, text in own)
            for window in _windows(counted, budget):
                found.append((conv_id, number, *window))
                held += len(window[1])
                if held > 1 << 22:
                    yield _batch(found, WINDOWS)
                    found, held = [], 0
        yield _batch(found, WINDOWS)

    ordered = parts.repartition("conv_id", "stretch").sortWithinPartitions("conv_id", "stretch", "kind", "turn", "role", "text")
    return ordered.mapInArrow(run, WINDOWS_DDL)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def read_window(text: str, n_repeated: int) -> list[tuple[str, str]]:
    """The role and text of each new turn of a window."""
    turns = [turn.partition("\n") for turn in text.removeprefix(BEGIN).removesuffix(END).split(END + BEGIN)]
    return [(_role_of(role), unescape(body)) for role, _, body in turns[n_repeated:]]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows hold of each conversation, to compare with its source.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text and line
    break of each turn), loss_chars and loss_sha256 (of all texts to learn, end
    to end), formatted_chars and n_windows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "text", "n_repeated", "learned"))))
        found = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            n_turns, loss_chars, chars, n_windows, turns, loss = 0, 0, 0, 0, sha256(), sha256()
            for _, text, n_repeated, learned in own:
                n_windows, chars = n_windows + 1, chars + len(text)
                for role, body in read_window(text, n_repeated):
                    n_turns += 1
                    turns.update(f"{role}\n{body}\n".encode())
                for span in learned:
                    body = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(body)
                    loss.update(body.encode())
            found.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, n_windows))
            if len(found) == 10_000:
                yield _batch(found, schema)
                found = []
        yield _batch(found, schema)

    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "window")
    return ordered.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long")
