"""Word sets of lines, found on whole batches, against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from pricescope.llm import repeated_lines

TEXTS = ["", "one two two\n\nthree é\n", None, "\n", "a", "\n\n x\ty \n長い 段落", "last\nline " * 3]


@pytest.mark.parametrize("texts", [TEXTS, TEXTS[::-1], [None], [""], []])
def test_line_sets_equal_plain_python(texts):
    found = repeated_lines.LineSets(pa.array(texts, pa.string()), np.zeros(8, dtype=np.uint64))
    expected = [(i, j, len(set(words)), len(line)) for i, text in enumerate(texts) for j, line in enumerate((text or "").split("\n"))
                if (words := re.findall(r"[^\x20\x09-\x0D]+", line))]
    assert list(zip(found.texts.tolist(), found.numbers.tolist(), found.sizes.tolist(), found.chars.tolist())) == expected


def test_bitmaps_never_differ_by_more_than_the_sets():
    draw = np.random.default_rng(1)
    lines = [{f"w{x}" for x in draw.integers(0, 120, size)} for size in draw.integers(1, 150, 60)]
    sets = repeated_lines.LineSets(pa.array([" ".join(sorted(line)) for line in lines]), np.zeros(8, dtype=np.uint64))
    low, high = repeated_lines.bitmaps(sets)
    for i, a in enumerate(lines):
        for j, b in enumerate(lines):
            if min(len(a), len(b)) >= repeated_lines.LONG_SET:
                bits = [low[i] ^ low[j], high[i] ^ high[j]]
            else:
                bits = [low[i] ^ high[i] ^ low[j] ^ high[j]]
            assert sum((int(x) % (1 << 64)).bit_count() for x in bits) <= len(a ^ b)
