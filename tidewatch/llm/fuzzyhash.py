"""Context-triggered piecewise hashing: fingerprints that show how alike two texts are.

A rolling hash over seven bytes cuts a text wherever it ends in a given
pattern, so an edit moves only the cuts around it. Each piece becomes one sign.
The block size, a power of two that grows with the text, sets the average
length of a piece; a fingerprint holds the signs at that size and at twice the
size. Two fingerprints are compared by edit distance at a size both have, and
have nothing in common otherwise.

Edge cases: NULL counts as empty; empty texts equal each other and are unlike
all others; a text of one repeated pattern keeps three of its equal signs. Where
more than ``MAX_SIGNS`` remain, the block size is doubled until the whole text fits.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that decide about a cut.
WINDOW = 7
#: Pieces aimed at: the block size is the smallest that gives about this many or fewer.
AIM = 64
MIN_BLOCK = 4
MAX_SIGNS = 256
SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _rolling(data: np.ndarray) -> np.ndarray:
    """A mixed hash of the last WINDOW bytes at every position."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint32), data.astype(np.uint32)])
    total = np.zeros(len(data), np.uint32)
    for i in range(WINDOW):
        total *= np.uint32(0x01000193)
        total += padded[i : i + len(data)]
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x2C1B3C6D)
    return total ^ (total >> np.uint32(13))


def _signs(data: bytes, ends: np.ndarray) -> str:
    """One sign for each piece, at most three equal ones in a row."""
    ends = ends.tolist()
    if data and (not ends or ends[-1] < len(data)):
        ends.append(len(data))
    out = ""
    for start, end in zip([0, *ends], ends):
        sign = SIGNS[crc32(data[start:end]) & 63]
        if out[-3:] != sign * 3:
            out += sign
    return out


def digest(text: str | None) -> str:
    """The fingerprint ``block:signs:signs at twice the block`` of a whole text."""
    data = (text or "").encode("utf-8", "replace")
    block = MIN_BLOCK
    while block * AIM < len(data):
        block *= 2
    cuts = []  # where a piece may end at this or a larger block size, with the hash there
    for i in range(0, len(data), 1 << 20):  # long texts in parts, each with the bytes before it
        begin = max(0, i - WINDOW + 1)
        rolled = _rolling(np.frombuffer(data, np.uint8, min(len(data), i + (1 << 20)) - begin, begin))[i - begin :]
        at = np.flatnonzero((rolled & np.uint32(block - 1)) == block - 1)
        cuts.append(np.stack([at + i + 1, rolled[at]]))
    ends, hashes = np.concatenate(cuts, axis=1) if cuts else np.zeros((2, 0), int)
    pieces = lambda size: _signs(data, ends[hashes & (size - 1) == size - 1])
    signs, larger = pieces(block), pieces(2 * block)
    while len(signs) > MAX_SIGNS:
        block *= 2
        signs, larger = larger, pieces(2 * block)
    return f"{block}:{signs}:{larger}"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(digest)

    return run(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal)."""
    part = lambda c, i: F.split_part(c, F.lit(":"), F.lit(i))
    size_a, size_b = part(a, 1).cast("long"), part(b, 1).cast("long")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.char_length(x), F.char_length(y))
        return F.when(longest == 0, 0.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when(a == b, 1.0)
        .when(size_a == size_b, F.greatest(alike(part(a, 2), part(b, 2)), alike(part(a, 3), part(b, 3))))
        .when(size_a == 2 * size_b, alike(part(a, 2), part(b, 3)))
        .when(size_b == 2 * size_a, alike(part(a, 3), part(b, 2)))
        .otherwise(0.0)
    )
