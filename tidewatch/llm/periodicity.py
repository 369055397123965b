"""Find stretches of a text that repeat one short phrase over and over, and keep the phrase once.

A run is a stretch of words that repeats with a period of q words, the smallest
that fits, over at least ``REPEATS`` periods and ``SHORTEST`` words, and that no
neighbouring word extends. Every run of period p holds one of the words 2p apart,
counted from the start of the table slice, among its first 2p words. So for each
p these grid words are compared with the word p further on, and where enough
words agree from there, a run is measured in both directions.

How far two positions agree is answered by a difference cover. Of every
``PERIOD`` positions only those in ``COVER`` are sorted by the words from there
on. Two positions reach sorted ones together after a few steps, which are compared
word by word; the rest is the smallest common length between the two places in
sorted order, looked up in a sparse table.

Documents lie one behind the other, each with an end mark of its own, so no run
crosses from one into the next and all of them are searched at once.

Edge cases: a NULL text has no words; texts too short for a run stay as they are,
joined by single spaces; repeated rows are treated alike; an empty table gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Periods that a run covers at least.
REPEATS = 4
#: Words of the shortest run.
SHORTEST = 6
#: Every distance is the difference of two positions in COVER, modulo PERIOD.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Words searched at once, whole texts at a time.
WORDS_AT_ONCE = 1 << 19

_COVERED = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
#: Steps from positions with these remainders until both are in the cover.
_STEPS = np.array([[np.flatnonzero(_COVERED[i : i + PERIOD] & _COVERED[j : j + PERIOD])[0] for j in range(PERIOD)] for i in range(PERIOD)])


def _numbered(*keys: np.ndarray) -> np.ndarray:
    """Equal combinations of keys get equal numbers, from 0 in sorted order."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        ordered = key[order]
        new[1:] |= ordered[1:] != ordered[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


class CommonExtension:
    """Answers how many words agree from two positions on. The last word must occur once."""

    def __init__(self, words: np.ndarray):
        self.words = np.r_[words, np.full(2 * PERIOD, -1)]  # what follows the end is never reached by two positions
        columns = len(words) // PERIOD + 1
        at = (np.arange(columns) * PERIOD + np.array(COVER)[:, None]).ravel()
        bits = int(self.words.max() + 1).bit_length()
        padded = np.r_[self.words, np.full(PERIOD, -1)] + 1
        keys = []
        for i in range(0, PERIOD, 63 // bits):  # several words in one integer
            key = np.zeros(len(at), np.int64)
            for k in range(i, min(i + 63 // bits, PERIOD)):
                key = (key << bits) | padded[np.minimum(at + k, len(padded) - 1)]
            keys.append(key)
        ranks, width = [_numbered(*keys)], 1
        while ranks[-1].max() + 1 < len(at) and width < columns:
            rank = ranks[-1].reshape(len(COVER), columns)
            later = np.full_like(rank, -1)
            later[:, :-width] = rank[:, width:]
            ranks.append(_numbered(rank.ravel(), later.ravel()))
            width *= 2
        self.row = np.full(PERIOD, -1)
        self.row[list(COVER)] = np.arange(len(COVER))
        order = np.argsort(ranks[-1], kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.place = place.reshape(len(COVER), columns)
        self.table = [self._neighbours(order, ranks, columns).astype(np.int32)]
        while (step := 1 << (len(self.table) - 1)) < len(self.table[-1]):
            self.table.append(np.minimum(self.table[-1][:-step], self.table[-1][step:]))

    def _neighbours(self, order: np.ndarray, ranks: list[np.ndarray], columns: int) -> np.ndarray:
        """How many words each sorted position shares with the next one."""
        (row_a, a), (row_b, b) = np.divmod(order[:-1], columns), np.divmod(order[1:], columns)
        blocks = np.zeros(len(a), np.int64)
        for k in range(len(ranks) - 1, -1, -1):
            rank, inside = ranks[k].reshape(-1, columns), (a < columns) & (b < columns)
            same = inside & (rank[row_a, np.minimum(a, columns - 1)] == rank[row_b, np.minimum(b, columns - 1)])
            for x in (a, b, blocks):
                x += same << k
        cover = np.array(COVER)
        return blocks * PERIOD + self._first_words(a * PERIOD + cover[row_a], b * PERIOD + cover[row_b])

    def _first_words(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words from i and j on, up to PERIOD - 1."""
        same, count, last = np.ones(len(i), bool), np.zeros(len(i), np.int64), len(self.words) - 1
        for k in range(PERIOD - 1):
            same = same & (self.words[np.minimum(i + k, last)] == self.words[np.minimum(j + k, last)])
            if not same.any():
                break
            count += same
        return count

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words from i on and from j on, for different positions."""
        steps = _STEPS[i % PERIOD, j % PERIOD]
        found = self._first_words(i, j)
        far = np.flatnonzero(found >= steps)
        a, b = i[far] + steps[far], j[far] + steps[far]
        a, b = (self.place[self.row[x % PERIOD], x // PERIOD] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        shared = np.empty(len(far), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            shared[at] = np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k)])
        found[far] = steps[far] + shared
        return found


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, start, length and period of all runs, ordered so; ``words`` are numbers, ``sizes`` words per document."""
    order = np.argsort(-sizes, kind="stable")  # long documents first: a period is looked for in a prefix
    order = order[sizes[order] >= SHORTEST]
    none = np.empty(0, np.int64)
    if not len(order):
        return none, none, none, none
    first = np.cumsum(sizes) - sizes
    starts = np.r_[0, np.cumsum(sizes[order] + 1)]
    laid = np.empty(starts[-1], np.int64)
    own = np.repeat(np.arange(len(order)), sizes[order])
    inside = np.arange(len(own)) - np.repeat(np.cumsum(sizes[order]) - sizes[order], sizes[order])
    laid[starts[own] + inside] = words[first[order][own] + inside]
    laid[starts[1:] - 1] = words.max() + 1 + np.arange(len(order))

    found_at, found_period = [], []
    for p in range(1, int(sizes[order[0]]) // REPEATS + 1):
        end = starts[np.searchsorted(-sizes[order], -max(SHORTEST, REPEATS * p), "right")]
        near, far = laid[0 : end - p : 2 * p], laid[p : end : 2 * p]
        at = np.flatnonzero(near == far) * 2 * p
        if len(at):
            found_at.append(at)
            found_period.append(np.full(len(at), p))
    if not found_at:
        return none, none, none, none
    at, period = np.concatenate(found_at), np.concatenate(found_period)
    shortest = np.maximum(SHORTEST, REPEATS * period)

    common = CommonExtension(laid)
    ahead = common(at, at + period)
    enough = ahead > shortest - 3 * period
    at, period, shortest, ahead = at[enough], period[enough], shortest[enough], ahead[enough]
    # The first word from which on all words up to the grid word agree with those one period later.
    low, high = np.maximum(at - 2 * period, 0), at.copy()
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        reached = common(middle, middle + period[open_]) >= at[open_] - middle
        high[open_[reached]] = middle[reached]
        low[open_[~reached]] = middle[~reached] + 1
    until = at + period + ahead
    runs = (until - low >= shortest) & (at - low < 2 * period)
    low, until, period = low[runs], until[runs], period[runs]
    _, once = np.unique(low * (len(laid) + 1) + until, return_index=True)  # the first, so with the smallest period
    low, until, period = low[once], until[once], period[once]
    owner = np.searchsorted(starts, low, "right") - 1
    result = np.stack([order[owner], low - starts[owner], until - low, period])
    return tuple(result[:, np.lexsort((period, result[1], result[0]))])


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts and how many each text has."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    return words.filter(pa.array(real)), np.bincount(owner[real], minlength=len(texts))


def _collapsed(words: pa.Array, sizes: np.ndarray) -> pa.StructArray:
    """Number of words, runs and the text without repeats for neighbouring texts."""
    numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    document, start, length, period = find_runs(numbers, sizes)
    first = np.cumsum(sizes) - sizes
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, first[document] + start + period, 1)
    np.add.at(edges, first[document] + start + length, -1)
    kept = np.cumsum(edges[:-1]) == 0
    ends = np.r_[0, np.cumsum(kept)][np.r_[0, np.cumsum(sizes)]]
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(kept))), " ")
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
    cuts = np.searchsorted(document, np.arange(len(sizes) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(sizes), pa.ListArray.from_arrays(pa.array(cuts), runs), text], ["n_words", "runs", "text"])


def collapse_runs(text: Column) -> Column:
    """struct(n_words, runs, text): the runs of a text column and its words without what runs repeat."""

    @F.arrow_udf("n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words, sizes = _split(texts)
            ends, done, at = np.cumsum(sizes), 0, 0
            parts = []
            while at < len(sizes):
                until = max(at + 1, int(np.searchsorted(ends, done + WORDS_AT_ONCE, "right")))
                parts.append(_collapsed(words.slice(done, int(ends[until - 1]) - done), sizes[at:until]))
                at, done = until, int(ends[until - 1])
            yield pa.concat_arrays(parts)

    return run(text)
