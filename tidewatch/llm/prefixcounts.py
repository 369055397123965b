"""Token counts of every prefix of a text, so that lengths and cuts need no second encoding.

The last token of a prefix follows from shorter prefixes: it is the one token
ending there that the encoder would put after the last token of what lies before
it. One pass over a piece of text thus gives the exact count at each of its
characters. Pieces recur, so each is counted once per worker; a text's counts are
those of its pieces on top of the tokens before them.

The vocabulary is a byte-level BPE file that splits text before it is encoded. A
cut can change that split in three places, which are counted as the cut text has
them: white space before a word, contractions, and special tokens.

Edge cases: a NULL text is empty and has no counts; repeated rows are counted
separately; an empty table gives no rows.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tidewatch.llm.common import documents as read_documents

TOKEN_LIMIT = 1024
#: What Unicode calls white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that are encoded apart from each other: a word with the blank before it, the signs behind it, or white space.
UNIT = re.compile(rf" ?[A-Za-z]+(?=[.,])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
GAP = re.compile(rf"[{SPACE}]{{2,}}")
#: Contractions are split differently while their last letter is missing.
CONTRACTIONS = ("'re", "'ve", "'ll")
#: Stretches and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Longer stretches are counted each time.
LONGEST_REMEMBERED = 64
#: Characters whose counts are held together, whole texts at a time.
CHARS_AT_ONCE = 1 << 20


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class PrefixCounts(dict):
    """Counts at each character of a stretch of text, as 32-bit integers, learned as stretches are met."""

    def __init__(self, path: str):
        whole = Tokenizer.from_file(path)
        special = sorted((t.content for t in whole.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.blank = self.split(" ")[0][0]
        self.encoder = Tokenizer(whole.model)
        self.tokens = ahocorasick.Automaton()
        for token, number in whole.get_vocab(with_added_tokens=False).items():
            self.tokens.add_word(token, (number + 1, len(token)))
        self.tokens.make_automaton()
        self.follows: dict[tuple[int, int], bool] = {}

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether the encoder leaves ``token`` as it is behind the token ``before``; both count from 1, 0 is the start."""
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        pair = [n - 1 for n in (before, token) if n]
        found = self.encoder.encode("".join(map(self.encoder.id_to_token, pair)), add_special_tokens=False).ids == pair
        self.follows[before, token] = found
        return found

    def _piece(self, piece: str) -> list[int]:
        """The count at each byte of a piece, which has one character for every byte."""
        last, counts, done, follows = [0], [0], 0, self.follows
        for end, (token, size) in self.tokens.iter(piece):
            if end == done:
                start = end + 1 - size
                before = last[start]
                fits = follows.get((before, token))
                if fits or fits is None and self._may_follow(before, token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    done += 1
        return counts[1:]

    def _count(self, unit: str) -> bytes:
        word = unit[1:] if unit[0] == " " else unit
        if word.isascii() and word.isalpha():  # one piece, one byte a letter
            return array("I", self._piece(unit.replace(" ", self.blank))).tobytes()
        found, before = [], 0
        for piece, (start, end) in self.split(unit):
            counts, text = self._piece(piece), unit[start:end]
            if len(text) < len(counts):  # only whole characters end a prefix
                counts = [counts[i - 1] for i in accumulate(len(c.encode()) for c in text)]
            if text in CONTRACTIONS:
                counts[1] = 2
            found += [before + n for n in counts]
            before = found[-1]
        return array("I", found).tobytes()

    def __missing__(self, unit: str) -> bytes:
        counts = self._count(unit)
        if len(unit) <= LONGEST_REMEMBERED:
            if len(self) > REMEMBERED:
                self.clear()
            self[unit] = counts
        return counts

    def _plain(self, texts: list[str]) -> np.ndarray:
        """Counts at every character of each text, one text after the other, without special tokens."""
        split = [UNIT.findall(t) for t in texts]
        units = [u for s in split for u in s]
        if not units:
            return np.empty(0, np.int32)
        counts = np.frombuffer(b"".join(map(self.__getitem__, units)), "<u4").astype(np.int32)
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        totals = np.cumsum(counts[np.cumsum(sizes) - 1])
        before = np.r_[0, totals]
        first = np.cumsum([0, *map(len, split)])  # of each text's units
        own = before[:-1] - np.repeat(before[first[:-1]], np.diff(first))
        counts += np.repeat(own, sizes).astype(np.int32)
        at = 0
        for text in texts:
            for gap in GAP.finditer(text):  # up to the next word, white space is one piece
                start, end = at + gap.start(), at + gap.end()
                counts[start:end] = np.frombuffer(self[gap[0]], "<u4") + (counts[start - 1] if gap.start() else 0)
            at += len(text)
        return counts

    def count(self, texts: list[str]) -> np.ndarray:
        """Counts at every character of each text, one text after the other."""
        if not any(map(self.special.search, texts)):
            return self._plain(texts)
        found = []
        for text in texts:
            start = before = 0
            for token in self.special.finditer(text):
                counts = self._plain([text[start : token.end()]]) + before
                ahead = token.start() - start
                counts[-1] = before = (int(counts[ahead - 1]) if ahead else before) + 1
                found.append(counts)
                start = token.end()
            found.append(self._plain([text[start:]]) + before)
        return np.concatenate(found).astype(np.int32)


@lru_cache(maxsize=1)
def prefix_counter(path: str) -> PrefixCounts:
    """The counts known for a vocabulary, one set per Python worker."""
    return PrefixCounts(path)


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows with about ``most`` in total, at least one row each."""
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def prefix_counts(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document: doc_id, n_bytes and ``counts``, the number of tokens up to each character."""
    path = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(path)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            for i, j in _slices(sizes, CHARS_AT_ONCE):
                ends = np.r_[0, np.cumsum(sizes[i:j])].astype(np.int32)
                counts = pa.ListArray.from_arrays(pa.array(ends), pa.array(counter.count(texts[i:j])))
                yield pa.RecordBatch.from_arrays([*batch.slice(i, j - i).columns[:2], counts], ["doc_id", "n_bytes", "counts"])

    rows = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, counts array<int>")


def tokens_until(counts: Column, chars: Column | None = None) -> Column:
    """Tokens of the first ``chars`` characters, of the whole text by default or when it is shorter."""
    at = F.size(counts) if chars is None else F.least(chars, F.size(counts))
    return F.when(at > 0, F.get(counts, at - 1)).otherwise(0).cast("long")


def longest_within(counts: Column, budget: Column) -> Column:
    """How many characters the longest prefix of at most ``budget`` tokens has."""
    fits = F.reverse(F.transform(counts, lambda n: n <= budget))
    found = F.array_position(fits, F.lit(True))
    return F.when(found > 0, F.size(counts) + 1 - found).otherwise(0).cast("long")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counted = prefix_counts(read_documents(spark, root)).select("doc_id", "n_bytes", tokens_until(F.col("counts")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
