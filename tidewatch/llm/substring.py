"""Remove passages that already occur in an earlier document, found with suffix automata.

A passage is any run of ``WINDOW`` words or more; earlier means a smaller
doc_id. Comparing every document with every earlier one would grow with the
square of the corpus, so documents only meet where they can share a window:

1. Each window is known by the smallest hash of the word groups inside it. Equal
   windows have equal keys, and neighbours mostly share theirs, so there are far
   fewer keys than windows. A key that several documents have leads to the first
   of them, the reference.
2. The parts of a document whose keys lead to one reference are streamed through
   the suffix automaton of that reference's own such parts. Where the longest
   match ending at a word has ``WINDOW`` words, the window is a repeat. Long
   references are cut into shards, so an automaton has a bounded size.
3. A window whose key comes from the reference but which the reference lacks can
   still repeat a document between the two. The few such windows are compared
   exactly, by a digest of their words.

The join of parts and references splits a reference that very many documents
copy, and copies never gather in one task.

Edge cases: a NULL text has no words; texts shorter than a window are never
cut; documents without a doc_id are neither earlier nor later than others and
stay whole; rows sharing a doc_id don't repeat each other; an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import documents as read_documents
from tidewatch.llm.common import stored

#: Words of a window: the shortest repeat that is removed.
WINDOW = 13
#: Words hashed together; a window's key is the smallest hash of the groups inside it.
GROUP = 7
#: Words of a reference held by one automaton.
SHARD_WORDS = 50_000


class SuffixAutomaton:
    """All runs of words of one reference shard, in states that share their endings."""

    def __init__(self, words: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _state(self, length: int, link: int, following: dict[str, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _extend(self, last: int, word: str) -> int:
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] != self.length[at] + 1:
                copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
                self.link[target] = copy
                while at >= 0 and self.next[at].get(word) == target:
                    self.next[at][word] = copy
                    at = self.link[at]
                target = copy
            self.link[new] = target
        return new

    def matches(self, words: list[str]) -> Iterator[int]:
        """For each word, the length of the longest run ending there that the shard contains."""
        following, link, length = self.next, self.link, self.length
        state = matched = 0
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            yield matched


def window_keys(words: list[bytes]) -> np.ndarray:
    """The key of every window of a word list, by the window's first word."""
    if len(words) < WINDOW:
        return np.empty(0, np.int64)
    single = np.fromiter(map(crc32, words), np.uint64, len(words))
    single = (single + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    single ^= single >> np.uint64(29)
    n = len(words) - GROUP + 1
    lowest = np.zeros(n, np.uint64)
    for i in range(GROUP):
        lowest *= np.uint64(0xBF58476D1CE4E5B9)
        lowest += single[i : i + n]
    lowest ^= lowest >> np.uint64(32)
    lowest *= np.uint64(0x94D049BB133111EB)
    width, groups = 1, WINDOW - GROUP + 1
    while width < groups:  # the smallest of 1, 2, 4, ... neighbours
        step = min(width, groups - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    return lowest.view(np.int64)


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a run of equal values starts."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, int)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 200):
            part = batch.slice(i, 200)
            split = [t.encode("utf-8", "replace").split() for t in part["text"].to_pylist()]
            sizes = np.array([len(s) for s in split])
            keys = window_keys([w for s in split for w in s])
            owner = np.repeat(np.arange(len(split)), sizes)
            whole = owner[: len(keys)] == owner[WINDOW - 1 :][: len(keys)]  # no windows across documents
            keys, owner = keys[whole], owner[: len(whole)][whole]
            first = np.union1d(_changes(keys), _changes(owner))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), part["doc_id"].take(pa.array(owner[first]))], ["key", "doc_id"])


def _shards(runs: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Runs of windows dealt into groups of about SHARD_WORDS words, long runs cut without losing a window."""
    shard, size = [], 0
    for start, end in runs:
        for i in range(start, end, SHARD_WORDS):
            shard.append((i, min(i + SHARD_WORDS, end)))
            size += shard[-1][1] - i + WINDOW - 1
            if size >= SHARD_WORDS:
                yield shard
                shard, size = [], 0
    if shard:
        yield shard


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The passages of each document that lead to one reference; the reference's own come in shards."""
    for batch in batches:
        rows = []
        for doc_id, row, text, keys, firsts in zip(*(batch[c].to_pylist() for c in ("doc_id", "row", "text", "keys", "firsts"))):
            words, known = text.encode().split(), dict(zip(keys, firsts))
            leads = np.array([known.get(k) for k in window_keys(words).tolist()], object)
            starts = _changes(leads).tolist()
            runs: dict[int, list[tuple[int, int]]] = {}
            for start, end in zip(starts, [*starts[1:], len(leads)]):
                if leads[start] is not None:
                    runs.setdefault(leads[start], []).append((start, end))
            for first, own in runs.items():
                for shard in _shards(own) if first == doc_id else [own]:
                    passages = (b" ".join(words[i : j + WINDOW - 1]) for i, j in shard)
                    rows.append((first, doc_id, row, [i for i, _ in shard], b"\n".join(passages).decode()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PART_TYPES)], ["first", "doc_id", "row", "starts", "passages"])


_PART_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.string())
_HIT_TYPES = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream passages through the automaton of their reference.

    Gives the word spans that are repeats, and with a digest each window that is still open.
    """
    shard = automaton = None
    for batch in batches:
        rows = []
        for reference, doc_id, row, starts, passages in zip(*(batch[c].to_pylist() for c in ("reference", "doc_id", "row", "starts", "passages"))):
            if reference != shard:  # rows of one reference follow each other
                shard, automaton = reference, SuffixAutomaton(reference.replace("\n", " \n ").split(" "))
            for start, passage in zip(starts, passages.split("\n")):
                words = passage.split(" ")
                repeated = np.fromiter(automaton.matches(words), np.int64, len(words))[WINDOW - 1 :] >= WINDOW
                edges = _changes(repeated).tolist()
                for i, j in zip(edges, [*edges[1:], len(repeated)]):
                    if repeated[i]:
                        rows.append((doc_id, row, start + i, start + j + WINDOW - 1, None))
                    else:
                        digests = (blake2b(" ".join(words[k : k + WINDOW]).encode(), digest_size=16).digest() for k in range(i, j))
                        rows += [(doc_id, row, start + k, start + k + WINDOW, d) for k, d in zip(range(i, j), digests)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _HIT_TYPES)], ["doc_id", "row", "start", "end", "digest"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, row, start, end): word spans that repeat an earlier document; row is a hash of the text."""
    docs = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    keys = docs.mapInArrow(_keys, "key long, doc_id long")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    links = keys.join(shared, "key").groupBy("doc_id").agg(F.collect_set(F.struct("key", "first")).alias("links"))
    linked = docs.join(links, "doc_id").select("doc_id", F.xxhash64("text").alias("row"), "text", F.col("links.key").alias("keys"), F.col("links.first").alias("firsts"))
    parts = stored(linked.mapInArrow(_parts, "first long, doc_id long, row long, starts array<int>, passages string"), "passages")

    references = parts.where("first = doc_id").select("first", F.col("passages").alias("reference"))
    pairs = parts.where("first < doc_id").join(references, "first").select("reference", "doc_id", "row", "starts", "passages")
    hits = stored(pairs.mapInArrow(_match, "doc_id long, row long, start int, end int, digest binary"), "repeats")

    still_open = hits.where("digest IS NOT NULL")
    earliest = still_open.groupBy("digest").agg(F.min("doc_id").alias("first"))
    between = still_open.join(earliest, "digest").where("first < doc_id")
    spans = ["doc_id", "row", "start", "end"]
    return hits.where("digest IS NULL").select(spans).union(between.select(spans))


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` plus a struct ``_kept``: the words left, joined by one space, n_words before and n_removed."""
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_set(F.struct("row", "start", "end")).alias("_spans"))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, row: pd.Series, rows: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        found = []
        for text, own, *spans in zip(texts, row, rows, starts, ends):
            words = (text or "").encode().split()
            keep = np.ones(len(words), bool)
            for of, start, end in zip(*spans) if spans[0] is not None else ():
                if of == own:
                    keep[start:end] = False
            n = int(keep.sum())
            left = words if n == len(words) else [words[i] for i in np.flatnonzero(keep)]
            found.append((b" ".join(left).decode(), len(words), len(words) - n))
        return pd.DataFrame(found, columns=["text", "n_words", "n_removed"])

    joined = documents.join(spans.withColumnRenamed("doc_id", "_of"), F.col("doc_id") == F.col("_of"), "left")
    spans_of = [F.col(f"_spans.{c}") for c in ("row", "start", "end")]
    return joined.withColumn("_kept", cut("text", F.xxhash64("text"), *spans_of)).drop("_of", "_spans")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many were removed as repeats, and a digest of those kept."""
    rows = without_repeats(read_documents(spark, root).select("doc_id", "text"))
    return rows.select("doc_id", "_kept.n_words", "_kept.n_removed", F.sha2("_kept.text", 256).alias("kept_sha256"))
