"""Exact ranked search by words, with ball trees over the documents' term weights.

A document is a sparse vector of whole numbers, one for each term of the queries
that it holds, and its score is the sum over a query's terms. Documents are
gathered into small trees. Every node knows the centre of its documents and the
distance of the farthest one. No document below a node can then score more than
the centre does plus that distance times the length of the query, so a query
opens the most promising nodes first and leaves out all that cannot reach the
worst of its best documents so far. Bounds are rounded up; scores are whole
numbers below 2^53, which doubles add without error.

Each task keeps only its best documents per query, and these are ranked together.
Queries are taken in blocks, so what is sent to the tasks has a bounded size.

Edge cases: NULL and empty texts have no terms, count for nothing and are not
found; a query without terms finds nothing; documents without a doc_id count in
the statistics but are not ranked; repeated rows are ranked one after the other;
equal scores go to the smaller doc_id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import documents as read_documents
from tidewatch.llm.common import stored

TOP = 50
#: Characters of the queries answered in one pass over the documents.
QUERY_CHARS = 1 << 20
#: Documents of one tree and of a leaf.
TREE, LEAF = 512, 16
#: Documents searched by one task.
TASK = 16_384
#: Parts in which a query's candidates are ranked before they come together.
PARTS = 64
#: Added to each bound, far more than doubles can lose on the way.
SLACK = 1e-9

_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
#: Letters, digits and all that is not ASCII make up terms; A to Z are lower-cased.
_TERMS = bytes(c if c > 127 or chr(c).isdigit() or c in _LETTERS else c + 32 if chr(c).isupper() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


def _held_terms(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its number of terms, and the numbers and counts of the known ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, found, counts = [], [0], [], []
            for text in batch["text"].to_pylist():
                words = terms(text)
                held = Counter(known[w] for w in words if w in known)
                sizes.append(len(words))
                found += held.keys()
                counts += held.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def term_weights(held: DataFrame, n_terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of every term, the number of documents that have terms, and the number of all their terms."""
    documents, total = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(n_terms, np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # as many as the queries have
        holding[term] = n
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64), documents, total


class BallTree:
    """Vectors of one group of documents, halved again and again into balls."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.centres: list[np.ndarray] = []
        self.radii: list[float] = []
        self.below: list[tuple[int, int] | np.ndarray] = []  # two nodes, or the documents of a leaf
        self._grow(np.arange(len(points)))

    def _grow(self, members: np.ndarray) -> int:
        points = self.points[members]
        centre = points.mean(axis=0)
        apart = ((points - centre) ** 2).sum(axis=1)
        node = len(self.radii)
        self.centres.append(centre)
        self.radii.append(math.sqrt(apart.max()))
        self.below.append(members)
        if len(members) > LEAF and self.radii[node]:
            one = points[apart.argmax()]
            other = points[((points - one) ** 2).sum(axis=1).argmax()]
            order = np.argpartition(points @ (other - one), len(members) // 2)
            halves = np.split(members[order], [len(members) // 2])
            self.below[node] = self._grow(halves[0]), self._grow(halves[1])
        return node

    def search(self, queries: np.ndarray, best: list[list[tuple[int, int]]], ids: list[int], top: int) -> None:
        """Bring each query's ``best`` up to date: a heap of (score, -doc_id) of at most ``top`` documents.

        ``queries`` has one column of zeros and ones per query.
        """
        reach = np.array(self.radii)[:, None] * np.sqrt(queries.sum(axis=0))
        bounds = (np.array(self.centres) @ queries + reach) * (1 + SLACK) + SLACK
        for q, found in enumerate(best):
            bound = bounds[:, q].tolist()
            ahead = [(-bound[0], 0)]
            while ahead:
                most, node = heappop(ahead)
                if -most < (found[0][0] if len(found) == top else 1):
                    break
                below = self.below[node]
                if isinstance(below, tuple):
                    for child in below:
                        heappush(ahead, (-bound[child], child))
                    continue
                for i, score in zip(below.tolist(), (self.points[below] @ queries[:, q]).tolist()):
                    if score and len(found) < top:
                        heappush(found, (int(score), -ids[i]))
                    elif score and (int(score), -ids[i]) > found[0]:
                        heappushpop(found, (int(score), -ids[i]))


def _best_of_tasks(held: DataFrame, asked: list[list[int]], weights: np.ndarray, documents: int, total: int, top: int) -> DataFrame:
    """(query, doc_id, score): the best documents of every task for each query."""
    queries = np.zeros((len(weights), len(asked)), np.float64)
    for q, of in enumerate(asked):
        queries[of, q] = 1
    if (queries.T @ weights).max() * 1e6 >= 2**53:
        raise ValueError("a query has too many terms for exact scores")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for batch in batches:
            for i in range(0, len(batch), TREE):
                part = batch.slice(i, TREE)
                found = part["terms"].flatten().to_numpy()
                often = part["counts"].flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                length = 50 + 50 * part["n"].to_numpy() * documents // total
                score = weights[found] * (1_000_000_000 * often // (1000 * often + 20 * length[row]))
                held_here, column = np.unique(found, return_inverse=True)
                points = np.zeros((len(part), len(held_here)))
                points[row, column] = score
                BallTree(points).search(queries[held_here], best, part["doc_id"].to_pylist(), top)
        rows = [(q, -doc_id, score) for q, found in enumerate(best) for score, doc_id in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["query", "doc_id", "score"])

    dealt = held.where("doc_id IS NOT NULL AND size(terms) > 0").repartition(documents // TASK + 1)  # their files are few and small
    return dealt.mapInArrow(run, "query long, doc_id long, score long")


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """(id, text) of the queries, some at a time."""
    block, chars = [], 0
    for row in queries.toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1] or "") + 1
        if chars >= QUERY_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def search(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each row of ``queries`` (an id and a text): id, rank, doc_id, score."""
    name, kind = queries.columns[0], queries.schema[0].dataType
    found = [documents.sparkSession.createDataFrame([], f"{name} {kind.simpleString()}, rank int, doc_id long, score long")]
    for block in _blocks(queries):
        known: dict[bytes, int] = {}
        asked = [sorted({known.setdefault(t, len(known)) for t in terms(text)}) for _, text in block]
        if not known:
            continue
        held = stored(_held_terms(documents, known), "held_terms")
        weights, n, total = term_weights(held, len(known))
        best = _best_of_tasks(held, asked, weights, n, total, top) if n else held.selectExpr("0L AS query", "doc_id", "0L AS score").limit(0)
        for keys in (["query", F.pmod(F.hash("doc_id"), F.lit(PARTS))], ["query"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = documents.sparkSession.createDataFrame([(i, key) for i, (key, _) in enumerate(block)], f"query long, {name} {kind.simpleString()}")
        found.append(best.join(F.broadcast(ids), "query").select(name, "rank", "doc_id", "score"))  # one row per query of the block
    return reduce(DataFrame.union, found)


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The documents closest to each benchmark item, best first."""
    return search(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet").select("item_id", "text"))
