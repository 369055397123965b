"""Ranked search, token counts of prefixes and repeated phrases against plain versions."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts
from tokenizers import Tokenizer

from tidewatch.llm import balltree, periodicity, prefixcounts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Made-up texts with signs, scripts and control strings that are easily split wrongly.
PIECES = ["don't", "we're", "'ll", "'l", "  ", "\n\n", " ", "\t", "é", "日本", "　", "\x85", "\x1c", "a" * 12, "!!'s", "1²", "<|endoftext|>", "<|endof", "😀", "ing", "́"]


def _ranked(texts, queries, top):
    lower = [TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for t in texts]
    total, n = sum(map(len, lower)), sum(map(bool, lower))
    holding = Counter(w for words in lower for w in set(words))
    found = []
    for item, query in queries:
        asked = {w for w in TERM.findall((query or "").lower())}
        scores = []
        for i, words in enumerate(lower):
            m, often = 50 + 50 * len(words) * n // total, Counter(words)
            weight = lambda w: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
            score = sum(weight(w) * (10**9 * often[w] // (1000 * often[w] + 20 * m)) for w in asked if w in often)
            scores += [(-score, i)] if score else []
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize("tree", [16, 512])
def test_search_finds_the_same_documents_as_scoring_all(spark, monkeypatch, tree):
    monkeypatch.setattr(balltree, "TREE", tree)
    monkeypatch.setattr(balltree, "LEAF", 3)
    monkeypatch.setattr(balltree, "QUERY_CHARS", 20)  # several blocks
    texts = odd_texts(n=300) + ["Été X-ray AB", "x" * 9]
    queries = [(1, "AB x"), (2, "ba, cd; y one"), (3, None), (4, "not there"), (5, "ÉTÉ été x"), (None, "cd")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = balltree.search(documents(spark, texts), asked, top=7).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_ranked(texts, queries, 7), key=str)


def test_search_without_texts_or_terms_finds_nothing(spark):
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for texts in ([], [None, " "]):
        assert balltree.search(documents(spark, texts), asked).count() == 0
    assert balltree.search(documents(spark, ["a"]), asked.limit(0)).count() == 0


def test_bounds_hold_for_every_document_below_a_node():
    points = np.random.default_rng(1).integers(0, 10**9, (200, 9)).astype(float)
    tree = balltree.BallTree(points)
    below = lambda node: tree.below[node] if isinstance(tree.below[node], np.ndarray) else np.concatenate([below(n) for n in tree.below[node]])
    for node, (centre, radius) in enumerate(zip(tree.centres, tree.radii)):
        assert (points[below(node)].sum(axis=1) <= (centre.sum() + radius * 3) * (1 + balltree.SLACK)).all()


def test_counts_of_every_prefix_are_those_of_the_tokenizer(spark):
    draw = np.random.default_rng(4)
    texts = odd_texts(n=20) + ["".join(draw.choice(PIECES, draw.integers(12))) for _ in range(300)]
    tokenizer = Tokenizer.from_file(prefixcounts.default_tokenizer())
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    counted = prefixcounts.prefix_counts(documents(spark, texts))
    for r in counted.collect():
        text = texts[r["doc_id"]] or ""
        assert r["counts"] == [count(text[:i]) for i in range(1, len(text) + 1)] and r["n_bytes"] == len(text.encode())
    counts = F.col("counts")
    cut = counted.select("doc_id", prefixcounts.longest_within(counts, F.lit(3)).alias("chars"), "counts").select(
        "doc_id", "chars", prefixcounts.tokens_until(counts, F.col("chars")).alias("n"), prefixcounts.tokens_until(counts).alias("all")
    )
    for r in cut.collect():
        text = texts[r["doc_id"]] or ""
        assert r["chars"] == max(i for i in range(len(text) + 1) if count(text[:i]) <= 3)
        assert (r["n"], r["all"]) == (count(text[: r["chars"]]), count(text))


def _runs(words):
    found = {}
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(6, 4 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((i, j - i, p) for (i, j), p in found.items())


@pytest.mark.parametrize("at_once", [40, 1 << 19])
def test_runs_are_found_and_kept_once(spark, monkeypatch, at_once):
    monkeypatch.setattr(periodicity, "WORDS_AT_ONCE", at_once)
    draw = np.random.default_rng(6)
    texts = [None, "", " \n", "a", "a " * 5, " a" * 6, "a b " * 4, "a b " * 3 + "a", "x\x1cy é " * 9]
    for _ in range(200):
        phrases = [" ".join(draw.choice(list("abc"), draw.integers(1, 9))) for _ in range(draw.integers(1, 5))]
        texts.append("  ".join(" ".join([p] * draw.integers(1, 12)) for p in phrases))
    found = documents(spark, texts).select("doc_id", periodicity.collapse_runs(F.col("text")).alias("f")).select("doc_id", "f.*")
    for r in found.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        runs = _runs(words)
        cut = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert list(map(tuple, r["runs"])) == runs and r["n_words"] == len(words)
        assert r["text"] == " ".join(w for i, w in enumerate(words) if i not in cut)


def test_empty_tables_give_no_counts_and_no_runs(spark):
    none = documents(spark, [])
    assert prefixcounts.prefix_counts(none).count() == none.select(periodicity.collapse_runs(F.col("text"))).count() == 0
