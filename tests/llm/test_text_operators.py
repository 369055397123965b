"""Substring removal, SimHash, quality counts, fuzzy hashes and language profiles against plain versions."""

import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts

from tidewatch.llm import fuzzyhash, language, quality, simhash, substring

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _without_repeats(texts, width=13):
    seen, kept = {}, []
    split = [WORD.findall(t or "") for t in texts]
    for i, words in enumerate(split):
        for k in range(len(words) - width + 1):
            seen.setdefault(tuple(words[k : k + width]), i)
    for i, words in enumerate(split):
        cut = {j for k in range(len(words) - width + 1) if seen[tuple(words[k : k + width])] < i for j in range(k, k + width)}
        kept.append(" ".join(w for j, w in enumerate(words) if j not in cut))
    return kept


def test_repeated_passages_go_and_nothing_else(spark):
    texts = odd_texts()
    rows = substring.without_repeats(documents(spark, texts)).select("doc_id", "_kept.text").collect()
    assert [r["text"] for r in sorted(rows)] == _without_repeats(texts)


def test_long_references_are_cut_into_shards_without_losing_a_window(monkeypatch):
    monkeypatch.setattr(substring, "SHARD_WORDS", 5)
    windows = [i for shard in substring._shards([(0, 12), (20, 21)]) for a, b in shard for i in range(a, b)]
    assert windows == [*range(12), 20]


def test_rows_without_id_and_with_the_same_id_stay_whole(spark):
    text = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(None, text), (3, text), (3, text), (None, text)], "doc_id long, text string")
    assert substring.without_repeats(df).agg(F.sum("_kept.n_removed")).first()[0] == 0


@pytest.mark.parametrize("common", [1, 4, 10_000])
def test_common_and_rare_fingerprints_are_looked_up_alike(spark, monkeypatch, common):
    monkeypatch.setattr(simhash, "COMMON", common)
    texts = ["a b c d"] * 40 + ["something else entirely here"] * 2 + [None, "", "one more text of its own"]
    found = [r["component_id"] for r in simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [0] * 40 + [40] * 2 + [42] * 2 + [44]
    kept = simhash.without_near_duplicates(documents(spark, texts)).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 40, 42, 44]


def test_components_hold_all_fingerprints_within_two_bits(spark):
    draw = np.random.default_rng(3)
    centre = [int(x) for x in draw.integers(-(2**63), 2**63 - 1, 20)]
    near = [c ^ (1 << int(a)) ^ (1 << int(b)) for c in centre for a, b in draw.integers(0, 63, (9, 2))]
    crowd = [centre[0] ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)]  # more than one bucket compares in pairs
    values = [*centre, *near, *crowd, 0, 0, 7]
    expected = list(range(len(values)))
    bits = np.array(values, np.int64).view(np.uint64)
    for _ in values:
        new = [min(expected[j] for j in np.flatnonzero(np.bitwise_count(bits ^ b) <= 2)) for b in bits]
        if new == expected:
            break
        expected = new
    prints = spark.createDataFrame(list(enumerate(values)), "doc_id long, fingerprint long")
    found = {r["node"]: r["component"] for r in simhash.components(simhash.links(prints)).collect()}
    by_value = {}
    for i, v in enumerate(values):
        by_value.setdefault(v, i)
    assert [found.get(by_value[v], by_value[v]) for v in values] == expected


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d"] * 3 + ["something else entirely here", None, ""]
    kept = simhash.without_near_duplicates(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4]
    assert kept.columns == documents(spark, []).columns


def test_other_texts_under_the_same_id_stay(spark):
    rows = [(1, "a b c d"), (3, "a b c d"), (3, "something else entirely here"), (8, "something else entirely here")]
    rows += [(1, "one more text of its own"), (1, "one more text of its own"), (None, "a b c d"), (None, "a b c d")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.where("doc_id IS NOT NULL").collect())) == [rows[0], rows[4], rows[2]]
    assert kept.where("doc_id IS NULL").count() == 1


def test_quality_counts(spark):
    texts = odd_texts() + ["a\na\n \nb # | $", "x y z x y z x y z"]
    expected = []
    for text in texts:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        expected.append((len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)))
    found = quality.measures(documents(spark, texts), []).orderBy("doc_id")
    assert [tuple(r) for r in found.select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()] == expected


def test_unusual_writing_is_told_from_usual_writing(spark):
    usual = [" ".join(f"the {a}{b} of" for a in "bcdfg" for b in f"aeiou{i}"[:5]) + f" and that is to {'xyz'[i % 3]}" for i in range(9)]
    junk = " ".join(f"%%{i}$$ &&&" for i in range(60))
    docs = documents(spark, [*usual, junk, None], lang=lambda i: "en" if i < 9 else None)
    common = quality.common_words(docs)
    measured = quality.measures(docs, common)
    kept = [r["kept"] for r in quality.judged(measured, quality.references(measured, common)).orderBy("doc_id").collect()]
    assert kept == [True] * 9 + [False, False]


def test_common_words_are_learned_from_every_language(spark):
    """In a made-up language, prose with its small words passes and lists of its other words don't."""
    draw = np.random.default_rng(4)
    rare = ["".join(draw.choice(list("aeiouklmnpt"), 6)) for _ in range(5000)]
    prose = [" ".join(w for _ in range(60) for w in (draw.choice(["Ka", "ilo", "mu"]), draw.choice(rare))) for _ in range(30)]
    lists = [" ".join(draw.choice(rare, 120)) for _ in range(3)]
    docs = documents(spark, [*prose, *lists, "# # #"], lang=lambda i: "made-up" if i < 20 else None)
    common = quality.common_words(docs)
    measured = quality.measures(docs, common)
    assert common == ["ilo", "ka", "mu"]
    assert [r["common"] for r in measured.where("doc_id = 30").collect()] == [[0, 0, 0, 120]]
    first = prose[0].lower().split()
    assert measured.where("doc_id = 0").first()["common"] == [*map(first.count, common), 60]
    kept = [r["kept"] for r in quality.judged(measured, quality.references(measured, common)).orderBy("doc_id").collect()]
    assert kept == [True] * 30 + [False] * 4


def test_time_for_verdicts_grows_with_the_common_words_not_their_square(spark):
    n = 30_000
    counts = {"n_words": F.lit(n), "n_repeat_words": F.lit(0), "classes": F.array(F.lit(n)), "common": F.array_repeat(F.lit(1), n)}
    known = [{"classes": [1.0], "common": [1 / n] * n}]
    began = time.monotonic()
    found = quality.judged(spark.range(2).withColumns(counts), known).select("kept", "word_distance").collect()
    assert [tuple(r) for r in found] == [(True, 0.0)] * 2
    assert time.monotonic() - began < 10


def test_verdicts_agree_with_labels(spark, data_root):
    """On documents with odd ids, since the largest distance was chosen on the others."""
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("doc_id % 2 = 1")
    found = quality.quality_verdicts(spark, f"{data_root}/sf0.1").where("NOT base_failed").join(labels, "doc_id")
    kept = {r["quality"]: r["share"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.998 and kept[0] < 0.2


def test_fingerprints_show_edits(spark):
    draw = np.random.default_rng(5)
    a, b = ("".join(draw.choice(list("abcdefgh é"), 6000)) for _ in range(2))
    pairs = [(a, a), (a, a[:4500] + b[:1500]), (a, b), ("", ""), ("", a), (None, ""), ("to " * 9000, "to " * 9000)]
    df = spark.createDataFrame(pairs, "a string, b string").select(*[fuzzyhash.fingerprint(F.col(c)).alias(c) for c in "ab"])
    near = [r[0] for r in df.select(fuzzyhash.likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == near[3] == near[5] == near[6] == 1 and near[4] == 0
    assert near[1] > 0.6 and near[2] < 0.3


def test_languages_are_told_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.identify_languages(spark, f"{data_root}/sf0.01").where("held_out").join(docs.where("lang IS NOT NULL"), "doc_id")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 100 and right / n > 0.97


@pytest.mark.parametrize("labels", [{}, {0: "aa", 1: "bb"}])
def test_texts_without_letters_are_undetermined(spark, labels):
    docs = documents(spark, ["lorem ipsum", "zyx wvu", None, "", "12 !", "lorem"], lang=labels.get)
    model = language.learn(docs)
    found = [tuple(r[0]) for r in docs.orderBy("doc_id").select(language.identify(F.col("text"), model)).collect()]
    assert [name for name, _ in found[2:5]] == ["und"] * 3 and found[5][0] == ("aa" if labels else "und")


def test_long_texts_are_counted_in_parts(monkeypatch):
    text = "abc def  ghi, Jkl! " * 7
    whole = language._windows(text)
    for size in (1, 2, 5, 16):
        monkeypatch.setattr(language, "PART", size)
        assert (language._windows(text) == whole).all()


def test_every_label_is_learned_and_compared(spark, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGES_AT_ONCE", 100)
    names = ["".join(np.random.default_rng(i).choice(list("abcdefghijklmnopqrstuvwxyz"), 60)) for i in range(1001)]
    docs = documents(spark, names, lang=lambda i: f"l{i}")
    model = language.learn(docs)
    found = docs.select("lang", language.identify(F.col("text"), model).alias("f")).where("lang = f.lang_pred AND f.score > 0.99")
    assert len(model) == found.count() == 1001


def test_an_edit_after_a_long_repeated_start_shows(spark):
    draw = np.random.default_rng(9)
    a, b = ("".join(draw.choice(list("abcdefgh"), 6000)) for _ in range(2))
    for start in ("x" * 4200, "ab\n" * 3000, "to be, or " * 900):
        one, other = (fuzzyhash.digest(start + end).split(":")[1] for end in (a, b))
        assert sum(x != y for x, y in zip(one, other)) > 10 and len(one) <= fuzzyhash.MAX_SIGNS
