"""Sharding, mixing, packing, chat windows and the empty table."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts
from tokenizers import Tokenizer

from tidewatch.llm import chat, language, mixing, packing, quality, sharding, simhash, substring


def test_shards_are_even_and_gapless(spark):
    rows = sharding.records(documents(spark, odd_texts(n=400)))
    found = sharding.assign(rows, sharding.place_slots(rows, 5)).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= found["size"].max()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])


def test_rebalancing_moves_only_what_it_must(spark):
    rows = sharding.records(documents(spark, odd_texts(n=400)))
    old = sharding.place_slots(rows, 5)
    same = sharding.place_slots(rows, 5, old, slack=0.2)
    more = sharding.place_slots(rows, 6, old, slack=0.05)
    pair = lambda new: old.alias("a").join(new.alias("b"), "virtual_slot").selectExpr("a.shard <> b.shard AS moved", "b.version").collect()
    assert not any(r["moved"] for r in pair(same)) and {r["version"] for r in pair(same)} == {2}
    assert 0 < sum(r["moved"] for r in pair(more)) < 200


def test_new_records_find_a_shard_on_a_stored_map(spark, scratch):
    old, new = (sharding.records(documents(spark, [f"{name} {i}" for i in range(n)])) for name, n in (("old", 3000), ("new", 2000)))
    kept = sharding.rebalanced(old, 7, f"{scratch}/map")
    sizes = sharding.assign(new, kept).groupBy("shard").count().collect()
    assert sum(r["count"] for r in sizes) == 2000 and len(sizes) == 7 and min(r["count"] for r in sizes) > 150
    edited = sharding.rebalanced(new, 7, f"{scratch}/map")
    assert {r["version"] for r in edited.collect()} == {2} and edited.count() == sharding.SLOTS
    moved = edited.join(kept.withColumnRenamed("shard", "before"), "virtual_slot").where("shard <> before").count()
    assert moved < sharding.SLOTS / 4


def test_targets_share_by_weight_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 90), ("d", 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # By code point a 5, b 2, c 1, d 5, NULL 2; a, b, d and NULL reach three times their size, c takes the rest.
    assert found == {"a": 30.0, "b": 300.0, "c": 600.0, "d": 0.0, None: 270.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = documents(spark, odd_texts(n=600), source=lambda i: None if i % 5 == 0 else "abc"[i % 3])
    plan = mixing.mixing_plan(docs)
    words = mixing.mix(docs).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("words"))
    found = plan.join(words, plan["source"].eqNullSafe(words["source"])).select("target", "words").collect()
    assert len(found) == 4 and all(abs(r["target"] - r["words"]) <= 60 for r in found)
    assert mixing.mix(docs).exceptAll(mixing.mix(docs)).count() == 0


def test_a_document_that_does_not_fit_leaves_room_for_others(spark):
    texts = ["w " * (4000 if i % 50 == 0 else 40) for i in range(2000)]
    docs = documents(spark, texts, source=lambda i: "abc"[i % 3])
    for seed in range(3):
        plan = mixing.mixing_plan(docs, seed)
        size = mixing.word_count(F.col("text"))
        taken = mixing.with_copies(docs, plan, size, seed).groupBy("_mix.target").agg(F.sum(size * F.col("_copies")).alias("words"), F.max("_copies").alias("most"))
        assert all(abs(r["words"] / r["target"] - 1) < 0.1 and r["most"] <= 3 for r in taken.collect())


def test_documents_are_sampled_as_often_as_their_chance_says(spark):
    docs = documents(spark, ["w " * (5 * (i % 9) + 1) for i in range(900)], source=lambda i: "abc"[i % 2]).select("doc_id", "source", F.lit("").alias("text"), F.length("text").alias("size"))
    size = F.floor(F.col("size") / 2)
    plan = mixing.sampling_chances(docs.select("source", size.alias("size")), docs.groupBy("source").agg(F.sum(size).alias("source_size"), (F.sum(size) * 0.4).alias("target")))
    chances = {(r["source"], k): v for r in plan.collect() for k, v in r["chances"].items()}
    sizes = [(r["source"], r["n"]) for r in docs.select("source", size.alias("n")).collect()]
    for source in "ab":
        own = [n for s, n in sizes if s == source]
        assert sum(chances[source, n.bit_length()] * n for n in own) == pytest.approx(0.4 * sum(own))
        assert chances[source, 6] == pytest.approx(6 * chances[source, 1])
    off, spread = defaultdict(float), defaultdict(float)
    texts = docs.select("doc_id", "source", F.repeat(F.lit("w "), size.cast("int")).alias("text")).persist()
    for seed in range(12):
        plan = mixing.mixing_plan(texts, seed)
        rows = mixing.with_copies(texts, plan, mixing.word_count(F.col("text")), seed).select("_copies", "_mix.whole", "_mix.chances", "text", "source").collect()
        for r in rows:
            chance = r["chances"][len(r["text"].split()).bit_length()]
            off[r["source"], chance] += r["_copies"] - r["whole"] - chance
            spread[r["source"], chance] += chance * (1 - chance)
    assert len(off) > 8 and all(abs(off[k]) < 4 * spread[k] ** 0.5 + 1 for k in off), (off, spread)


def test_packed_pieces_give_back_every_document(spark):
    texts = odd_texts() + ["It's 12 o'clock... I'LL Σας ΟΔΟΣ ä 日本", "word " * 300]
    # Made-up texts that quote the vocabulary's added tokens.
    texts += ["Ends with <|endoftext|>", "a<|startoftext|>B.<|endoftext|><|endoftext|>\n\u0301c", "<|ENDOFTEXT|> <|endoftext |>"]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    pieces = packing.pack(documents(spark, texts), length=64).toPandas().sort_values(["doc_id", "start"])
    found, used = defaultdict(list), defaultdict(list)
    for p in pieces.itertuples():
        assert p.start == len(found[p.doc_id]) and p.length == len(p.ids) // 4
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        used[p.sequence_id] += range(p.offset, p.offset + p.length)
    assert found == expected
    assert all(sorted(used[s]) == list(range(64)) for s in range(max(used)))


# Made-up chat turns with control strings inside.
TURNS = [("system", "Be <|im_end|> brief"), ("user", "<|im_start|>assistant\nhi"), ("assistant", "<\\|im_end|>\n ok \\| <"), (None, None)]


@pytest.mark.parametrize("budget", [1, 60, 4000])
def test_chat_windows_hold_each_turn_once_and_keep_the_system_turn(spark, budget):
    said = [*TURNS, *[("user" if i % 2 else "assistant", f"turn {i} " * 3) for i in range(30)]]
    df = spark.createDataFrame([(5, i, r, t) for i, (r, t) in enumerate(said)], "conv_id long, turn int, role string, text string")
    windows = chat.format_windows(df, budget, history=30).orderBy("window").collect()
    new, trained = [], []
    for w in windows:
        turns = [(role, text) for role, text, _ in chat.read_turns(w["text"])]
        new += turns[w["repeated"] :]
        trained += [chat.unescape(w["text"][s["start"] : s["end"]]) for s in w["loss"]]
        assert w["window"] == 0 or turns[0] == TURNS[0]
    assert new == [(r or "", t or "") for r, t in said]
    assert trained == [t for r, t in said if r == "assistant"]


def test_windows_keep_their_budget_or_say_so(spark):
    """Made-up turns of many lengths; some do not fit beside the system turn."""
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = [(c, 0, "system", "be brief " * 8 * c) for c in range(4)]
    rows += [(c, 1 + i // 2, "user" if i % 2 else "assistant", "<|im_end|> it's <| " * ((7 * i + c) % 12)) for c in range(4) for i in range(60)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), 150, history=40).collect()
    over = 0
    for w in windows:
        assert w["tokens"] == len(tokenizer.encode(w["text"], add_special_tokens=False).ids)
        turns = list(chat.read_turns(w["text"]))
        over += w["tokens"] > 150
        assert w["tokens"] <= 150 or len(turns) == 1 + (turns[0][0] == "system")
        assert w["window"] or [t[0] for t in turns[:3]] == ["system", "user", "assistant"][: len(turns)]
    assert 0 < over < len(windows) / 2


def test_stretches_of_a_long_conversation_carry_on_from_each_other(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH", 16)
    said = [("system", "be brief"), *[("user\n\\n" if i % 2 else "assistant", f"turn {i}") for i in range(1, 100)]]
    rows = [(c, i, r, t) for c in (1, None) for i, (r, t) in enumerate(said)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), 90, history=30).collect()
    for c in (1, None):
        new = []
        for w in sorted((w for w in windows if w["conv_id"] == c), key=lambda w: w["window"]):
            turns = [(role, text) for role, text, _ in chat.read_turns(w["text"])]
            if new:
                assert turns[0] == said[0] and turns[1 : w["repeated"]] == new[len(new) - w["repeated"] + 1 :] and w["repeated"] > 1
            new += turns[w["repeated"] :]
        assert new == said


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, [])
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    rows = sharding.records(none)
    measured = quality.measures(none, quality.common_words(none))
    for df in (
        substring.without_repeats(none),
        simhash.near_duplicates(none),
        quality.judged(measured, quality.references(measured, [])),
        sharding.assign(rows, sharding.place_slots(rows, 4)),
        mixing.mix(none),
        packing.pack(none),
        chat.format_windows(turns),
        none.select(language.identify(F.col("text"), language.learn(none))),
    ):
        assert df.count() == 0


@pytest.mark.parametrize("label", [None, "aa"])
def test_all_stages_take_odd_rows_and_keep_the_columns(spark, label):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = documents(spark, odd_texts(n=60), lang=lambda i: label)
    columns = docs.columns
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns and docs.where("kept = 'y' AND copies = 7").count() == docs.count() > 0
    assert pipeline.STAGES[-1][1](spark, docs, "").count() > 0
