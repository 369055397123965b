"""Near duplicates by SimHash, with candidates filtered on a ring of segments.

A fingerprint's 64 bits form a ring of three segments. If two fingerprints
differ in at most two bits, there is a segment from which every chain of
consecutive segments stays within its share of those bits: none in the first
segment, at most one in the first two, at most two in all three. The remaining
bits form such a ring again, so a pair that links agrees exactly in one segment
and in a third of the rest. These bits are the bucket; pairs of a bucket are
pruned by the chain rule and then compared in full.

Copies collapse to one fingerprint first. A bucket with many different
fingerprints is not compared pair by pair: fingerprints that reach one value by
changing at most one bit lie within two bits of each other, so tying each such
set to its smallest member finds the same components from a bounded number of
rows per fingerprint.

Edge cases: a text without words has fingerprint 0 and links like any other; a
shorter text than one shingle counts as one; rows sharing a doc_id count as one
document in components, but only copies of one text do when duplicates are
removed, as sources may number their documents separately; a NULL doc_id takes the component of its equals, if any; an empty
table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import documents as read_documents
from tidewatch.llm.common import stored
from tidewatch.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Buckets with more fingerprints than this are linked through one-bit changes.
PAIRWISE = 64
#: Fingerprints that more than one in this many documents have are looked up by broadcast; there are fewer of them than this.
COMMON = 10_000
#: The ring: segments of 21, 21 and 22 bits, lowest first.
SEGMENTS = ((0, 21), (21, 21), (42, 22))


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer: each bit is set if over half of the shingles' hashes set it."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # lowers A-Z only
    if not words:
        return 0
    width = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS, *others: str) -> DataFrame:
    """(doc_id, fingerprint) of every document, and other columns of it."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return documents.select("doc_id", run("text").alias("fingerprint"), *others)


def _bits(start: int, width: int) -> int:
    """A mask of ``width`` bits from ``start`` on, going round the ring."""
    return sum(1 << (start + i) % 64 for i in range(width))


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _ring() -> list[tuple[int, int]]:
    """(bits of a bucket, bits of the first two segments) for each segment and each third of the rest."""
    found = []
    for i, (start, width) in enumerate(SEGMENTS):
        rest, segment = 64 - width, _bits(start, width)
        chain = segment | _bits(*SEGMENTS[(i + 1) % 3])
        cuts = [rest * k // 3 for k in range(4)]
        found += [(segment | _bits(start + width + a, b - a), chain) for a, b in zip(cuts, cuts[1:])]
    return found


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between documents whose fingerprints differ in at most two bits.

    One document stands for all with its fingerprint. Together the links connect
    every pair within the distance, directly or through others within it.
    """
    groups = stored(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("doc")), "fingerprints")
    f = F.col("fingerprint")
    buckets = [F.struct(F.lit(i).alias("k"), f.bitwiseAND(_signed(m)).alias("value"), _signed(c).alias("chain")) for i, (m, c) in enumerate(_ring())]
    keyed = groups.select("fingerprint", "doc", F.explode(F.array(*buckets)).alias("at")).select("at.*", "fingerprint", "doc")
    sizes = keyed.groupBy("k", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(keyed.join(sizes, ["k", "value"]), "buckets")

    pair = F.expr(f"""flatten(transform(members, (x, i) -> transform(filter(slice(members, i + 2, {PAIRWISE}),
        y -> bit_count((x.fingerprint ^ y.fingerprint) & chain) <= 1 AND bit_count(x.fingerprint ^ y.fingerprint) <= {MAX_BITS}),
        y -> struct(x.doc AS a, y.doc AS b))))""")
    small = (
        shared.where(F.col("n") <= PAIRWISE)
        .groupBy("k", "value", "chain")
        .agg(F.collect_list(F.struct("fingerprint", "doc")).alias("members"))
        .select(F.explode(pair).alias("link"))
        .select("link.*")
    )
    changes = F.array(F.lit(0).cast("long"), *[_signed(1 << i) for i in range(64)])
    crowded = shared.where(F.col("n") > PAIRWISE).select("fingerprint", "doc").distinct()
    large = (
        crowded.select("doc", F.explode(F.transform(changes, lambda c: f.bitwiseXOR(c))).alias("value"))
        .groupBy("value")
        .agg(F.min("doc").alias("a"), F.collect_set("doc").alias("docs"))  # at most 65 fingerprints reach one value
        .select("a", F.explode("docs").alias("b"))
    )
    return small.union(large)


def _looked_up(prints: DataFrame, results: DataFrame) -> DataFrame:
    """``prints`` with the row that ``results`` (fingerprint, n, ...) has for each fingerprint, n being its documents.

    All documents of a fingerprint would meet in one task of a shuffle, so common fingerprints are broadcast instead.
    """
    common = F.col("n") * COMMON > prints.count()
    few = F.broadcast(results.where(common).drop("n"))
    others = prints.join(few, "fingerprint", "left_anti").join(results.where(~common).drop("n"), "fingerprint")
    return prints.join(few, "fingerprint").union(others)


def near_duplicates(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id): component_id is the smallest doc_id reachable over links."""
    prints = stored(fingerprints(documents, words_per_shingle), "simhash")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc"), F.count(F.lit(1)).alias("n"))
    found = groups.join(components(links(prints)), F.col("doc") == F.col("node"), "left")
    found = stored(found.select("fingerprint", "n", F.coalesce("component", "doc").alias("component_id")), "simhash_groups")
    return _looked_up(prints, found).select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with one document of each component: the one with the smallest doc_id.

    Components are made of fingerprints here, so different texts with one doc_id
    don't tie theirs together. Repeated rows stay once, and so do rows without an
    id for each text.
    """
    rows = documents.withColumn("_text", F.xxhash64("text"))
    prints = stored(
        fingerprints(rows.where("doc_id IS NOT NULL"), words_per_shingle, "_text").select(
            "fingerprint", F.struct(F.col("doc_id").alias("id"), F.col("_text").alias("hash")).alias("doc")
        ),
        "simhash",
    )
    near = components(links(prints.select(F.col("fingerprint").alias("doc_id"), "fingerprint")))
    groups = prints.groupBy("fingerprint").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = groups.join(near, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "n", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    groups = stored(groups, "simhash_groups")
    stays = groups.groupBy("component").agg(F.min("first").alias("stays"))
    stays = stored(groups.join(stays, "component").select("fingerprint", "n", "stays"), "simhash_stays")
    later = _looked_up(prints, stays).where("doc > stays")
    later = later.select(F.col("doc.id").alias("doc_id"), F.col("doc.hash").alias("_text")).distinct()
    kept = rows.join(later, ["doc_id", "_text"], "left_anti")
    return kept.dropDuplicates(["doc_id", "_text"]).select(*documents.columns)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate component of every document."""
    found = near_duplicates(read_documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
