"""Mix sources to target weights by Pareto order sampling.

A source's target divided by its size is the number of copies expected of its
documents. The whole part is certain: every document is taken that often. The rest
is a sample of unequal probability, in which a document's chance grows with the
number of binary digits of its length, as long texts hold more that is not said
elsewhere. Each document draws random odds and divides them by its inclusion odds,
and those with the lowest quotients are taken as long as they fit into the words
left to the source. Where a long document no longer fits, later ones that are much
shorter than the gap fill it. The draw is a hash of the row, so reruns agree.

Edge cases: a NULL text has no words and is taken 0 words of; NULL is a source
of its own, the last; equal rows draw the same odds and are taken together; a
source without words has target 0; an empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.common import documents as read_documents
from tidewatch.llm.common import stored, word_count

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A document is taken at most this often.
MAX_COPIES = 3
#: Ranges of the sampling order whose words are summed before one of them is looked at row by row.
RANGES = 4096
#: A gap is filled with documents of at most this part of its words.
FILLING = 3
#: Smaller gaps, as part of a source's sample, stay: filling them would favour short documents for nothing.
SMALL_GAP = 0.01


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Per source: source_size and target words; targets sum to all words.

    Sources share the words by weight, none above ``max_copies`` times its own
    size. What the capped ones leave is shared again by weight: in the order of
    cap over weight, the share of each weight is highest where the last capped
    source has been set aside.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    ranked = by_source.withColumn("i", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("i") % len(weights) + 1).cast("int"))
    capped = ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_copies)
    earlier = Window.orderBy(F.col("cap") / F.col("weight"), "i").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    return capped.withColumn("share", left / weight_left).select(
        "source",
        "source_size",
        F.least(F.col("cap").cast("double"), F.max("share").over(everything) * F.col("weight")).alias("target"),
    )


def _digits(size: Column) -> Column:
    """Binary digits of a number of words, at least one."""
    return F.length(F.bin(F.greatest(size, F.lit(1))))


def sampling_chances(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with whole copies, words to sample, and each length's chance to be in the sample.

    Chances are proportional to the digits of the length and stop at 1; what the
    stopped ones leave goes to the others, so the expected words are those asked for.
    """
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(expected + 1e-9)
    asked = targets.withColumn("whole", whole).withColumn("sampled", F.greatest(F.col("target") - whole * F.col("source_size"), F.lit(0.0)))
    lengths = sizes.groupBy(F.col("source").alias("of"), _digits(F.col("size")).alias("digits")).agg(F.sum("size").alias("words"))
    of = Window.partitionBy("of")
    longer = of.orderBy(F.desc("digits")).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.col("digits") * F.col("words")
    left = F.col("sampled") - F.coalesce(F.sum("words").over(longer), F.lit(0))
    weight_left = F.sum(weight).over(of) - F.coalesce(F.sum(weight).over(longer), F.lit(0))
    shares = lengths.join(asked.select("source", "sampled"), F.col("of").eqNullSafe(F.col("source"))).withColumn("share", F.try_divide(left, weight_left))
    chance = F.least(F.greatest(F.max("share").over(of), F.lit(0.0)) * F.col("digits"), F.lit(1.0))
    chances = shares.select("of", "digits", chance.alias("chance")).groupBy("of").agg(F.map_from_entries(F.collect_list(F.struct("digits", "chance"))).alias("chances"))
    return asked.join(chances, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _order(size: Column, chances: Column, seed: int) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) into (0, 1) without changing the order."""
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", size), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    chance = F.element_at(chances, _digits(size))
    quotient = draw / (1 - draw) * (1 - chance) / F.greatest(chance, F.lit(1e-12))
    return quotient / (1 + quotient)


def _cuts(ordered: DataFrame, name: str) -> DataFrame:
    """Per source (``of``), the last ``order`` until which all documents fit into ``room`` words, and the words left.

    No task sorts a whole source: words are summed per range of order values, and
    only the range in which the room ends is summed row by row.
    """
    ranges = ordered.groupBy("of", F.floor(F.col("order") * RANGES).alias("range")).agg(F.sum("size").alias("words"), F.first("room").alias("room"))
    until = F.sum("words").over(Window.partitionBy("of").orderBy("range"))
    last = ranges.withColumn("until", until).withColumn("before", F.col("until") - F.col("words"))
    last = last.where("until > room AND before <= room").select(F.col("of").alias("in"), "range", "before")
    inside = ordered.join(last, F.col("of").eqNullSafe(F.col("in")) & (F.floor(F.col("order") * RANGES) == F.col("range")))
    words = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("order"))
    fits = F.col("words") <= F.col("room")
    return (
        inside.withColumn("words", words)
        .groupBy("of")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("order"))), (F.min("range") - 0.5) / RANGES).alias(name),
            (F.first("room") - F.coalesce(F.max(F.when(fits, F.col("words"))), F.first("before"))).alias("left"),
            F.first("room").alias("room"),
        )
    )


def mixing_plan(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Per source: source_size, target, whole copies, chances, and up to which order value documents are sampled.

    Up to ``cut`` all are taken, up to ``filled`` only those of at most ``short`` words.
    """
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    targets = stored(sampling_chances(sizes, source_targets(sizes)), "mix_targets")
    sampling = targets.where("sampled >= 1").select(F.col("source").alias("of"), F.col("sampled").alias("room"), "chances")
    ordered = sizes.join(sampling, F.col("source").eqNullSafe(F.col("of"))).withColumn("order", _order(F.col("size"), F.col("chances"), seed))
    ordered = ordered.select("of", "room", "order", "size")
    short = F.when(F.col("left") > SMALL_GAP * F.col("room"), F.floor(F.col("left") / FILLING)).otherwise(0)
    cuts = stored(_cuts(ordered, "cut").withColumn("short", short).drop("room"), "mix_cuts")
    gaps = cuts.select(F.col("of").alias("in"), "cut", "short", "left")
    later = ordered.join(gaps, F.col("of").eqNullSafe(F.col("in"))).where("order > cut AND size <= short")
    filled = _cuts(later.select("of", F.col("left").alias("room"), "order", "size"), "filled").select(F.col("of").alias("in"), "filled")
    cuts = cuts.join(filled, F.col("of").eqNullSafe(F.col("in")), "left").drop("in", "left")
    # Without a range in which the room ends, all documents fit; sources without a sample take none.
    everything = F.when(F.col("sampled") >= 1, 1.0).otherwise(-1.0)
    return stored(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "whole", "chances", F.coalesce("cut", everything).alias("cut"), F.coalesce("short", F.lit(0)).alias("short"),
            F.coalesce("filled", F.lit(1.0)).alias("filled"),
        ),
        "mix_plan",
    )


def with_copies(documents: DataFrame, plan: DataFrame, size: Column, seed: int = 0) -> DataFrame:
    """``documents`` with the source's row of ``plan`` as struct ``_mix`` and ``_copies``, how often each is taken."""
    of = plan.select(F.struct("*").alias("_mix"))
    order = _order(size, F.col("_mix.chances"), seed)
    sampled = (order <= F.col("_mix.cut")) | ((size <= F.col("_mix.short")) & (order <= F.col("_mix.filled")))
    return documents.join(of, documents["source"].eqNullSafe(F.col("_mix.source")), "left").withColumn(
        "_copies", (F.col("_mix.whole") + sampled.cast("int")).cast("int")
    )


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words a mix of all sources by weight takes of it."""
    docs = read_documents(spark, root)
    plan = mixing_plan(docs)
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_copies(sizes, plan, F.col("size")).select(
        "doc_id",
        "size",
        F.col("_mix.source_size").alias("source_size"),
        F.col("_mix.target").alias("target"),
        (F.col("size") * F.col("_copies")).alias("taken"),
    )


def mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, columns unchanged."""
    size = word_count(F.col("text"))
    rows = with_copies(documents, mixing_plan(documents, seed), size, seed)
    return rows.withColumn("_copy", F.explode(F.expr("array_repeat(0, _copies)"))).select(*[documents[c] for c in documents.columns])
