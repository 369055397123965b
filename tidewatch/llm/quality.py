"""Quality rules: repetition counts and distance from how languages are usually written.

The common words are those that make up at least one in ``RAREST`` words of some
language's documents. Each language's reference is the mean share of character
classes and of these words over its documents. A document is kept if it passes the repetition rules
and its histograms lie close to those of some language, measured by the sum of
their Jensen-Shannon distances (each 0 if equal, 1 with nothing in common).
Text without the small words of a language, such as lists of keywords, thus
needs more usual letters and signs than prose does.

Histograms of short texts say little, so texts under ``MIN_WORDS`` words have
failed before they are compared, and are not part of any reference.

Edge cases: a NULL text has no words; rows without a language are compared but
not learned from; without any reference the repetition rules decide alone;
repeated rows are judged alike; an empty table gives no rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import WORD, stored
from tidewatch.llm.common import documents as read_documents

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Largest sum of both distances from the closest language that still counts as usual writing,
#: chosen on labelled documents with even ids so that hardly a good one fails.
MAX_DISTANCE = 0.42
#: Character classes in the order they are taken out of the words of a text. What remains is a further class, and so is white space.
CLASSES = (r"[a-z]+", r"[A-Z]+", r"\p{L}+", r"\p{N}+", r"[.,;:!?'\"()\-]+")
#: A word is common in a language if it is at least one in this many of its words, so no language has more common words than this.
RAREST = 200


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even if ``use`` needs it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    """The words of a text. Splitting at a plain blank is much faster than matching each word."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def common_words(documents: DataFrame) -> list[str]:
    """The common words of all languages, in lower case; signs without a letter are none."""
    words = documents.where("lang IS NOT NULL").select("lang", F.explode(_words(F.col("text"))).alias("word"))
    counts = stored(words.groupBy("lang", F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("n")), "words")
    found = counts.join(counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang").where((F.col("n") * RAREST >= F.col("total")) & F.col("word").rlike(r"\p{L}"))
    return [r["word"] for r in found.select("word").distinct().orderBy("word").collect()]


def _repeated_words() -> Column:
    """Words covered by three-word windows that occur at least twice in ``words``; only texts with such windows have them sorted."""
    return F.expr("""
        get(transform(
            array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (word, i) -> xxhash64(word, get(words, i + 1), get(words, i + 2)))),
            windows -> if(size(array_distinct(windows)) = size(windows), 0L, aggregate(
                sort_array(flatten(transform(
                    array(sort_array(transform(windows, (h, i) -> struct(h, i AS at)))),
                    s -> transform(filter(s, (x, j) -> x.h = get(s, j - 1).h OR x.h = get(s, j + 1).h), x -> x.at)))),
                struct(0L AS n, 0 AS until),
                (a, at) -> struct(a.n + at + 3 - greatest(at, a.until) AS n, at + 3 AS until)).n)), 0)""")


def _occurrences(found: Column, common: list[str]) -> Column:
    """How often each of the ``common`` words, which are in ascending order, is in ``found``, which holds no others."""
    ordered = F.sort_array(F.concat(found, F.lit(common).cast("array<string>")))  # with each word once more, so that none is missing
    ends = _once(ordered, lambda s: F.filter(F.transform(s, lambda w, i: F.when(w == F.get(s, i + 1), F.lit(None)).otherwise(i + 1)), lambda end: end.isNotNull()))
    return _once(ends, lambda e: F.transform(e, lambda end, i: end - F.coalesce(F.get(e, i - 1), F.lit(0)) - 1))


def measures(documents: DataFrame, common: list[str]) -> DataFrame:
    """Per document: doc_id, lang, word and repetition counts, and the histograms of classes and ``common`` words, in ascending order, as counts."""
    common = sorted(set(common))
    rows = documents.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    rows = rows.select("doc_id", "lang", F.char_length("text").alias("n_chars"), _words(F.col("text")).alias("words"), lines.alias("lines"))
    rows = rows.withColumn("rest0", F.array_join("words", ""))
    for i, pattern in enumerate(CLASSES):
        rows = rows.withColumn(f"rest{i + 1}", F.regexp_replace(f"rest{i}", pattern, ""))
    left = [*[F.char_length(f"rest{i}") for i in range(len(CLASSES) + 1)], F.lit(0)]
    classes = [a - b for a, b in zip(left, left[1:])]
    rows = rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        left[0].cast("long").alias("word_chars"),
        F.regexp_count("rest3", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words().cast("long").alias("n_repeat_words"),
        F.array(classes[0], F.col("n_chars") - left[0], *classes[1:]).alias("classes"),
        F.filter(F.transform("words", F.lower), lambda w: w.isin(common)).alias("common"),
    )
    others = (F.col("n_words") - F.size("common")).cast("int")
    return rows.withColumn("common", F.concat(_occurrences(F.col("common"), common), F.array(others)))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return _once(F.greatest(total, F.lit(1)), lambda n: F.transform(counts, lambda x: x / n))


def references(measured: DataFrame, common: list[str]) -> list[dict]:
    """For each language the mean shares of character classes and common words."""
    usable = measured.where(F.col("lang").isNotNull() & (F.col("n_words") >= MIN_WORDS))
    shares = usable.select("lang", _shares(F.col("classes")).alias("classes"), _shares(F.col("common")).alias("common"))
    mean = lambda name, n: F.array(*[F.avg(F.get(name, F.lit(i))) for i in range(n)]).alias(name)
    found = shares.groupBy("lang").agg(mean("classes", len(CLASSES) + 2), mean("common", len(common) + 1))
    return [r.asDict() for r in found.orderBy("lang").collect()]


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, with base 2."""
    information = lambda x, y: x * F.log2(2 * x / (x + y))
    parts = F.zip_with(p, q, lambda x, y: F.when(x == 0, y).when(y == 0, x).otherwise(information(x, y) + information(y, x)))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def judged(measured: DataFrame, known: list[dict]) -> DataFrame:
    """Add base_failed, the distances from the closest language, and kept."""
    table = F.from_json(F.lit(json.dumps([{k: r[k] for k in ("classes", "common")} for r in known])), "array<struct<classes array<double>, common array<double>>>")
    closest = lambda name: F.coalesce(_once(_shares(F.col(name)), lambda p: F.array_min(F.transform(table, lambda r: distance(p, r[name])))), F.lit(0.0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumns({"base_failed": failed, "class_distance": closest("classes"), "word_distance": closest("common")}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("class_distance") + F.col("word_distance") <= MAX_DISTANCE)
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    documents = read_documents(spark, root)
    common = common_words(documents)
    measured = stored(measures(documents, common), "quality")
    return judged(measured, references(measured, common)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )
