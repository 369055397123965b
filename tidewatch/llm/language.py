"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter window is bound
into one vector by multiplying its letters' vectors, each permuted by its
place; a text is the sum of its windows' vectors. A language's prototype is the
sum over its labelled texts, and a text gets the language whose prototype has
the highest cosine.

Learning counts windows per language in each task and adds up the profiles, so
all labelled rows count and only one vector of ``DIMENSIONS`` numbers per language is
gathered, however many languages there are.

Edge cases: a NULL text or one without letters is ``und`` with score 0; rows
with a NULL label are not learned from; equal scores go to the label first in
code-point order; without any label every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.common import documents as read_documents

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Letters share this many vectors: one for each of a to z, the rest for all other letters in turn.
LETTERS = 128
#: Texts whose vectors are held together.
TEXTS_AT_ONCE = 1024
#: Languages compared with a batch of texts at once.
LANGUAGES_AT_ONCE = 256
#: Characters counted at once; longer texts are counted in parts.
PART = 1 << 20
#: Windows whose vectors are held together.
WINDOWS_AT_ONCE = 4096


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """The letter number of every code point: 0 for no letter, a to z 1 to 26, others spread over the rest."""
    classes = np.zeros(0x110000, np.uint8)
    letters = np.array([c for c in range(0x110000) if chr(c).isalpha()])
    classes[letters] = 27 + letters % (LETTERS - 27)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return classes


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))


def _windows(text: str) -> np.ndarray:
    """Codes of the three-letter windows of a text; any run of other characters is one gap, as are both ends."""
    parts = (text[i : i + PART].lower().encode("utf-32-le", "replace") for i in range(0, len(text), PART))
    gap = np.zeros(1, np.uint8)
    letters = np.concatenate([gap, *(_letter_classes()[np.frombuffer(part, "<u4")] for part in parts), gap])
    letters = letters[(letters > 0) | np.r_[True, letters[:-1] > 0]].astype(np.int32)
    return (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]


def _vectors(codes: np.ndarray) -> np.ndarray:
    """The bound vector of each window."""
    v = _letter_vectors()
    first, second, third = codes // LETTERS**2, codes // LETTERS % LETTERS, codes % LETTERS
    return (np.roll(v, 2, axis=1)[first] * np.roll(v, 1, axis=1)[second] * v[third]).astype(np.float32)


def profiles(texts: list[str | None], groups: np.ndarray | None = None) -> np.ndarray:
    """One vector per text, or per group of texts: the sum of its windows' vectors, each text with weight 1."""
    groups = np.arange(len(texts)) if groups is None else groups
    out = np.zeros((int(groups.max()) + 1 if len(groups) else 0, DIMENSIONS), np.float32)
    for i in range(0, len(texts), 64):
        windows = [_windows(t or "") for t in texts[i : i + 64]]
        codes, place = np.unique(np.concatenate(windows), return_inverse=True)
        if not len(codes):
            continue
        sizes = [len(w) for w in windows]
        rows, row = np.unique(groups[i : i + 64], return_inverse=True)
        weight = np.repeat(1 / np.maximum(sizes, 1), sizes)
        counts = np.bincount(np.repeat(row, sizes) * len(codes) + place, weight, len(rows) * len(codes))
        counts = counts.reshape(len(rows), -1).astype(np.float32)
        for j in range(0, len(codes), WINDOWS_AT_ONCE):
            out[rows] += counts[:, j : j + WINDOWS_AT_ONCE] @ _vectors(codes[j : j + WINDOWS_AT_ONCE])
    return out


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A prototype of length 1 for each value of ``lang``, from the columns text and lang."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        counts: dict[str, int] = {}
        for batch in batches:
            number, names = pd.factorize(batch["lang"].to_pandas())
            for name, vector, n in zip(names, profiles(batch["text"].to_pylist(), number), np.bincount(number)):
                sums[name] = sums.get(name, 0) + vector
                counts[name] = counts.get(name, 0) + int(n)
        for name, vector in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "n": [counts[name]], "profile": [vector.astype(float)]})

    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    parts = usable.mapInArrow(run, "lang string, n long, profile array<double>")
    added = (
        parts.select("lang", "n", F.posexplode("profile").alias("i", "x"))
        .groupBy("lang", "i")
        .agg(F.sum("x").alias("x"), F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("profile"))
        .select("lang", F.col("profile.x").alias("profile"))
    )
    vectors = {r["lang"]: np.array(r["profile"]) for r in added.collect()}
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(vectors.items()) if np.any(v)}


def identify(text: Column, model: dict[str, np.ndarray]) -> Column:
    """struct(lang_pred, score) of a text column: the closest language and its cosine, at least 0."""
    names = np.array([*model, UNDETERMINED], object)
    prototypes = np.array([*model.values()], np.float32).reshape(len(model), DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in (b.iloc[i : i + TEXTS_AT_ONCE] for b in batches for i in range(0, max(len(b), 1), TEXTS_AT_ONCE)):
            vectors = profiles(texts.tolist())
            norms = np.linalg.norm(vectors, axis=1)
            known = (norms > 0) & bool(len(model))
            closest, best = np.full(len(texts), -1), np.full(len(texts), -np.inf)
            for i in range(0, len(model), LANGUAGES_AT_ONCE):
                cosines = vectors @ prototypes[i : i + LANGUAGES_AT_ONCE].T / np.maximum(norms, 1e-9)[:, None]
                closer = cosines.max(1) > best
                closest, best = np.where(closer, i + cosines.argmax(1), closest), np.where(closer, cosines.max(1), best)
            yield pd.DataFrame({
                "lang_pred": names[np.where(known, closest, -1)],
                "score": np.where(known, best.clip(0, 1), 0.0).astype(float),
            })

    # Marked so, a filter on the result is not moved below it, which would run it twice.
    return run.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_documents(spark, root)
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
