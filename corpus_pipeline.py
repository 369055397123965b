"""From raw documents to packed training sequences.

Each stage takes (spark, docs, table_root) and works on all rows the stage
before it kept. ``run`` writes every stage's rows as Parquet under the shared
checkpoint folder and starts the next stage from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import language, mixing, packing, simhash, substring
from tidewatch.llm.common import documents, stored


def keep_identified(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Documents in some language; those without a letter go. Missing labels are filled in.

    Without any label nothing can be learned, and all documents stay.
    """
    model = language.learn(docs)
    if not model:
        return docs
    found = docs.withColumn("_found", language.identify(F.col("text"), model)["lang_pred"])
    known = found.where(F.col("_found") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Documents without the passages of earlier ones; those with nothing left go, unchanged ones keep their layout."""
    cut = substring.without_repeats(docs).where("_kept.n_words > _kept.n_removed")
    text = F.when(F.col("_kept.n_removed") > 0, F.col("_kept.text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Every source's documents as often as its weight asks for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Pieces of documents laid out in sequences of one length."""
    return packing.pack(docs)


STAGES = [
    ("language identification", keep_identified),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_root: str) -> DataFrame:
    """Apply all stages to the documents under ``table_root``."""
    docs = documents(spark, table_root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_root), name.replace(" ", "_"))
    return docs
