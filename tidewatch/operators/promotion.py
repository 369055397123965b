"""Which flood-risk model is in service: candidates are tested, and a better one takes over.

A folder holds the models, each under a name of its own, and ``tests``, a table
with one row per tested model. The newest row marked ``in_service`` names the
model to score with. Models are never overwritten, so a scoring job that has
just looked up its model can load it while another takes over.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions import risk
from tidewatch.operators.model import score_with_model, train
from tidewatch.sources.keyed import table_exists

TESTS = "round long, model string, name string, n_test long, brier_score double, in_service boolean"


def standin_model() -> PipelineModel:
    """The stand-in formula as a model that can be saved and loaded like a trained one."""
    t, h, p, r = risk.FEATURES
    z = (
        f"{risk.INTERCEPT}D + {risk.TEMPERATURE_WEIGHT}D * ({t} - {risk.TEMPERATURE_CENTRE}D) + {risk.HUMIDITY_WEIGHT}D * {h}"
        f" - {risk.PRESSURE_WEIGHT}D * ({p} - {risk.PRESSURE_CENTRE}D) + {risk.RAINFALL_WEIGHT}D * {r}"
    )
    return PipelineModel([SQLTransformer(statement=f"SELECT *, 1D / (1D + exp(-({z}))) AS probability FROM __THIS__")])


def tests(spark: SparkSession, folder: str) -> DataFrame:
    """All tests made in ``folder``, oldest round first."""
    path = f"{folder}/tests"
    return spark.read.schema(TESTS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], TESTS)


def model_in_service(spark: SparkSession, folder: str) -> str | None:
    """Path of the model to score with; None before the first promotion."""
    newest = tests(spark, folder).where("in_service").orderBy(F.desc("round")).select("name").first()
    return newest and f"{folder}/models/{newest.name}"


def brier_score(rows: DataFrame, model: PipelineModel | str) -> tuple[int, float | None]:
    """Number of labelled rows, and the mean squared distance of the model's scores from their labels (None without rows)."""
    scored = score_with_model(rows, model)
    return tuple(scored.agg(F.count(F.lit(1)), F.avg((F.col("flood_risk") - F.col("label")) ** 2)).first())


def promote(spark: SparkSession, training: DataFrame, held_out: DataFrame, folder: str) -> DataFrame:
    """Train a candidate, test it and the model in service on ``held_out``, and let the better one serve.

    The first time, the stand-in formula is in service. On equal scores, without
    rows to test on or without rows to learn from, the current model stays.
    Returns this round's tests, one row for each model.
    """
    last = tests(spark, folder).agg(F.max("round")).first()[0]
    now = 0 if last is None else last + 1
    current = model_in_service(spark, folder)
    if current is None:
        current = f"{folder}/models/{uuid.uuid4().hex}"
        standin_model().write().save(current)
    candidate = f"{folder}/models/{uuid.uuid4().hex}"
    held_out = held_out.persist()
    try:
        n, before = brier_score(held_out, current)
        after = None
        if not training.isEmpty():
            after = brier_score(held_out, train(training, candidate))[1]
    finally:
        held_out.unpersist()
    better = before is not None and after is not None and after < before
    rows = [
        (now, "current", current.rsplit("/", 1)[1], n, before, not better),
        (now, "candidate", candidate.rsplit("/", 1)[1], n, after, better),
    ]
    spark.createDataFrame(rows, TESTS).coalesce(1).write.mode("append").parquet(f"{folder}/tests")
    return tests(spark, folder).where(F.col("round") == now)
