"""A retrained model takes over only when it predicts later floods better."""

import os

import numpy as np
import pytest

from tidewatch.functions.risk import FEATURES, flood_risk
from tidewatch.operators.model import score_with_model
from tidewatch.operators.promotion import model_in_service, promote, standin_model
from tidewatch.operators.promotion import tests as made_tests
from tidewatch.plans.flood_risk import promote_flood_model

LABELLED = ", ".join(f"{c} double" for c in [*FEATURES, "label"])


def _rows(spark, floods, seed, n=400):
    """Rows whose label follows ``floods`` of the rainfall, with some noise."""
    rng = np.random.default_rng(seed)
    rain = rng.uniform(0, 50, n)
    label = rng.random(n) < np.where(floods(rain), 0.9, 0.1)
    table = np.column_stack([rng.normal(20, 5, n), rng.uniform(20, 90, n), rng.normal(1013, 5, n), rain, label])
    return spark.createDataFrame([tuple(map(float, r)) for r in table], LABELLED)


def _heavy(rain):
    return rain > 25


def test_standin_model_scores_as_the_formula(spark):
    rows = _rows(spark, lambda r: r > 25, 1, 20).unionByName(spark.createDataFrame([(20.0, 50.0, 1013.0, None, 0.0)], LABELLED))
    scored = score_with_model(rows.withColumn("want", flood_risk()), standin_model()).collect()
    assert len(scored) == 21
    assert all(r.want == pytest.approx(r.flood_risk) if r.want is not None else r.flood_risk is None for r in scored)


def test_better_candidate_serves_and_worse_one_does_not(spark, scratch):
    later = _rows(spark, _heavy, 2)
    first = {r.model: r for r in promote(spark, _rows(spark, _heavy, 3), later, scratch).collect()}
    assert first["candidate"].in_service and not first["current"].in_service
    assert first["candidate"].brier_score < first["current"].brier_score
    serving = model_in_service(spark, scratch)
    assert serving.endswith(first["candidate"].name)

    second = {r.model: r for r in promote(spark, _rows(spark, lambda r: r < 25, 4), later, scratch).collect()}
    assert second["current"].name == first["candidate"].name
    assert second["current"].brier_score == pytest.approx(first["candidate"].brier_score)
    assert second["current"].in_service and not second["candidate"].in_service
    assert model_in_service(spark, scratch) == serving
    assert made_tests(spark, scratch).count() == 4


def test_current_model_stays_without_rows(spark, scratch):
    rows = _rows(spark, lambda r: r > 25, 5)
    for i, (training, held_out) in enumerate([(rows, rows.limit(0)), (rows.limit(0), rows)]):
        out = {r.model: r for r in promote(spark, training, held_out, f"{scratch}/{i}").collect()}
        assert out["current"].in_service and not out["candidate"].in_service
        assert out["candidate"].brier_score is None


def test_job_compares_both_models_on_the_same_rows(spark, data_root):
    rows = promote_flood_model(spark, os.path.join(data_root, "sf0.01")).collect()
    assert {r.model for r in rows} == {"current", "candidate"}
    assert len({r.n_test for r in rows}) == 1 and rows[0].n_test > 0
    assert [r.in_service for r in sorted(rows, key=lambda r: (r.brier_score, r.model != "current"))] == [True, False]
