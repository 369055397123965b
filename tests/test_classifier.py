"""Scores of a saved classifier equal those of the same classifier called directly."""

import numpy as np
import pytest
from pyspark import cloudpickle

from tidewatch.functions.risk import FEATURES
from tidewatch.operators import classifier


def made_up_classifier(classes):
    """Gives its classes in any order, and fails on missing values as most classifiers do."""

    class Made:
        classes_ = np.array(classes)

        def predict_proba(self, rows):
            assert rows.shape[1] == 4 and not np.isnan(rows).any()
            wet = 1 / (1 + np.exp(-(rows @ [0.1, 0.02, -0.001, 0.3])))
            return np.column_stack([wet if c == 1 else 1 - wet for c in self.classes_])

    return Made()


@pytest.mark.parametrize("classes", [(0, 1), (1, 0), (0,)])
def test_any_classifier_scores_complete_windows(spark, scratch, classes):
    model = made_up_classifier(classes)
    with open(f"{scratch}/model", "wb") as file:
        cloudpickle.dump(model, file)
    rows = np.random.default_rng(1).normal(0, 3, (50, 4))
    gaps = [(None, 1.0, 1.0, 1.0), (1.0, float("nan"), 1.0, 1.0), (1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame([*map(tuple, rows.tolist()), *gaps], ", ".join(f"{c} double" for c in FEATURES))
    found = [r["flood_risk"] for r in classifier.score_windows(df, classifier.read_saved(spark, f"{scratch}/model")).collect()]
    want = model.predict_proba(rows)[:, classes.index(1)] if 1 in classes else np.zeros(50)
    assert found[50:] == [None] * 3 and np.allclose(found[:50], want, atol=1e-6)


def test_large_or_missing_files_are_refused(spark, scratch, monkeypatch):
    monkeypatch.setattr(classifier, "MAX_BYTES", 3)
    with open(f"{scratch}/model", "wb") as file:
        file.write(b"made-up")
    with pytest.raises(ValueError):
        classifier.read_saved(spark, f"{scratch}/model")
