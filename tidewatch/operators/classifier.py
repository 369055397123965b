"""Score windows with any saved classifier that gives class probabilities.

The classifier may be of any kind, as long as it has ``predict_proba``: it takes
rows of temperature, humidity, pressure and rainfall and gives a column for each
class. Its file is read once, and every Python worker loads it once.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidewatch.functions.risk import FEATURES, feature_vector

#: Larger files are refused, since each task gets the classifier.
MAX_BYTES = 1 << 29
ROWS_AT_ONCE = 10_000


def read_saved(spark: SparkSession, path: str) -> bytes:
    """The content of a saved classifier, from any place that Spark can read."""
    files = spark.read.format("binaryFile").load(path)
    sizes = [r["length"] for r in files.select("length").limit(2).collect()]
    if len(sizes) != 1 or sizes[0] > MAX_BYTES:
        raise ValueError(f"{path} is not one file of at most {MAX_BYTES} bytes")
    return bytes(files.select("content").first()[0])


def flood_probability(saved: bytes, load: Callable[[bytes], object] = pickle.loads) -> Column:
    """The class 1 probability of a window's features, NULL if one is NULL or NaN; ``load`` makes the classifier from its file."""

    def prepare() -> Callable[..., np.ndarray]:
        classifier = load(saved)
        classes = list(getattr(classifier, "classes_", (0, 1)))

        def predict(rows: np.ndarray) -> np.ndarray:
            known = ~np.isnan(rows).any(axis=1)
            out = np.zeros(len(rows))
            if known.any() and 1 in classes:
                out[known] = np.asarray(classifier.predict_proba(rows[known]))[:, classes.index(1)]
            return out

        return predict

    score = predict_batch_udf(prepare, return_type=DoubleType(), batch_size=ROWS_AT_ONCE, input_tensor_shapes=[[len(FEATURES)]])
    features = F.transform(feature_vector(), lambda x: F.coalesce(x, F.lit(math.nan)))
    return F.when(~F.exists(features, F.isnan), score(features))


def score_windows(windows: DataFrame, saved: bytes, load: Callable[[bytes], object] = pickle.loads) -> DataFrame:
    """``windows`` with the probability as ``flood_risk``."""
    return windows.withColumn("flood_risk", flood_probability(saved, load).cast("float"))
