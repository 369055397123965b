"""The flood-risk score and its features.

The stand-in model is a fixed logistic function of the window means and the
hour's rainfall. Its coefficients are illustrative, not meteorological; a
trained model (``tidewatch.operators.model``) replaces it in production.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in coefficients: intercept, then temperature (about 30 °C), humidity,
# pressure (about 1013 hPa) and rainfall.
INTERCEPT = -4.0
TEMPERATURE_WEIGHT, TEMPERATURE_CENTRE = 0.02, 30.0
HUMIDITY_WEIGHT = 0.04
PRESSURE_WEIGHT, PRESSURE_CENTRE = 0.05, 1013.0
RAINFALL_WEIGHT = 0.08

FEATURES = ["avg_temperature", "avg_humidity", "avg_pressure", "rainfall"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standin_logit(t, h, p, r) -> Column:
    """Linear predictor of the stand-in model over double inputs."""
    t, h, p, r = (_col(x).cast("double") for x in (t, h, p, r))
    return (
        F.lit(INTERCEPT)
        + F.lit(TEMPERATURE_WEIGHT) * (t - F.lit(TEMPERATURE_CENTRE))
        + F.lit(HUMIDITY_WEIGHT) * h
        - F.lit(PRESSURE_WEIGHT) * (p - F.lit(PRESSURE_CENTRE))
        + F.lit(RAINFALL_WEIGHT) * r
    )


def flood_risk(t="avg_temperature", h="avg_humidity", p="avg_pressure", r="rainfall") -> Column:
    """Probability of flooding, 1 / (1 + exp(-z)), as double. Any NULL input gives NULL.

    Scores aggregated windows, never single readings: the order matters.
    """
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-standin_logit(t, h, p, r)))


def feature_vector(t="avg_temperature", h="avg_humidity", p="avg_pressure", r="rainfall") -> Column:
    """Model input in the fixed order temperature, humidity, pressure, rainfall."""
    return F.array(*[_col(x).cast("double") for x in (t, h, p, r)])
