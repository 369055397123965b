"""Jobs whose output SQL cannot state exactly, checked against brute force on the same tables."""

import hashlib
import hmac
import math
import os

import numpy as np

from tidewatch.plans import flood_risk, readings
from tidewatch.plans.common import Tables


def test_anonymized_rows_equal_python_tokens_and_cells(spark, data_root):
    root = os.path.join(data_root, "odd")
    src = Tables(spark, root).sensor_readings.collect()
    got = readings.anonymize_locations(spark, root).collect()
    assert len(got) == len(src)

    def cell(v):
        return None if v is None else math.floor(float(v) * 10) / 10

    def expect(r):
        token = None if r.sensor_id is None else hmac.new(b"demo-key", str(r.sensor_id).encode(), hashlib.sha256).hexdigest()
        loc = r.location
        lat = None if loc is None else cell(loc.latitude)
        lon = None if loc is None else cell(loc.longitude)
        return repr((token, r.timestamp, r.region, r.temperature, r.humidity, r.pressure, lat, lon))

    assert sorted(map(lambda r: repr(tuple(r)), got)) == sorted(map(expect, src))


def test_trained_coefficients_equal_newton_on_the_same_rows(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    coef = {r.term: r.coefficient for r in flood_risk.train_flood_risk_model(spark, root).collect()}
    rows = flood_risk._training_rows(Tables(spark, root)).select(
        "avg_temperature", "avg_humidity", "avg_pressure", "rainfall", "label").collect()
    x = np.array([[1.0, *r[:4]] for r in rows])
    y = np.array([r[4] for r in rows])
    beta = np.zeros(5)
    for _ in range(100):
        mu = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (mu * (1 - mu))[:, None]), x.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    for term, want in zip(["intercept", "temperature", "humidity", "pressure", "rainfall"], beta):
        assert math.isclose(coef[term], want, rel_tol=1e-5, abs_tol=1e-7), term
    assert {r.n_rows for r in flood_risk.train_flood_risk_model(spark, root).collect()} == {len(rows)}
