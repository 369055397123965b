"""Model training, loading and evaluation against brute-force computations on built rows."""

import itertools
import math
import os

import numpy as np

from frames import duck
from tidewatch.functions.risk import flood_risk
from tidewatch.operators import model as md
from tidewatch.plans.flood_risk import forecast_floods


def made_up_rows(n=400, seed=7):
    """Synthetic hourly features with labels drawn from a known logistic model (made up for the test)."""
    rng = np.random.default_rng(seed)
    t, h, p, r = rng.normal(25, 5, n), rng.normal(70, 10, n), rng.normal(1010, 6, n), rng.gamma(2.0, 5.0, n)
    z = -6 + 0.05 * t + 0.03 * h - 0.04 * (p - 1010) + 0.12 * r
    y = (rng.random(n) < 1 / (1 + np.exp(-z))).astype(float)
    return [(float(a), float(b), float(c), float(d), float(e)) for a, b, c, d, e in zip(t, h, p, r, y)]


def newton_logistic(rows):
    x = np.array([[1.0, *r[:4]] for r in rows])
    y = np.array([r[4] for r in rows])
    beta = np.zeros(5)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (mu * (1 - mu))[:, None]), x.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_fit_matches_newton_and_reloads(spark, scratch):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "avg_temperature double, avg_humidity double, avg_pressure double, rainfall double, label double")
    model = md.train(df, f"{scratch}/model")
    got = md.coefficients(spark, model, len(rows)).orderBy("term").collect()
    want = dict(zip(md.TERMS, newton_logistic(rows)))
    for r in got:
        assert math.isclose(r.coefficient, want[r.term], rel_tol=1e-6, abs_tol=1e-8), r.term
    scored = md.score_with_model(df.limit(20), f"{scratch}/model").collect()
    beta = newton_logistic(rows)
    for r in scored:
        z = beta[0] + beta[1] * r.avg_temperature + beta[2] * r.avg_humidity + beta[3] * r.avg_pressure + beta[4] * r.rainfall
        assert math.isclose(r.flood_risk, 1 / (1 + math.exp(-z)), rel_tol=1e-6)


def test_missing_feature_scores_null(spark, scratch):
    rows = made_up_rows(100)
    df = spark.createDataFrame(rows, "avg_temperature double, avg_humidity double, avg_pressure double, rainfall double, label double")
    md.train(df, f"{scratch}/model")
    gap = spark.createDataFrame([(20.0, 60.0, 1000.0, None)], "avg_temperature double, avg_humidity double, avg_pressure double, rainfall double")
    assert md.score_with_model(gap, f"{scratch}/model").collect()[0].flood_risk is None


def test_auc_and_log_loss_equal_pairwise_brute_force(spark):
    rows = made_up_rows(120, seed=3)
    rows += [rows[0][:4] + (1.0 - rows[0][4],)]  # a tie between classes
    df = spark.createDataFrame(rows, "avg_temperature double, avg_humidity double, avg_pressure double, rainfall double, label double")
    got = md.evaluate(df).collect()[0]
    scores = [(r.s, r.label) for r in df.select(flood_risk().alias("s"), "label").collect()]
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    loss = sum(-math.log(s) if y == 1 else -math.log(1 - s) for s, y in scores) / len(scores)
    assert (got.n_rows, got.n_positive) == (len(scores), len(pos))
    assert math.isclose(got.auc, wins / (len(pos) * len(neg)), rel_tol=1e-12)
    assert math.isclose(got.log_loss, loss, rel_tol=1e-9)


def test_one_class_and_empty_inputs_give_null_not_errors(spark):
    from tidewatch.operators.lateness import watermark_coverage

    rows = [r[:4] + (0.0,) for r in made_up_rows(20)]
    df = spark.createDataFrame(rows, "avg_temperature double, avg_humidity double, avg_pressure double, rainfall double, label double")
    got = md.evaluate(df).collect()[0]
    assert got.n_positive == 0 and got.auc is None and got.log_loss is not None
    empty = spark.createDataFrame([], "lateness bigint")
    cov = watermark_coverage(empty).collect()
    assert len(cov) == 6 and all(r.coverage is None and r.recommended is False for r in cov)


def test_forecast_equals_newton_fit_on_features_known_in_time(spark, data_root):
    """Features stated in SQL and a Newton solve give the same probabilities."""
    root = os.path.join(data_root, "odd")
    features = duck(root).execute("""
        WITH r AS (SELECT *, date_trunc('hour', try_strptime("timestamp", '%Y-%m-%d %H:%M:%S')) AS h FROM sensor_readings
                   WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
        m AS (SELECT region, h, avg(temperature::DOUBLE) AS t, avg(humidity::DOUBLE) AS u, avg(pressure::DOUBLE) AS p
              FROM r SEMI JOIN region_zones USING (region)
              WHERE arrival_time::TIMESTAMP < h + INTERVAL 1 HOUR AND temperature BETWEEN -50 AND 70
                AND NOT isnan(humidity) AND NOT isnan(pressure) GROUP BY ALL),
        w AS (SELECT DISTINCT ON (region, hour) region, strptime(hour, '%Y-%m-%d %H') + INTERVAL 1 HOUR AS h, rainfall_mm AS rain
              FROM rainfall_hourly WHERE reported_at::TIMESTAMP < strptime(hour, '%Y-%m-%d %H') + INTERVAL 2 HOUR
              ORDER BY region, hour, reported_at DESC, rainfall_mm DESC NULLS LAST)
        SELECT region, strftime(h + INTERVAL 3 HOUR, '%Y-%m-%d %H') AS hour, t, u, p, rain, flooded
        FROM m JOIN w USING (region, h) LEFT JOIN (SELECT DISTINCT * FROM flood_labels) l
          ON l.region = m.region AND l.hour = strftime(h + INTERVAL 3 HOUR, '%Y-%m-%d %H')
        WHERE rain IS NOT NULL AND u IS NOT NULL AND p IS NOT NULL""").fetchall()
    beta = newton_logistic([r[2:] for r in features if r[1] < "2025-06-03 00" and r[6] is not None])
    asked = [r for r in features if "2025-06-03 00" <= r[1] <= "2025-06-03 23"]
    want = {r[:2]: (1 / (1 + math.exp(-(beta[0] + np.dot(beta[1:], r[2:6])))), r[6]) for r in asked}
    got = {(r.region, r.hour): (r.probability, r.flooded) for r in forecast_floods(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (probability, flooded) in got.items():
        assert math.isclose(probability, want[key][0], rel_tol=1e-5) and flooded == want[key][1], key
