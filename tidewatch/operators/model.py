"""Flood-risk model: hourly training features, MLlib training, loaded-model scoring, evaluation."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.risk import FEATURES, flood_risk
from tidewatch.functions.time import TIME_FORMAT, hour_label
from tidewatch.operators.rainfall import attach_rainfall, latest_reports
from tidewatch.operators.readings import finite, is_clean

TERMS = ["intercept", "temperature", "humidity", "pressure", "rainfall"]
# Score buckets for the distributed rank statistic (scores lie in [0, 1]).
SCORE_BUCKETS = 1024


def hourly_features(counted_rows: DataFrame, rain: DataFrame) -> DataFrame:
    """Per mapped region and event hour: mean T, H, P of complete readings and the latest rainfall."""
    complete = counted_rows.where(
        finite("temperature").isNotNull() & finite("humidity").isNotNull() & finite("pressure").isNotNull()
    )
    hourly = complete.groupBy("region", hour_label("event_time").alias("hour")).agg(
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("pressure").alias("avg_pressure"),
    )
    return attach_rainfall(hourly, rain).drop("has_report")


def forecast_features(counted_rows: DataFrame, rain: DataFrame, hours_ahead: int = 3) -> DataFrame:
    """Features of each region and target ``hour``, from what had arrived ``hours_ahead`` hours before.

    An hour's readings count if they arrived before it ended, and so do the
    rainfall reports of the hour before. Rows lacking a feature are left out.
    """
    hour, one = F.date_trunc("hour", "event_time"), F.expr("INTERVAL 1 HOUR")
    usable = is_clean("temperature") & finite("humidity").isNotNull() & finite("pressure").isNotNull()
    known = counted_rows.where(usable & (F.col("arrival_time") < hour + one))
    means = known.groupBy("region", hour.alias("_h")).agg(*[F.avg(m).alias(f"avg_{m}") for m in ("temperature", "humidity", "pressure")])

    rained = F.try_to_timestamp(F.concat("hour", F.lit(":00:00")), F.lit(TIME_FORMAT))
    reported = latest_reports(rain.where(F.col("reported_at") < rained + 2 * one))
    before = reported.where("rainfall_mm IS NOT NULL").select("region", (rained + one).alias("_h"), F.col("rainfall_mm").alias("rainfall"))
    target = hour_label(F.col("_h") + F.expr(f"INTERVAL {hours_ahead} HOURS"))
    return means.join(before, ["region", "_h"]).select("region", target.alias("hour"), *FEATURES)


def labelled(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Training rows: surveyed region-hours with features and a known rainfall."""
    return features.where(F.col("rainfall").isNotNull()).join(
        labels.select("region", "hour", F.col("flooded").cast("double").alias("label")), ["region", "hour"], "inner"
    )


def risk_pipeline(max_iter: int = 15, tol: float = 1e-8) -> Pipeline:
    """Feature assembly and unpenalised logistic regression (maximum likelihood).

    A binomial GLM with logit link fit by iteratively reweighted least
    squares: each iteration is one distributed pass that sums a 5 x 5 normal
    system, and Newton steps converge in a handful of passes.
    """
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    glm = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="features", labelCol="label",
        predictionCol="probability", regParam=0.0, maxIter=max_iter, tol=tol,
    )
    return Pipeline(stages=[assembler, glm])


def train(training_rows: DataFrame, model_path: str) -> PipelineModel:
    """Fit on all training rows (distributed) and save where the scoring job loads it."""
    model = risk_pipeline().fit(training_rows)
    model.write().overwrite().save(model_path)
    return model


def coefficients(spark: SparkSession, model: PipelineModel, n_rows: int) -> DataFrame:
    """The fitted terms as a table: intercept, then one coefficient per feature."""
    lr = model.stages[-1]
    values = [float(lr.intercept)] + [float(v) for v in lr.coefficients]
    rows = [(t, v, n_rows) for t, v in zip(TERMS, values)]
    return spark.createDataFrame(rows, "term string, coefficient double, n_rows bigint")


def score_with_model(windows: DataFrame, model: PipelineModel | str) -> DataFrame:
    """Add the class-1 probability of a saved model (a path is loaded once; the plan ships it to executors).

    Rows missing any feature get a NULL risk; unknown rainfall is not zero.
    """
    if isinstance(model, str):
        model = PipelineModel.load(model)
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    scored = model.transform(windows)
    return scored.withColumn("flood_risk", F.when(complete, F.col("probability"))).drop("features", "probability")


def evaluate(rows: DataFrame) -> DataFrame:
    """Rank quality (AUC) and fit (log loss) of the stand-in score against observed floods.

    AUC counts (flooded, not flooded) pairs without forming them: per distinct
    score, negatives scoring lower come from bucket totals plus a running sum
    inside the bucket; ties count one half.
    """
    scored = rows.withColumn("score", flood_risk())
    per_score = scored.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("_pos"), F.count_if(F.col("label") == 0).alias("_neg")
    )
    per_score = per_score.withColumn("_bucket", F.floor(F.col("score") * SCORE_BUCKETS))
    buckets = per_score.groupBy("_bucket").agg(F.sum("_neg").alias("_bneg"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_bucket", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_neg_before"))
    inside = Window.partitionBy("_bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_neg_in", F.coalesce(F.sum("_neg").over(inside), F.lit(0))).join(
        F.broadcast(buckets), "_bucket"
    )
    n_pos, n_all = F.sum("_pos"), F.sum(F.col("_pos") + F.col("_neg"))
    wins = F.sum(F.col("_pos") * (F.col("_neg_before") + F.col("_neg_in") + F.col("_neg") * 0.5))
    loss = F.sum(F.col("_pos") * -F.log("score") + F.col("_neg") * -F.log(F.lit(1.0) - F.col("score")))
    return ranked.agg(
        n_all.cast("bigint").alias("n_rows"),
        n_pos.cast("bigint").alias("n_positive"),
        F.try_divide(wins, n_pos * (n_all - n_pos)).alias("auc"),
        F.try_divide(loss, n_all).alias("log_loss"),
    )
