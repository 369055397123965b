"""Flood-risk jobs: rainfall, scored window metrics (stream replay and batch), the model."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tidewatch.functions.risk import flood_risk
from tidewatch.functions.time import hour_label, hour_of_text, time_label
from tidewatch.operators import model as md
from tidewatch.operators import rainfall as rn
from tidewatch.operators import readings as rd
from tidewatch.operators.attribution import risk_shares
from tidewatch.operators.classifier import read_saved, score_windows
from tidewatch.operators.comparison import compare_windows, outcomes_by_day
from tidewatch.operators.metrics import compact_updates
from tidewatch.operators.promotion import promote
from tidewatch.operators.validation import write_validated
from tidewatch.operators.windows import to_metrics, window_means, with_window
from tidewatch.plans.common import Tables
from tidewatch.plans.metrics import read_v1, stored
from tidewatch.schemas import METRICS_V1, V1_COLUMNS, V1_KEY, V1_LAYOUT, V1_STORED
from tidewatch.session import work_path
from tidewatch.sources.keyed import read_keyed, table_exists, upsert, write_keyed
from tidewatch.sources.tables import stream_table
from tidewatch.streaming.common import drain, read_epochs
from tidewatch.streaming.rainfall import RESCORED, rescoring_stream
from tidewatch.streaming.refresh import Rule, everything, own_limits, refresh_stream, watermark_by_minute

# A v1 table that tells windows written live from those added by a repair.
BACKFILLED = StructType([*V1_STORED.fields, StructField("backfilled", BooleanType())])
# Forecasts and tests of models start here; models learn from earlier hours.
FORECAST_FROM = "2025-06-03 00"
STREAM_REGION = "Meruna"
STREAM_REGIONS = ("Meruna", "Tavelo", "Kirasan")


def rainfall_latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """One rainfall value per region and hour: the latest correction (larger value on a tie), with the report count."""
    return rn.latest_reports(Tables(spark, root).rainfall_hourly)


def rainfall_correction_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per region: delay of first rainfall reports and of their last corrections after the hour ends."""
    return rn.report_latency(Tables(spark, root).rainfall_hourly)


def _windows(t: Tables) -> DataFrame:
    rows = with_window(rd.counted(t.sensor_readings, t.region_zones))
    return rows.groupBy("region", "window_start").agg(F.count(F.lit(1)).alias("n_readings"))


def enrich_rainfall(spark: SparkSession, root: str) -> DataFrame:
    """Each mapped region's windows with the hour's rainfall (NULL when unknown)."""
    t = Tables(spark, root)
    windows = _windows(t).withColumn("hour", F.date_format("window_start", "yyyy-MM-dd HH"))
    return rn.attach_rainfall(windows, t.rainfall_hourly).select("region", "hour", "window_start", "n_readings", "rainfall")


def rainfall_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per mapped region: windows, windows with no rainfall report, and windows whose latest report is NULL (no risk)."""
    t = Tables(spark, root)
    windows = _windows(t).withColumn("hour", F.date_format("window_start", "yyyy-MM-dd HH"))
    return rn.rainfall_coverage(rn.attach_rainfall(windows, t.rainfall_hourly))


def rescore_metrics_with_rainfall(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Rescore the latest window metrics with the latest rainfall and upsert them into the v1 table."""
    t = Tables(spark, root)
    current = compact_updates(t.metric_updates)
    with_rain = rn.attach_rainfall(current.withColumnRenamed("flood_risk", "stored_risk"), t.rainfall_hourly)
    rescored = with_rain.withColumn("flood_risk", flood_risk().cast("float")).withColumn(
        "changed", ~F.col("flood_risk").eqNullSafe(F.col("stored_risk"))
    )
    path = table_path or work_path(spark, "metrics_v1")
    upsert(spark, stored(rescored), path, V1_KEY, V1_LAYOUT)
    return rescored.select(*V1_KEY, "avg_temperature", "avg_humidity", "avg_pressure", "rainfall", "flood_risk", "changed")


def stream_rainfall_rescoring(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream rainfall reports over the stored windows; each report rescores those of its region and hour."""
    folder = folder or work_path(spark, "rainfall_rescoring")
    table, log = f"{folder}/metrics_v1", f"{folder}/rescored"
    if not table_exists(spark, table):
        write_keyed(stored(compact_updates(Tables(spark, root).metric_updates)), table, V1_LAYOUT)
    drain(rescoring_stream(spark, stream_table(spark, root, "rainfall_hourly"), table, log, f"{folder}/checkpoint"))
    rescored = spark.createDataFrame([], RESCORED)
    return read_epochs(rescored, log).select(*rescored.columns)


def _complete_readings(t: Tables) -> DataFrame:
    """Readings with every field present, a valid event time and a mapped region."""
    r = t.sensor_readings
    ok = F.col("location.latitude").isNotNull() & F.col("location.longitude").isNotNull()
    for c in ["sensor_id", "temperature", "humidity", "pressure", "region", "location"]:
        ok = ok & F.col(c).isNotNull()
    return rd.counted(r.where(ok), t.region_zones)


def scored_windows(spark: SparkSession, root: str) -> DataFrame:
    """Scored 5-minute metrics of every mapped region from all landed readings, no late drops."""
    t = Tables(spark, root)
    means = window_means(with_window(_complete_readings(t)), ["region", "window_start"])
    return to_metrics(means, t.rainfall_hourly)


def flood_risk_batch_recompute(spark: SparkSession, root: str, table_path: str | None = None) -> DataFrame:
    """Recompute all windows and upsert them into the v1 table; a re-run leaves it unchanged.

    Only the (region, day) folders holding recomputed windows are rewritten.
    """
    path = table_path or work_path(spark, "metrics_v1")
    upsert(spark, stored(scored_windows(spark, root)), path, V1_KEY, V1_LAYOUT)
    return read_v1(spark, path)


def reconcile_metrics(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per region and day, how many stored windows match a recomputation from landed readings.

    The windows that don't are written to ``deviations`` in ``folder``, with both sides' values.
    """
    folder = folder or work_path(spark, "reconciliation")
    compared = compare_windows(compact_updates(Tables(spark, root).metric_updates), scored_windows(spark, root)).persist()
    try:
        compared.where("outcome <> 'matching'").write.partitionBy("outcome").parquet(f"{folder}/deviations")
        days = outcomes_by_day(compared)
        days.write.parquet(f"{folder}/days")
    finally:
        compared.unpersist()
    return spark.read.schema(days.schema).parquet(f"{folder}/days")


def trace_risk_to_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every counted message with the flood risk of its window, and what that would be without the message."""
    t = Tables(spark, root)
    valid = write_validated(spark, t.reading_messages).where("is_valid")
    return risk_shares(rd.routed(valid, t.region_zones), t.rainfall_hourly).select(
        "msg_partition", "msg_offset", "region", "hour", "timestamp", "sensor_id", "flood_risk", "risk_without", "rainfall_reported_at"
    )


def add_missing_windows(spark: SparkSession, recomputed: DataFrame, table_path: str) -> None:
    """Add recomputed v1 rows whose key the table lacks, marked ``backfilled``; stored rows keep their values."""
    table = read_keyed(spark, table_path, BACKFILLED)
    missing = recomputed.join(table.select(*V1_KEY), V1_KEY, "left_anti")
    upsert(spark, stored(missing).withColumn("backfilled", F.lit(True)), table_path, V1_KEY, V1_LAYOUT)


def backfill_missing_windows(spark: SparkSession, root: str) -> DataFrame:
    """Repair the metrics table after an outage: windows the stream never wrote come from the landed readings."""
    path = work_path(spark, "metrics_v1")
    written = stored(compact_updates(Tables(spark, root).metric_updates)).withColumn("backfilled", F.lit(False))
    write_keyed(written, path, V1_LAYOUT)
    add_missing_windows(spark, scored_windows(spark, root), path)
    return read_keyed(spark, path, BACKFILLED).select(*V1_COLUMNS, "backfilled")


def _refreshed(spark: SparkSession, root: str, rule: Rule, folder: str | None) -> DataFrame:
    """Stream new messages into the tables of ``folder`` and return the metrics there."""
    folder = folder or work_path(spark, "flood_risk")
    envelopes = stream_table(spark, root, "reading_messages")
    drain(refresh_stream(spark, envelopes, lambda: Tables(spark, root).rainfall_hourly, rule, folder))
    path = f"{folder}/metrics_v1"
    return read_v1(spark, path) if table_exists(spark, path) else spark.createDataFrame([], METRICS_V1)


def refresh_flood_risk_metrics(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Bring the scored windows of every mapped region up to date with the messages that came since the last run.

    However the messages are split over runs, and however late or often they come,
    the table is the one that a single run over all of them gives.
    """
    return _refreshed(spark, root, everything(Tables(spark, root).region_zones), folder)


def flood_risk_all_regions_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All mapped regions in one stream, each with its own limit for late data."""
    return _refreshed(spark, root, own_limits(spark, Tables(spark, root).region_zones), folder)


def flood_risk_stream(spark: SparkSession, root: str, region: str = STREAM_REGION, folder: str | None = None) -> DataFrame:
    """One region's stream outcome: quarantine written, scored windows upserted into the v1 table.

    Messages are read as a checkpointed stream. Called again with the same
    ``folder``, the job reads only what has arrived since and, as messages come
    minute by minute, ends with the table that one run over everything gives.
    """
    return _refreshed(spark, root, watermark_by_minute([region], shared=False), folder)


def flood_risk_multi_region_stream(
    spark: SparkSession, root: str, regions: Sequence[str] = STREAM_REGIONS, folder: str | None = None
) -> DataFrame:
    """Several regions in one stream, sharing one watermark; otherwise as ``flood_risk_stream``."""
    return _refreshed(spark, root, watermark_by_minute(regions, shared=True), folder)


def _training_rows(t: Tables) -> DataFrame:
    features = md.hourly_features(rd.counted(t.sensor_readings, t.region_zones), t.rainfall_hourly)
    return md.labelled(features, t.flood_labels)


def model_path(spark: SparkSession, root: str) -> str:
    """Where the model trained on the tables under ``root`` is saved and loaded from."""
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "models", f"flood_risk-{tag}", fresh=False)


def train_flood_risk_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fit the classifier on labelled hourly features, save it for the scoring job, return its coefficients."""
    t = Tables(spark, root)
    rows = _training_rows(t).cache()
    try:
        n = rows.count()
        model = md.train(rows, path or model_path(spark, root))
    finally:
        rows.unpersist()
    return md.coefficients(spark, model, n)


def promote_flood_model(spark: SparkSession, root: str, first_test_hour: str = FORECAST_FROM, folder: str | None = None) -> DataFrame:
    """Retrain on labelled hours before ``first_test_hour``; the new model serves only if it predicts the later ones better.

    ``score_with_trained_model`` scores with the model in service when given
    ``promotion.model_in_service(spark, folder)`` as its path.
    """
    rows = _training_rows(Tables(spark, root)).persist()
    try:
        early = F.col("hour") < first_test_hour
        tested = promote(spark, rows.where(early), rows.where(~early), folder or work_path(spark, "flood_models"))
    finally:
        rows.unpersist()
    return tested.select("model", "n_test", "brier_score", "in_service")


def _is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a model was saved at ``path``; a damaged one counts, so it is reported and not replaced."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def score_with_trained_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Load the saved model once and score every window of the batch recompute.

    The model is trained first only when none has been saved at ``path``, by
    default the place for these tables.
    """
    path = path or model_path(spark, root)
    if not _is_saved(spark, path):
        train_flood_risk_model(spark, root, path)
    model = PipelineModel.load(path)
    t = Tables(spark, root)
    means = window_means(with_window(_complete_readings(t)), ["region", "window_start"])
    keyed = means.withColumn("timestamp", time_label("window_start")).withColumn("hour", hour_of_text("timestamp"))
    windows = rn.attach_rainfall(keyed, t.rainfall_hourly)
    scored = md.score_with_model(windows, model)
    return scored.select(
        "region", "hour", "timestamp", "avg_temperature", "avg_humidity", "avg_pressure", "rainfall", "flood_risk"
    )


def score_with_own_classifier(spark: SparkSession, root: str, model: str, table_path: str | None = None) -> DataFrame:
    """Score the latest window metrics with the classifier saved at ``model`` and upsert them into the v1 table."""
    t = Tables(spark, root)
    windows = rn.attach_rainfall(compact_updates(t.metric_updates).drop("flood_risk"), t.rainfall_hourly)
    scored = score_windows(windows, read_saved(spark, model))
    upsert(spark, stored(scored), table_path or work_path(spark, "metrics_v1"), V1_KEY, V1_LAYOUT)
    return scored.select(*V1_KEY, "avg_temperature", "avg_humidity", "avg_pressure", "rainfall", "flood_risk")


def forecast_floods(spark: SparkSession, root: str, first_hour: str = FORECAST_FROM, hours: int = 24) -> DataFrame:
    """Probability of flooding three hours ahead for each region and hour of the day from ``first_hour`` on.

    The model is fitted on labelled hours before that, saved, and loaded again to
    forecast. Features hold only what had arrived by the end of their hour.
    """
    t = Tables(spark, root)
    features = md.forecast_features(rd.counted(t.sensor_readings, t.region_zones), t.rainfall_hourly).persist()
    path = work_path(spark, "models", "flood_forecast")
    try:
        md.train(md.labelled(features.where(F.col("hour") < first_hour), t.flood_labels), path)
    finally:
        features.unpersist()
    start = F.to_timestamp(F.lit(f"{first_hour}:00:00"))
    last = hour_label(start + F.make_dt_interval(hours=F.lit(hours - 1)))
    asked = features.where((F.col("hour") >= first_hour) & (F.col("hour") <= last))
    scored = md.score_with_model(asked, path).join(t.flood_labels.distinct(), ["region", "hour"], "left")
    return scored.select("region", "hour", F.col("flood_risk").alias("probability"), "flooded")


def evaluate_flood_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """AUC and log loss of the stand-in risk score on surveyed region-hours with complete features."""
    return md.evaluate(_training_rows(Tables(spark, root)))
