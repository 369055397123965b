"""Operators over stored metrics: the change log, alerts, history and migration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.time import TIME_FORMAT, WINDOW_MINUTES, hour_of_text, seconds_between
from tidewatch.operators.lateness import discrete_percentile
from tidewatch.schemas import MEASURES, V0_KEY, V1_COLUMNS, V1_KEY
from tidewatch.sources.keyed import latest_per_key

# Flood risk at or above this raises an alert.
ALERT_THRESHOLD = 0.8
# Windows kept per day in the risk briefing.
TOP_WINDOWS_PER_DAY = 10
VERSION = ["batch_id", "emitted_at"]


def compact_updates(updates: DataFrame) -> DataFrame:
    """Latest write of each window key: greatest batch_id, then latest emitted_at."""
    return latest_per_key(updates, V1_KEY, VERSION)


def to_v1(v0: DataFrame) -> DataFrame:
    """v0 rows in the v1 schema: ``hour`` = first 13 characters of the timestamp."""
    return v0.withColumn("hour", hour_of_text("timestamp")).select(*V1_COLUMNS)


def window_time(col: str = "timestamp"):
    """The stored window-start text as a UTC timestamp (NULL when malformed, never an error)."""
    return F.try_to_timestamp(F.col(col), F.lit(TIME_FORMAT))


def emission_latency(updates: DataFrame) -> DataFrame:
    """Per region: seconds from each window's end to its first written row (p50, p95, max)."""
    first = updates.groupBy(*V1_KEY).agg(F.min("emitted_at").alias("first_emitted"))
    window_end = window_time() + F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")
    lat = first.withColumn("latency", seconds_between("first_emitted", window_end))
    return lat.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_windows"),
        discrete_percentile("latency", 0.5).alias("p50_latency_seconds"),
        discrete_percentile("latency", 0.95).alias("p95_latency_seconds"),
        F.max("latency").alias("max_latency_seconds"),
    )


def revision_impact(updates: DataFrame) -> DataFrame:
    """Per window key: how far late revisions moved temperature and risk from the first emission."""
    rows = updates.dropDuplicates()
    payload = ["batch_id", "emitted_at", "avg_temperature", "flood_risk", "avg_humidity", "avg_pressure"]
    agg = rows.groupBy(*V1_KEY).agg(
        F.count(F.lit(1)).alias("n_emissions"),
        F.min(F.struct(*payload)).alias("_first"),
        F.max(F.struct(*payload)).alias("_last"),
    )

    def change(c: str):
        return F.col(f"_last.{c}").cast("double") - F.col(f"_first.{c}").cast("double")

    return agg.select(
        *V1_KEY,
        "n_emissions",
        F.col("_first.batch_id").alias("first_batch_id"),
        F.col("_last.batch_id").alias("last_batch_id"),
        change("avg_temperature").alias("temperature_change"),
        change("flood_risk").alias("risk_change"),
    )


def alerts(windows: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Windows whose flood risk reaches ``threshold``; NULL risk never alerts."""
    return windows.where(F.col("flood_risk") >= threshold)


def alert_episodes(alerting: DataFrame) -> DataFrame:
    """Merge each region's back-to-back alerting windows into episodes.

    Islands are found with the start-minus-rank trick: within a run of
    consecutive windows, start - rank * 5 min is constant. The window runs
    over alerting windows only, a few per region and hour at most.
    """
    start = window_time()
    rank = F.row_number().over(Window.partitionBy("region").orderBy(start))
    islands = alerting.select(
        "region",
        start.alias("window_start"),
        "flood_risk",
        (F.unix_seconds(start) - rank * (WINDOW_MINUTES * 60)).alias("_island"),
    )
    return islands.groupBy("region", "_island").agg(
        F.min("window_start").alias("episode_start"),
        (F.max("window_start") + F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")).alias("episode_end"),
        F.count(F.lit(1)).alias("n_windows"),
        F.max("flood_risk").alias("max_risk"),
    ).drop("_island")


def top_risk_windows(windows: DataFrame, k: int = TOP_WINDOWS_PER_DAY) -> DataFrame:
    """The k highest-risk windows per UTC day; ties by region, then timestamp.

    Top-k is taken per (day, region) first, so the per-day ranking sees at
    most k rows per region instead of every window of the day.
    """
    scored = windows.where(F.col("flood_risk").isNotNull() & ~F.isnan("flood_risk")).select(
        F.to_date(window_time()).alias("day"), "region", "timestamp", "flood_risk"
    )
    order = [F.col("flood_risk").desc(), F.col("region"), F.col("timestamp")]
    local = scored.withColumn("_r", F.row_number().over(Window.partitionBy("day", "region").orderBy(*order))).where(
        F.col("_r") <= k
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "region", "timestamp", "flood_risk")


def daily_risk(v0: DataFrame) -> DataFrame:
    """Per region and UTC day of the stored history: windows, scored windows and risk statistics."""
    risk = F.when(~F.isnan("flood_risk"), F.col("flood_risk"))
    return v0.groupBy("region", F.to_date(window_time()).alias("day")).agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count(risk).alias("n_scored"),
        F.avg(risk).alias("avg_risk"),
        F.max(risk).alias("max_risk"),
        F.avg(F.when(~F.isnan("avg_temperature"), F.col("avg_temperature"))).alias("avg_temperature"),
    )


def verify_migration(v0: DataFrame, v1: DataFrame) -> DataFrame:
    """Per region: row counts of both tables, v0 keys missing from v1, and keys whose values changed.

    Values compare null-safely, NaN equal to NaN; the hour must be the first
    13 characters of the timestamp.
    """
    a = v0.select(*V0_KEY, *[F.col(m).alias(f"v0_{m}") for m in MEASURES], F.lit(True).alias("_in_v0"))
    b = v1.select(*V0_KEY, "hour", *[F.col(m).alias(f"v1_{m}") for m in MEASURES], F.lit(True).alias("_in_v1"))
    both = a.join(b, V0_KEY, "full_outer")
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"v0_{m}").eqNullSafe(F.col(f"v1_{m}"))
    same = same & F.col("hour").eqNullSafe(hour_of_text("timestamp"))
    in0, in1 = F.col("_in_v0").isNotNull(), F.col("_in_v1").isNotNull()
    return both.groupBy("region").agg(
        F.count_if(in0).alias("v0_rows"),
        F.count_if(in1).alias("v1_rows"),
        F.count_if(in0 & ~in1).alias("missing_rows"),
        F.count_if(in0 & in1 & ~same).alias("changed_rows"),
    )


def latest_scored(updates: DataFrame) -> DataFrame:
    """Current windows with a usable flood risk; on a tie of versions the greater risk is current."""
    current = latest_per_key(updates, V1_KEY, [*VERSION, "flood_risk"])
    return current.where(F.col("flood_risk").isNotNull() & ~F.isnan("flood_risk"))


def current_risk(updates: DataFrame, zones: DataFrame) -> DataFrame:
    """Per mapped region: its latest scored window, the change from one hour earlier, and the minutes it lags behind.

    The lag is counted from the window's end to the newest emission of any region.
    """
    hour = 3600
    hour_ago = Window.partitionBy("region").orderBy(F.unix_seconds(window_time())).rangeBetween(-hour, -hour)
    scored = latest_scored(updates).select("region", "timestamp", "flood_risk", F.max("flood_risk").over(hour_ago).alias("_before"))
    latest = scored.groupBy("region").agg(F.max(F.struct("timestamp", "flood_risk", "_before")).alias("_l"))
    newest = updates.agg(F.max("emitted_at")).scalar()
    end = window_time("_l.timestamp") + F.expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")
    return zones.join(latest, "region", "left").select(
        "region",
        "zone",
        "latitude",
        "longitude",
        "_l.timestamp",
        "_l.flood_risk",
        (F.col("_l.flood_risk").cast("double") - F.col("_l._before").cast("double")).alias("risk_change"),
        F.floor(seconds_between(newest, end) / 60).alias("minutes_behind"),
    )


def threshold_skill(scored: DataFrame, labels: DataFrame, percents: Sequence[int] = tuple(range(10, 100, 10))) -> DataFrame:
    """How well each alert threshold separates flooded from dry region-hours.

    A region-hour's score is the greatest risk of its windows. All thresholds
    are counted in one aggregate. The success index (hits among hits, misses and
    false alarms) decides which one is recommended, the lowest on a tie.
    """
    hourly = scored.groupBy("region", "hour").agg(F.max("flood_risk").cast("double").alias("score"))
    rows = labels.distinct().join(hourly, ["region", "hour"])
    flooded = F.col("flooded") == 1
    counts = []
    for p in percents:
        alerted = F.col("score") >= p / 100
        parts = {"hits": alerted & flooded, "false_alarms": alerted & ~flooded, "misses": ~alerted & flooded}
        counts.append(F.struct(F.lit(p).alias("threshold_percent"), *[F.count_if(c).alias(n) for n, c in parts.items()]))
    table = rows.agg(F.array(*counts).alias("_t")).select(F.inline("_t"))
    rated = table.withColumns({
        "detection_rate": F.try_divide("hits", F.col("hits") + F.col("misses")),
        "false_alarm_ratio": F.try_divide("false_alarms", F.col("hits") + F.col("false_alarms")),
        "success_index": F.try_divide("hits", F.col("hits") + F.col("misses") + F.col("false_alarms")),
    })
    best = F.max(F.struct("success_index", -F.col("threshold_percent"))).over(Window.partitionBy())
    is_best = F.struct("success_index", -F.col("threshold_percent")) == best
    return rated.withColumn("recommended", F.col("success_index").isNotNull() & is_best)


def warning_lead_times(labels: DataFrame, updates: DataFrame, lead_hours: int = 6, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Observed floods (runs of flooded hours) with their first alert from ``lead_hours`` before the start to the end.

    Floods and that span begin and end on whole hours, so alerts are reduced to
    the first of each region and hour and joined on these.
    """
    hour = F.try_to_timestamp(F.concat("hour", F.lit(":00:00")), F.lit(TIME_FORMAT))
    wet = labels.where("flooded = 1").select("region", hour.alias("_h")).distinct()
    rank = F.row_number().over(Window.partitionBy("region").orderBy("_h"))
    runs = wet.withColumn("_run", F.unix_seconds("_h") - rank * 3600).groupBy("region", "_run")
    one = F.expr("INTERVAL 1 HOUR")
    floods = runs.agg(F.min("_h").alias("flood_start"), (F.max("_h") + one).alias("flood_end")).drop("_run")
    raised = alerts(updates, threshold).where(~F.isnan("flood_risk"))
    first = raised.groupBy("region", F.date_trunc("hour", "emitted_at").alias("_h")).agg(F.min("emitted_at").alias("_alert"))
    watched = F.sequence(F.col("flood_start") - F.expr(f"INTERVAL {lead_hours} HOURS"), F.col("flood_end") - one, one)
    found = floods.withColumn("_h", F.explode(watched)).join(first, ["region", "_h"], "left")
    return (
        found.groupBy("region", "flood_start", "flood_end")
        .agg(F.min("_alert").alias("first_alert"))
        .withColumn("lead_seconds", seconds_between("flood_start", "first_alert"))
    )
