"""Storm models trained with Spark ML on the weather reports.

* ``storm_condition_scores`` learns to tell storm reports (one of the storm
  labels as main condition) from others using temperature, humidity, pressure,
  wind and cloud cover, and scores every report.
* ``storm_nowcast`` learns whether a city's *next* run will report a storm from
  its current run's measurements and its recent stormy runs (window features
  over each city's run hours), and predicts the run after each city's latest.

Both are fitted and applied with distributed Spark ML pipelines (zero-filling with
missing-value indicators, vector assembly, scaling, logistic regression); each returns its scores
together with the held-out evaluation rows marked, so accuracy can be checked
on data the model did not see.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywx.functions.labels import STORM_DESCRIPTIONS, is_storm
from skywx.operators.weather import has_measurements
from skywx.operators.weather_stats import CITY, run_hour_start

REPORT_FEATURES = ["temp", "humidity", "pressure", "wind_speed", "wind_gust", "cloud_cover"]


def _with_filled(df: DataFrame, features: list[str]) -> DataFrame:
    """Missing measurements become 0 plus a 0/1 indicator feature, so a column
    that is always missing (gusts are often absent) cannot stop the fit."""
    for c in features:
        df = df.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            f"{c}_filled", F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        )
    return df


def _pipeline(features: list[str]) -> Pipeline:
    filled = [f"{c}_filled" for c in features] + [f"{c}_missing" for c in features]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=filled, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def report_features(reports: DataFrame, labels=STORM_DESCRIPTIONS) -> DataFrame:
    """One row per usable report: identifiers, measurements and the storm label."""
    main = F.from_json("main", "temp double, humidity double, pressure double")
    first = F.get(F.col("weather"), 0)
    return reports.where(has_measurements()).select(
        "file_name",
        "id",
        "name",
        F.col("sys.country").alias("country"),
        first["description"].alias("description"),
        main["temp"].alias("temp"),
        main["humidity"].alias("humidity"),
        main["pressure"].alias("pressure"),
        F.col("wind.speed").cast("double").alias("wind_speed"),
        F.col("wind.gust").cast("double").alias("wind_gust"),
        F.col("clouds.all").cast("double").alias("cloud_cover"),
        is_storm(first["description"], labels).cast("double").alias("label"),
    )


def storm_condition_scores(reports: DataFrame, held_out: float = 0.2, seed: int = 7) -> DataFrame:
    """Storm probability of every report from a model fitted on the others.

    Rows are split at random (``held_out`` share, fixed ``seed``); the model is
    fitted on the training share and applied to all rows.
    """
    rows = _with_filled(report_features(reports), REPORT_FEATURES).withColumn("_u", F.rand(seed))
    rows = rows.withColumn("split", F.when(F.col("_u") < held_out, F.lit("test")).otherwise(F.lit("train"))).drop("_u")
    model = _pipeline(REPORT_FEATURES).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select(
        "file_name", "id", "name", "country", "description", "split",
        F.col("label").cast("boolean").alias("is_storm"),
        vector_to_array("probability")[1].alias("storm_probability"),
        (F.col("prediction") == 1.0).alias("predicted_storm"),
    )


NOWCAST_FEATURES = ["temp", "humidity", "wind_speed", "stormy_now", "storms_last_3", "hours_since_storm"]


def city_run_states(weather: DataFrame, labels=STORM_DESCRIPTIONS) -> DataFrame:
    """Per city and run hour: mean measurements, whether it stormed, history
    features over the city's previous runs, and whether the next run stormed."""
    per_hour = weather.groupBy(*CITY, run_hour_start().alias("hour_start")).agg(
        F.avg("temp").alias("temp"),
        F.avg("humidity").alias("humidity"),
        F.avg("wind_speed").alias("wind_speed"),
        F.max(is_storm("description", labels).cast("double")).alias("stormy_now"),
    )
    w = Window.partitionBy(*CITY).orderBy("hour_start")
    last_storm = F.last(F.when(F.col("stormy_now") == 1.0, F.col("hour_start")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        per_hour.withColumn("storms_last_3", F.sum("stormy_now").over(w.rowsBetween(-3, -1)))
        .withColumn(
            "hours_since_storm",
            ((F.unix_seconds("hour_start") - F.unix_seconds(last_storm)) / 3600).cast("double"),
        )
        .withColumn("label", F.lead("stormy_now").over(w))
        .withColumn("is_latest", F.lead("hour_start").over(w).isNull())
    )


def storm_nowcast(weather: DataFrame, held_out_hours: float = 0.2) -> DataFrame:
    """Probability that each city's next run reports a storm.

    Training rows are city-hours with a known next run; the latest
    ``held_out_hours`` share of run hours is held out for evaluation.  Every
    city-hour is scored; ``is_latest`` marks the forecast for the coming run.
    """
    states = _with_filled(city_run_states(weather), NOWCAST_FEATURES)
    hours = states.select("hour_start").distinct()
    cut = hours.agg(F.percentile_approx(F.unix_seconds("hour_start"), 1.0 - held_out_hours).alias("c")).first()["c"]
    labelled = states.where(F.col("label").isNotNull())
    split = F.when(F.unix_seconds("hour_start") > F.lit(cut), F.lit("test")).otherwise(F.lit("train"))
    model = _pipeline(NOWCAST_FEATURES).fit(labelled.where(split == "train"))
    scored = model.transform(states.withColumn("label", F.coalesce("label", F.lit(0.0))))
    return scored.select(
        *CITY,
        "hour_start",
        "is_latest",
        F.when(F.col("is_latest"), F.lit("forecast")).otherwise(split).alias("split"),
        F.when(~F.col("is_latest"), F.col("label").cast("boolean")).alias("next_run_stormy"),
        vector_to_array("probability")[1].alias("storm_probability"),
        (F.col("prediction") == 1.0).alias("predicted_storm"),
    )
