"""Learned views of the traffic: bot scoring, host segments and a daily volume forecast.

Host features are aggregates of a host's own requests, computed in one
grouped pass and checkpointed; models are Spark ML estimators, so training
and scoring run on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.keys import normalized_host
from loglens.operators.labels import current_host_labels
from loglens.plans.iterate import Checkpointer

FEATURES = [
    "log_requests",
    "log_distinct_endpoints",
    "endpoint_spread",
    "error_share",
    "not_found_share",
    "head_share",
    "robots_share",
    "night_share",
    "active_hours",
    "log_mean_size",
    "user_share",
]


def host_features(logs: DataFrame) -> DataFrame:
    """Per host: traffic-only behaviour features (volume, spread, errors, method, hours, size)."""
    n = F.count(F.lit(1))
    per_host = logs.groupBy("host").agg(
        n.alias("requests"),
        F.approx_count_distinct("endpoint", 0.02).alias("distinct_endpoints"),
        F.count_if(F.col("response_code") != 200).alias("errors"),
        F.count_if(F.col("response_code") == 404).alias("not_found"),
        F.count_if(F.col("method") == "HEAD").alias("heads"),
        F.count_if(F.col("endpoint").startswith("/robots.txt")).alias("robots"),
        F.count_if((F.col("hour") < 6) | (F.col("hour") >= 22)).alias("night"),
        F.approx_count_distinct(F.col("hour"), 0.02).alias("active_hours"),
        F.avg(F.col("content_size").cast("double")).alias("mean_size"),
        F.count_if(F.col("user_id") != "-").alias("with_user"),
    )
    r = F.col("requests").cast("double")
    return per_host.select(
        "host",
        "requests",
        F.log1p(r).alias("log_requests"),
        F.log1p(F.col("distinct_endpoints").cast("double")).alias("log_distinct_endpoints"),
        (F.col("distinct_endpoints") / r).alias("endpoint_spread"),
        (F.col("errors") / r).alias("error_share"),
        (F.col("not_found") / r).alias("not_found_share"),
        (F.col("heads") / r).alias("head_share"),
        (F.col("robots") / r).alias("robots_share"),
        (F.col("night") / r).alias("night_share"),
        F.col("active_hours").cast("double").alias("active_hours"),
        F.log1p(F.greatest(F.col("mean_size"), F.lit(0.0))).alias("log_mean_size"),
        (F.col("with_user") / r).alias("user_share"),
    )


def _materialized(features: DataFrame) -> DataFrame:
    """The per-host feature table written once as a checkpoint.

    Fitting the scaler and the model and then scoring each read the features
    again; from the checkpoint they read one small row per host instead of
    re-parsing every log line each time.
    """
    return Checkpointer(features.sparkSession).cut(features, force=True)


def _assembled(features: list[str]) -> list:
    return [
        VectorAssembler(inputCols=features, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def bot_host_classifier(
    logs: DataFrame, host_labels: DataFrame, min_requests: int = 5, seed: int = 7
) -> DataFrame:
    """Bot probability in [0, 1] for every host, learned from the current labels.

    Training rows are log hosts whose normalised name has a current label and
    at least ``min_requests`` parsed requests; the model is a random forest
    on ``host_features``, which never look at the name. Training data is one
    row per labelled host, so it stays small however large the logs grow.
    Without any labelled host every host gets 0.5.
    """
    feats = _materialized(host_features(logs).withColumn("norm_host", normalized_host("host")))
    current = current_host_labels(host_labels).select(
        F.col("host").alias("norm_host"), (F.col("label") == "bot").cast("double").alias("label")
    )
    train = feats.join(current, "norm_host").where(F.col("requests") >= min_requests)
    if train.isEmpty():
        return feats.select("host", F.lit(0.5).alias("bot_probability"))
    model = Pipeline(
        stages=_assembled(FEATURES) + [RandomForestClassifier(numTrees=100, maxDepth=5, seed=seed)]
    ).fit(train)
    scored = model.transform(feats)
    # With only 'human' labels the model knows one class, so the bot column may be missing.
    bot = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    return scored.select("host", bot.alias("bot_probability"))


def host_behavior_clusters(logs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Segments of hosts by behaviour (volume, hours, error share, endpoint spread) with k-means."""
    feats = _materialized(host_features(logs))
    if feats.isEmpty():
        return feats.select("host", F.lit(0).alias("segment"), "requests", "endpoint_spread", "error_share", "night_share")
    model = Pipeline(stages=_assembled(FEATURES) + [KMeans(k=k, seed=seed, featuresCol="features")]).fit(feats)
    return model.transform(feats).select(
        "host",
        F.col("prediction").cast("int").alias("segment"),
        "requests",
        "endpoint_spread",
        "error_share",
        "night_share",
    )


def daily_request_forecast(logs: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast requests for the ``horizon`` days after the last logged day.

    Daily totals (one row per calendar day, at most a few thousand rows for
    years of logs) are fitted with a least-squares trend using the SQL
    aggregates ``regr_slope`` and ``regr_intercept``, scaled by each weekday's
    mean ratio of actual to trend; they are checkpointed, so the log is read once. Days whose stamp is not a calendar date are
    left out of the fit.
    """
    daily = (
        logs.select(F.try_make_timestamp_ntz("year", "month", "day", F.lit(0), F.lit(0), F.lit(0)).alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("d"))
        .agg(F.count(F.lit(1)).cast("double").alias("y"))
    )
    daily = Checkpointer(logs.sparkSession).cut(daily, force=True)
    origin = daily.agg(F.min("d")).scalar()
    daily = daily.withColumn("x", F.datediff("d", origin).cast("double"))
    fit = daily.agg(F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("icept"))
    slope = fit.select(F.coalesce("slope", F.lit(0.0))).scalar()
    icept = fit.select(F.coalesce("icept", F.lit(0.0))).scalar()
    trend = icept + slope * F.col("x")
    weekday = (
        daily.withColumn("ratio", F.col("y") / F.when(trend > 0, trend))
        .groupBy(F.dayofweek("d").alias("dow"))
        .agg(F.coalesce(F.avg("ratio"), F.lit(1.0)).alias("factor"))
    )
    future = daily.agg(F.max("d").alias("last")).select(
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("d")
    )
    return (
        future.withColumn("x", F.datediff("d", origin).cast("double"))
        .join(weekday, F.dayofweek("d") == F.col("dow"), "left")
        .select(
            F.date_format("d", "yyyy-MM-dd").alias("log_date"),
            F.greatest(F.lit(0.0), (icept + slope * F.col("x")) * F.coalesce("factor", F.lit(1.0))).alias(
                "forecast_requests"
            ),
        )
    )
