"""Forecasts of next-hour PM2.5 and the next-day risk of dangerous air quality.

Both models train on earlier days and predict the held-out last day, so results are out of sample.
"""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.analytics.series import compute_hourly_means, city_hour_window
from airstrata.functions.clock import hour_start
from airstrata.functions.labels import DANGEROUS_PM25
from airstrata.functions.numbers import finite_or_null, round_scaled
from airstrata.models.linear import DECIMALS, least_squares, product_sums, weighted_sum
from airstrata.session import materialize

DAILY_HARMONICS = (1, 2)


def forecast_next_hour_pm25(silver: DataFrame) -> DataFrame:
    """Forecast PM2.5 for every hour of the last day that follows an observed hour.

    A linear model predicts the change in log level. Its features are the last two changes, the
    deviation from the city's running mean, and the time of day.
    """
    level = F.col("level")

    def lag_level(hours: int) -> Column:
        return F.max(level).over(city_hour_window().rangeBetween(-hours, -hours))

    running_mean = F.avg(level).over(
        city_hour_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    time_of_day = F.pmod("hour", F.lit(24)) * (2 * math.pi / 24)
    features = {
        "last_change": lag_level(1) - lag_level(2),
        "change_before": lag_level(2) - lag_level(3),
        "excess": lag_level(1) - running_mean,
        **{f"sine_{k}": F.sin(time_of_day * k) for k in DAILY_HARMONICS},
        **{f"cosine_{k}": F.cos(time_of_day * k) for k in DAILY_HARMONICS},
    }
    baseline_and_target = {
        "previous": F.lag("value").over(city_hour_window()),
        "change": level - lag_level(1),
    }
    hourly_df = materialize(
        compute_hourly_means(silver)
        .withColumn("level", _log_level(F.col("value")))
        .withColumns(features | baseline_and_target)
        .dropna(subset="change")
    )

    (last_day,) = silver.agg(
        F.unix_date(F.max("processed_timestamp").cast("date"))
    ).first()
    is_test = F.col("hour") >= (last_day or 0) * 24
    num_terms = len(features) + 1
    gram_matrices = product_sums(hourly_df.filter(~is_test), [*features, "change"])
    weights = (
        least_squares(gram_matrices[0], range(num_terms))
        if gram_matrices
        else np.zeros(num_terms)
    )

    predicted_change = weighted_sum(F.lit(weights.tolist()), list(features))
    predicted = F.expm1(
        F.greatest(_log_level(F.col("previous")) + predicted_change, F.lit(0.0))
    )
    return hourly_df.filter(is_test).select(
        "city",
        hour_start("hour").alias("hour_start"),
        "previous",
        F.col("value").alias("actual"),
        F.coalesce(finite_or_null(round_scaled(predicted, 4)), "previous").alias(
            "predicted"
        ),
    )


def forecast_next_day_danger(silver: DataFrame) -> DataFrame:
    """Return each city's probability of dangerous PM2.5 on the last date, and the actual outcome.

    A logistic regression uses features from the previous day and the city's history up to that day.
    """
    city_window = Window.partitionBy("city").orderBy("batch_date")
    history_window = city_window.rowsBetween(Window.unboundedPreceding, -1)
    features = {
        "last_peak": F.lag("peak").over(city_window),
        "last_mean": F.lag("mean").over(city_window),
        "usual_peak": F.avg("peak").over(history_window),
        "danger_share": F.avg("label").over(history_window),
    }
    daily_df = materialize(
        silver.filter(finite_or_null("pm2_5_level").isNotNull())
        .groupBy("city", "batch_date")
        .agg(
            _log_level(F.max("pm2_5_level")).alias("peak"),
            _log_level(F.avg("pm2_5_level")).alias("mean"),
            (F.max("pm2_5_level") > DANGEROUS_PM25).cast("double").alias("label"),
        )
        .withColumns(features)
        .withColumn(
            "days_apart",
            F.datediff("batch_date", F.lag("batch_date").over(city_window)),
        )
        .filter(F.col("days_apart") == 1)
    )
    (last_date,) = silver.agg(F.max("batch_date")).first()
    risk = _fit_probability(
        daily_df.filter(F.col("batch_date") < last_date), list(features)
    )
    return daily_df.filter(F.col("batch_date") == last_date).select(
        "city",
        F.col("batch_date").alias("report_date"),
        round_scaled(risk, DECIMALS).alias("risk"),
        F.col("label").cast("boolean").alias("was_dangerous"),
    )


def _fit_probability(examples_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Fitting needs both classes; otherwise fall back to the city's historical rate of dangerous days.
    """
    if examples_df.agg(F.max("label") - F.min("label")).first()[0] != 1:
        return F.col("danger_share")
    training_df = examples_df.select(
        "label", array_to_vector(F.array(*feature_cols)).alias("features")
    )
    model = LogisticRegression(regParam=0.005, tol=1e-5).fit(training_df)
    weights = np.round([model.intercept, *model.coefficients], 4)
    return 1 / (1 + F.exp(-weighted_sum(F.lit(weights.tolist()), feature_cols)))


def _log_level(level: Column) -> Column:
    return F.log1p(F.greatest(level, F.lit(0.0)))
