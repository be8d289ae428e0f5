"""Anomaly scores for observations that are inconsistent with their city, hour or other measures."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.numbers import finite_or_null
from airstrata.models.linear import DECIMALS, present_in, product_sums
from airstrata.operators.joins import lookup_join
from airstrata.schemas import POLLUTANTS
from airstrata.session import materialize

# The scored measures and their assumed noise floors, which also keep the covariance matrix
# invertible. Pollutants are scored on a log scale, so their noise floor is a ratio.
NOISE_BY_MEASURE = {
    "temperature_c": 0.5,
    "humidity_pct": 2.0,
    **dict.fromkeys(POLLUTANTS, 0.05),
}
MEASURES = list(NOISE_BY_MEASURE)

# Hourly baselines shrink towards the city's overall mean, weighted as this many extra readings.
PRIOR_READINGS = 2


def compute_anomaly_scores(silver: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Compute an anomaly score for every row. Typical rows score about 1.

    Each measure is compared with its baseline for the city and hour of day. The score is the
    Mahalanobis distance of the residuals, normalised for the number of non-null measures. Smog,
    which raises all pollutants together, therefore scores lower than a single outlying value.
    `suspect` names the measure that contributes most to the score. Rows with a negative pollutant
    level are scored but excluded from fitting.
    """
    scaled_measures = (
        F.asinh(finite_or_null(name)) if name in POLLUTANTS else finite_or_null(name)
        for name in MEASURES
    )
    readings_df = silver.select(
        "record_id",
        "city",
        "processed_timestamp",
        F.hour("processed_timestamp").alias("hour_of_day"),
        F.coalesce(F.least(*POLLUTANTS) >= 0, F.lit(True)).alias("is_possible"),
        *(value.alias(name) for name, value in zip(MEASURES, scaled_measures)),
    )
    baselines_df = _compute_baselines(readings_df.filter("is_possible"))
    residuals_df = materialize(
        lookup_join(readings_df, baselines_df, ["city", "hour_of_day"], "left")
        .withColumns({name: F.col(name) - F.col(f"norm_{name}") for name in MEASURES})
        .select(readings_df.columns)
    )
    precisions = _precision_by_pattern(residuals_df.filter("is_possible"))
    return (
        residuals_df.withColumn("verdict", _mahalanobis_score(precisions))
        .withColumn(
            "is_unusual", (F.col("verdict.score") > threshold) | ~F.col("is_possible")
        )
        .select("record_id", "city", "processed_timestamp", "verdict.*", "is_unusual")
    )


def _compute_baselines(readings_df: DataFrame) -> DataFrame:
    """Compute each measure's expected value per city and hour of day."""
    hourly_df = readings_df.groupBy("city", "hour_of_day").agg(
        *(F.count(name).alias(f"count_{name}") for name in MEASURES),
        *(F.sum(name).alias(f"sum_{name}") for name in MEASURES),
    )
    city_window = Window.partitionBy("city")

    def smoothed_mean(name: str) -> Column:
        count = F.col(f"count_{name}")
        total = F.col(f"sum_{name}")
        city_mean = F.try_divide(
            F.sum(total).over(city_window), F.sum(count).over(city_window)
        )
        return (F.zeroifnull(total) + city_mean * PRIOR_READINGS) / (
            count + PRIOR_READINGS
        )

    return hourly_df.select(
        "city", "hour_of_day", *(smoothed_mean(m).alias(f"norm_{m}") for m in MEASURES)
    )


def _precision_by_pattern(residuals_df: DataFrame) -> np.ndarray:
    """Compute the inverse covariance of the observed measures for all 128 missingness patterns."""
    num_measures = len(MEASURES)
    covariance = np.diag(list(NOISE_BY_MEASURE.values())) ** 2
    for gram_matrix in product_sums(
        residuals_df.dropna(subset=MEASURES), MEASURES
    ).values():
        covariance += gram_matrix[1:, 1:] / gram_matrix[0, 0]

    precisions = np.zeros((2**num_measures, num_measures, num_measures))
    for pattern, precision in enumerate(precisions):
        present_idx = np.ix_(present_in(pattern), present_in(pattern))
        precision[present_idx] = np.linalg.inv(covariance[present_idx])
    return precisions.round(DECIMALS)


def _mahalanobis_score(precisions: np.ndarray) -> Column:
    measure_names = np.array(MEASURES)

    @F.arrow_udf("score double, suspect string")
    def score(*columns: pa.Array) -> pa.Array:
        residuals = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        is_present = np.isfinite(residuals)
        residuals[~is_present] = 0
        patterns = is_present @ (1 << np.arange(len(measure_names)))
        contributions = residuals * np.einsum(
            "nij,nj->ni", precisions[patterns], residuals
        )
        distance = np.sqrt(
            contributions.sum(axis=1).clip(0) / is_present.sum(axis=1).clip(1)
        ).round(3)
        top_contributor = pa.array(measure_names).take(
            pa.array(contributions.argmax(axis=1), mask=distance == 0)
        )
        return pa.StructArray.from_arrays(
            [distance, top_contributor], ["score", "suspect"]
        )

    return score(*MEASURES)
