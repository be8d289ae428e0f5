"""Exact per-city statistics, computed from value counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.labels import DANGEROUS_PM25
from airstrata.functions.numbers import finite_or_null
from airstrata.operators.joins import lookup_join
from airstrata.operators.ordered import quantiles, value_counts
from airstrata.session import materialize

# Prevents floating-point summation error from clipping a value exactly at the threshold.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def compute_pm25_percentiles(silver: DataFrame) -> DataFrame:
    """Compute each city's exact PM2.5 percentiles, peak and number of days at dangerous levels."""
    level = finite_or_null("pm2_5_level")
    probabilities = {"p50": 0.5, "p90": 0.9, "p98": 0.98, "peak": 1.0}
    percentiles = quantiles(
        value_counts(silver, ["city"], level), ["city"], probabilities
    )
    danger_days = (
        silver.filter(level > DANGEROUS_PM25)
        .groupBy("city")
        .agg(F.count_distinct("batch_date").alias("danger_days"))
    )
    return (
        percentiles.withColumnRenamed("total", "readings")
        .join(danger_days, "city", "left")
        .fillna(0, "danger_days")
    )


def find_temperature_outliers(
    silver: DataFrame, max_deviations: float = 5
) -> DataFrame:
    """Return rows more than `max_deviations` median absolute deviations from the city median."""
    temperature = finite_or_null("temperature_c")
    median = F.col("city_median")
    mad = F.col("city_mad")
    counts = materialize(value_counts(silver, ["city"], temperature))
    medians = quantiles(counts, ["city"], {"city_median": 0.5}).drop("total")
    deviations = lookup_join(counts, medians, ["city"])
    deviations = deviations.withColumn("value", F.abs(F.col("value") - median))
    city_stats = quantiles(deviations, ["city", "city_median"], {"city_mad": 0.5}).drop(
        "total"
    )

    readings = silver.select(
        "record_id", "city", "processed_timestamp", "temperature_c"
    )
    return (
        lookup_join(readings, city_stats.filter(mad > 0), ["city"])
        .filter(F.abs(temperature - median) > mad * max_deviations)
        .withColumn("score", (temperature - median) / mad)
    )


def compute_sigma_clipped_baseline(
    silver: DataFrame, max_deviations: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute each city's mean PM2.5 after removing outliers by iterative sigma clipping.

    A city's retained values always form a contiguous range, so only its bounds need tracking.
    Each iteration is a single aggregation over the cities that have not converged.
    """
    values = silver.select("city", finite_or_null("pm2_5_level").alias("value")).dropna(
        subset="value"
    )
    value = F.col("value")

    def compute_stats(df: DataFrame) -> DataFrame:
        stats = df.groupBy("city").agg(
            F.count("*").alias("kept"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.avg(value).alias("baseline"),
            F.stddev_samp(value).alias("spread"),
        )
        return materialize(stats)

    def is_inlier(candidate: Column) -> Column:
        threshold = F.col("spread") * max_deviations * ROUNDING_TOLERANCE_FACTOR
        return F.abs(candidate - F.col("baseline")) <= threshold

    low, high = F.col("low"), F.col("high")
    stats_history = current_stats = compute_stats(values)
    for _ in range(max_iterations):
        unconverged = current_stats.filter(
            (low < high) & ~(is_inlier(low) & is_inlier(high))
        )
        if unconverged.isEmpty():
            break
        joined = lookup_join(values, unconverged, ["city"])
        current_stats = compute_stats(
            joined.filter(value.between(low, high) & is_inlier(value))
        )
        stats_history = stats_history.unionByName(current_stats)
    return stats_history.groupBy("city").agg(
        F.max("kept").alias("readings"),
        F.min("kept").alias("kept"),
        (F.count("*") - 1).cast("int").alias("rounds"),
        F.min_by("baseline", "kept").alias("baseline"),
        F.min_by("spread", "kept").alias("spread"),
    )
