"""Hourly time series analytics per city, based on wall-clock hours."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airstrata.functions.clock import to_epoch_hour, hour_start
from airstrata.functions.labels import DANGEROUS_PM25, HARMFUL_PM25, O3, PM25
from airstrata.functions.numbers import finite_or_null

# A daily mean is valid only if at least 75% of the day's hours have a value.
MIN_HOURS_PER_DAY = 18


def compute_hourly_means(
    silver_df: DataFrame, measure: str = "pm2_5_level"
) -> DataFrame:
    """Return the mean of a measure's finite readings as `value`, per `city` and epoch `hour`."""
    return (
        silver_df.filter(finite_or_null(measure).isNotNull())
        .groupBy("city", to_epoch_hour("processed_timestamp").alias("hour"))
        .agg(F.avg(measure).alias("value"))
    )


def city_hour_window() -> WindowSpec:
    """Return a per-city window ordered by hour. Partition size is bounded by the date range."""
    return Window.partitionBy("city").orderBy("hour")


def compute_rolling_pm25(silver_df: DataFrame) -> DataFrame:
    """Return each hourly PM2.5 value with its trailing 24-hour mean, including that hour."""
    window_24h = city_hour_window().rangeBetween(-23, 0)
    return compute_hourly_means(silver_df).select(
        "city",
        hour_start("hour").alias("hour_start"),
        F.col("value").alias("hourly_pm2_5"),
        F.count("*").over(window_24h).cast("int").alias("hours_present"),
        F.avg("value").over(window_24h).alias("mean_24h"),
    )


def compute_daily_ozone_peaks(silver_df: DataFrame, min_hours: int = 6) -> DataFrame:
    """Compute each city's daily maximum 8-hour ozone mean, requiring `min_hours` values per window.

    A window can end on an hour with no data, which a trailing window function would miss. Each
    value is therefore exploded into its eight windows, after the shuffle by city.
    """
    hour = F.col("hour")
    return (
        compute_hourly_means(silver_df.filter(F.col("o3_level") >= 0), "o3_level")
        .repartition("city")
        .withColumn("last_hour", F.explode(F.sequence(hour, hour + 7)))
        .groupBy("city", "last_hour")
        .agg(F.count("*").alias("hours"), F.avg("value").alias("mean"))
        .filter(F.col("hours") >= min_hours)
        .groupBy("city", hour_start("last_hour").cast("date").alias("report_date"))
        .agg(
            F.count("*").cast("int").alias("valid_periods"),
            F.max("mean").alias("max_8h_o3"),
        )
        .withColumn("o3_label", O3.label("max_8h_o3"))
    )


def find_dangerous_episodes(
    silver_df: DataFrame, threshold: float = DANGEROUS_PM25
) -> DataFrame:
    """Find runs of consecutive hours in which a city's PM2.5 exceeds `threshold`."""
    return (
        compute_hourly_means(silver_df)
        .filter(F.col("value") > threshold)
        .withColumn("episode", F.col("hour") - F.row_number().over(city_hour_window()))
        .groupBy("city", "episode")
        .agg(
            hour_start(F.min("hour")).alias("first_hour"),
            hour_start(F.max("hour")).alias("last_hour"),
            F.count("*").cast("int").alias("hours"),
            F.max("value").alias("peak_pm2_5"),
            F.avg("value").alias("mean_pm2_5"),
        )
        .drop("episode")
    )


def build_label_periods(silver_df: DataFrame) -> DataFrame:
    """Build validity periods for each city's PM2.5 label. Missing hours do not end a period."""
    label = F.col("pm25_label")
    label_changed = ~label.eqNullSafe(F.lag(label).over(city_hour_window()))
    return (
        compute_hourly_means(silver_df)
        .withColumn("pm25_label", PM25.label("value"))
        .withColumn("period", F.count_if(label_changed).over(city_hour_window()))
        .groupBy("city", "period", label)
        .agg(
            F.min("hour").alias("hour"),
            F.count("*").cast("int").alias("hours_observed"),
        )
        .select(
            "city",
            hour_start("hour").alias("valid_from"),
            hour_start(F.lead("hour").over(city_hour_window())).alias("valid_to"),
            label,
            F.lag(label).over(city_hour_window()).alias("previous_label"),
            "hours_observed",
        )
    )


def fill_gaps(silver_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each city's PM2.5 series to one row per hour, linearly interpolating short gaps."""
    hour, value, step, span = (
        F.col(name) for name in ("hour", "value", "step", "span")
    )
    is_short_gap = span - 1 <= max_gap_hours
    origin = (
        F.when(step == 0, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    level = F.when(step == 0, value).when(
        is_short_gap, value + F.col("rise") * step / span
    )
    return (
        compute_hourly_means(silver_df)
        .withColumns(
            {
                "span": F.coalesce(
                    F.lead(hour).over(city_hour_window()) - hour, F.lit(1)
                ),
                "rise": F.lead(value).over(city_hour_window()) - value,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
        .select(
            "city",
            hour_start(hour + step).alias("hour_start"),
            level.alias("pm2_5_level"),
            origin.alias("origin"),
        )
    )


def compute_daily_means(silver_df: DataFrame, measure: str) -> DataFrame:
    """Average hourly means into `value` per `city` and `day`, dropping days with too few hours."""
    return (
        compute_hourly_means(silver_df, measure)
        .groupBy("city", hour_start("hour").cast("date").alias("day"))
        .agg(F.count("*").alias("hours"), F.avg("value").alias("value"))
        .filter(F.col("hours") >= MIN_HOURS_PER_DAY)
    )


def count_limit_exceedances(
    silver_df: DataFrame, limit: float = HARMFUL_PM25
) -> DataFrame:
    """Count each city's days with mean PM2.5 above `limit`, and the longest consecutive streak."""
    exceeds_limit = F.col("value") > limit
    streak_window = Window.partitionBy("city", exceeds_limit).orderBy("day")
    exceedance_days = F.when(F.col("is_over"), F.col("days")).otherwise(0)
    return (
        compute_daily_means(silver_df.filter(F.col("pm2_5_level") >= 0), "pm2_5_level")
        .repartition("city")
        .withColumn("streak", F.unix_date("day") - F.row_number().over(streak_window))
        .groupBy("city", exceeds_limit.alias("is_over"), "streak")
        .agg(F.count("*").alias("days"), F.max("value").alias("highest"))
        .groupBy("city")
        .agg(
            F.sum("days").alias("valid_days"),
            F.sum(exceedance_days).alias("days_over_limit"),
            F.max(exceedance_days).alias("longest_streak"),
            F.max("highest").alias("highest_daily_pm2_5"),
        )
    )


def compute_degree_days(silver_df: DataFrame, base_c: float = 18.0) -> DataFrame:
    """Compute each city's daily heating and cooling degree days, with running totals.

    Heating is a major source of winter smog, so PM2.5 is compared against these values.
    """
    deltas = {"heating": base_c - F.col("value"), "cooling": F.col("value") - base_c}
    degrees = {kind: F.greatest(delta, F.lit(0.0)) for kind, delta in deltas.items()}
    running_window = Window.partitionBy("city").orderBy("day")
    return compute_daily_means(silver_df, "temperature_c").select(
        "city",
        F.col("day").alias("report_date"),
        F.col("value").alias("mean_temperature_c"),
        *(col.alias(f"{kind}_degrees") for kind, col in degrees.items()),
        *(
            F.sum(col).over(running_window).alias(f"{kind}_so_far")
            for kind, col in degrees.items()
        ),
    )
