"""Aggregations of the silver layer by day, hour, city and country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.labels import PM25, RATINGS, UNKNOWN
from airstrata.functions.numbers import finite_or_null
from airstrata.operators.reports import SUMMARY_MEASURES, with_report_date
from airstrata.operators.rows import drop_missing_country

RATED_POLLUTANTS = ("pm2_5_level", "co_level", "no2_level", "o3_level")
DIURNAL_MEASURES = ("temperature_c", "pm2_5_level", "no2_level", "o3_level")

# Output name of each rated measure in the label distribution.
MEASURE_NAMES = {
    "pm2_5_level": "pm25",
    "co_level": "co",
    "no2_level": "no2",
    "o3_level": "o3",
    "temperature_c": "temperature",
}
# Count column for each PM2.5 label in the crosstab.
LABEL_COLUMNS = ("buena", "moderada", "danina", "peligrosa", "desconocido")


def build_daily_rollup(silver_df: DataFrame) -> DataFrame:
    """Compute means across all batches by date and country, by each separately, and overall.

    Subtotals use pre-aggregated sums and counts so that the cube does not expand the raw rows.
    """
    partial_agg_df = (
        drop_missing_country(with_report_date(silver_df))
        .groupBy("report_date", "country")
        .agg(F.count("*").alias("row_count"), *_sums_and_counts(*SUMMARY_MEASURES))
    )
    grain = F.lit(["date_country", "date", "country", "total"])[F.grouping_id()]
    cube_df = partial_agg_df.cube("report_date", "country").agg(
        grain.alias("grain"),
        F.sum("row_count").alias("row_count"),
        *(_pooled_mean(measure).alias(measure) for measure in SUMMARY_MEASURES),
    )
    return cube_df.select(
        "grain", "report_date", "country", "row_count", *SUMMARY_MEASURES
    )


def compute_label_distribution(silver_df: DataFrame) -> DataFrame:
    """Compute each label's share of rows per date, country and rated measure."""
    labels = (
        scale.label(name).alias(MEASURE_NAMES[name])
        for name, (_, scale) in RATINGS.items()
    )
    keys = ["report_date", "country"]
    counts_df = (
        drop_missing_country(with_report_date(silver_df))
        .groupBy(*keys, *labels)
        .count()
    )
    total_rows = F.sum("row_count").over(Window.partitionBy(*keys, "measure"))
    return (
        counts_df.unpivot(
            [*keys, "count"], list(MEASURE_NAMES.values()), "measure", "label"
        )
        .groupBy(*keys, "measure", "label")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("share", F.col("row_count") / total_rows)
    )


def find_worst_pollutant(silver_df: DataFrame) -> DataFrame:
    """Find the pollutant whose peak has the most severe air quality label, per city and day."""

    def rate_pollutant(index: int, measure: str) -> Column:
        scale = RATINGS[measure][1]
        rating = F.struct(
            scale.severity(measure).alias("severity"),
            F.lit(-index).alias("precedence"),
            scale.label(measure).alias("air_label"),
            F.lit(measure.removesuffix("_level")).alias("pollutant"),
            F.col(measure).alias("peak_level"),
        )
        return F.when(F.col(measure).isNotNull(), rating)

    worst_rating = F.greatest(
        *(rate_pollutant(*item) for item in enumerate(RATED_POLLUTANTS))
    )
    return (
        with_report_date(silver_df)
        .groupBy("report_date", "city")
        .agg(
            *(
                F.max(finite_or_null(measure)).alias(measure)
                for measure in RATED_POLLUTANTS
            )
        )
        .withColumn("worst", worst_rating)
        .select(
            "report_date",
            "city",
            "worst.air_label",
            "worst.pollutant",
            "worst.peak_level",
        )
        .fillna(UNKNOWN, "air_label")
    )


def summarize_daily_weather(silver_df: DataFrame) -> DataFrame:
    """Aggregate weather readings into one record per city and day.

    Pre-aggregating by description finds the most frequent one without collecting all of a city's
    descriptions in memory. The set of batch IDs is bounded by the number of runs per day.
    """
    temperature = finite_or_null("temperature_c")
    max_temp_key = F.struct((-temperature).alias("chill"), "processed_timestamp")
    by_description_df = (
        with_report_date(silver_df)
        .groupBy("report_date", "city", "weather_desc")
        .agg(
            F.count("*").alias("row_count"),
            F.collect_set("batch_id").alias("batch_ids"),
            F.min(temperature).alias("coldest"),
            F.min(F.when(temperature.isNotNull(), max_temp_key)).alias("warmest"),
            F.max(finite_or_null("wind_speed_ms")).alias("windiest"),
            *_sums_and_counts("temperature_c", "humidity_pct"),
        )
    )
    mode_key = F.when(
        F.col("weather_desc") != "", F.struct(-F.col("row_count"), "weather_desc")
    )
    batch_ids = F.array_distinct(F.flatten(F.collect_set("batch_ids")))
    return by_description_df.groupBy("report_date", "city").agg(
        F.sum("row_count").alias("row_count"),
        F.size(batch_ids).cast("bigint").alias("batches"),
        F.min("coldest").alias("min_temperature_c"),
        (-F.min("warmest.chill")).alias("max_temperature_c"),
        _pooled_mean("temperature_c").alias("mean_temperature_c"),
        _pooled_mean("humidity_pct").alias("mean_humidity_pct"),
        F.max("windiest").alias("max_wind_speed_ms"),
        F.min("warmest")["processed_timestamp"].alias("warmest_at"),
        F.min(mode_key)["weather_desc"].alias("usual_desc"),
    )


def compute_diurnal_profile(silver_df: DataFrame) -> DataFrame:
    """Compute means per country and hour of day, plus the ratio of PM2.5 to its country mean."""
    country_window = Window.partitionBy("country")
    country_mean = F.try_divide(
        F.sum("sum_pm2_5_level").over(country_window),
        F.sum("count_pm2_5_level").over(country_window),
    )
    return (
        drop_missing_country(silver_df)
        .groupBy("country", F.hour("processed_timestamp").alias("hour_of_day"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.avg(finite_or_null(measure)).alias(measure)
                for measure in DIURNAL_MEASURES
            ),
            *_sums_and_counts("pm2_5_level"),
        )
        .withColumn("pm2_5_ratio", F.try_divide("pm2_5_level", country_mean))
        .drop("sum_pm2_5_level", "count_pm2_5_level")
    )


def crosstab_aqi_labels(silver_df: DataFrame) -> DataFrame:
    """Count the rows with each PM2.5 label per country and provider-reported AQI."""
    label_counts = (
        F.count_if(F.col("label") == label).alias(name)
        for name, label in zip(LABEL_COLUMNS, (*PM25.labels, UNKNOWN))
    )
    return (
        drop_missing_country(silver_df)
        .filter(F.col("aqi").isNotNull())
        .withColumn("label", PM25.label("pm2_5_level"))
        .groupBy("country", "aqi")
        .agg(*label_counts, F.count("*").alias("row_count"))
    )


def _sums_and_counts(*measures: str) -> list[Column]:
    values = {measure: finite_or_null(measure) for measure in measures}
    return [
        *(F.sum(value).alias(f"sum_{measure}") for measure, value in values.items()),
        *(
            F.count(value).alias(f"count_{measure}")
            for measure, value in values.items()
        ),
    ]


def _pooled_mean(measure: str) -> Column:
    return F.try_divide(F.sum(f"sum_{measure}"), F.sum(f"count_{measure}"))
