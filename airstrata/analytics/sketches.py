"""Single-pass approximate aggregations using mergeable sketches of a few kilobytes per group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.labels import DANGEROUS_PM25, PM25
from airstrata.functions.numbers import finite_or_null
from airstrata.operators.reports import with_report_date
from airstrata.operators.rows import drop_missing_country
from airstrata.schemas import POLLUTANTS


def estimate_pollutant_quantiles(
    silver_df: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 per country and pollutant, within `1 / accuracy` rank error."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketches = (
        F.struct(
            F.count(finite_or_null(pollutant)).alias("readings"),
            F.percentile_approx(
                finite_or_null(pollutant), list(quantiles.values()), accuracy
            ).alias("at"),
        ).alias(pollutant)
        for pollutant in POLLUTANTS
    )
    estimates = (
        F.col("sketch.at")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return (
        drop_missing_country(silver_df)
        .groupBy("country")
        .agg(*sketches)
        .unpivot("country", POLLUTANTS, "pollutant", "sketch")
        .select("country", "pollutant", "sketch.readings", *estimates)
        .filter(F.col("readings") > 0)
    )


def estimate_city_counts_by_label(
    silver_df: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate daily and cumulative distinct city counts for each PM2.5 label.

    The cumulative count merges the daily HyperLogLog sketches. With 14 precision bits, the
    standard error is 0.8%.
    """
    running_window = Window.partitionBy("pm25_label").orderBy("report_date")
    # Hash the city name because the sketch ignores empty strings.
    city_sketch = F.hll_sketch_agg(F.xxhash64("city"), precision_bits)
    return (
        with_report_date(silver_df)
        .groupBy("report_date", PM25.label("pm2_5_level").alias("pm25_label"))
        .agg(F.count("*").alias("row_count"), city_sketch.alias("cities"))
        .select(
            "report_date",
            "pm25_label",
            "row_count",
            F.hll_sketch_estimate("cities").alias("cities_that_day"),
            F.hll_sketch_estimate(F.hll_union_agg("cities").over(running_window)).alias(
                "cities_so_far"
            ),
        )
    )


def find_frequent_danger_cities(
    silver_df: DataFrame, min_share: float = 0.015, max_cities_tracked: int = 2000
) -> DataFrame:
    """Find cities with an estimated `min_share` or more of a day's dangerous PM2.5 readings.

    Tracking 2,000 cities bounds each count's error to 0.2% of the day's dangerous readings.
    """
    top_cities = F.expr(
        f"approx_top_k(city, {int(2 / min_share)}, {max_cities_tracked})"
    )
    return (
        with_report_date(silver_df)
        .filter(finite_or_null("pm2_5_level") > DANGEROUS_PM25)
        .groupBy("report_date")
        .agg(top_cities.alias("leaders"), F.count("*").alias("danger_rows"))
        .select(
            "report_date",
            F.inline("leaders").alias("city", "estimated_rows"),
            "danger_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("danger_rows") * min_share)
    )
