"""PM2.5 rankings that supplement the daily top-five report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.labels import PM25
from airstrata.functions.numbers import finite_or_null, nan_to_null, round_scaled
from airstrata.operators.joins import lookup_join
from airstrata.operators.ordered import value_counts, with_cumulative_weight
from airstrata.operators.reports import with_report_date, get_most_polluted, with_labels
from airstrata.operators.rows import drop_missing_country
from airstrata.session import materialize


def rank_cities_daily(silver: DataFrame) -> DataFrame:
    """Rank cities by daily mean PM2.5 and compute the rank change from the previous day.

    A city's rank is one plus the number of cities with a higher mean. It is computed from
    cumulative counts to avoid moving all of a day's cities into one partition.
    """
    means = materialize(
        with_report_date(silver)
        .filter(finite_or_null("pm2_5_level").isNotNull())
        .groupBy("report_date", "city")
        .agg(round_scaled(F.avg("pm2_5_level")).alias("mean_pm2_5"))
    )
    counts = value_counts(means, ["report_date"], -F.col("mean_pm2_5"))
    ranks = with_cumulative_weight(counts, ["report_date"]).select(
        "report_date",
        (-F.col("value")).alias("mean_pm2_5"),
        (F.col("before") + 1).alias("place"),
    )
    previous_day_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-1, -1)
    )
    return (
        lookup_join(means, ranks, ["report_date", "mean_pm2_5"])
        .select(
            "report_date",
            "city",
            "mean_pm2_5",
            PM25.label("mean_pm2_5").alias("pm25_label"),
            "place",
            F.max("place").over(previous_day_window).alias("previous_place"),
        )
        .withColumn("places_risen", F.col("previous_place") - F.col("place"))
    )


def rank_observations_by_country(silver: DataFrame) -> DataFrame:
    """Return the top five observations by PM2.5 for each batch and country."""
    top = get_most_polluted(drop_missing_country(silver), ["batch_id", "country"])
    return with_labels(
        top.select("batch_id", "country", "place", "record_id", "city", "pm2_5_level"),
        ["pm2_5_level"],
    )


def count_top_five_appearances(silver: DataFrame) -> DataFrame:
    """Count how often each city appears in a batch's top five observations by PM2.5."""
    return (
        get_most_polluted(silver, ["batch_id"])
        .groupBy("city")
        .agg(
            F.count("*").alias("places_taken"),
            F.count_distinct("batch_id").alias("batches_ranked"),
            F.count_if(F.col("place") == 1).alias("first_places"),
            F.max(nan_to_null("pm2_5_level")).alias("peak_pm2_5"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
        )
    )
