"""Build the two daily reports: the pollution ranking and the summary of means per country.

Each report uses the day's latest snapshot rather than aggregating the whole day. `keys` lists the
columns that identify a report: the date, plus the site when there are multiple sites.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.labels import RATINGS
from airstrata.functions.numbers import nan_to_null, round_scaled
from airstrata.operators.rows import top_n_per_key, drop_missing_country, without_nan

REPORT_DATE_KEY = ("report_date",)
RANKING_SIZE = 5
PREVIEW_SIZE = 5

# The columns of the two reports, in output file order.
RANKING_COLUMNS = (
    "city",
    "country",
    *(name for measure, (label, _) in RATINGS.items() for name in (measure, label)),
)
SUMMARY_MEASURES = (
    "temperature_c",
    "pm2_5_level",
    "pm10_level",
    "humidity_pct",
    "co_level",
    "no2_level",
    "o3_level",
)


def with_report_date(df: DataFrame) -> DataFrame:
    """Rename `batch_date` to `report_date`, so rows are reported on their run's start date."""
    return df.withColumnRenamed("batch_date", "report_date")


def with_labels(df: DataFrame, measures: Sequence[str] = tuple(RATINGS)) -> DataFrame:
    """Add a label column for each rated measure and replace NaN with null."""
    labels = {
        RATINGS[measure][0]: RATINGS[measure][1].label(measure) for measure in measures
    }
    return without_nan(df).withColumns(labels)


def get_most_polluted(
    df: DataFrame, keys: Sequence[str] = REPORT_DATE_KEY, limit: int = RANKING_SIZE
) -> DataFrame:
    """Return the top `limit` rows per key by PM2.5, ranked in `place`. Missing values rank last."""
    order_by = [
        nan_to_null("pm2_5_level").desc_nulls_last(),
        F.asc_nulls_last("city"),
        "record_id",
    ]
    return top_n_per_key(df, keys, order_by, limit)


def build_ranking(
    df: DataFrame, keys: Sequence[str] = REPORT_DATE_KEY, limit: int = RANKING_SIZE
) -> DataFrame:
    """Build the pollution ranking. Labels are computed only for the top-ranked rows."""
    return with_labels(get_most_polluted(df, keys, limit)).select(
        *keys, "place", *RANKING_COLUMNS
    )


def compute_country_means(
    df: DataFrame, keys: Sequence[str] = REPORT_DATE_KEY
) -> DataFrame:
    """Compute unweighted means per country, ignoring missing values in each column."""
    means = (F.avg(nan_to_null(measure)).alias(measure) for measure in SUMMARY_MEASURES)
    return drop_missing_country(df).groupBy(*keys, "country").agg(*means)


def round_measures(means_df: DataFrame) -> DataFrame:
    """Round the summary measures to two decimal places."""
    return means_df.withColumns(
        {measure: round_scaled(measure) for measure in SUMMARY_MEASURES}
    )


def add_country_index(
    means_df: DataFrame, keys: Sequence[str] = REPORT_DATE_KEY
) -> DataFrame:
    """Add a zero-based `row_index` within each report (one row per country), ordered by country."""
    row_index = F.row_number().over(Window.partitionBy(*keys).orderBy("country")) - 1
    return means_df.select(
        *keys, row_index.alias("row_index"), "country", *SUMMARY_MEASURES
    )


def build_summary(df: DataFrame, keys: Sequence[str] = REPORT_DATE_KEY) -> DataFrame:
    """Build the country summary."""
    return add_country_index(round_measures(compute_country_means(df, keys)), keys)


def preview_summaries(summaries_df: DataFrame, limit: int = PREVIEW_SIZE) -> DataFrame:
    """Return the first `limit` rows of each summary."""
    return summaries_df.filter(F.col("row_index") < limit)


def with_country_mean(
    rankings_df: DataFrame,
    summaries_df: DataFrame,
    keys: Sequence[str] = REPORT_DATE_KEY,
) -> DataFrame:
    """Join each ranking row to its country's mean PM2.5 from the matching summary."""
    means_df = summaries_df.select(
        *keys, "country", F.col("pm2_5_level").alias("country_pm2_5")
    )
    joined_df = rankings_df.join(means_df, [*keys, "country"], "left")
    return joined_df.select(*rankings_df.columns, "country_pm2_5")


def with_ranked_row_count(
    summaries_df: DataFrame,
    rankings_df: DataFrame,
    keys: Sequence[str] = REPORT_DATE_KEY,
) -> DataFrame:
    """Add to each summary row the number of rows its country has in the matching ranking."""
    counts_df = rankings_df.groupBy(*keys, "country").agg(
        F.count("*").alias("ranked_rows")
    )
    joined_df = summaries_df.join(counts_df, [*keys, "country"], "left")
    return joined_df.select(*summaries_df.columns, "ranked_rows").fillna(
        0, "ranked_rows"
    )
