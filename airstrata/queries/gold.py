"""Queries on the daily gold reports and the hourly pipeline that produces them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstrata.analytics.quality import count_rows
from airstrata.operators import reports
from airstrata.operators.batches import collect_dates, get_latest_daily_snapshots
from airstrata.operators.cleaning import add_processing_time
from airstrata.operators.rows import without_nan
from airstrata.plans import load, report, transform
from airstrata.plans.hourly import HourlyRun
from airstrata.schemas import OBSERVATION_FIELDS, schema
from airstrata.session import materialize, new_scratch_path
from airstrata.sources.database import open_table
from airstrata.sources.lake import Lake
from airstrata.sources.tables import read_silver, read_table


def top_polluted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five rows with the highest PM2.5 in each batch."""
    top_df = reports.get_most_polluted(read_silver(spark, data_dir), ["batch_id"])
    return without_nan(
        top_df.select("batch_id", "place", "record_id", "city", "pm2_5_level")
    )


def ranking_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled ranking for each date without writing it."""
    return reports.build_ranking(_read_daily_snapshots(spark, data_dir))


def country_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded means per batch and country."""
    return reports.compute_country_means(read_silver(spark, data_dir), ["batch_id"])


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means per batch and country, rounded to report precision."""
    return reports.round_measures(country_means(spark, data_dir))


def summary_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country summary with row indexes for each date without writing it."""
    return reports.build_summary(_read_daily_snapshots(spark, data_dir))


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each date's summary."""
    return reports.preview_summaries(summary_ordered(spark, data_dir))


def gold_pollution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each date's ranking and read back the output."""
    gold = Lake.scratch(spark).gold
    report.publish_rankings(_read_daily_snapshots(spark, data_dir), gold)
    return gold.read_rankings()


def gold_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each date's country summary and read back the output."""
    gold = Lake.scratch(spark).gold
    report.publish_summaries(_read_daily_snapshots(spark, data_dir), gold)
    return gold.read_summaries()


def skip_empty_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reports for all run dates and count the rows written per date.

    No reports are written for dates with no silver rows.
    """
    gold = Lake.scratch(spark).gold
    runs_df = add_processing_time(read_table(spark, data_dir, "ingest_runs"))
    dates_df = reports.with_report_date(runs_df).select("report_date").distinct()
    report.report(
        read_silver(spark, data_dir), gold, collect_dates(dates_df, "report_date")
    )
    report_counts_df = count_rows(
        "report_date", ranking=gold.read_rankings(), summary=gold.read_summaries()
    )
    return dates_df.join(report_counts_df, "report_date", "left").fillna(0)


def refresh_gold_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stale reports after a backfill and return their summaries with the previous PM2.5."""
    lake = Lake.scratch(spark, silver_format="parquet")
    silver_df = read_silver(spark, data_dir)
    lake.silver.copy_from(silver_df)
    report.report(silver_df, lake.gold)
    previous_pm25 = F.col("pm2_5_level").alias("previous_pm2_5_level")
    previous_df = materialize(
        lake.gold.read_summaries().select("report_date", "country", previous_pm25)
    )

    refreshed_dates = transform.backfill_and_report(
        read_table(spark, data_dir, "bronze_records"), lake
    )
    summaries_df = lake.gold.read_summaries().filter(
        F.col("report_date").isin(refreshed_dates)
    )
    comparison_df = summaries_df.join(previous_df, ["report_date", "country"], "left")
    return comparison_df.select(*summaries_df.columns, "previous_pm2_5_level")


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all logged runs end to end and return the final summaries."""
    job = _create_hourly_run(spark, data_dir)
    job.run()
    return reports.with_ranked_row_count(
        job.lake.gold.read_summaries(), job.lake.gold.read_rankings()
    )


def resume_stopped_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and resume the hourly job twice, rerun it, and return stored row counts per batch."""
    job = _create_hourly_run(spark, data_dir)
    logged_runs_df = job.run(stop_after="transform")
    job.run(stop_after="load", runs=logged_runs_df)
    job.run(runs=logged_runs_df)
    job.run(redo=True, runs=logged_runs_df)

    lake = job.lake
    runs_df = reports.with_report_date(add_processing_time(logged_runs_df))
    batch_counts_df = count_rows(
        "batch_id",
        bronze=lake.bronze.read(),
        silver=lake.silver.read(),
        history=job.history.read(),
    )
    report_counts_df = count_rows(
        "report_date",
        ranking=lake.gold.read_rankings(),
        summary=lake.gold.read_summaries(),
    )
    nonempty_batch_id = F.when(F.col("silver_rows") > 0, F.col("batch_id"))
    is_report_batch = F.col("batch_id") == F.max(nonempty_batch_id).over(
        Window.partitionBy("report_date")
    )
    return (
        runs_df.join(batch_counts_df, "batch_id", "left")
        .join(report_counts_df, "report_date", "left")
        .withColumns(
            {
                name: F.when(is_report_batch, F.col(name))
                for name in report_counts_df.columns[1:]
            }
        )
        .select(
            "batch_id",
            "report_date",
            *batch_counts_df.columns[1:],
            *report_counts_df.columns[1:]
        )
        .fillna(0)
    )


def run_into_existing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all logged runs into a history table with only observation columns and return its rows."""
    history_table = open_table(
        spark, new_scratch_path(spark), schema(**OBSERVATION_FIELDS)
    )
    load.append(read_table(spark, data_dir, "weather_history"), history_table)
    replace(_create_hourly_run(spark, data_dir), history=history_table).run()
    return history_table.read()


def run_warning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all logged and failed runs and return the counts and warning for each."""
    failed_runs_df = read_table(spark, data_dir, "ingest_runs").filter(
        F.col("ended_utc").isNull()
    )
    job = replace(_create_hourly_run(spark, data_dir), further_runs=failed_runs_df)
    job.run()
    return job.lake.runs.read()


def _create_hourly_run(spark: SparkSession, data_dir: str) -> HourlyRun:
    return HourlyRun(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "locations"),
        Lake.scratch(spark),
        open_table(spark, new_scratch_path(spark)),
    )


def _read_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.with_report_date(
        get_latest_daily_snapshots(read_silver(spark, data_dir))
    )
