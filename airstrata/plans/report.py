"""Build the daily gold reports from the silver layer."""

import logging
from collections.abc import Collection, Iterable
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from airstrata.operators import reports
from airstrata.operators.batches import Partition, get_latest_daily_snapshots
from airstrata.session import cached, materialize, run_concurrently
from airstrata.sources.gold import GoldStore
from airstrata.sources.lake import Lake

log = logging.getLogger(__name__)


def publish_rankings(
    rows: DataFrame, gold: GoldStore, replacing: DataFrame | None = None
) -> None:
    """Rank the rows for each `report_date`, then write and log the rankings."""
    rankings = reports.build_ranking(rows, gold.keys)
    gold.write_rankings(rankings, rows if replacing is None else replacing)
    _log_table("Most polluted", rankings, "place", gold)


def publish_summaries(
    rows: DataFrame, gold: GoldStore, replacing: DataFrame | None = None
) -> None:
    """Aggregate the rows for each `report_date`, write the summaries and log their previews."""
    summaries = materialize(reports.build_summary(rows, gold.keys))
    gold.write_summaries(summaries, rows if replacing is None else replacing)
    _log_table(
        "Summary preview", reports.preview_summaries(summaries), "row_index", gold
    )


def publish(
    snapshots: DataFrame, gold: GoldStore, replacing: DataFrame | None = None
) -> None:
    """Overwrite both reports for every date in `snapshots`, which holds one batch per report.

    `replacing` lists the keys of all reports to replace; those absent from `snapshots` are deleted.
    """
    required_columns = {
        *gold.keys,
        "record_id",
        *reports.RANKING_COLUMNS,
        *reports.SUMMARY_MEASURES,
    }
    report_rows = reports.with_report_date(snapshots)
    with cached(
        report_rows.select(
            [name for name in report_rows.columns if name in required_columns]
        )
    ) as rows:
        run_concurrently(
            gold.spark,
            lambda: publish_rankings(rows, gold, replacing),
            lambda: publish_summaries(rows, gold, replacing),
        )


def report(
    silver: DataFrame, gold: GoldStore, days: Collection[date] | None = None
) -> None:
    """Write the reports for `days` (default: all) from each date's latest batch.

    Dates without rows get no report, and reports for other dates are left unchanged.
    """
    if days is not None:
        silver = silver.filter(silver["batch_date"].isin(list(days)))
    publish(get_latest_daily_snapshots(silver), gold)


def report_stored(lake: Lake, days: Iterable[date]) -> None:
    """Like `report`, but read the lake's silver layer and find the latest batches by partition listing."""
    publish(lake.silver.read(lake.silver.newest_partitions(days)), lake.gold)


def refresh_stale_reports(
    lake: Lake, changed: Collection[Partition], non_empty: Collection[Partition] = ()
) -> list[date]:
    """Rebuild the reports invalidated by `changed` silver partitions, and return their dates.

    A date is stale if its latest batch changed or a later batch became empty. Reports are deleted
    for dates with no remaining rows. Partitions in `non_empty` skip the emptiness check.
    """
    last_partitions = (
        lake.silver.partitions(day)[-1] for day in {day for day, _ in non_empty}
    )
    latest_by_date = dict(
        partition for partition in last_partitions if partition in non_empty
    )
    latest_by_date.update(
        lake.silver.newest_partitions(
            day for day, _ in changed if day not in latest_by_date
        )
    )
    stale_dates = sorted(
        {
            day
            for day, batch_id in changed
            if batch_id >= latest_by_date.get(day, batch_id)
        }
    )
    if stale_dates:
        snapshots = lake.silver.read(
            (day, latest_by_date[day]) for day in stale_dates if day in latest_by_date
        )
        report_dates = snapshots.sparkSession.createDataFrame(
            pa.table({"report_date": stale_dates})
        )
        publish(snapshots, lake.gold, report_dates)
    return stale_dates


def _log_table(title: str, rows: DataFrame, order_by: str, gold: GoldStore) -> None:
    """Log a report with a few rows per date. Multi-site reports are too large and are skipped."""
    if log.isEnabledFor(logging.INFO) and not gold.by_site:
        lines = [rows.columns, *rows.orderBy("report_date", order_by).collect()]
        log.info(
            "%s\n%s", title, "\n".join(" | ".join(map(str, line)) for line in lines)
        )
