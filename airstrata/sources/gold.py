"""The gold layer: daily ranking, summary and preview CSVs, partitioned by `report_date`."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstrata.functions import ColumnOrName
from airstrata.operators.batches import collect_dates
from airstrata.operators.reports import (
    RANKING_COLUMNS,
    SUMMARY_MEASURES,
    preview_summaries,
)
from airstrata.schemas import DATE, OBSERVATION_FIELDS, STRING, schema
from airstrata.session import materialize, run_concurrently
from airstrata.sources import files
from airstrata.sources.stored import DateFilter

# The first column of a summary file is the row index, which has an empty header.
INDEX_HEADER = ""
SUMMARY_COLUMNS = ("country", *SUMMARY_MEASURES)


@dataclass(frozen=True)
class GoldStore:
    """Report storage with one file per date and report type.

    With `by_site`, a date partition holds reports for multiple sites, identified by a trailing
    `site` column. Sites are spread over several files, but a site's report is never split.

    Writes overwrite only the reports whose `keys` appear in `replacing`. Any of those that
    receives no rows is deleted, and a date with no reports left keeps a header-only file.
    """

    spark: SparkSession
    folder: str
    by_site: bool = False

    @property
    def keys(self) -> list[str]:
        """The key columns that uniquely identify a report."""
        return [*self._site, "report_date"]

    @property
    def _site(self) -> list[str]:
        return ["site"] if self.by_site else []

    def write_rankings(self, rankings: DataFrame, replacing: DataFrame) -> None:
        """Write rankings, encoding `place` as the row order in the file."""
        self._replace(
            "ranking", rankings, replacing, self.read_rankings, "place", RANKING_COLUMNS
        )

    def write_summaries(self, summaries: DataFrame, replacing: DataFrame) -> None:
        """Write summaries, along with the first rows of each as its preview."""
        columns = (F.col("row_index").alias(INDEX_HEADER), *SUMMARY_COLUMNS)

        def make_write_step(report: str, rows: DataFrame) -> Callable[[], None]:
            read_existing = partial(self._read_indexed, report)
            return partial(
                self._replace,
                report,
                rows,
                replacing,
                read_existing,
                "row_index",
                columns,
            )

        steps = make_write_step("summary", summaries), make_write_step(
            "preview", preview_summaries(summaries)
        )
        run_concurrently(self.spark, *steps)

    def read_rankings(self, days: DateFilter = None) -> DataFrame:
        """Read rankings, deriving `place` from row order. One task reads each file sequentially."""
        df = self._read("ranking", RANKING_COLUMNS, days)
        rank = F.row_number().over(Window.partitionBy(*self.keys).orderBy("line"))
        numbered_df = df.withColumn("line", F.monotonically_increasing_id())
        return numbered_df.select(*self.keys, rank.alias("place"), *RANKING_COLUMNS)

    def read_summaries(self, days: DateFilter = None) -> DataFrame:
        """Read the stored summaries."""
        return self._read_indexed("summary", days)

    def read_previews(self, days: DateFilter = None) -> DataFrame:
        """Read the stored summary previews."""
        return self._read_indexed("preview", days)

    def _replace(
        self,
        report: str,
        rows: DataFrame,
        replacing: DataFrame,
        read_existing: Callable[[DateFilter], DataFrame],
        position: str,
        columns: Sequence[ColumnOrName],
    ) -> None:
        folder = f"{self.folder}/{report}"
        days = (
            collect_dates(replacing, "report_date")
            if files.exists(self.spark, folder)
            else []
        )
        existing_days = {
            day
            for day in days
            if files.exists(self.spark, f"{folder}/report_date={day}")
        }
        if existing_days and self.by_site:
            replaced_keys_df = replacing.select(self.keys).distinct()
            rows = materialize(
                rows.unionByName(
                    read_existing(existing_days).join(
                        replaced_keys_df, self.keys, "left_anti"
                    )
                )
            )
        days_to_clear = (
            existing_days.difference(collect_dates(rows, "report_date"))
            if existing_days
            else ()
        )

        partitioned_df = rows.repartition(*self.keys)
        rows = partitioned_df.sortWithinPartitions("report_date", *self._site, position)
        rows = rows.select(*columns, *self.keys)
        empty_value = '""' if report == "ranking" else INDEX_HEADER
        files.write_prepartitioned(
            rows, folder, ["report_date"], "csv", emptyValue=empty_value
        )
        for day in days_to_clear:
            file_schema = rows.drop("report_date").schema
            files.clear_partition(
                self.spark, f"{folder}/report_date={day}", file_schema, "csv"
            )

    def _read_indexed(self, report: str, days: DateFilter) -> DataFrame:
        """Read an indexed report. The CSV reader maps the empty header to the null sentinel."""
        df = self._read(report, (files.CSV_NULL_SENTINEL, *SUMMARY_COLUMNS), days)
        index = F.col(files.CSV_NULL_SENTINEL).cast("int").alias("row_index")
        return df.select(*self.keys, index, *SUMMARY_COLUMNS)

    def _read(
        self, report: str, columns: tuple[str, ...], days: DateFilter
    ) -> DataFrame:
        column_types = OBSERVATION_FIELDS | {"report_date": DATE}
        read_schema = schema(
            **{name: column_types.get(name, STRING) for name in (*columns, *self.keys)}
        )
        subfolders = None if days is None else [f"report_date={day}" for day in days]
        return files.read_partitioned(
            self.spark, f"{self.folder}/{report}", read_schema, "csv", subfolders
        )
