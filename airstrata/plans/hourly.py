"""The hourly run: ingest, transform, load and report as one application."""

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.analytics.quality import count_rows
from airstrata.functions.clock import DEFAULT_ZONE
from airstrata.operators.batches import (
    Partition,
    collect_batch_ids,
    filter_by_batches,
    collect_partitions,
)
from airstrata.operators.cleaning import add_processing_time
from airstrata.operators.responses import get_run_times
from airstrata.plans import ingest, load, report, transform
from airstrata.schemas import RUN_LOG_SCHEMA
from airstrata.session import materialize, run_concurrently
from airstrata.sources.lake import Lake
from airstrata.sources.stored import Table

log = logging.getLogger(__name__)

STAGES = ("ingest", "transform", "load", "report")
DATA_LOSS_WARNING = "Run %(batch_id)d: %(skipped)d of %(listed)d locations skipped, %(malformed)d malformed"


@dataclass(frozen=True)
class HourlyRun:
    """Takes logged responses through every layer.

    Each stage handles all its waiting batches in one pass and reads only what the stage before
    has stored. All stages date a batch by the start of its run, also across midnight.

    A stage is noted as finished only after its output is stored, and doing it again changes
    nothing. So a run that stopped anywhere is completed by starting it again.

    `history` may have the silver columns, or only the observation columns. `further_runs` lists the
    `batch_id` and `run_utc` of runs to account for even if they logged no response.
    """

    responses: DataFrame
    locations: DataFrame
    lake: Lake
    history: Table
    zone: str = DEFAULT_ZONE
    further_runs: DataFrame | None = None

    def run(
        self,
        batch_ids: Collection[int] | None = None,
        stop_after: str = STAGES[-1],
        redo: bool = False,
        runs: DataFrame | None = None,
    ) -> DataFrame:
        """Run the unfinished stages of some batches, or of all. A stage that fails ends the run.

        With `redo`, finished stages run again too, but no batch is loaded into history twice.

        Returns the `batch_id` and `run_utc` of the batches, which takes a scan of the responses. A
        further attempt at the same responses saves that scan by passing them back as `runs`.
        """
        if runs is None:
            runs = self._runs(batch_ids)
        elif batch_ids is not None:
            runs = filter_by_batches(runs, batch_ids)
        steps = (partial(self._ingest, runs), self._transform, self._load, self._report)
        steps = dict(zip(STAGES, steps))
        batches = sorted(collect_partitions(add_processing_time(runs, self.zone)))
        every_id = set(_get_batch_ids(batches))
        for stage in STAGES[: STAGES.index(stop_after) + 1]:
            waiting = (
                every_id
                if redo
                else set(self.lake.progress.unfinished(stage, every_id))
            )
            log.info(
                "Stage %s has %d of %d batches to do", stage, len(waiting), len(batches)
            )
            if waiting:
                steps[stage]([batch for batch in batches if batch[1] in waiting])
                self.lake.progress.finish(stage, waiting)
        return runs

    def _runs(self, batch_ids: Collection[int] | None) -> DataFrame:
        runs = get_run_times(self.responses)
        if self.further_runs is not None:
            runs = runs.union(
                self.further_runs.select(runs.columns).join(runs, "batch_id", "anti")
            )
        return materialize(
            runs if batch_ids is None else filter_by_batches(runs, batch_ids)
        )

    def _ingest(self, runs: DataFrame, batches: list[Partition]) -> None:
        responses, runs = (
            filter_by_batches(rows, _get_batch_ids(batches))
            for rows in (self.responses, runs)
        )
        ingest.ingest(responses, self.locations, self.lake, runs)

    def _transform(self, batches: list[Partition]) -> None:
        records = self.lake.bronze.read(_get_batch_ids(batches))
        transform.transform(records, self.lake, self.zone, one_batch=len(batches) == 1)

    def _load(self, batches: list[Partition]) -> None:
        loaded = (
            self._loaded_by_id(batches)
            if self._has_ids
            else self._loaded_by_time(batches)
        )
        missing = [
            (day, batch_id) for day, batch_id in batches if batch_id not in loaded
        ]
        load.append(self.lake.silver.read(missing), self.history)

    @property
    def _has_ids(self) -> bool:
        return "batch_id" in self.history.schema.names

    def _history_of(self, batches: list[Partition]) -> DataFrame:
        return filter_by_batches(
            self.history.read({day for day, _ in batches}), _get_batch_ids(batches)
        )

    def _loaded_by_id(self, batches: list[Partition]) -> set[int]:
        return set(collect_batch_ids(self._history_of(batches)))

    def _loaded_by_time(self, batches: list[Partition]) -> set[int]:
        """Without ids, a batch is loaded if history has gained its rows at its processing time.

        So the number of rows with that time is noted before a batch's first attempt.
        """
        time = F.col("processed_timestamp").cast("string")
        sizes = (
            self.lake.silver.read(batches).groupBy("batch_id", time).count().collect()
        )
        times = [F.lit(text).cast("timestamp_ntz") for _, text, _ in sizes]
        at_those_times = self.history.read().filter(
            F.col("processed_timestamp").isin(times)
        )
        stored = Counter(dict(at_those_times.groupBy(time).count().collect()))
        before = partial(self.lake.progress.remember, "before_load")
        return {
            b
            for b, text, size in sizes
            if stored[text] >= before(b, stored[text]) + size
        }

    def _report(self, batches: list[Partition]) -> None:
        entries = self._account_for(batches)
        for entry in entries:
            if entry["skipped"] or entry["malformed"]:
                log.warning(DATA_LOSS_WARNING, entry)
            if entry["warning"]:
                log.warning(
                    "Run %(batch_id)d stored no observation: %(warning)s", entry
                )
        filled = {entry["batch_id"] for entry in entries if entry["kept"]}
        days = [day for day, batch_id in batches if batch_id in filled]
        run_concurrently(
            self.responses.sparkSession,
            lambda: self.lake.runs.write(entries),
            lambda: report.report_stored(self.lake, days),
        )

    def _account_for(self, batches: list[Partition]) -> list[dict]:
        """Count what the stages have stored, so that the log is right after any restart too."""
        quarantine = self.lake.quarantine
        silver = self.lake.silver.read(batches)
        counted = count_rows(
            "batch_id",
            skipped=quarantine.read("skipped_locations", _get_batch_ids(batches)),
            malformed=quarantine.read("malformed_records", _get_batch_ids(batches)),
            kept=silver,
            loaded=self._history_of(batches) if self._has_ids else silver,
        )
        listed = self.locations.count()
        counts = {row[0]: row[1:] for row in counted.collect()}
        return [
            _build_run_log_entry(b, listed, *counts.get(b, (0, 0, 0, 0)))
            for b in _get_batch_ids(batches)
        ]


def _build_run_log_entry(
    batch_id: int, listed: int, skipped: int, malformed: int, kept: int, loaded: int
) -> dict:
    envelopes = listed - skipped
    valid = envelopes - malformed
    left = {"no_envelopes": envelopes, "no_valid_records": valid, "all_filtered": kept}
    warning = next((warning for warning, rows in left.items() if not rows), None)
    counts = (listed, skipped, malformed, valid - kept, kept, loaded)
    return dict(zip(RUN_LOG_SCHEMA.names, (batch_id, *counts, warning)))


def _get_batch_ids(batches: list[Partition]) -> list[int]:
    return [batch_id for _, batch_id in batches]
