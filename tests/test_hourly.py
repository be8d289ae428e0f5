from dataclasses import replace
from datetime import date

import pytest

from airstrata.plans.hourly import STAGES
from airstrata.queries.gold import resume_stopped_runs
from airstrata.schemas import schema
from tests.reads import capture_file_scans
from tests.samples import (
    DAY,
    make_endpoint_overrides,
    make_responses,
    responses,
    silver,
    write_tables,
)


def test_resume_lists_runs_once_and_includes_empty_runs(spark, tmp_path):
    """Expect three scans of the responses: one to list the runs and one for each of the two ingests."""
    response_rows = make_responses(
        *make_endpoint_overrides(),
        *make_endpoint_overrides(batch_id=2, body=None),
        *make_endpoint_overrides(batch_id=3, location_id=None)
    )
    input_dir = write_tables(
        tmp_path, api_responses=response_rows * 2, locations=[(1, "Alba", 1.0, 1.0)]
    )
    with capture_file_scans(spark) as scans:
        run_counts = sorted(map(tuple, resume_stopped_runs(spark, input_dir).collect()))
    assert run_counts == [
        (1, DAY, 1, 1, 1, 1, 1),
        (2, DAY, 0, 0, 0, 0, 0),
        (3, DAY, 0, 0, 0, 0, 0),
    ]
    assert sum("api_responses.parquet" in scan for scan in scans) == 3
