"""Helpers for order-insensitive result comparison and running SQL over Parquet tables."""

import json
import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# JSON string columns, compared ignoring whitespace, key order and number formatting.
JSON_COLUMNS = {"envelope", "weather_raw_data", "pollution_raw_data"}


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if re.search(rf"\b{path.stem}\b", query):
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(query))


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        columns = (
            (
                map(_canonical_json, column.to_pylist())
                if name in JSON_COLUMNS
                else column.to_pylist()
            )
            for name, column in zip(result.column_names, result.columns)
        )
        result = zip(*columns)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
):
    """Assert that the rows match in any order, including duplicates, with floats within 1e-9."""
    actual, expected = collect_sorted_rows(actual), collect_sorted_rows(expected)
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if a != e and not _nearly_equal(a, e)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str):
    """Assert that `df` has the same column names, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def find_connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the lowest node ID in its connected component."""
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def _canonical_json(text: str | None) -> str | None:
    try:
        value = json.loads(
            text,
            parse_int=_parse_float_normalizing_zero,
            parse_float=_parse_float_normalizing_zero,
        )
    except (TypeError, ValueError):
        return text
    return json.dumps(value, sort_keys=True)


def _parse_float_normalizing_zero(literal: str) -> float:
    return float(literal) + 0.0


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, since floats may differ in their last digits."""
    exact_key = [(v is None, 0 if isinstance(v, float) else v) for v in row]
    return exact_key, [round(v, 6) for v in row if isinstance(v, float)]


def _nearly_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(
        a == e
        or (
            type(a) is type(e) is float
            and math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-9)
        )
        for a, e in zip(actual, expected)
    )
