"""Test nearest neighbours, duplicate groups and name variants against brute-force results."""

import unicodedata
from collections import Counter

import numpy as np
import pytest

from airstrata.analytics.duplicates import find_duplicate_groups
from airstrata.analytics.names import find_name_variants
from airstrata.analytics.neighbours import find_nearest_neighbours
from airstrata.schemas import LOCATIONS_SCHEMA
from airstrata.sources.tables import read_table
from tests.compare import assert_same_rows, find_connected_components
from tests.samples import NAN, make_df

DEGREES_PER_KM = 180 / np.pi / 6371
INVALID_LOCATIONS = [(-1, "", None, 0.0), (-2, "", NAN, 0.0), (-3, "", 0.0, 180.5)]


@pytest.fixture(scope="module")
def points():
    """Generate clusters of varying density, duplicates, and pole, antimeridian and near-threshold points."""
    rng = np.random.default_rng(5)

    def make_cluster(lat, lon, std_km, count):
        return np.array([lat, lon]) + rng.normal(0, std_km * DEGREES_PER_KM, (count, 2))

    def make_ring(lon, radius_km, count):
        angles = rng.random(count) * 2 * np.pi
        return [0, lon] + np.c_[
            np.sin(angles), np.cos(angles)
        ] * radius_km * DEGREES_PER_KM

    point_sets = [
        *(make_cluster(-33, -70, std_km, 150) for std_km in (1e-6, 0.02, 2, 150)),
        make_cluster(-33.2, -70, 0, 300),
        make_cluster(10, 180, 3, 150),
        np.c_[90 - rng.random(60) * 0.03, rng.uniform(-180, 180, 60)],
        [[90, 0], [90, 77], [5, 180], [5, -180], [0, 50], [0, 50.25], [0, 49.75]],
        *(
            make_ring(20, 0.05, 200),
            make_ring(20, 0.551, 500),
            make_ring(30, 0.05, 200),
            make_ring(30, 0.54999, 500),
        ),
    ]
    points = rng.permutation(np.vstack(point_sets))
    points[:, 1] -= 360 * (points[:, 1] > 180)
    return points


@pytest.fixture(scope="module")
def distances(points):
    lat, lon = points.T
    haversine_lat, haversine_lon = (
        np.sin(np.radians(v[:, None] - v) / 2) ** 2 for v in (lat, lon)
    )
    cos_lat_product = np.outer(np.cos(np.radians(lat)), np.cos(np.radians(lat)))
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(haversine_lat + cos_lat_product * haversine_lon).clip(0, 1))
    )


@pytest.fixture
def locations(spark, points):
    valid_locations = [(i, "", *point) for i, point in enumerate(points.tolist())]
    return make_df(spark, valid_locations + INVALID_LOCATIONS, LOCATIONS_SCHEMA)


def test_nearest_neighbours(locations, distances):
    expected = []
    for i, row in enumerate(distances + np.diag(np.full(len(distances), np.inf))):
        nearest = int(np.argmax(row <= row.min() + 1e-9))
        expected.append(
            (i, nearest, float(row[nearest])) if row.min() <= 50 else (i, None, None)
        )
    assert_same_rows(find_nearest_neighbours(locations), expected)


def test_duplicate_groups(locations, distances):
    edges = np.argwhere(np.triu(distances <= 0.5)).tolist() + [
        (i, i) for i, *_ in INVALID_LOCATIONS
    ]
    groups = find_connected_components(edges)
    group_sizes = Counter(groups.values())
    expected = [
        (i, group, group_sizes[group], i == group) for i, group in groups.items()
    ]
    assert_same_rows(find_duplicate_groups(locations), expected)


def test_name_variants(spark, data_dir):
    names = ["Ñu", "N\u0303u", " ÑU\x1f", " ÑU\x1f", "İl", "il"]
    names += ["Solo", "Solo", None, "", " ", "\u0301"]
    edge_cases_df = make_df(
        spark,
        [(-i, name, None, None) for i, name in enumerate(names, 1)],
        LOCATIONS_SCHEMA,
    )
    locations_df = read_table(spark, data_dir, "locations").union(edge_cases_df)

    rows_by_normalized_name = {}
    for row in locations_df.dropna(subset="name").orderBy("location_id").collect():
        decomposed = unicodedata.normalize("NFD", row.name.strip())
        normalized_name = "".join(
            c for c in decomposed if unicodedata.category(c) != "Mn"
        ).lower()
        rows_by_normalized_name.setdefault(normalized_name, []).append(row)
    expected = []
    for normalized_name, rows in rows_by_normalized_name.items():
        spelling_counts = Counter(row.name for row in rows)
        if normalized_name and len(spelling_counts) > 1:
            canonical_name = spelling_counts.most_common(1)[0][0]
            expected += [
                (*row[:2], normalized_name, len(spelling_counts), canonical_name)
                for row in rows
            ]
    assert_same_rows(find_name_variants(locations_df), expected)
