"""Test the error bounds of sketches and samples, and the exactness of sigma clipping."""

import numpy as np
import pandas as pd
import pytest

from airstrata.analytics import distributions, payloads, sketches
from airstrata.queries.statistics_sql import CLIPPED_PM25_BASELINE
from airstrata.schemas import POLLUTANTS
from airstrata.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import make_observations, silver, write_tables


def test_quantile_estimates_are_within_rank_error_bound(odd_silver, odd_rows):
    levels = odd_rows[odd_rows.country.fillna("") != ""].melt("country", POLLUTANTS)
    groups = levels[np.isfinite(levels.value)].groupby(["country", "variable"]).value
    estimates = sketches.estimate_pollutant_quantiles(
        odd_silver.repartition(5)
    ).collect()
    assert len(estimates) == groups.ngroups
    for country, pollutant, reading_count, *quantiles in estimates:
        values = groups.get_group((country, pollutant)).to_numpy()
        assert reading_count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.arange((values < estimate).sum(), (values <= estimate).sum()) + 1
            assert (
                np.abs(ranks - probability * reading_count).min()
                <= 0.005 * reading_count + 1
            )


def test_city_counts_are_within_five_percent(odd_silver, odd_rows):
    level = odd_rows.pm2_5_level
    conditions = [level.isna(), level < 12, level <= 35, level <= 55]
    labels = np.select(
        conditions, ["Desconocido", "Buena", "Moderada", "Dañina"], "Peligrosa"
    )
    estimates = sketches.estimate_city_counts_by_label(
        odd_silver.repartition(5)
    ).collect()
    assert sum(row.row_count for row in estimates) == len(odd_rows)
    for day, label, _, daily_count, cumulative_count in estimates:
        label_pdf = odd_rows[labels == label]
        assert daily_count == pytest.approx(
            label_pdf[label_pdf.batch_date == day].city.nunique(), rel=0.05
        )
        assert cumulative_count == pytest.approx(
            label_pdf[label_pdf.batch_date <= day].city.nunique(), rel=0.05
        )


def test_finds_frequent_danger_cities_when_sketch_capacity_is_exceeded(
    spark, odd_silver
):
    long_tail_df = spark.range(12_000).selectExpr(
        "DATE '2026-01-01' AS batch_date",
        "string(if(id % 2 = 0, id, int(ln(id)))) AS city",
        "60D AS pm2_5_level",
    )
    combined_df = odd_silver.select(long_tail_df.columns).union(long_tail_df)
    danger_pdf = combined_df.toPandas().query("55 < pm2_5_level < inf")
    counts = danger_pdf.value_counts(["batch_date", "city"])
    totals = danger_pdf.value_counts("batch_date")
    estimates = {
        row[:2]: row[2:]
        for row in sketches.find_frequent_danger_cities(combined_df).collect()
    }
    assert {
        key for key, n in counts.items() if n >= 0.02 * totals[key[0]]
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert total == totals[key[0]]
        assert counts[key] >= 0.01 * total
        assert abs(estimate - counts[key]) <= 0.005 * total


def test_audit_sample_is_deterministic_and_unbiased(spark, data_dir):
    single_row_batch_df = spark.sql(
        "SELECT -1L, -1L, TIMESTAMP_NTZ '2026-01-01', string(NULL)"
    )
    bronze_df = read_table(spark, data_dir, "bronze_records").union(single_row_batch_df)
    assert_same_rows(
        payloads.sample_for_audit(bronze_df.repartition(5)),
        payloads.sample_for_audit(bronze_df),
    )

    bronze_pdf = bronze_df.toPandas()
    batches = bronze_pdf.groupby("batch_id").record_id
    bronze_pdf = bronze_pdf.assign(
        batch_records=batches.transform("size"), position=batches.rank() - 0.5
    )
    sample = pd.merge(payloads.sample_for_audit(bronze_df).toPandas(), bronze_pdf)
    assert (
        sample.groupby("batch_id")
        .record_id.nunique()
        .equals(batches.size().clip(upper=20))
    )
    assert (
        abs((sample.position / sample.batch_records).mean() - 0.5)
        < 1.5 / len(sample) ** 0.5
    )


def test_sigma_clipped_baseline_matches_sql(spark, tmp_path):
    levels_by_city = {
        "Single": [7.0],
        "Constant": [0.1] * 30,
        "One spike": [0.1] * 30 + [900.0],
        "Low spike": [-9999.0, *(0.1 * i for i in range(50))],
        "Never settles": [1.0, 2.0] * 20 + [3.0**i for i in range(2, 16)],
        "Wide": np.random.default_rng(6).lognormal(2, 1, 300).tolist(),
    }
    rows = [
        {"city": city, "pm2_5_level": v}
        for city, values in levels_by_city.items()
        for v in values
    ]
    data_dir = write_tables(tmp_path, silver_observations=make_observations(*rows))
    result = distributions.compute_sigma_clipped_baseline(
        read_table(spark, data_dir, "silver_observations")
    )
    assert_matches_sql(result, CLIPPED_PM25_BASELINE, data_dir)


def test_clipping_keeps_values_at_exactly_three_sigma(spark):
    silver_df = silver(
        spark, *({"pm2_5_level": level} for level in (-0.3, *[0.0] * 17, 0.3))
    )
    assert_same_rows(
        distributions.compute_sigma_clipped_baseline(silver_df),
        [("Alba", 19, 19, 0, 0.0, 0.1)],
    )
