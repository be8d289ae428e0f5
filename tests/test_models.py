"""Test closed-form models against NumPy and the rest against naive baselines (last day held out for forecasts)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airstrata.models import anomalies, clusters, forecast, relations
from airstrata.operators.reports import SUMMARY_MEASURES
from airstrata.schemas import POLLUTANTS
from tests.compare import assert_same_rows
from tests.samples import silver


@pytest.fixture(scope="module")
def rows(odd_rows):
    """Return the silver rows with non-finite values treated as missing."""
    return odd_rows.replace([np.inf, -np.inf], np.nan)


def perturb_pm25(df, condition):
    level = F.col("pm2_5_level")
    perturbed_df = df.withColumn(
        "pm2_5_level", F.when(condition, level * 3).otherwise(level)
    )
    return perturbed_df.repartition(3)


def test_regressions_match_numpy_least_squares(odd_silver, rows):
    features = list(relations.SLOPE_COLUMNS)
    valid_pdf = rows[rows.country != ""].dropna(subset=[*features, "pm2_5_level"])
    expected = []
    for country, group in valid_pdf.groupby("country"):
        if len(group) >= 30:
            y = group.pm2_5_level.to_numpy()
            coefficients, (rss,), *_ = np.linalg.lstsq(
                np.c_[np.ones(len(y)), group[features]], y
            )
            r_squared = float(1 - rss / len(y) / y.var())
            expected.append((country, len(y), *coefficients.tolist(), r_squared))
    assert_same_rows(relations.fit_weather_regressions(odd_silver), expected)


def test_degenerate_regressions(spark):
    def make_country_rows(country, count, wind_fn, pm25_fn):
        return (
            {"country": country, "temperature_c": i * 0.1, "humidity_pct": i % 7 * 1.1}
            | {"wind_speed_ms": wind_fn(i), "pm2_5_level": pm25_fn(i)}
            for i in range(count)
        )

    df = silver(
        spark,
        *make_country_rows("few", 29, lambda i: i % 3, float),
        *make_country_rows("calm", 30, lambda i: 0.1, float),
        *make_country_rows("dependent", 30, lambda i: i * 0.3 - i % 7, float),
        *make_country_rows("steady", 30, lambda i: i % 3, lambda i: 0.1),
    )
    assert_same_rows(
        relations.fit_weather_regressions(df),
        [
            ("calm", 30, *[None] * 5),
            ("dependent", 30, *[None] * 5),
            ("steady", 30, 0.1, 0.0, 0.0, 0.0, None),
        ],
    )


def test_principal_components_are_correlation_matrix_eigenvectors(odd_silver, rows):
    levels = rows[list(POLLUTANTS)]
    correlation = levels[(levels >= 0).all(axis=1)].corr()
    result_pdf = relations.compute_principal_components(odd_silver).toPandas()
    eigenvectors = result_pdf.pivot(
        index="pollutant", columns="component", values="loading"
    )
    eigenvectors = eigenvectors.loc[list(POLLUTANTS)].to_numpy()
    eigenvalues = result_pdf.groupby("component").variance_share.first().to_numpy() * 5
    assert eigenvectors @ np.diag(eigenvalues) @ eigenvectors.T == pytest.approx(
        correlation.to_numpy()
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(5))
    assert (np.diff(eigenvalues) < 0).all()
    assert (eigenvectors.max(axis=0) > -eigenvectors.min(axis=0)).all()
    assert relations.compute_principal_components(
        odd_silver.withColumn("o3_level", F.lit(0.1))
    ).isEmpty()


def test_forecast_beats_persistence_baseline_without_data_leakage(odd_silver, rows):
    hour = rows.processed_timestamp.dt.floor("h")
    hourly_means = rows.groupby(["city", hour]).pm2_5_level.mean().dropna().to_dict()
    holdout_start = hour.max().normalize()
    step = pd.Timedelta(hours=1)
    expected = [
        (city, start, hourly_means[city, start - step], value)
        for (city, start), value in hourly_means.items()
        if start >= holdout_start and (city, start - step) in hourly_means
    ]
    forecast_df = forecast.forecast_next_hour_pm25(odd_silver)
    assert_same_rows(forecast_df.drop("predicted"), expected)
    mae_df = forecast_df.agg(
        *(F.expr(f"avg(abs({c} - actual))") for c in ("predicted", "previous"))
    )
    model_mae, baseline_mae = mae_df.first()
    assert model_mae < 0.95 * baseline_mae

    cutoff = F.expr(f"TIMESTAMP_NTZ '{holdout_start + 12 * step}'")
    perturbed_df = perturb_pm25(odd_silver, F.col("processed_timestamp") >= cutoff)
    forecasts = (forecast_df, forecast.forecast_next_hour_pm25(perturbed_df))
    assert_same_rows(
        *(df.where(F.col("hour_start") <= cutoff).drop("actual") for df in forecasts)
    )


def test_danger_forecast_beats_base_rate_without_data_leakage(odd_silver, rows):
    daily_peaks = rows.pivot_table("pm2_5_level", "city", "batch_date", "max")
    base_rate = (daily_peaks.iloc[:, :-1].stack() > 55).mean()
    outcomes = daily_peaks.iloc[:, -2:].dropna().iloc[:, -1] > 55
    forecast_df = forecast.forecast_next_day_danger(odd_silver)
    assert_same_rows(forecast_df.select("city", "was_dangerous"), outcomes.items())
    risks = forecast_df.toPandas().set_index("city").risk
    assert risks.between(0, 1).all()
    assert ((risks - outcomes) ** 2).mean() < 0.8 * ((base_rate - outcomes) ** 2).mean()

    perturbed_df = perturb_pm25(odd_silver, F.col("batch_date") == outcomes.name)
    perturbed_forecast_df = forecast.forecast_next_day_danger(perturbed_df)
    assert_same_rows(perturbed_forecast_df.select("city", "risk"), risks.items())


def test_clusters_are_compact_and_deterministic(odd_silver, rows):
    valid_pdf = rows.assign(
        **{name: rows[name].where(rows[name] >= 0) for name in POLLUTANTS}
    )
    means = valid_pdf.groupby("city")[list(SUMMARY_MEASURES)].mean().dropna()
    profiles = ((means - means.mean()) / means.std(ddof=0)).sort_values("pm2_5_level")
    clusters_df = clusters.cluster_cities(odd_silver)
    result_pdf = clusters_df.toPandas().set_index("city").loc[profiles.index]
    assert (clusters_df.count(), set(result_pdf.cluster)) == (
        len(profiles),
        set(range(5)),
    )

    centroids = profiles.groupby(result_pdf.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(result_pdf)), result_pdf.cluster]
    assert result_pdf.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == result_pdf.cluster).mean() >= 0.95
    quintiles = np.array_split(profiles.to_numpy(), 5)
    baseline_inertia = sum(
        quintile.var(axis=0).sum() * len(quintile) for quintile in quintiles
    )
    assert (result_pdf.distance**2).sum() < 0.9 * baseline_inertia
    assert_same_rows(clusters.cluster_cities(odd_silver.repartition(3)), clusters_df)


def test_five_distinct_profiles_produce_five_clusters(spark):
    levels = [1.0] * 40 + [1.001, 1.002, 50.0, 900.0]
    cities = (
        {"city": f"{i}"} | dict.fromkeys(SUMMARY_MEASURES, v)
        for i, v in enumerate(levels)
    )
    result_pdf = clusters.cluster_cities(silver(spark, *cities)).toPandas()
    assert sorted(result_pdf.cluster.value_counts()) == [1, 1, 1, 1, 40]


def test_flags_injected_anomalies_and_identifies_suspect_column(odd_silver, rows):
    """Each synthetic anomaly is plausible in isolation but inconsistent with the rest of its row."""
    complete_pdf = rows.dropna(subset=anomalies.MEASURES)
    sampled_ids = complete_pdf.record_id.sample(40, random_state=0).tolist()
    perturbations = {
        "temperature_c": (sampled_ids[:20], "- 25"),
        "pm10_level": (sampled_ids[20:], "* 12"),
    }
    perturbed_df = odd_silver.withColumns(
        {
            name: F.expr(f"if(record_id IN {tuple(ids)}, {name} {operation}, {name})")
            for name, (ids, operation) in perturbations.items()
        }
    )
    scores = (
        anomalies.compute_anomaly_scores(perturbed_df).toPandas().set_index("record_id")
    )
    assert len(scores) == len(rows)
    assert np.isfinite(scores.score).all()
    assert scores.is_unusual.mean() < 0.02
    for name, (ids, _) in perturbations.items():
        assert (scores.is_unusual & (scores.suspect == name))[ids].mean() >= 0.85
