"""Weather and pollutant relationships: correlation, regression and principal component analysis."""

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.numbers import concentration_or_null, finite_or_null
from airstrata.operators.rows import drop_missing_country
from airstrata.schemas import POLLUTANTS

WEATHER_MEASURES = ("temperature_c", "humidity_pct", "pressure_hpa", "wind_speed_ms")

# Maps each regression predictor to the output column for its coefficient.
SLOPE_COLUMNS = {
    "temperature_c": "per_degree",
    "humidity_pct": "per_humidity_pct",
    "wind_speed_ms": "per_wind_ms",
}
# Predictors are treated as collinear if their correlation matrix's determinant is at most this.
SINGULARITY_TOLERANCE = 1e-12


def compute_weather_correlations(silver_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each weather measure with each pollutant, per country."""

    def correlation_stats(measure: str, pollutant: str) -> Column:
        both_valid = (
            finite_or_null(measure).isNotNull()
            & concentration_or_null(pollutant).isNotNull()
        )
        x, y = (F.when(both_valid, F.col(name)) for name in (measure, pollutant))
        return F.struct(
            F.lit(measure).alias("weather_measure"),
            F.lit(pollutant).alias("pollutant"),
            F.count(x).alias("pairs"),
            F.try_divide(
                F.covar_pop(x, y), _stable_stddev(x) * _stable_stddev(y)
            ).alias("correlation"),
        )

    pair_stats = F.array(
        *(correlation_stats(*pair) for pair in product(WEATHER_MEASURES, POLLUTANTS))
    )
    stats_df = (
        drop_missing_country(silver_df)
        .groupBy("country")
        .agg(pair_stats.alias("described"))
    )
    return stats_df.select("country", F.inline("described"))


def fit_weather_regressions(silver_df: DataFrame, min_readings: int = 30) -> DataFrame:
    """Fit a least squares regression of PM2.5 on temperature, humidity and wind, per country.

    A single aggregation computes each country's means and covariances. The three normal equations
    are then solved per row with Cramer's rule, using correlations for scale invariance.
    """
    variables = [*SLOPE_COLUMNS, "pm2_5_level"]
    index_pairs = list(combinations(range(len(variables)), 2))
    moments_df = (
        drop_missing_country(silver_df)
        .select("country", *(finite_or_null(name).alias(name) for name in variables))
        .dropna()
        .groupBy("country")
        .agg(
            F.count("*").alias("readings"),
            *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(variables)),
            *(
                _stable_stddev(F.col(name)).alias(f"spread_{i}")
                for i, name in enumerate(variables)
            ),
            *(
                F.covar_pop(variables[i], variables[j]).alias(f"c{i}{j}")
                for i, j in index_pairs
            ),
        )
        .filter(F.col("readings") >= min_readings)
    )
    correlations = {
        f"r{i}{j}": F.expr(f"coalesce(try_divide(c{i}{j}, spread_{i} * spread_{j}), 0)")
        for i, j in index_pairs
    }

    def determinant_sql(*columns: int) -> str:
        (a, b, c), (d, e, f), (g, h, k) = (
            ["1" if i == j else f"r{min(i, j)}{max(i, j)}" for j in columns]
            for i in range(3)
        )
        return f"({a}*({e}*{k} - {f}*{h}) - {b}*({d}*{k} - {f}*{g}) + {c}*({d}*{h} - {e}*{g}))"

    determinant = determinant_sql(0, 1, 2)
    is_nonsingular = f"least(spread_0, spread_1, spread_2) > 0 AND {determinant} > {SINGULARITY_TOLERANCE}"
    numerators = (
        determinant_sql(3, 1, 2),
        determinant_sql(0, 3, 2),
        determinant_sql(0, 1, 3),
    )
    standardized_coefs = {
        f"effect_{i}": F.expr(
            f"if({is_nonsingular}, {numerator} / {determinant}, NULL)"
        )
        for i, numerator in enumerate(numerators)
    }
    slopes = {
        name: F.expr(f"try_divide(effect_{i} * spread_3, spread_{i})")
        for i, name in enumerate(SLOPE_COLUMNS.values())
    }
    intercept = "mean_3 - " + " - ".join(
        f"{name} * mean_{i}" for i, name in enumerate(slopes)
    )
    r_squared = " + ".join(f"effect_{i} * r{i}3" for i in range(3))
    return (
        moments_df.withColumns(correlations)
        .withColumns(standardized_coefs)
        .withColumns(slopes)
        .selectExpr(
            "country",
            "readings",
            f"{intercept} AS intercept",
            *slopes,
            f"if(spread_3 > 0, {r_squared}, NULL) AS r_squared",
        )
    )


def compute_principal_components(silver_df: DataFrame) -> DataFrame:
    """Compute the eigenvectors of the pollutant correlation matrix, largest eigenvalue first."""
    levels_df = silver_df.select(
        *(concentration_or_null(name).alias(name) for name in POLLUTANTS)
    ).dropna()
    stddevs, covariances = levels_df.agg(
        F.array(*(_stable_stddev(F.col(name)) for name in POLLUTANTS)),
        F.array(*(F.covar_pop(a, b) for a, b in combinations(POLLUTANTS, 2))),
    ).first()

    n_features, loadings = len(POLLUTANTS), []
    if all(stddevs):
        upper = np.zeros((n_features, n_features))
        upper[np.triu_indices(n_features, 1)] = covariances
        corr_matrix = (upper + upper.T) / np.outer(stddevs, stddevs) + np.eye(
            n_features
        )
        eigvals, eigvecs = np.linalg.eigh(corr_matrix)
        for component, (eigval, eigvec) in enumerate(
            zip(eigvals[::-1], eigvecs.T[::-1]), 1
        ):
            oriented = eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
            loadings += [
                (component, *entry, eigval / n_features)
                for entry in zip(POLLUTANTS, oriented)
            ]
    column_types = {
        "component": pa.int32(),
        "pollutant": pa.string(),
        "loading": pa.float64(),
        "variance_share": pa.float64(),
    }
    table = pa.Table.from_struct_array(pa.array(loadings, pa.struct(column_types)))
    return silver_df.sparkSession.createDataFrame(table)


def _stable_stddev(value: Column) -> Column:
    """Return the population standard deviation, forcing 0 for constants to avoid rounding error."""
    return F.when(F.min(value) < F.max(value), F.stddev_pop(value)).otherwise(0.0)
