"""Exact nearest-neighbour search whose cost does not grow with point density.

A grid with cells as wide as the search radius would compare all pairs within a dense city.
Instead, each point gets an upper bound on the distance from its neighbours along a Z-order curve,
then searches only that radius, on a grid of matching resolution. Dense areas use fine grids and
sparse areas use coarse ones, which bounds the number of points that search any one cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.functions.geo import (
    AXES,
    distance_km,
    is_valid_coordinate,
    position,
    wrap_longitude,
    z_order,
)
from airstrata.operators.joins import lookup_join, salted_join
from airstrata.operators.rows import top_n_per_key
from airstrata.session import materialize

# Distances within one micrometre of each other are treated as ties.
TIE_TOLERANCE_KM = 1e-9

# Ratio of cell widths between consecutive grid levels.
GRID_RATIO = 4.0


def find_nearest_neighbours(locations: DataFrame, within_km: float = 50) -> DataFrame:
    """Find the nearest neighbour of each location with valid coordinates.

    Ties are broken by lowest id.
    """
    lon = F.when(F.abs("lat") == 90, 0.0).otherwise(wrap_longitude())
    valid = locations.filter(is_valid_coordinate()).select(
        "location_id", "lat", lon.alias("lon")
    )
    points = materialize(_with_search_radius(_deduplicate_points(valid), within_km))

    location_id = F.col("location_id")
    first_id = F.col("first_id")
    duplicate_id = F.when(location_id == first_id, F.col("second_id")).otherwise(
        first_id
    )
    duplicate = F.struct(
        duplicate_id.alias("nearest_id"), F.lit(0.0).alias("distance_km")
    )
    nearest = F.least(F.when(duplicate_id.isNotNull(), duplicate), "neighbour")
    neighbours = points.select("lat", "lon", "first_id", "second_id").join(
        _find_nearest_other_point(points, within_km), "first_id", "left"
    )
    return (
        lookup_join(valid, neighbours, ["lat", "lon"])
        .withColumn("nearest", nearest)
        .select("location_id", "nearest.*")
    )


def _deduplicate_points(locations: DataFrame) -> DataFrame:
    """Deduplicate by coordinates, keeping the two lowest ids.

    Because ties go to the lowest id, no other id at a point can be a nearest neighbour.
    """
    second_id = F.when(F.col("place") == 2, F.col("location_id"))
    return (
        top_n_per_key(locations, ["lat", "lon"], ["location_id"], 2)
        .groupBy("lat", "lon")
        .agg(
            F.min("location_id").alias("first_id"), F.min(second_id).alias("second_id")
        )
    )


def _with_search_radius(points: DataFrame, within_km: float) -> DataFrame:
    """Add a search `radius` that covers the nearest point in range, and its `grid` level.

    The distance to any other point is a valid upper bound, so the partitioning of the Z-order
    curve affects only performance.
    """
    curve_window = Window.partitionBy("segment").orderBy("coarse", "fine")
    upper_bounds = (
        distance_km(
            "lat",
            "lon",
            shift("lat").over(curve_window),
            shift("lon").over(curve_window),
        )
        for shift in (F.lag, F.lead)
    )
    duplicate_distance = F.when(F.col("second_id").isNotNull(), 0.0)
    return (
        points.withColumns(dict(zip(("coarse", "fine"), z_order())))
        .repartitionByRange("coarse", "fine")
        .withColumn("segment", F.spark_partition_id())
        .withColumn(
            "radius",
            F.least(*upper_bounds, duplicate_distance, F.lit(within_km))
            + 2 * TIE_TOLERANCE_KM,
        )
        .withColumns(
            {"grid": F.ceil(F.log(GRID_RATIO, F.col("radius") * 2)), **position()}
        )
        .drop("coarse", "fine", "segment")
    )


def _find_nearest_other_point(points: DataFrame, within_km: float) -> DataFrame:
    distance = F.col("distance_km")
    min_distance = F.col("least")
    point_window = Window.partitionBy("first_id")
    # All ties fall in the two nearest non-empty micrometre buckets. The rank limit is applied before
    # the shuffle, so an isolated point near a dense cluster does not pull it all into one partition.
    distance_rank = F.dense_rank().over(
        point_window.orderBy(F.floor(distance / TIE_TOLERANCE_KM))
    )
    duplicate_distance = F.when(F.col("second_id").isNotNull(), 0.0)
    return (
        _find_points_within_radius(points)
        .withColumn("nearness", distance_rank)
        .filter(F.col("nearness") <= 2)
        .withColumn(
            "least", F.coalesce(duplicate_distance, F.min(distance).over(point_window))
        )
        .filter(
            (min_distance <= within_km) & (distance <= min_distance + TIE_TOLERANCE_KM)
        )
        .groupBy("first_id")
        .agg(F.min(F.struct("nearest_id", "distance_km")).alias("neighbour"))
    )


def _find_points_within_radius(points: DataFrame) -> DataFrame:
    radius = F.col("radius")

    def to_cell_index(coordinate: Column) -> Column:
        return F.floor(coordinate / F.pow(F.lit(GRID_RATIO), "grid"))

    queries = points
    for axis in AXES:
        cell_range = F.sequence(
            to_cell_index(F.col(axis) - radius), to_cell_index(F.col(axis) + radius)
        )
        queries = queries.withColumn(f"cell_{axis}", F.explode(cell_range))

    # Safe to collect: fewer than 25 grid levels span a micrometre to the Earth's diameter.
    grid_levels = sorted(row.grid for row in points.select("grid").distinct().collect())
    candidates = points.withColumn(
        "grid", F.explode(F.lit(grid_levels).cast("array<bigint>"))
    ).select(
        "grid",
        *(to_cell_index(F.col(axis)).alias(f"cell_{axis}") for axis in AXES),
        F.col("first_id").alias("nearest_id"),
        *(F.col(name).alias(f"other_{name}") for name in ("lat", "lon", *AXES)),
    )
    join_keys = ["grid", *(f"cell_{axis}" for axis in AXES)]
    offsets = [F.col(axis) - F.col(f"other_{axis}") for axis in AXES]
    return (
        salted_join(candidates, queries, join_keys, spread_by="nearest_id")
        .filter(F.col("nearest_id") != F.col("first_id"))
        .filter(sum(offset * offset for offset in offsets) <= radius * radius)
        .withColumn("distance_km", distance_km("lat", "lon", "other_lat", "other_lon"))
        .select("first_id", "second_id", "nearest_id", "distance_km")
    )
