"""PM2.5 aggregated on a half-degree grid, using coordinates from the bronze layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.clock import DEFAULT_ZONE, to_local_time
from airstrata.functions.geo import is_valid_coordinate, wrap_longitude
from airstrata.functions.labels import HARMFUL_PM25, PM25
from airstrata.operators.components import connected_components
from airstrata.operators.flatten import flatten
from airstrata.session import materialize

CELLS_PER_DEGREE = 2
LONGITUDE_CELL_COUNT = 360 * CELLS_PER_DEGREE

# (y, x) offsets to four of a cell's eight neighbours. The other four are covered by symmetry.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def grid(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Compute the count, mean and peak of PM2.5 readings per local date and grid cell."""
    return (
        flatten(records, ["lat", "lon", "pm2_5_level"])
        .filter(is_valid_coordinate() & F.col("pm2_5_level").isNotNull())
        .groupBy(
            to_local_time("run_utc", zone).cast("date").alias("report_date"),
            F.floor(F.col("lat") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
            F.floor(wrap_longitude() * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.avg("pm2_5_level").alias("mean_pm2_5"),
            F.max("pm2_5_level").alias("peak_pm2_5"),
        )
        .withColumn("pm25_label", PM25.label("mean_pm2_5"))
    )


def find_hotspot_regions(
    cells: DataFrame, threshold: float = HARMFUL_PM25
) -> DataFrame:
    """Merge adjacent `grid` cells with mean PM2.5 above `threshold` into daily regions.

    Regions can span the antimeridian.
    """
    hotspots = materialize(
        cells.filter(F.col("mean_pm2_5") > threshold).withColumn("node", _cell_id())
    )
    neighbours = F.explode(
        F.array(*(_cell_id(*offset) for offset in FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = hotspots.select(F.col("node").alias("a"), neighbours.alias("b")).join(
        hotspots.select(F.col("node").alias("b")), "b", "left_semi"
    )
    anchor = F.min(F.struct("cell_y", "cell_x"))
    return (
        hotspots.join(connected_components(edges), "node", "left")
        .groupBy("report_date", F.coalesce("component", "node").alias("region"))
        .agg(
            anchor["cell_y"].alias("anchor_y"),
            anchor["cell_x"].alias("anchor_x"),
            F.count("*").alias("cells"),
            F.sum("readings").alias("readings"),
            F.expr("sum(mean_pm2_5 * readings) / sum(readings)").alias("mean_pm2_5"),
            F.max("peak_pm2_5").alias("peak_pm2_5"),
        )
        .drop("region")
    )


def _cell_id(offset_y: int = 0, offset_x: int = 0) -> Column:
    """Encode the report date and the cell at the given offset as a numeric id."""
    row = (
        F.unix_date("report_date").cast("bigint") * LONGITUDE_CELL_COUNT
        + F.col("cell_y")
        + offset_y
    )
    return row * LONGITUDE_CELL_COUNT + F.pmod(
        F.col("cell_x") + offset_x, F.lit(LONGITUDE_CELL_COUNT)
    )
