"""Near-duplicate location detection using single-linkage clustering.

Space is partitioned into cubes small enough that all locations in a cube are within the distance
threshold, so only links between nearby cubes need checking. Bounding boxes can rule a link out,
and one sample location per cube can confirm it. If neither check is conclusive, both boxes are
subdivided and their children are checked in turn. This avoids an all-pairs comparison between
dense cubes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.functions.geo import AXES, chord_km, is_valid_coordinate, position
from airstrata.operators.components import connected_components
from airstrata.operators.joins import lookup_join
from airstrata.session import materialize

# Side length, in cubes, of the blocks used as join keys when finding candidate pairs.
BLOCK_SIDE = 5

# Boxes with at most this many locations are split directly into individual locations.
SMALL_BOX_THRESHOLD = 16

# Tolerance on the sample distance, so that rounding error cannot leave a pair unresolved.
TOLERANCE_KM = 1e-10


def find_duplicate_groups(locations: DataFrame, within_km: float = 0.5) -> DataFrame:
    """Label each location with its group's lowest id and size.

    Locations with invalid coordinates form singleton groups.
    """
    max_chord = chord_km(within_km)
    side = max_chord / math.sqrt(3)
    points = locations.filter(is_valid_coordinate()).withColumns(position())
    cube_key = F.concat_ws(",", *(F.floor(F.col(axis) / side) for axis in AXES))
    points = points.select("location_id", *AXES, cube_key.alias("box"))
    cubes = materialize(_compute_bounding_boxes(points))

    components = connected_components(_build_cube_edges(points, cubes, max_chord, side))
    labelled = materialize(
        cubes.join(components, cubes["first_id"] == components["node"], "left").select(
            "box", "size", F.coalesce("component", "first_id").alias("group_id")
        )
    )
    sizes = labelled.groupBy("group_id").agg(F.sum("size").alias("group_size"))
    groups = lookup_join(labelled, sizes, ["group_id"])
    valid_locations = lookup_join(points.select("location_id", "box"), groups, ["box"])
    invalid_locations = locations.filter(~is_valid_coordinate()).select(
        "location_id",
        F.col("location_id").alias("group_id"),
        F.lit(1).alias("group_size"),
    )
    return (
        valid_locations.select(invalid_locations.columns)
        .unionByName(invalid_locations)
        .withColumn("is_first", F.col("location_id") == F.col("group_id"))
    )


def _compute_bounding_boxes(points: DataFrame, *keys: str) -> DataFrame:
    return points.groupBy("box", *keys).agg(
        F.count("*").alias("size"),
        F.min("location_id").alias("first_id"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        *(F.min_by(axis, "location_id").alias(f"sample_{axis}") for axis in AXES),
    )


def _build_cube_edges(
    points: DataFrame, cubes: DataFrame, max_chord: float, side: float
) -> DataFrame:
    """Return edges (`a`, `b`) between linked cubes, each identified by its lowest location id."""
    sample_distance = _euclidean_norm(
        [F.col(f"p.sample_{c}") - F.col(f"q.sample_{c}") for c in AXES]
    )
    axis_gap_sql = "greatest(p.low_{0} - q.high_{0}, q.low_{0} - p.high_{0}, 0)"
    box_distance = _euclidean_norm([F.expr(axis_gap_sql.format(axis)) for axis in AXES])

    pairs = _find_candidate_cube_pairs(cubes, max_chord, side)
    edges = None
    while True:
        candidates = pairs.filter(box_distance <= max_chord)
        checked = materialize(
            candidates.withColumn("linked", sample_distance <= max_chord + TOLERANCE_KM)
        )
        linked = checked.filter("linked").select("a", "b").distinct()
        edges = linked if edges is None else edges.unionByName(linked)
        unresolved = checked.filter(~F.col("linked")).join(
            linked, ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return edges
        points = materialize(_split_boxes(points, unresolved))
        pairs = _pair_child_boxes(unresolved, _compute_bounding_boxes(points, "parent"))


def _find_candidate_cube_pairs(
    cubes: DataFrame, max_chord: float, side: float
) -> DataFrame:
    """Pair each cube `p` with the cubes `q` whose sample is in a block within search range."""
    width = side * BLOCK_SIDE
    margin = max_chord + side
    block_keys = [f"block_{axis}" for axis in AXES]
    queries = cubes.select(F.struct("*").alias("p"))
    candidates = cubes.select(F.struct("*").alias("q"))
    for axis, block_key in zip(AXES, block_keys):
        first = F.floor((F.col(f"p.low_{axis}") - margin) / width)
        last = F.floor((F.col(f"p.high_{axis}") + margin) / width)
        queries = queries.withColumn(block_key, F.explode(F.sequence(first, last)))
        candidates = candidates.withColumn(
            block_key, F.floor(F.col(f"q.sample_{axis}") / width)
        )
    return (
        queries.join(candidates, block_keys)
        .select(
            F.col("p.first_id").alias("a"), F.col("q.first_id").alias("b"), "p", "q"
        )
        .filter(F.col("a") < F.col("b"))
    )


def _split_boxes(points: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Assign each location in an unresolved box to a child `box` and record its `parent`."""
    boxes = unresolved.select(F.inline(F.array("p", "q"))).drop("parent").distinct()
    octant = F.concat_ws(
        "", *(F.expr(f"int({axis} * 2 > low_{axis} + high_{axis})") for axis in AXES)
    )
    singleton_key = F.when(
        F.col("size") <= SMALL_BOX_THRESHOLD, F.col("location_id").cast("string")
    )
    return lookup_join(points.drop("parent"), boxes, ["box"]).select(
        "location_id",
        *AXES,
        F.col("box").alias("parent"),
        F.concat_ws("/", "box", singleton_key.otherwise(octant)).alias("box"),
    )


def _pair_child_boxes(unresolved: DataFrame, child_boxes: DataFrame) -> DataFrame:
    pairs = unresolved.select(
        "a", "b", F.col("p.box").alias("p_box"), F.col("q.box").alias("q_box")
    )
    for alias in ("p", "q"):
        children = child_boxes.select(
            F.col("parent").alias(f"{alias}_box"), F.struct("*").alias(alias)
        )
        pairs = pairs.join(children, f"{alias}_box")
    return pairs.select("a", "b", "p", "q")


def _euclidean_norm(offsets: list[Column]) -> Column:
    return F.sqrt(sum(offset * offset for offset in offsets))
