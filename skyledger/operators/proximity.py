"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense areas.

Points are indexed in a grid of cubes, each represented by at most `MEMBERS_PER_CUBE` of its points.
These members resolve every query against a sparse cube and most queries against a dense one. Dense
cubes are then subdivided, and only the unresolved queries are evaluated at the finer level.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    concat_ws,
    exists,
    expr,
    floor,
    getbit,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from skyledger.functions.geo import (
    AXES,
    distance_metres,
    cartesian_position,
    great_circle_metres,
)
from skyledger.runtime import checkpoint

MEMBERS_PER_CUBE = 16
# Each grid level divides the cube edge length by this factor. A power of two keeps the division exact.
SPLIT_FACTOR = 4
# Doubles cannot distinguish positions within a cube this small, so its members represent all its points.
MIN_EDGE_M = 1e-8


def find_nearest_within_radius(
    queries: DataFrame, targets: DataFrame, radius_m: int
) -> DataFrame:
    """Find the nearest target within the radius of each query point, breaking ties by lowest id.

    Both inputs have `location_id`, `lat` and `lon`. The result has the query's `location_id`,
    `neighbour_id` and `distance_m`. Query points with no target in range are omitted.
    """
    position = col("position")

    def to_candidate(distance: Column, member: Column) -> Column:
        return struct(distance.alias("distance_m"), member["id"].alias("neighbour_id"))

    candidates = transform(
        "members", lambda m: to_candidate(distance_metres(position, m["position"]), m)
    )
    results, unresolved = [], None
    for edge_m, cubes in _iter_grid_levels(targets, (), radius_m + 1):
        if unresolved is None:
            query_points = queries.select(
                "location_id", cartesian_position().alias("position")
            )
            pairs = _join_neighbouring_cubes(
                query_points, _cube_index(position, edge_m), cubes, (), reach=1
            )
            may_contain_nearest = col("at_best.distance_m") <= radius_m
        else:
            pairs = unresolved.join(cubes, "parent")
            may_contain_nearest = (col("at_best.distance_m") <= radius_m) & (
                col("at_best") < col("best")
            )
        # No point in a cube is closer than the cube itself, or has a lower id than its first member.
        lower_bound = to_candidate(
            _distance_to_cube(position, col("cube"), edge_m), col("members")[0]
        )
        pairs = (
            pairs.withColumn("at_best", lower_bound)
            .filter(may_contain_nearest)
            .withColumn("offer", array_min(candidates))
            .select("location_id", "position", "cube", "crowded", "offer", "at_best")
        )
        if cubes.filter("crowded").isEmpty():
            results.append(pairs)
            break
        pairs = checkpoint(
            pairs.withColumn(
                "best", F.min("offer").over(Window.partitionBy("location_id"))
            )
        )
        results.append(pairs.filter("offer = best").drop("best"))
        pairs_to_refine = pairs.filter("crowded AND at_best < best")
        unresolved = pairs_to_refine.selectExpr(
            "location_id", "position", "best", "cube AS parent"
        )
        if unresolved.isEmpty():
            break
    return (
        reduce(DataFrame.unionByName, results)
        .groupBy("location_id")
        .agg(F.min("offer").alias("best"))
        .select("location_id", "best.neighbour_id", "best.distance_m")
        .filter(col("distance_m") <= radius_m)
    )


def build_proximity_graph(
    points: DataFrame, radius_m: int, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Build a graph that connects exactly the points reachable from each other in hops of at most `radius_m`.

    `points` has `location_id`, `lat` and `lon`; only points with equal `keys` can be linked. Each node
    is a cube small enough that all its points are within the radius of each other. Returns the points
    with their `node`, and the edges between cubes as `node` and `other`.
    """
    # Just under 1 / sqrt(3), which keeps a cube's diagonal within the radius.
    initial_edge_m = radius_m * 0.57

    def to_node_id(cube: Column) -> Column:
        return concat_ws(",", *keys, *(cube[axis] for axis in AXES))

    def is_near_any_member(point: Column) -> Column:
        return exists(
            "members",
            lambda m: distance_metres(point["position"], m["position"]) <= radius_m,
        )

    cube = col("cube")
    other_cube = col("other_cube")
    links, unresolved = [], None
    for edge_m, cubes in _iter_grid_levels(points, keys, initial_edge_m):
        other_cubes = cubes.toDF(
            *(name if name in keys else f"other_{name}" for name in cubes.columns)
        )
        if unresolved is None:
            pairs = (
                _join_neighbouring_cubes(other_cubes, other_cube, cubes, keys, reach=2)
                .filter(cube < other_cube)
                .withColumns(
                    {"node": to_node_id(cube), "other": to_node_id(other_cube)}
                )
            )
        else:
            pairs = unresolved.join(cubes, [*keys, "parent"]).join(
                other_cubes, [*keys, "other_parent"]
            )
        pairs = pairs.filter(
            _distance_between_cubes(cube, other_cube, edge_m) <= radius_m
        ).select(
            *keys,
            "node",
            "other",
            cube.alias("parent"),
            other_cube.alias("other_parent"),
            exists("other_members", is_near_any_member).alias("linked"),
            expr("crowded OR other_crowded AS crowded"),
        )
        if cubes.filter("crowded").isEmpty():
            links.append(pairs.filter("linked"))
            break
        pairs = checkpoint(pairs.filter("linked OR crowded"))
        links.append(pairs.filter("linked"))
        unresolved = pairs.join(links[-1], ["node", "other"], "left_anti").drop(
            "linked", "crowded"
        )
        if unresolved.isEmpty():
            break
    edges = reduce(DataFrame.unionByName, links).select("node", "other")
    return (
        points.withColumn(
            "node", to_node_id(_cube_index(cartesian_position(), initial_edge_m))
        ),
        edges,
    )


def _iter_grid_levels(
    points: DataFrame, keys: Sequence[str], edge_m: float
) -> Iterator[tuple[float, DataFrame]]:
    """Yield the edge length and non-empty cubes of each successively finer grid level.

    Each cube has its index (`cube`), its index one level up (`parent`), the points with the lowest
    ids (`members`) and a flag for whether it may contain additional points (`crowded`).
    """
    unique_points = points.groupBy(*keys, cartesian_position().alias("position")).agg(
        F.min("location_id").alias("id")
    )
    row_number = F.row_number().over(Window.partitionBy(*keys, "cube").orderBy("id"))
    while True:
        cubes = checkpoint(
            unique_points.withColumn("cube", _cube_index(col("position"), edge_m))
            .withColumn("place", row_number)
            .filter(col("place") <= MEMBERS_PER_CUBE)
            .groupBy(*keys, "cube")
            .agg(sort_array(collect_list(struct("id", "position"))).alias("members"))
        )
        is_dense = (size("members") == MEMBERS_PER_CUBE) & lit(edge_m > MIN_EDGE_M)
        yield edge_m, cubes.withColumns(
            {"parent": _cube_index(col("cube"), SPLIT_FACTOR), "crowded": is_dense}
        )
        edge_m /= SPLIT_FACTOR


def _map_axes(func: Callable[[str], Column]) -> Column:
    return struct(*(func(axis).alias(axis) for axis in AXES))


def _cube_index(point: Column, edge_length: float) -> Column:
    return _map_axes(lambda axis: floor(point[axis] / edge_length))


def _join_neighbouring_cubes(
    df: DataFrame, row_cube: Column, cubes: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Join each row to the cubes around `row_cube`, including all within `reach` along every axis.

    The join key is a block of `2 * reach` cubes per side. Each cube is replicated to the eight blocks
    within its reach, so the grid geometry bounds the number of matches per row.
    """
    corner, cube = col("corner"), col("cube")
    block_index = _map_axes(
        lambda axis: floor((cube[axis] - reach) / (2 * reach))
        + getbit(corner, lit(AXES.index(axis)))
    )
    replicated = cubes.withColumn("corner", expr("explode(sequence(0, 7))")).withColumn(
        "block", block_index
    )
    return df.withColumn("block", _cube_index(row_cube, 2 * reach)).join(
        replicated, [*keys, "block"]
    )


def _distance_to_cube(point: Column, cube: Column, edge_m: float) -> Column:
    return great_circle_metres(
        greatest(
            cube[axis] * edge_m - point[axis],
            point[axis] - (cube[axis] + 1) * edge_m,
            lit(0),
        )
        for axis in AXES
    )


def _distance_between_cubes(cube: Column, other: Column, edge_m: float) -> Column:
    return great_circle_metres(
        greatest(F.abs(cube[axis] - other[axis]) - 1, lit(0)) * edge_m for axis in AXES
    )
