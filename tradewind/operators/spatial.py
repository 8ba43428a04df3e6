"""Exact neighbour search on the sphere that avoids all-pairs comparison in dense areas.

Places are indexed in a 3D grid of cubic cells. Places in sparse cells are compared directly. Dense cells are
recursively subdivided and pruned by their bounding spheres. Euclidean distance is used only for pruning; results are
always determined by great-circle distance. To avoid skew, a cell's query points are never shuffled into a single
task: the rows they probe are sent to them. The task count scales with the number of pairs, bounding memory per task.

A DataFrame of places has the columns `place`, a unique and orderable ID, and `point`.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from tradewind.functions.geo import (
    AXES,
    chord_km,
    distance_km,
    euclidean_distance_km,
    to_cartesian,
)
from tradewind.operators.components import connected_components
from tradewind.operators.joins import Dimension
from tradewind.runtime import materialise, materialise_coalesced, union_all

PLACES_PER_CELL = 128
PAIRS_PER_CELL_PAIR = 2048
PAIRS_PER_TASK = 4_000_000

_SUBDIVISIONS_PER_AXIS = 4
_TOLERANCE_KM = 1e-6
_MIN_DIVISIBLE_KM = 1e-10


def _with_cartesian_position(places: DataFrame) -> DataFrame:
    return places.withColumn("position", to_cartesian(col("point")))


def _grid_cell(side_km: float) -> Column:
    """Return the ID of the grid cell containing `position`."""
    return concat_ws(",", *[floor(col("position")[axis] / side_km) for axis in AXES])


def _explode_nearby_cells(side_km: float) -> Column:
    """Explode to the eight grid cells that cover all points within half a side length of `position`."""
    min_indices = [f"floor(position.{axis} / {side_km!r}D - 0.5D)" for axis in AXES]
    corners = (
        ", ".join(f"{index} + {offset}" for index, offset in zip(min_indices, offsets))
        for offsets in product((0, 1), repeat=3)
    )
    return explode(array(*[expr(f"concat_ws(',', {corner})") for corner in corners]))


def _search_side_km(radius_km: float) -> float:
    return 2 * (chord_km(radius_km) + _TOLERANCE_KM)


def _summarise_cells(places: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each cell into a `box` struct: place count, bounding box, bounding sphere and a `sample` point."""
    lower = {axis: F.min(col("position")[axis]) for axis in AXES}
    upper = {axis: F.max(col("position")[axis]) for axis in AXES}
    sample = [
        min_by(col("point")[coord], xxhash64("point")).alias(coord)
        for coord in ("lon", "lat")
    ]
    box = struct(
        F.count("*").alias("size"),
        struct(*[lower[axis].alias(axis) for axis in AXES]).alias("corner"),
        greatest(*[upper[axis] - lower[axis] for axis in AXES]).alias("extent"),
        struct(*[((lower[axis] + upper[axis]) / 2).alias(axis) for axis in AXES]).alias(
            "centre"
        ),
        (euclidean_distance_km(lower, upper) / 2 + _TOLERANCE_KM).alias("radius"),
        struct(*sample).alias("sample"),
    )
    return places.groupBy(*keys).agg(box.alias("box"))


def _subdivide_cells(places: DataFrame, cells: Dimension) -> DataFrame:
    """Return the places in `cells`, each reassigned to a subcell, with the original cell as `parent`."""
    step = greatest("box.extent", lit(_MIN_DIVISIBLE_KM)) / _SUBDIVISIONS_PER_AXIS
    subcell_indices = [
        least(
            floor((col("position")[axis] - col("box.corner")[axis]) / step),
            lit(_SUBDIVISIONS_PER_AXIS - 1),
        )
        for axis in AXES
    ]
    subdivided = cells.attach(places).withColumns(
        {"parent": col("cell"), "cell": concat("cell", lit("/"), *subcell_indices)}
    )
    return materialise(subdivided.drop("box"))


def _estimate_task_count(probes: DataFrame, max_matches: int) -> int:
    """Estimate the number of tasks needed to join each probe to at most `max_matches` rows."""
    default_parallelism = probes.sparkSession.sparkContext.defaultParallelism
    return max(
        default_parallelism, math.ceil(probes.count() * max_matches / PAIRS_PER_TASK)
    )


def _prune_candidate_cells(
    probes: DataFrame, within: Sequence[str], min_places: int, tasks: int
) -> DataFrame:
    """Tighten each query point's `reach` to a radius guaranteed to contain `min_places`, and prune cells beyond it."""
    centre_distance = euclidean_distance_km(col("seeker_position"), col("box.centre"))
    bounds = probes.withColumns(
        {
            "near": centre_distance - col("box.radius"),
            "far": centre_distance + col("box.radius"),
        }
    )
    bounds = bounds.filter("near <= reach").repartition(tasks, *within, "seeker")
    query_window = Window.partitionBy(*within, "seeker")
    bounds = bounds.withColumn(
        "enclosed", F.sum("box.size").over(query_window.orderBy("far"))
    )
    radius_bound = F.min(when(col("enclosed") >= min_places, col("far"))).over(
        query_window
    )
    return bounds.withColumn("reach", least("reach", radius_bound)).filter(
        "near <= reach"
    )


def replicate_to_nearby_groups(
    places: DataFrame, others: DataFrame, group_col: str, radius_km: float
) -> DataFrame:
    """Replicate each place per `group_col` value of `others` in nearby cells, which cover at least the radius."""
    side = _search_side_km(radius_km)
    cell_groups = Dimension(
        _with_cartesian_position(others)
        .select(_grid_cell(side).alias("cell"), group_col)
        .distinct(),
        ["cell"],
    )
    probes = _with_cartesian_position(places).withColumn(
        "cell", _explode_nearby_cells(side)
    )
    tasks = _estimate_task_count(
        probes, cell_groups.rows.select(group_col).distinct().count()
    )
    return (
        cell_groups.attach_in_tasks(probes, tasks, ["place"])
        .select(*places.columns, group_col)
        .distinct()
    )


def find_nearest_places(
    query_points: DataFrame,
    candidates: DataFrame,
    count: int,
    radius_km: float,
    within: Sequence[str] = (),
    places_per_cell: int = PLACES_PER_CELL,
) -> DataFrame:
    """Find each query point's `count` nearest candidates within the radius, matching on the `within` columns.

    Returns the query point's ID as `seeker`, `distance_km`, the candidate's columns and a 1-based `rank`.
    Self-matches are excluded, and ties are broken by ascending `place`.
    """
    side = _search_side_km(radius_km)
    keys = [*within, "cell"]
    count_with_self = count + 1
    query_keys = [*within, "seeker"]

    # Candidates with identical coordinates tie on distance, so only the first few by `place` can be selected.
    location_window = Window.partitionBy(*within, "point.lon", "point.lat").orderBy(
        "place"
    )
    places = candidates.withColumn("rank", row_number().over(location_window)).filter(
        col("rank") <= count_with_self
    )
    places = materialise(
        _with_cartesian_position(places.drop("rank")).withColumn(
            "cell", _grid_cell(side)
        )
    )
    probes = _with_cartesian_position(
        materialise(query_points.select(*within, "place", "point"))
    ).select(
        *within,
        col("place").alias("seeker"),
        col("point").alias("seeker_point"),
        col("position").alias("seeker_position"),
        lit(side / 2).alias("reach"),
        _explode_nearby_cells(side).alias("cell"),
    )

    pairs = []
    while True:
        is_dense = (col("box.size") > places_per_cell) & (
            col("box.extent") > _MIN_DIVISIBLE_KM
        )
        dense_cells = Dimension(_summarise_cells(places, keys).filter(is_dense), keys)
        tasks = _estimate_task_count(
            probes, max(places_per_cell, _SUBDIVISIONS_PER_AXIS ** len(AXES))
        )
        sparse_places = (
            places if dense_cells.is_empty else dense_cells.attach(places, "left_anti")
        )
        pairs.append(
            Dimension(sparse_places, keys).attach_in_tasks(probes, tasks, query_keys)
        )
        if dense_cells.is_empty:
            break
        places = _subdivide_cells(places, dense_cells)
        subcells = Dimension(
            _summarise_cells(places, [*keys, "parent"]), [*within, "parent"]
        )
        subcell_probes = subcells.attach_in_tasks(
            probes.withColumnRenamed("cell", "parent"), tasks, query_keys
        )
        probes = materialise_coalesced(
            _prune_candidate_cells(
                subcell_probes, within, count_with_self, tasks
            ).select(*probes.columns)
        )

    is_within_bound = (
        euclidean_distance_km(col("seeker_position"), col("position"))
        <= col("reach") + _TOLERANCE_KM
    )
    distance = distance_km(col("seeker_point"), col("point")).alias("distance_km")
    pair_distances = union_all(
        df.filter(is_within_bound).select("seeker", distance, *candidates.columns)
        for df in pairs
    )
    neighbours = pair_distances.filter(
        (col("distance_km") <= radius_km) & (col("seeker") != col("place"))
    )
    distance_window = Window.partitionBy(*within, "seeker").orderBy(
        "distance_km", "place"
    )
    return neighbours.withColumn("rank", row_number().over(distance_window)).filter(
        col("rank") <= count
    )


def cluster_places(
    places: DataFrame, radius_km: float, pairs_per_cell_pair: int = PAIRS_PER_CELL_PAIR
) -> DataFrame:
    """Add a `component` label using single-linkage clustering, with the radius as the inclusive distance threshold.

    A patch is a cell small enough that all its places are within the radius of each other. Connected components
    can therefore use patches as nodes, regardless of how many places each one contains.
    """
    side = chord_km(radius_km) / math.sqrt(3) - _TOLERANCE_KM
    with_patch = materialise(
        _with_cartesian_position(places).withColumn("patch", _grid_cell(side))
    )
    points = with_patch.select("patch", "point", "position").distinct()
    components = connected_components(
        _find_connected_patches(points, radius_km, pairs_per_cell_pair)
    )
    labelled = Dimension(
        components.withColumnRenamed("node", "patch"), ["patch"]
    ).attach(with_patch, "left")
    return labelled.select(
        *places.columns, coalesce("component", "patch").alias("component")
    )


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{side}" for name in df.columns})


def _find_connected_patches(
    points: DataFrame, radius_km: float, pairs_per_cell_pair: int
) -> DataFrame:
    """Return edges (`a`, `b`) between patches that have at least one pair of points within the radius."""
    patches = _summarise_cells(points, ["patch"]).withColumns(
        {"cell": col("patch"), "position": col("box.centre")}
    )
    block_side = _search_side_km(2 * radius_km + 1)
    probes = _suffix_columns(
        patches.withColumn("block", _explode_nearby_cells(block_side)), "a"
    )
    candidates = _suffix_columns(
        patches.withColumn("block", _grid_cell(block_side)), "b"
    )
    pairs = probes.join(candidates, col("block_a") == col("block_b")).filter(
        "patch_a < patch_b"
    )

    a = col("box_a")
    b = col("box_b")
    pair_keys = ["patch_a", "patch_b"]
    bounds_in_range = euclidean_distance_km(a["centre"], b["centre"]) - a["radius"] - b[
        "radius"
    ] <= chord_km(radius_km)
    samples_in_range = distance_km(a["sample"], b["sample"]) <= radius_km
    is_small = (a["size"].cast("double") * b["size"] <= pairs_per_cell_pair) | (
        greatest(a["extent"], b["extent"]) <= _MIN_DIVISIBLE_KM
    )

    points, edges = points.withColumn("cell", col("patch")), []
    while True:
        pairs = materialise(
            pairs.filter(bounds_in_range).select(
                *pair_keys, "cell_a", "cell_b", "box_a", "box_b"
            )
        )
        confirmed_edges = pairs.filter(samples_in_range).select(*pair_keys)
        cell_points = points.select("cell", "point")
        brute_force_pairs = pairs.filter(is_small & ~samples_in_range)
        brute_force_pairs = brute_force_pairs.join(
            _suffix_columns(cell_points, "a"), "cell_a"
        ).join(_suffix_columns(cell_points, "b"), "cell_b")
        edges += [
            confirmed_edges,
            brute_force_pairs.filter(
                distance_km(col("point_a"), col("point_b")) <= radius_km
            ),
        ]

        unresolved = pairs.filter(~is_small & ~samples_in_range).join(
            confirmed_edges, pair_keys, "left_anti"
        )
        if unresolved.isEmpty():
            return union_all(df.select(*pair_keys) for df in edges).toDF("a", "b")
        cells_to_split = union_all(
            unresolved.select(f"cell_{side}", f"box_{side}").toDF("cell", "box")
            for side in "ab"
        )
        points = _subdivide_cells(
            points, Dimension(cells_to_split.dropDuplicates(["cell"]), ["cell"])
        )
        subcells = _summarise_cells(points, ["parent", "cell"])
        parents = unresolved.select(
            *pair_keys, col("cell_a").alias("parent_a"), col("cell_b").alias("parent_b")
        )
        pairs = parents.join(_suffix_columns(subcells, "a"), "parent_a").join(
            _suffix_columns(subcells, "b"), "parent_b"
        )
