"""Test neighbour searches against brute force on dense clusters, duplicate points, a pole and the antimeridian."""

from functools import partial
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import collect_list, lit

from tests.brute_force import connected_sets, distance_km
from tests.support import assert_rows_equal, make_df, get_executed_plan, stages_run
from tradewind.operators import spatial
from tradewind.operators.joins import Dimension
from tradewind.operators.spatial import (
    cluster_places,
    replicate_to_nearby_groups,
    find_nearest_places,
)


def make_points() -> list[tuple[float, float]]:
    rng = Random(3)

    def sample_near(lon, lat, spread, count):
        return [
            (lon + rng.uniform(-spread, spread), lat + rng.uniform(-spread, spread))
            for _ in range(count)
        ]

    clusters = (
        sample_near(100, 0, 0.01, 40)
        + sample_near(100.105, 0, 0.01, 40)
        + sample_near(99.885, 0, 0.01, 30)
    )
    antimeridian = sample_near(179.95, 5, 0.05, 6) + sample_near(-179.95, 5, 0.05, 6)
    pole = [(rng.uniform(-180, 180), rng.uniform(89.9, 90)) for _ in range(8)]
    return (
        clusters
        + sample_near(100, 1, 0.7, 80)
        + [(100.3, 0.9)] * 12
        + antimeridian
        + pole
        + [(0.0, 0.0)]
    )


POINTS = make_points()


@pytest.fixture
def places(spark):
    rows = [
        (place_id, {"lon": lon, "lat": lat})
        for place_id, (lon, lat) in enumerate(POINTS)
    ]
    return make_df(spark, "place int, point struct<lon:double,lat:double>", rows)


@pytest.mark.parametrize("places_per_cell", [8, 1000])
def test_nearest_places_match_brute_force_for_any_cell_size(places, places_per_cell):
    expected = []
    for query_id, start in enumerate(POINTS):
        neighbours = sorted(
            (distance_km(start, end), place_id)
            for place_id, end in enumerate(POINTS)
            if place_id != query_id
        )
        expected += [
            (query_id, place_id, distance)
            for distance, place_id in neighbours[:3]
            if distance <= 25
        ]
    result_df = find_nearest_places(
        places, places, 3, 25, places_per_cell=places_per_cell
    )
    assert_rows_equal(result_df.select("seeker", "place", "distance_km"), expected)


@pytest.mark.parametrize("limit_bytes", [0, 1 << 20])
def test_task_count_scales_with_pairs_without_changing_neighbours(
    spark, places, monkeypatch, limit_bytes
):
    expected = find_nearest_places(
        places, places, 3, 25, places_per_cell=1000
    ).toArrow()
    num_tasks = 4 * spark.sparkContext.defaultParallelism + 8
    monkeypatch.setattr(spatial, "PAIRS_PER_TASK", len(POINTS) * 8 * 64 // num_tasks)
    monkeypatch.setattr(
        spatial, "Dimension", partial(Dimension, broadcast_limit_bytes=limit_bytes)
    )
    result_df = find_nearest_places(places, places, 3, 25, places_per_cell=64)
    with stages_run(spark) as stages:
        assert_rows_equal(result_df, expected)
    assert max(stage.numCompleteTasks() for stage in stages) >= num_tasks


def test_query_points_are_not_hash_partitioned_by_cell_alone(places, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    replicated_df = replicate_to_nearby_groups(
        places, places.withColumn("day", lit(1)), "day", 25
    )
    for result_df in (
        replicated_df,
        find_nearest_places(places, places, 3, 25, places_per_cell=64),
    ):
        assert "hashpartitioning(cell" not in get_executed_plan(result_df)


@pytest.mark.parametrize("pairs_per_cell_pair", [4, 1_000_000])
def test_clusters_match_brute_force_for_any_cell_size(places, pairs_per_cell_pair):
    pairs = product(range(len(POINTS)), repeat=2)
    expected = connected_sets(
        (a, b) for a, b in pairs if a <= b and distance_km(POINTS[a], POINTS[b]) <= 10
    )
    clusters_df = (
        cluster_places(places, 10, pairs_per_cell_pair)
        .groupBy("component")
        .agg(collect_list("place"))
    )
    assert sorted(sorted(members) for _, members in clusters_df.collect()) == expected
