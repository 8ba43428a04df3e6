"""Geospatial weather queries. `daily_df` holds daily temperatures per city, `cities_df` cities with coordinates."""

from itertools import product

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from tradewind.dataset import Dataset
from tradewind.functions.names import lookup_key
from tradewind.model import CITY_KEY, CITY_DAY_KEY
from tradewind.operators.components import connected_components
from tradewind.operators.joins import with_group_aggregates
from tradewind.operators.spatial import (
    cluster_places,
    replicate_to_nearby_groups,
    find_nearest_places,
)
from tradewind.plans.weather.daily import STORAGE_TOLERANCE
from tradewind.runtime import materialise

CELL_DAY_KEY = ["day", "cell_lon", "cell_lat"]


def _as_places(cities_df: DataFrame, *extra_cols: str) -> DataFrame:
    return cities_df.select(struct(*CITY_KEY).alias("place"), "point", *extra_cols)


def _group_by_city_day(pairs_df: DataFrame) -> GroupedData:
    return pairs_df.groupBy(
        *[col("seeker")[column].alias(column) for column in CITY_KEY], "day"
    )


def grid_temperatures(daily_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Compute the city count, mean of city means and maximum temperature per one-degree grid cell and day."""
    cells_df = cities_df.selectExpr(
        *CITY_KEY,
        "int(floor(point.lon)) AS cell_lon",
        "int(floor(point.lat)) AS cell_lat"
    )
    by_cell_day = daily_df.join(cells_df, CITY_KEY).groupBy(
        "cell_lon", "cell_lat", "day"
    )
    return by_cell_day.agg(
        count("*").alias("cities"),
        avg("mean_temperature").alias("mean_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    )


def track_hot_areas(grid_df: DataFrame, hot_threshold: float = 35) -> DataFrame:
    """Group hot cell-days that are adjacent in space and time into tracks, each identified by its first cell-day."""

    def build_node_id(*offsets: int):
        coordinates = [unix_date("day"), col("cell_lon"), col("cell_lat")]
        return concat_ws(
            ",",
            *[coordinate + offset for coordinate, offset in zip(coordinates, offsets)]
        )

    hot_df = materialise(
        grid_df.filter(col("max_temperature") >= hot_threshold).withColumn(
            "node", build_node_id(0, 0, 0)
        )
    )
    # Edges are undirected, so half the neighbourhood is enough. Self-loops preserve isolated cell-days.
    neighbour_ids = [
        build_node_id(*offsets)
        for offsets in product((-1, 0, 1), repeat=3)
        if offsets >= (0, 0, 0)
    ]
    edges_df = hot_df.select(
        col("node").alias("a"), explode(array(*neighbour_ids)).alias("b")
    )
    edges_df = edges_df.join(hot_df.select(col("node").alias("b")), "b", "left_semi")
    by_track = hot_df.join(connected_components(edges_df), "node").groupBy("component")
    start = F.min(struct(*CELL_DAY_KEY))
    return by_track.agg(
        start["day"].alias("first_day"),
        start["cell_lon"].alias("start_lon"),
        start["cell_lat"].alias("start_lat"),
        F.max("day").alias("last_day"),
        count("*").alias("cell_days"),
        F.max("max_temperature").alias("peak_temperature"),
    ).drop("component")


def estimate_from_neighbours(
    daily_df: DataFrame, cities_df: DataFrame, k: int = 4, radius_km: float = 50
) -> DataFrame:
    """Impute missing city-days with the inverse-square-distance weighted mean of the `k` nearest reporting cities."""
    cities_df = materialise(cities_df)
    reported_df = materialise(
        _as_places(daily_df.join(cities_df, CITY_KEY), "day", "mean_temperature")
    )
    unreported_df = replicate_to_nearby_groups(
        _as_places(cities_df), reported_df, "day", radius_km
    )
    unreported_df = unreported_df.join(reported_df, ["place", "day"], "left_anti")
    nearest_df = find_nearest_places(
        unreported_df, reported_df, k, radius_km, within=["day"]
    )
    weight = 1 / greatest("distance_km", lit(1.0)) ** 2
    return _group_by_city_day(nearest_df).agg(
        count("*").cast("int").alias("neighbours"),
        (F.sum(weight * col("mean_temperature")) / F.sum(weight)).alias("estimate"),
    )


def compare_with_neighbours(
    daily_df: DataFrame,
    cities_df: DataFrame,
    k: int = 5,
    radius_km: float = 25,
    threshold_degrees: float = 4,
) -> DataFrame:
    """Compare each city's daily mean with the median of its fixed `k` nearest neighbours, if at least two reported."""
    places_df = materialise(_as_places(cities_df))
    means_df = materialise(daily_df.select(*CITY_DAY_KEY, "mean_temperature"))
    pairs_df = find_nearest_places(places_df, places_df, k, radius_km).select(
        "seeker", "rank", "place.*"
    )
    # Pivot by rank to keep this a hash aggregation, which Spark's built-in median is not.
    means_by_rank = [
        F.max(when(col("rank") == rank, col("mean_temperature")))
        for rank in range(1, k + 1)
    ]
    neighbours_df = _group_by_city_day(pairs_df.join(means_df, CITY_KEY)).agg(
        count("*").cast("int").alias("neighbours"),
        sort_array(array(*means_by_rank), asc=False).alias("means"),
    )
    median = expr("(means[int((neighbours - 1) / 2)] + means[int(neighbours / 2)]) / 2")
    medians_df = (
        neighbours_df.filter("neighbours >= 2")
        .withColumn("neighbour_median", median)
        .drop("means")
    )
    is_suspect = (
        F.abs(col("mean_temperature") - col("neighbour_median"))
        > threshold_degrees + STORAGE_TOLERANCE
    )
    return means_df.join(medians_df, CITY_DAY_KEY).withColumn("suspect", is_suspect)


def cluster_built_up_areas(cities_df: DataFrame, radius_km: float = 10) -> DataFrame:
    """Cluster cities by single linkage within `radius_km`, labelling each cluster with its smallest lookup key."""
    places_df = cities_df.select(
        struct("country_code", "city_name").alias("place"), "point"
    )
    clustered_df = cluster_places(places_df, radius_km).select("place.*", "component")
    aggregates = [
        F.min(lookup_key("city_name", "country_code")).alias("cluster_key"),
        count("*").alias("cluster_size"),
    ]
    labelled_df = with_group_aggregates(clustered_df, ["component"], *aggregates).drop(
        "component"
    )
    return labelled_df.withColumnsRenamed(
        {"country_code": "country", "city_name": "name"}
    )


def grid_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperatures on a one-degree grid, using each stored city's catalog coordinates."""
    dataset = Dataset(spark, data_dir)
    return grid_temperatures(dataset.daily_temperatures(), dataset.located_cities())


def hot_area_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hot areas across grid cells and consecutive days."""
    return track_hot_areas(grid_daily_temperature(spark, data_dir))


def estimate_unreported_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily temperature of catalog cities without a reading from the four nearest reporting cities."""
    dataset = Dataset(spark, data_dir)
    return estimate_from_neighbours(
        dataset.daily_temperatures(), dataset.located_cities()
    )


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each city's daily mean temperature against those of its five nearest neighbours."""
    dataset = Dataset(spark, data_dir)
    return compare_with_neighbours(
        dataset.daily_temperatures(), dataset.located_cities()
    )


def nearby_city_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catalog cities into built-up areas that could be covered with fewer lookups."""
    return cluster_built_up_areas(Dataset(spark, data_dir).located_cities())
