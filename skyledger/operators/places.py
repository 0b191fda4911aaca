"""Spatial operators: nearest-neighbour fallbacks and proximity clustering."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, min_by, struct

from skyledger.functions.clock import (
    SLOT_SECONDS,
    epoch_to_local_time,
    timestamp_ntz_literal,
)
from skyledger.functions.geo import has_valid_coordinates
from skyledger.functions.measures import is_wet
from skyledger.operators.components import with_component
from skyledger.operators.proximity import (
    build_proximity_graph,
    find_nearest_within_radius,
)
from skyledger.operators.revisions import current_forecasts, newest_retrieval
from skyledger.operators.slot_times import start_of_day
from skyledger.operators.summaries import add_coordinates_and_utc_time
from skyledger.runtime import checkpoint


def find_fallback_locations(
    history: DataFrame, locations: DataFrame, day: date, radius_m: int
) -> DataFrame:
    """Find the nearest fresh location within the radius for each one not fetched since the start of `day`."""
    recent_history = history.filter(
        col("retrieval_time") >= timestamp_ntz_literal(start_of_day(day))
    )
    geolocated = checkpoint(
        locations.filter(has_valid_coordinates())
        .select("location_id", "lat", "lon")
        .join(newest_retrieval(recent_history, ["location_id"]), "location_id", "left")
    )
    fresh = geolocated.filter("retrieval_time IS NOT NULL")
    stale = geolocated.filter("retrieval_time IS NULL")
    retrievals = fresh.selectExpr(
        "location_id AS neighbour_id", "retrieval_time AS neighbour_retrieval"
    )
    nearest = find_nearest_within_radius(stale, fresh, radius_m).join(
        retrievals, "neighbour_id"
    )
    return stale.join(nearest, "location_id", "left").select(
        "location_id", "neighbour_id", "distance_m", "neighbour_retrieval"
    )


def group_nearby_locations(locations: DataFrame, radius_m: int) -> DataFrame:
    """Group locations into connected components, linking any two within `radius_m` of each other."""
    nodes, edges = build_proximity_graph(
        locations.filter(has_valid_coordinates()), radius_m
    )
    labelled = with_component(nodes.select("location_id", "node"), edges)
    # Checkpoint so both sides of the join are plain shuffles, which lets AQE split a skewed group.
    groups = checkpoint(
        labelled.groupBy("component").agg(
            F.min("location_id").alias("group_id"), count("*").alias("group_size")
        )
    )
    grouped = labelled.join(groups, "component").select(
        "location_id", "group_id", "group_size"
    )
    singletons = locations.filter(~has_valid_coordinates()).selectExpr(
        "location_id", "location_id AS group_id", "1L AS group_size"
    )
    return grouped.unionByName(singletons)


def rain_systems(history: DataFrame, locations: DataFrame, radius_m: int) -> DataFrame:
    """Cluster wet slots, linking nearby locations at the same time and consecutive slots of a location."""
    wet_slots = add_coordinates_and_utc_time(
        current_forecasts(history, ["rain_3h"]).filter(is_wet()), locations
    )
    wet_slots = checkpoint(
        wet_slots.select("location_id", "utc_second", "lat", "lon", "rain_3h")
    )
    cells, spatial_edges = build_proximity_graph(wet_slots, radius_m, ["utc_second"])
    shifted = cells.selectExpr(
        "location_id", f"utc_second + {SLOT_SECONDS} AS utc_second", "node AS other"
    )
    temporal_edges = (
        cells.join(shifted, ["location_id", "utc_second"])
        .select("node", "other")
        .distinct()
    )
    return (
        with_component(cells, spatial_edges.unionByName(temporal_edges))
        .groupBy("component")
        .agg(
            min_by("location_id", struct("utc_second", "location_id")).alias(
                "origin_location_id"
            ),
            epoch_to_local_time(F.min("utc_second")).alias("first_utc"),
            epoch_to_local_time(F.max("utc_second")).alias("last_utc"),
            count("*").alias("cells"),
            count_distinct("location_id").alias("places"),
            F.max("rain_3h").alias("peak_mm"),
        )
        .drop("component")
    )
