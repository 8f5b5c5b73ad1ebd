"""Infer route geometry from reported vehicle positions.

The deviation check uses the distance to the nearest waypoint, so a route with missing or sparse
waypoints raises false alerts for vehicles that are on the road.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions import clock, geo
from waybill.operators.endpoints import DEVIATION_THRESHOLD_KM
from waybill.operators.relational import lookup, union_all
from waybill.session import checkpoint
from waybill.sources.fleet import Store

# With a larger gap, an on-route vehicle halfway between two waypoints is flagged as deviating.
MAX_GAP_KM = 2 * DEVIATION_THRESHOLD_KM
_AXES = ("lat", "lon")
# A grid cell visited by at least this many vehicles is classified as road, regardless of its neighbours.
_MIN_CONFIRMING_VEHICLES = 5
# Any other cell must fit a straight line with its neighbours within this many segments, subject to the offset
# and scatter limits. It also needs _MIN_PASSES vehicle passes within twice that range, to rule out a one-off detour.
_NEIGHBOUR_SEGMENTS = 4
_MAX_OFFSET_KM, _MAX_SCATTER_KM = 2, 1.75
_MIN_PASSES = 9


def _get_sparse_route_positions(requests: DataFrame, geometry: DataFrame) -> DataFrame:
    """Return distinct valid positions on routes whose stored geometry is missing, a single point or too sparse."""
    gaps = geometry.select(
        "route_id",
        geo.max_segment_km(geo.filter_valid_points("waypoints")).alias("gap"),
    )
    dense_routes = gaps.filter(f"gap > 0 AND gap <= {MAX_GAP_KM}").select("route_id")
    valid_positions = (
        requests.filter(
            "endpoint = 'deviation' AND vehicle_id IS NOT NULL AND route_id IS NOT NULL"
        )
        .filter("abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)")
        .select("route_id", "vehicle_id", "received_at", "lat", "lon")
    )
    return lookup(valid_positions, dense_routes, "route_id", "left_anti").distinct()


def _to_decimal_sql(degrees: str) -> str:
    """Return SQL that casts ``degrees`` to decimal, so that sums do not depend on row order."""
    return f"cast({degrees} AS decimal(12,8))"


def _compute_route_headings(positions: DataFrame) -> DataFrame:
    """Compute each route's heading as a unit vector, from vehicle displacement within each clock hour."""
    position = F.struct("received_at", "lat", "lon")
    return (
        positions.groupBy("route_id", "vehicle_id", clock.slot("received_at", 3600))
        .agg(F.min(position).alias("first"), F.max(position).alias("last"))
        .groupBy("route_id")
        .agg(
            *(
                F.expr(
                    f"double(sum({_to_decimal_sql(f'last.{axis} - first.{axis}')})) AS {axis}"
                )
                for axis in _AXES
            )
        )
        .filter("hypot(lat, lon) > 0")
        .selectExpr(
            "route_id",
            "lat / hypot(lat, lon) AS north",
            "lon / hypot(lat, lon) AS east",
        )
    )


def _flag_road_points(candidates: DataFrame) -> DataFrame:
    """Add ``is_road``. Roads curve gradually, whereas a detour diverges and rejoins within a few segments."""
    fit_window, passes_window = (
        Window.partitionBy("route_id").orderBy("stretch").rangeBetween(-radius, radius)
        for radius in (_NEIGHBOUR_SEGMENTS, 2 * _NEIGHBOUR_SEGMENTS)
    )
    along_track = F.expr("lat * north + lon * east")
    cross_track = F.expr("lat * east - lon * north")
    slope = F.zeroifnull(F.regr_slope(cross_track, along_track).over(fit_window))
    residual = (
        cross_track
        - F.avg(cross_track).over(fit_window)
        - slope * (along_track - F.avg(along_track).over(fit_window))
    )
    residual_variance = F.var_pop(cross_track).over(
        fit_window
    ) - slope**2 * F.var_pop(along_track).over(fit_window)
    is_inlier = (
        (F.abs(residual) <= _MAX_OFFSET_KM / geo.KM_PER_DEGREE)
        & (residual_variance <= (_MAX_SCATTER_KM / geo.KM_PER_DEGREE) ** 2)
        & (F.count("*").over(fit_window) > _NEIGHBOUR_SEGMENTS)
        & (F.sum("vehicles").over(passes_window) >= _MIN_PASSES)
    )
    return candidates.withColumn(
        "is_road", is_inlier | (F.col("vehicles") >= _MIN_CONFIRMING_VEHICLES)
    )


def learn_waypoints(
    requests: DataFrame, geometry: DataFrame, spacing_km: float = 4
) -> DataFrame:
    """Return updated ``waypoints``, in driving order, for each sparse route where new ones can be inferred.

    A route is split into segments of ``spacing_km`` along its heading, which assumes that it does
    not double back. Each segment's candidate is the mean position in the grid cell visited by the
    most vehicles, and becomes a waypoint if it is consistent with the neighbouring segments.
    Stored waypoints are kept, and none is added within ``spacing_km / 2`` of one. This makes reruns
    idempotent and bounds the waypoints per route regardless of the number of positions.
    """
    positions = checkpoint(_get_sparse_route_positions(requests, geometry))
    headings = checkpoint(_compute_route_headings(positions))
    along_track = "lat * north + lon * east"
    cells_per_degree = geo.KM_PER_DEGREE / spacing_km
    candidates = (
        lookup(positions, headings, "route_id", "inner")
        .groupBy(
            "route_id",
            F.expr(f"floor(({along_track}) * {cells_per_degree}) AS stretch"),
            F.expr(f"floor((lat * east - lon * north) * {cells_per_degree}) AS lane"),
        )
        .agg(
            F.expr("count(DISTINCT vehicle_id) AS vehicles"),
            F.expr("count(*) AS positions"),
            *(
                F.expr(f"double(avg({_to_decimal_sql(axis)})) AS {axis}")
                for axis in _AXES
            ),
        )
        .groupBy("route_id", "stretch")
        .agg(
            F.expr("max(struct(vehicles, positions, lat, lon)) AS best"),
            F.expr("sum(positions) AS positions"),
        )
        .select(
            "route_id", "stretch", "best.vehicles", "best.lat", "best.lon", "positions"
        )
    )
    nearest_waypoint_km = geo.nearest_point_km(
        geo.point(), geo.filter_valid_points("waypoints")
    )
    new_waypoints = (
        _flag_road_points(candidates.join(headings, "route_id"))
        .withColumn(
            "positions", F.sum("positions").over(Window.partitionBy("route_id"))
        )
        .join(geometry, "route_id", "left")
        .filter(
            F.col("is_road")
            & F.ifnull(nearest_waypoint_km > spacing_km / 2, F.lit(True))
        )
        .select("route_id", "lat", "lon", "positions")
    )
    stored_waypoints = geometry.select(
        "route_id", F.inline(geo.filter_valid_points("waypoints"))
    )
    return (
        union_all([new_waypoints, stored_waypoints])
        .join(headings, "route_id")
        .groupBy("route_id")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct({along_track}, struct(lat, lon) AS point))).point AS waypoints"
            ),
            F.expr("max(positions) AS positions"),
        )
        .filter("positions IS NOT NULL")
    )


def upsert_learned_waypoints(requests: DataFrame, store: Store) -> DataFrame:
    """Upsert ``learn_waypoints`` output into the stored geometry by ``route_id`` and return the upserted routes."""
    table = store.table("routes_waypoints")
    geometry = table.read()
    updates = checkpoint(learn_waypoints(requests, geometry))
    table.replace(
        geometry.join(updates, "route_id", "left_anti").unionByName(
            table.conform(updates)
        )
    )
    return updates
