"""Distance calculations for latitude/longitude points in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybill.functions.numeric import as_column

KM_PER_DEGREE = 111
EARTH_RADIUS_KM = 6371


def point(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    return F.struct(as_column(lat).alias("lat"), as_column(lon).alias("lon"))


def _squared_norm(delta_lat: Column, delta_lon: Column) -> Column:
    # Spark skips subexpression elimination inside lambdas, so x * x would evaluate x twice.
    return delta_lat**2.0 + delta_lon**2.0


def _squared_degrees(a: Column, b: Column) -> Column:
    return _squared_norm(b.lat - a.lat, b.lon - a.lon)


def _squared_degrees_to_km(squared_degrees: Column) -> Column:
    return F.sqrt(squared_degrees) * KM_PER_DEGREE


def planar_distance_km(a: Column, b: Column) -> Column:
    """Return the Euclidean distance in km, an adequate approximation near the equator."""
    return _squared_degrees_to_km(_squared_degrees(a, b))


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance in km."""
    sin_half_dlat = F.sin(F.radians(b.lat - a.lat) / 2)
    sin_half_dlon = F.sin(F.radians(b.lon - a.lon) / 2)
    haversine = (
        sin_half_dlat**2.0
        + F.cos(F.radians(a.lat)) * F.cos(F.radians(b.lat)) * sin_half_dlon**2.0
    )
    return F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def filter_valid_points(points: Column | str) -> Column:
    """Remove points with a null latitude or longitude from the array."""
    return F.filter(points, lambda p: p.lat.isNotNull() & p.lon.isNotNull())


def segments(points: Column | str) -> Column:
    """Pair consecutive points into ``start``/``end`` segments. The last point is paired with itself."""
    next_points = F.slice(points, 2, F.array_size(points))
    return F.zip_with(
        points,
        next_points,
        lambda a, b: F.struct(a.alias("start"), F.coalesce(b, a).alias("end")),
    )


def nearest_point_km(position: Column, points: Column | str) -> Column:
    """Return the ``planar_distance_km`` to the nearest point, or null if there are no points."""
    return _squared_degrees_to_km(
        F.array_min(F.transform(points, lambda p: _squared_degrees(position, p)))
    )


def nearest_line_km(position: Column, points: Column | str) -> Column:
    """Return the minimum ``planar_distance_km`` to the polyline defined by the ordered points."""

    def squared_distance_to_segment(segment: Column) -> Column:
        start, end = segment["start"], segment["end"]
        delta_lat = end.lat - start.lat
        delta_lon = end.lon - start.lon
        offset_lat = position.lat - start.lat
        offset_lon = position.lon - start.lon
        dot_product = offset_lat * delta_lat + offset_lon * delta_lon
        squared_length = _squared_norm(delta_lat, delta_lon)
        return (
            F.when(
                (dot_product <= 0) | (squared_length == 0),
                _squared_degrees(start, position),
            )
            .when(dot_product >= squared_length, _squared_degrees(end, position))
            .otherwise(
                (offset_lat * delta_lon - offset_lon * delta_lat) ** 2.0
                / squared_length
            )
        )

    return _squared_degrees_to_km(
        F.array_min(F.transform(segments(points), squared_distance_to_segment))
    )


def max_segment_km(points: Column | str) -> Column:
    """Return the maximum ``planar_distance_km`` between consecutive points: 0 for one point, null for none."""
    return _squared_degrees_to_km(
        F.array_max(
            F.transform(
                segments(points), lambda s: _squared_degrees(s["start"], s["end"])
            )
        )
    )
