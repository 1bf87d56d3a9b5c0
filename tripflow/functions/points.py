"""Parsing, validation and distance expressions for points stored as `struct<lon: double, lat: double>`."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
TRIP_ENDS = ("origin", "destination")


def make_point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    return F.struct(as_column(lon).alias("lon"), as_column(lat).alias("lat"))


def lon_lat(point: ColumnOrName) -> tuple[Column, Column]:
    point = as_column(point)
    return point["lon"], point["lat"]


def is_wkt_point(text: ColumnOrName) -> Column:
    """Check whether a string exactly matches `POINT (lon lat)`, without validating coordinate ranges."""
    return as_column(text).rlike(rf"^POINT \({NUMBER_PATTERN} {NUMBER_PATTERN}\)\z")


def parse_point(wkt: ColumnOrName) -> Column:
    """Parse a WKT string into a point struct, or return null if it fails `is_wkt_point`."""
    lon = F.substring_index(F.substring_index(wkt, " ", 2), "(", -1)
    lat = F.substring_index(F.substring_index(wkt, " ", -1), ")", 1)
    return F.when(
        is_wkt_point(wkt), make_point(lon.try_cast("double"), lat.try_cast("double"))
    )


def in_range(point: ColumnOrName) -> Column:
    lon, lat = lon_lat(point)
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def is_valid_location(point: ColumnOrName) -> Column:
    """Check that a point is in range and not (0, 0), which devices send without a GPS fix. Never returns null."""
    lon, lat = lon_lat(point)
    return F.coalesce(in_range(point) & ((lon != 0) | (lat != 0)), F.lit(False))


def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the haversine of the central angle between two points. It is monotonic in distance and cheaper."""
    (lon_a, lat_a), (lon_b, lat_b) = lon_lat(start), lon_lat(end)
    hav_lat, hav_lon = (
        F.pow(F.sin(delta * (math.pi / 360)), 2)
        for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    return hav_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * hav_lon


def arc_km(haversine_of_angle: ColumnOrName) -> Column:
    # For antipodal points, rounding error can push the asin argument just above 1, which yields NaN.
    return (
        2
        * EARTH_RADIUS_KM
        * F.nanvl(F.asin(F.sqrt(haversine_of_angle)), F.lit(math.pi / 2))
    )


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the great-circle distance in kilometres, or null if either point is null."""
    return arc_km(haversine(start, end))


def within_km(start: ColumnOrName, end: ColumnOrName, max_km: Column | float) -> Column:
    """Check whether `distance_km` is at most `max_km`. A cheap latitude prefilter eliminates most pairs."""
    (_, lat_a), (_, lat_b) = lon_lat(start), lon_lat(end)
    return (F.abs(lat_a - lat_b) * math.floor(KM_PER_DEGREE) <= max_km) & (
        distance_km(start, end) <= max_km
    )


def bearing(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the initial bearing from `start` to `end`, in radians clockwise from north."""
    (lon_a, lat_a), (lon_b, lat_b) = (
        map(F.radians, lon_lat(point)) for point in (start, end)
    )
    east = F.sin(lon_b - lon_a) * F.cos(lat_b)
    north = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(
        lon_b - lon_a
    )
    return F.atan2(east, north)


def destination_point(
    start: ColumnOrName, initial_bearing: Column, km: Column
) -> Column:
    """Compute the destination point along a great circle; the inverse of `bearing` and `distance_km`."""
    lon, lat = map(F.radians, lon_lat(start))
    central_angle = km / EARTH_RADIUS_KM
    east = F.sin(central_angle) * F.sin(initial_bearing)
    north = F.sin(central_angle) * F.cos(initial_bearing)
    radial = F.cos(lat) * F.cos(central_angle) - F.sin(lat) * north
    axial = F.sin(lat) * F.cos(central_angle) + F.cos(lat) * north
    destination_lon = (
        F.pmod(F.degrees(lon + F.atan2(east, radial)) + 180, F.lit(360)) - 180
    )
    return make_point(destination_lon, F.degrees(F.atan2(axial, F.hypot(east, radial))))
