"""Bounding box expressions. The string format is `min_lat,min_lon,max_lat,max_lon` (latitude first, unlike points)."""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column
from tripflow.functions.points import NUMBER_PATTERN, lon_lat

BOUNDS = ("min_lat", "min_lon", "max_lat", "max_lon")
MISSING_BOUND = "None"

_BOX_PATTERN = ",".join([f" *{NUMBER_PATTERN} *"] * len(BOUNDS))


def aggregate_bounds(point: ColumnOrName) -> list[Column]:
    """Return aggregate expressions for the four bounds of a group of points."""
    lon, lat = lon_lat(point)
    return [
        bound.alias(name)
        for bound, name in zip((F.min(lat), F.min(lon), F.max(lat), F.max(lon)), BOUNDS)
    ]


def aggregate_outer_bound(bound_name: str) -> Column:
    """Return the aggregate expression for one bound of the envelope of a group of boxes."""
    return F.min(bound_name) if bound_name.startswith("min") else F.max(bound_name)


def parse_box(text: ColumnOrName) -> Column:
    """Parse a box string into a struct of `BOUNDS`, or null if it is malformed or a minimum exceeds its maximum."""
    text = as_column(text)
    bounds = [
        F.get(F.split(text, ","), index).try_cast("double")
        for index in range(len(BOUNDS))
    ]
    min_lat, min_lon, max_lat, max_lon = bounds
    is_well_formed = text.rlike(rf"^{_BOX_PATTERN}\z")
    box = F.struct(*(bound.alias(name) for bound, name in zip(bounds, BOUNDS)))
    return F.when(is_well_formed & (min_lat <= max_lat) & (min_lon <= max_lon), box)


def box_literal(text: str) -> Column:
    """Parse a Python string into a box literal. Unlike `parse_box`, raise `ValueError` on invalid input."""
    if not re.fullmatch(_BOX_PATTERN, text or ""):
        raise ValueError(f"a box is four numbers, {','.join(BOUNDS)}, and not {text!r}")
    bounds = dict(zip(BOUNDS, map(float, text.split(","))))
    if bounds["min_lat"] > bounds["max_lat"] or bounds["min_lon"] > bounds["max_lon"]:
        raise ValueError(f"a minimum of the box {text!r} lies above its maximum")
    return F.struct(*(F.lit(bound).alias(name) for name, bound in bounds.items()))


def box_contains(box: ColumnOrName, point: ColumnOrName) -> Column:
    """Check whether a box contains a point. Bounds are inclusive."""
    box, (lon, lat) = as_column(box), lon_lat(point)
    return lat.between(box["min_lat"], box["max_lat"]) & lon.between(
        box["min_lon"], box["max_lon"]
    )


def format_box() -> Column:
    """Format the `BOUNDS` columns as a box string, using the shortest plain decimal that round-trips for each."""
    formatted_bounds = F.transform(
        F.transform(F.array(*BOUNDS), _format_shortest_scientific),
        _scientific_to_decimal,
    )
    return F.array_join(formatted_bounds, ",", MISSING_BOUND)


def _format_shortest_scientific(number: Column) -> Column:
    """Format a double in scientific notation with the fewest digits that round-trip: 15, 16 or at most 17."""
    candidates = [
        F.format_string(f"%.{precision - 1}e", number) for precision in (15, 16, 17)
    ]
    shortest = F.coalesce(
        *(F.when(text.try_cast("double") == number, text) for text in candidates)
    )
    return F.when(F.abs(number) < math.inf, shortest)


def _scientific_to_decimal(scientific: Column) -> Column:
    """Expand scientific notation, e.g. `-5.000e-04` to `-0.0005`. A plain cast would emit an exponent near zero."""
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    zero = F.lit("0")
    significant_digits = F.regexp_replace(scientific, r"^-|\.|e.*", "")
    digits = F.concat(
        F.repeat(zero, -exponent), significant_digits, F.repeat(zero, exponent)
    )
    integer_length = F.greatest(exponent, F.lit(0)) + 1
    sign = F.regexp_extract(scientific, "^-?", 0)
    padded = F.concat(
        sign,
        F.left(digits, integer_length),
        F.lit("."),
        F.substr(digits, integer_length + 1),
    )
    return F.regexp_replace(padded, r"(\.[0-9]+?)0*$", "$1")
