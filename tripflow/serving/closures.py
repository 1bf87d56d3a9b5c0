"""Measure the internal, inbound, outbound and through trips affected by closing an area to cars."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.boxes import BOUNDS, box_contains
from tripflow.functions.points import TRIP_ENDS, distance_km, make_point
from tripflow.operators.joins import block_join, lookup_join, spread_over_cores
from tripflow.operators.trips import CELL_PAIR, with_cells
from tripflow.serving.areas import parse_areas
from tripflow.sources.scratch import checkpoint, snapshot

# A through trip must have more than this fraction of its segment inside the area, to exclude boundary-only contact.
MIN_OVERLAP_FRACTION = 0.000001

_CELL_LENGTH = 5
_CORRIDOR_KEY = ["region", *CELL_PAIR]


def compute_closure_impact(journeys: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute trip counts by category and `inside_km` for each valid request, using its region's journeys.

    Duplicate requests are computed once. Journeys are treated as straight segments and grouped into corridors by
    origin and destination cell. Corridors outside a box are pruned, and fully contained ones use their
    pre-aggregated totals. Only corridors that cross the boundary have their segments clipped individually. These
    are aggregated directly after the join, so the segment-box pairs are never materialized.
    """
    areas = parse_areas(requests).filter("valid")
    boxes = snapshot(
        areas.select("region", "box")
        .distinct()
        .withColumn("box_id", F.monotonically_increasing_id())
    )
    segments = (
        with_cells(journeys, _CELL_LENGTH)
        .groupBy(*_CORRIDOR_KEY, *TRIP_ENDS)
        .agg(F.count("*").alias("trips"))
    )
    segments = checkpoint(
        segments.withColumn("km", F.col("trips") * distance_km(*TRIP_ENDS))
    )
    corridors = (
        spread_over_cores(segments, *_CORRIDOR_KEY)
        .groupBy(*_CORRIDOR_KEY)
        .agg(
            F.sum("trips").alias("internal_trips"),
            F.sum("km").alias("inside_km"),
            *map(_outer_bound, BOUNDS),
        )
    )

    matched = lookup_join(checkpoint(corridors), boxes, ["region"]).filter(
        _overlaps("lat") & _overlaps("lon")
    )
    south_west, north_east = (
        make_point(f"{side}_lon", f"{side}_lat") for side in ("min", "max")
    )
    is_within = box_contains("box", south_west) & box_contains("box", north_east)

    metrics = _impact_metrics()
    to_clip = block_join(
        segments,
        matched.filter(~is_within).select(*_CORRIDOR_KEY, "box_id", "box"),
        _CORRIDOR_KEY,
    )
    totals = (
        to_clip.select(
            "box_id", *(metric.alias(name) for name, metric in metrics.items())
        )
        .unionByName(
            matched.filter(is_within).select("box_id", "internal_trips", "inside_km"),
            allowMissingColumns=True,
        )
        .groupBy("box_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    joined = lookup_join(
        lookup_join(areas, boxes, ["region", "box"]), totals, ["box_id"], "left"
    )
    return joined.select("area_id", *metrics).fillna(0)


def _outer_bound(name: str) -> Column:
    side, _, axis = name.partition("_")
    coords = [F.col(endpoint)[axis] for endpoint in TRIP_ENDS]
    return (
        F.min(F.least(*coords)) if side == "min" else F.max(F.greatest(*coords))
    ).alias(name)


def _overlaps(axis: str) -> Column:
    return (F.col(f"min_{axis}") <= F.col(f"box.max_{axis}")) & (
        F.col(f"max_{axis}") >= F.col(f"box.min_{axis}")
    )


def _impact_metrics() -> dict[str, Column]:
    """Return expressions for a segment's contribution to each metric of the `box` in the same row."""
    starts_inside, ends_inside = (
        box_contains("box", endpoint) for endpoint in TRIP_ENDS
    )
    fraction = _fraction_inside_box()
    conditions = {
        "internal_trips": starts_inside & ends_inside,
        "outbound_trips": starts_inside & ~ends_inside,
        "inbound_trips": ~starts_inside & ends_inside,
        "through_trips": ~starts_inside
        & ~ends_inside
        & (fraction > MIN_OVERLAP_FRACTION),
    }
    counts = {
        name: F.when(condition, F.col("trips"))
        for name, condition in conditions.items()
    }
    return counts | {
        "inside_km": F.when(
            starts_inside | ends_inside | (fraction > MIN_OVERLAP_FRACTION),
            fraction * F.col("km"),
        )
    }


def _fraction_inside_box() -> Column:
    """Return the fraction of the segment inside the box, using line clipping (Liang and Barsky, 1984)."""
    t_enter, t_exit = [F.lit(0.0)], [F.lit(1.0)]
    for axis in ("lat", "lon"):
        start, low, high = (
            F.col("origin")[axis],
            F.col(f"box.min_{axis}"),
            F.col(f"box.max_{axis}"),
        )
        delta = F.col("destination")[axis] - start
        crossings = [F.try_divide(edge - start, delta) for edge in (low, high)]
        t_enter.append(
            F.when((delta == 0) & ~start.between(low, high), math.inf).otherwise(
                F.least(*crossings)
            )
        )
        t_exit.append(F.greatest(*crossings))
    return F.greatest(F.least(*t_exit) - F.greatest(*t_enter), F.lit(0.0))
