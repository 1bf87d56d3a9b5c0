"""Repair known errors in the points and timestamps sent by providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.names import normalize_name
from tripflow.functions.points import (
    TRIP_ENDS,
    distance_km,
    is_wkt_point,
    lon_lat,
    make_point,
    is_valid_location,
)
from tripflow.functions.times import from_epoch_seconds, parse_timestamp
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordered import percentile_points
from tripflow.operators.trips import (
    with_columns_evaluated_once,
    is_located,
    located_rows,
    with_departure,
    with_points,
)
from tripflow.sources.scratch import checkpoint, snapshot

# A point belongs to its region if it is within this distance of the region's centre.
REGION_RADIUS_KM = 50
MIN_SUPPORTING_ROWS = 3

_LOOSE_NUMBER = "(-?[0-9]+(?:[.,][0-9]+)?)"
_LOOSE_POINT = rf"(?i)^ *point *\( *{_LOOSE_NUMBER},? +{_LOOSE_NUMBER} *\) *\z"
_DAY_FIRST_DATE = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) "
_EPOCH_SECONDS = r"^[0-9]{10}\z"


def repair_point(text: Column) -> Column:
    """Normalize case, spacing and commas in a WKT point, preserving its digits. Other values are unchanged."""
    repaired = F.translate(
        F.regexp_replace(text, _LOOSE_POINT, "POINT ($1 $2)"), ",", "."
    )
    return F.when(~is_wkt_point(text) & text.rlike(_LOOSE_POINT), repaired).otherwise(
        text
    )


def repair_timestamp(text: Column) -> Column:
    """Normalize a valid `dd.MM.yyyy HH:mm:ss` timestamp or ten-digit epoch seconds. Other values are unchanged."""
    year_first = parse_timestamp(F.regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1 "))
    timestamp = F.when(text.rlike(_DAY_FIRST_DATE), year_first).when(
        text.rlike(_EPOCH_SECONDS), from_epoch_seconds(text.try_cast("long"))
    )
    return F.coalesce(timestamp.cast("string"), text)


def build_field_repairs() -> dict[str, Column]:
    """Build `withColumns` expressions that repair the format of a bronze row's two points and timestamp."""
    point_repairs = {
        f"{endpoint}_coord": repair_point(F.col(f"{endpoint}_coord"))
        for endpoint in TRIP_ENDS
    }
    return point_repairs | {"datetime": repair_timestamp(F.col("datetime"))}


def get_repaired_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows with a repaired format, with the number of `repairs` and whether each is now located."""
    fields = build_field_repairs()
    repaired = with_columns_evaluated_once(
        bronze, {f"mended_{name}": expr for name, expr in fields.items()}
    )
    repair_count = sum(
        (~F.col(name).eqNullSafe(F.col(f"mended_{name}"))).cast("int")
        for name in fields
    )
    changed = repaired.select(
        "row_id",
        "region",
        *(F.col(f"mended_{name}").alias(name) for name in fields),
        repair_count.alias("repairs"),
    ).filter(F.col("repairs") > 0)
    return with_points(with_departure(changed)).select(
        "row_id", *fields, "repairs", is_located().alias("is_located")
    )


def fix_swapped_coordinates(bronze: DataFrame) -> DataFrame:
    """Fix points with swapped longitude and latitude, and count them per row as `swaps`.

    A point is considered swapped if it is far from its region's centre as written but near it when reversed.
    It is well-formed, so format checks miss it, yet a single one inflates its region's bounding box.
    All spellings of a region share one centre, which is used only if most of its rows, and at least
    `MIN_SUPPORTING_ROWS`, have both endpoints within `REGION_RADIUS_KM` of it.
    """

    def is_swapped(endpoint: str) -> Column:
        lon, lat = lon_lat(endpoint)
        return _is_near_centre(make_point(lat, lon)) & ~_is_near_centre(F.col(endpoint))

    def fix_axis_order(endpoint: str) -> Column:
        text = F.col(f"{endpoint}_coord")
        return F.when(
            F.col(f"{endpoint}_swapped"),
            F.regexp_replace(text, r"\((\S+) (\S+)\)", "($2 $1)"),
        ).otherwise(text)

    joined = with_points(
        lookup_join(bronze, _estimate_region_centres(bronze), ["region"], "left")
    )
    swap_count = sum(F.col(f"{endpoint}_swapped").cast("int") for endpoint in TRIP_ENDS)
    return (
        with_columns_evaluated_once(
            joined,
            {f"{endpoint}_swapped": is_swapped(endpoint) for endpoint in TRIP_ENDS},
        )
        .withColumns(
            {f"{endpoint}_coord": fix_axis_order(endpoint) for endpoint in TRIP_ENDS}
        )
        .select(*bronze.columns, swap_count.alias("swaps"))
    )


def _is_near_centre(point: Column) -> Column:
    return (
        is_valid_location(point)
        & F.isnotnull("centre")
        & (distance_km("centre", point) <= REGION_RADIUS_KM)
    )


def _estimate_region_centres(bronze: DataFrame) -> DataFrame:
    """Map each `region` spelling to the median trip endpoint across all its variants, if enough rows support it."""
    variants = snapshot(
        bronze.select("region")
        .dropna()
        .distinct()
        .withColumn("folded", normalize_name("region"))
    )
    trips = checkpoint(
        lookup_join(located_rows(bronze), variants, ["region"]).select(
            "folded", *TRIP_ENDS
        )
    )
    endpoints = trips.select("folded", F.explode(F.array(*TRIP_ENDS)).alias("point"))
    support_count = F.count_if(
        _is_near_centre(F.col("origin")) & _is_near_centre(F.col("destination"))
    )
    centres = (
        lookup_join(
            trips,
            percentile_points(endpoints, ["folded"], "point", {"centre": 50}),
            ["folded"],
        )
        .groupBy("folded", "centre")
        .agg(
            (
                (support_count >= MIN_SUPPORTING_ROWS)
                & (2 * support_count > F.count("*"))
            ).alias("attested")
        )
    )
    return variants.rows.join(centres.filter("attested"), "folded").select(
        "region", "centre"
    )
