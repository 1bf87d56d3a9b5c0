"""Spatial proximity joins that use equi-joins on tiles instead of comparing all pairs.

Tiles are latitude bands, each split into enough columns to keep them roughly square. One side of the
join is assigned its own tile and the other is replicated to every tile its search radius overlaps, so
each nearby pair is produced exactly once, including across the antimeridian and at the poles.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.points import KM_PER_DEGREE, lon_lat
from tripflow.operators.joins import block_join, lookup_join
from tripflow.session import Threshold
from tripflow.sources.scratch import snapshot

MAX_UNTILED_ROWS = Threshold("spark.tripflow.untiledRows", 256)

_ROUNDING_MARGIN_DEGREES = 1e-9


def point_to_tile(point_col: str, tile_km: float) -> Column:
    lon, lat = lon_lat(point_col)
    band = _band(lat, tile_km)
    num_columns = _columns_per_band(band, tile_km)
    return _tile_number(band, _column(lon, num_columns), num_columns)


def with_nearby_tiles(
    df: DataFrame, point_col: str, radius_km: float, tile_km: float, output_col: str
) -> DataFrame:
    """Explode each row into one row per tile that may overlap its radius, with the tile id in `output_col`."""
    lon, lat = lon_lat(point_col)
    radius_degrees = radius_km / KM_PER_DEGREE + _ROUNDING_MARGIN_DEGREES
    lon_delta = F.degrees(
        F.asin(math.sin(math.radians(radius_degrees)) / F.cos(F.radians(lat)))
    )
    lon_radius = F.when(F.abs(lat) + radius_degrees < 90, lon_delta).otherwise(180.0)
    bands = F.sequence(
        _band(lat - radius_degrees, tile_km), _band(lat + radius_degrees, tile_km)
    )
    band = F.col("_band")
    num_columns = F.col("_columns")
    west = _column(lon - F.col("_reach"), num_columns)
    east = F.least(_column(lon + F.col("_reach"), num_columns), west + num_columns - 1)
    return (
        df.select("*", lon_radius.alias("_reach"), F.explode(bands).alias("_band"))
        .withColumn("_columns", _columns_per_band(band, tile_km))
        .withColumn("_column", F.explode(F.sequence(west, east)))
        .select(
            *df.columns,
            _tile_number(band, F.col("_column"), num_columns).alias(output_col),
        )
    )


def proximity_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    points: Mapping[str, str],
    radius_km: float,
    tile_km: float,
) -> DataFrame:
    """Return candidate pairs with equal `keys`, including every nearby pair exactly once.

    `points` maps point columns of `left_df` to those of `right_df`; a pair is nearby if all are within the
    radius. Tiling replicates the rows of `right_df`, so it is only used for hot keys that have too many
    rows in `left_df` to compare directly.
    """
    key_counts = left_df.groupBy(*keys).count()
    hot_keys = snapshot(
        key_counts.filter(F.col("count") > MAX_UNTILED_ROWS.of(left_df.sparkSession))
    )
    if not hot_keys.count:
        return left_df.join(right_df.hint("merge"), list(keys))

    untiled_left_df, untiled_right_df = (
        lookup_join(df, hot_keys, keys, "left_anti") for df in (left_df, right_df)
    )
    left_df, right_df = (
        lookup_join(df, hot_keys, keys, "left_semi") for df in (left_df, right_df)
    )
    tile_cols = [f"_tile_{i}" for i in range(len(points))]
    for tile_col, (left_point, right_point) in zip(tile_cols, points.items()):
        left_df = left_df.withColumn(tile_col, point_to_tile(left_point, tile_km))
        right_df = with_nearby_tiles(
            right_df, right_point, radius_km, tile_km, tile_col
        )
    tiled_pairs = block_join(left_df, right_df, [*tile_cols, *keys]).drop(*tile_cols)
    return untiled_left_df.join(untiled_right_df.hint("merge"), list(keys)).unionByName(
        tiled_pairs
    )


def _band(lat: Column, tile_km: float) -> Column:
    return F.floor(lat * (KM_PER_DEGREE / tile_km))


def _columns_per_band(band: Column, tile_km: float) -> Column:
    centre_lat = F.radians((band + 0.5) * (tile_km / KM_PER_DEGREE))
    return F.greatest(
        F.floor(F.cos(centre_lat) * (360 * KM_PER_DEGREE / tile_km)), F.lit(1)
    )


def _column(lon: Column, num_columns: Column) -> Column:
    return F.floor(lon / 360 * num_columns)


def _tile_number(band: Column, column_index: Column, num_columns: Column) -> Column:
    return F.shiftleft(band, 32) + F.pmod(column_index, num_columns)
