"""Builders for small test tables and files. All places, providers and trips are synthetic."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.datasets import INPUT_SCHEMAS

TIME = pa.timestamp("us")
TEXT = pa.string()
LONG = pa.int64()
FIELDS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]
HEADER = ",".join(FIELDS)

SCHEMAS = {
    "bronze_trips": {
        "row_id": LONG,
        "feed": TEXT,
        **dict.fromkeys(FIELDS, TEXT),
        "extracted_at": TIME,
    },
    "geocoder_places": {
        "place_id": LONG,
        "region": TEXT,
        "match_rank": pa.int32(),
        "display_address": TEXT,
        "raw": TEXT,
        "latitude": pa.float64(),
        "longitude": pa.float64(),
    },
    "log_events": {
        "event_id": LONG,
        "log_id": TEXT,
        "run_id": LONG,
        "table_name": TEXT,
        "source_file": TEXT,
        "execution_start": TIME,
        "execution_end": TIME,
        "status": TEXT,
        "records_inserted": LONG,
        "error_message": TEXT,
    },
    "stats_requests": {
        "request_id": LONG,
        "requested_at": TIME,
        "region": TEXT,
        "week": pa.int32(),
        "year": pa.int32(),
    },
    "area_requests": {"area_id": LONG, "region": TEXT, "bounding_box": TEXT},
    "landing_files": {
        "file_id": LONG,
        "file_name": TEXT,
        "modified_at": TIME,
        "header": TEXT,
    },
    "landing_lines": {"line_id": LONG, "file_id": LONG, "line_text": TEXT},
}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. The first column defaults to the 1-based row number; the rest default to null."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ],
        schema,
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def bronze(spark: SparkSession, *trips: dict) -> DataFrame:
    return table(spark, "bronze_trips", trips)


def places(spark: SparkSession, *matches: dict) -> DataFrame:
    default_match = {
        "region": "Alder",
        "match_rank": 1,
        "display_address": "Alder, Northland",
    }
    return table(spark, "geocoder_places", matches or [default_match])


def point(lon: float, lat: float) -> str:
    return f"POINT ({lon:.8f} {lat:.8f})"


def trip(time: str | datetime | None = "2024-05-20 08:15:00", **values: object) -> dict:
    return {
        "feed": "cell_phone",
        "region": "Alder",
        "origin_coord": "POINT (7.61 45.01)",
        "destination_coord": "POINT (7.72 45.05)",
        "datetime": time and str(time),
        "datasource": "mast",
        "extracted_at": datetime(2024, 6, 1),
    } | values


def make_log_event(
    log_id: str,
    status: str | None,
    start: datetime,
    end: datetime | None = None,
    **values: object,
) -> dict:
    event = {
        "log_id": log_id,
        "status": status,
        "execution_start": start,
        "execution_end": end,
    }
    return event | {"run_id": 1, "table_name": "gold.weekly_region_stats_fact"} | values


def line(hour: int = 8, region: str = "Alder", datasource: str = "mast") -> str:
    return f"{region},POINT (7.61 45.01),POINT (7.72 45.05),2024-05-20 {hour:02}:15:00,{datasource}"


def write_feed_file(
    path: Path,
    *lines: str,
    header: str | None = HEADER,
    modified: datetime | None = None,
) -> Path:
    """Write a provider feed file, or an empty file if `header` is None."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "" if header is None else "\n".join([header, *lines]) + "\n", encoding="utf-8"
    )
    if modified:
        mtime = modified.replace(tzinfo=UTC).timestamp()
        os.utime(path, (mtime, mtime))
    return path


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def km(start: tuple[float, float], end: tuple[float, float]) -> float:
    """Return the great-circle distance in km between two (lon, lat) points, computed from the chord length."""

    def to_unit_vector(lon: float, lat: float) -> tuple[float, float, float]:
        lon, lat = math.radians(lon), math.radians(lat)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(*start), to_unit_vector(*end)) / 2))
    )
