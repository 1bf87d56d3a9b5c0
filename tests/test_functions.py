import csv
import hashlib
import io
import math
import uuid
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import encode_geohash
from tests.rows import km
from tripflow.functions import boxes, csv_text, documents, keys, points, times
from tripflow.functions.geohash import cell_centre, point_to_cell, cell_to_geohash
from tripflow.sources.datasets import create_local_dataframe

few_examples = settings(max_examples=8, deadline=None, database=None)
positions = st.tuples(
    st.floats(-180, 180, allow_subnormal=False),
    st.floats(-90, 90, allow_subnormal=False),
)


def evaluate_expression(spark, expression, schema, rows):
    """Evaluate the expression for each row, treating non-tuple values as single-column rows."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_parse_timestamp_rejects_malformed_and_invalid_values(spark):
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01T00:00:00": datetime.min,
        "2023-02-29 10:00:00": None,
        "0000-01-01 00:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:00:00.5": None,
        "2024-01-01 10:00:00\n": None,
        " 2024-01-01 10:00:00": None,
        "2024": None,
        None: None,
    }
    assert evaluate_expression(
        spark, times.parse_timestamp("text"), "text string", expected
    ) == list(expected.values())


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 500)
    expression = F.struct(
        times.format_hour("t"),
        times.hour_start("t"),
        times.epoch_seconds("t"),
        times.format_timestamp("t"),
    )
    assert evaluate_expression(spark, expression, "t timestamp_ntz", [timestamp]) == [
        (
            "2024-03-31 02:00:00",
            datetime(2024, 3, 31, 2),
            1711852200,
            "2024-03-31 02:30:00.000500",
        )
    ]


def test_reporting_week_uses_iso_week_and_calendar_year(spark):
    days = [date(2018, 1, 1), date(2018, 12, 31), date(2020, 12, 31), date(2021, 1, 1)]
    weeks = evaluate_expression(
        spark, F.struct(*times.reporting_week("day").values()), "day date", days
    )
    assert weeks == [(1, 2018), (1, 2018), (53, 2020), (53, 2021)]


def test_parse_point_requires_exact_format(spark):
    expected = {
        "POINT (7.5 -45)": (7.5, -45),
        "POINT (999 0)": (999, 0),
        "POINT(7.5 45)": None,
        "POINT (7. 45)": None,
        "POINT (+7 45)": None,
        "POINT (7 45)\n": None,
    }
    assert evaluate_expression(
        spark, points.parse_point("text"), "text string", expected
    ) == list(expected.values())


def test_similarity_key_and_trip_id(spark):
    row = (
        "Zürich",
        "POINT (7.61 45.0)",
        "POINT (-12.5 3)",
        datetime(2024, 5, 20, 8, 59, 59),
    )
    schema = "region string, a string, b string, t timestamp_ntz"
    key = keys.similarity_key("region", "a", "b", "t")
    digest = hashlib.md5(
        "ZürichPOINT (7.6POINT (-122024-05-20 08:00:00".encode()
    ).hexdigest()
    assert evaluate_expression(spark, key, schema, [row, (None, *row[1:])]) == [
        digest,
        None,
    ]
    assert evaluate_expression(spark, keys.trip_id(key), schema, [row]) == [
        str(uuid.UUID(digest))
    ]


def test_geohash_matches_published_example(spark):
    geohash = cell_to_geohash(point_to_cell(points.make_point("lon", "lat"), 11), 11)
    assert evaluate_expression(
        spark, geohash, "lon double, lat double", [(10.40744, 57.64911)]
    ) == ["u4pruydqqvj"]


@few_examples
@given(st.lists(positions, max_size=50), st.integers(1, 12))
def test_geohash_matches_bisection_and_cell_contains_its_centre(
    spark, coords, precision
):
    below_boundary = math.nextafter(45, 0)
    coords = [
        *coords,
        (180.0, 90.0),
        (-180.0, -90.0),
        (45.0, 45.0),
        (below_boundary, below_boundary),
        (-1e-30, -1e-30),
    ]
    cells_df = create_local_dataframe(spark, coords, "lon double, lat double").select(
        point_to_cell(points.make_point("lon", "lat"), precision).alias("cell")
    )
    result_df = cells_df.select(
        cell_to_geohash("cell", precision),
        point_to_cell(cell_centre("cell", precision), precision) == F.col("cell"),
    )
    assert result_df.collect() == [
        (encode_geohash(coord, precision)[0], True) for coord in coords
    ]


@few_examples
@given(st.lists(st.tuples(positions, positions), max_size=50))
def test_distance_matches_great_circle_reference(spark, pairs):
    pairs = [*pairs, ((10.0, 20.0), (-170.0, -20.0)), ((179.9, 0.0), (-179.9, 0.0))]
    distance = points.distance_km(
        points.make_point("a", "b"), points.make_point("c", "d")
    )
    actual = evaluate_expression(
        spark,
        distance,
        "a double, b double, c double, d double",
        [a + b for a, b in pairs],
    )
    assert actual == pytest.approx([km(a, b) for a, b in pairs], abs=1e-3)


def test_destination_point_inverts_bearing_and_distance(spark):
    rows = [
        (7.0, 45.0, 7.3, 44.8),
        (179.9, -16.0, -179.8, -16.2),
        (20.0, 89.9, -150.0, 89.8),
    ]
    start = points.make_point("a", "b")
    end = points.make_point("c", "d")
    destination = points.destination_point(
        start, points.bearing(start, end), points.distance_km(start, end)
    )
    actual = evaluate_expression(
        spark, destination, "a double, b double, c double, d double", rows
    )
    assert np.allclose(actual, [row[2:] for row in rows])


@few_examples
@given(st.lists(st.decimals(-1000, 1000, places=12).map(float), max_size=50))
def test_format_box_uses_shortest_positional_notation(spark, numbers):
    numbers = [*numbers, 0.0005, -4e-8, 100.0, 0.0, 2e23, 0.1 + 0.2, 12.34567890123456]
    schema = ", ".join(f"{name} double" for name in boxes.BOUNDS)
    actual = evaluate_expression(
        spark,
        boxes.format_box(),
        schema,
        [(number, None, 1.0, -2.5) for number in numbers],
    )
    assert actual == [
        f"{np.format_float_positional(number, trim='0')},None,1.0,-2.5"
        for number in numbers
    ]


def test_parse_box_requires_four_ordered_bounds(spark):
    expected = {
        " 1, 2 ,3.5,4": (1, 2, 3.5, 4),
        "1,2,1,2": (1, 2, 1, 2),
        "3,2,1,4": None,
        "1,2,3": None,
        None: None,
    }
    assert evaluate_expression(
        spark, boxes.parse_box("text"), "text string", expected
    ) == list(expected.values())


@few_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ é', max_size=5), min_size=1, max_size=7),
        min_size=1,
        max_size=50,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expression = F.struct(
        csv_text.split_fields(F.col("line")), csv_text.field_count(F.col("line"))
    )
    actual = evaluate_expression(
        spark, expression, "line string", buffer.getvalue().splitlines()
    )
    assert actual == [(record, len(record)) for record in records]


def test_country_is_extracted_only_from_valid_response(spark):
    expected = {
        '{"address": {"country": "Northland"}}': "Northland",
        '{"address": {"country": "Northland"}': None,
        '{"address": {"country": "Northland"}} and more': None,
        '{"address": {"country": ""}}': None,
        '{"address": {"country": 5}}': None,
        '{"address": "Northland"}': None,
        "": None,
    }
    assert evaluate_expression(
        spark, documents.extract_response_country("raw"), "raw string", expected
    ) == list(expected.values())
