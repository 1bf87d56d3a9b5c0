"""A full set of small tables covering the edge cases missing from the sample tables.

All data is synthetic, including the deliberately corrupted values.
"""

import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    FIELDS,
    HEADER,
    SCHEMAS,
    make_arrow_table,
    make_log_event,
    line,
    point,
    trip,
)

FEEDS = ["cell_phone", "car_navigation", "app_usage"]
LOAD_TIMES = [
    datetime(2024, 3, 31, 2, 30, 0, 250),
    datetime(2024, 9, 30),
    datetime(2024, 10, 1),
    datetime(2025, 1, 9),
]
# The antimeridian, the North Pole, the intersection of the equator and prime meridian, and a typical location.
REGION_CENTRES = {
    "Dateline": (180, -16),
    "Pole": (20, 89.999),
    "Crossing": (0, 0),
    "Alder": (7.65, 45),
}
# Both DST transitions, year boundaries, and a month boundary that follows a leap day.
EDGE_CASE_TIMES = [
    datetime(2024, 3, 31, 2),
    datetime(2024, 10, 27, 2, 30),
    datetime(2025, 1, 1),
    datetime(2024, 1, 1, 0, 20),
    datetime(2024, 3, 1),
]
EDGE_CASE_POINT_STRINGS = [
    None,
    "",
    "?",
    "POINT (0 0)",
    "POINT (-0.0 0.0)",
    "POINT (200.5 95)",
    "POINT (7.6 45.0)\n",
    "POINT (1e1 2)",
    "POINT (٧ 45)",
    " point( 7,61,  45,01 ) ",
    "POINT(7.6 45)",
    "POINT (180 90)",
    "POINT (-180 -90)",
    "POINT (0.0005 -0.00000004)",
    "POINT (11.25 45)",
]
EDGE_CASE_TIME_STRINGS = [
    None,
    "",
    "2024",
    "2024-02-30 10:00:00",
    "2024-05-20 24:00:00",
    "2024-05-20 23:59:60",
    "2024-05-20 08:15:00Z",
    "2024-05-20 08:15:00\n",
    "0000-01-01 00:00:00",
    "2024-05-20T08:15:00",
    "1969-12-31 23:59:59",
    "31.03.2024 02:30:00",
    "31.04.2024 02:30:00",
    "1711852200",
]


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    files, lines = _landing()
    tables = {
        "bronze_trips": rng.sample(trips := list(_trips(rng)), len(trips)),
        "geocoder_places": _generate_places(),
        "log_events": _generate_events(rng),
        "stats_requests": _requests(rng),
        "area_requests": _generate_areas(rng),
        "landing_files": files,
        "landing_lines": lines,
    }
    return _write(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(SCHEMAS, ()))


def _write(output_dir: Path, tables: dict) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_point_near(rng: random.Random, region: str, stddev: float) -> str:
    lon, lat = REGION_CENTRES[region]
    lon += rng.uniform(-180, 180) if region == "Pole" else rng.gauss(0, stddev)
    lat += rng.gauss(0, stddev)
    return point((lon + 180) % 360 - 180, min(lat, 180 - lat))


def _trips(rng: random.Random) -> Iterator[dict]:
    def make_bronze_trip(time: object, **overrides: object) -> dict:
        metadata = {"feed": rng.choice(FEEDS), "extracted_at": rng.choice(LOAD_TIMES)}
        return trip(
            time,
            **metadata
            | {"datasource": rng.choice(["mast", "Mast", "", None])}
            | overrides,
        )

    def make_trip_in_region(region: str, time: datetime, stddev: float) -> dict:
        coords = {
            f"{endpoint}_coord": _random_point_near(rng, region, stddev)
            for endpoint in ("origin", "destination")
        }
        return make_bronze_trip(time, region=region, **coords)

    for region in REGION_CENTRES:
        for _ in range(150):
            yield make_trip_in_region(
                region,
                rng.choice(EDGE_CASE_TIMES) + timedelta(seconds=rng.randint(-900, 900)),
                0.001,
            )
        for _ in range(150):
            monday = datetime(2024, 11, 4, 8) + timedelta(
                weeks=rng.randrange(12), minutes=rng.randrange(90)
            )
            yield make_trip_in_region(region, monday, rng.choice([0.002, 0.02]))
    for step in range(40):
        coords = {
            "origin_coord": point(3 + step * 0.011, 10),
            "destination_coord": point(3.011 + step * 0.011, 10),
        }
        yield from (
            make_bronze_trip(
                EDGE_CASE_TIMES[0] + timedelta(days=day), region="Ribbon", **coords
            )
            for day in (step, 70)
        )
        yield make_bronze_trip(
            EDGE_CASE_TIMES[2] + timedelta(seconds=120 * step),
            region="Chain",
            feed=FEEDS[step % 2],
        )
    for text in EDGE_CASE_POINT_STRINGS:
        yield from (
            make_bronze_trip(
                EDGE_CASE_TIMES[0], region="Broken", feed=feed, origin_coord=text
            )
            for feed in FEEDS
        )
        yield make_bronze_trip(
            EDGE_CASE_TIMES[1],
            destination_coord=text,
            extracted_at=datetime(2024, 1, 2),
        )
    for text in EDGE_CASE_TIME_STRINGS:
        yield make_bronze_trip(text, feed="car_navigation", region="Broken")
    for region in [
        None,
        "",
        " ",
        "alder",
        " Áldér  ",
        "Álder",
        "😀",
        "～",
        "x" * 5000,
    ]:
        yield from (
            make_bronze_trip(
                EDGE_CASE_TIMES[3],
                region=region,
                origin_coord=_random_point_near(rng, "Alder", 0.1),
            )
            for _ in range(6)
        )
    yield make_bronze_trip(EDGE_CASE_TIMES[4], feed="ferry", region="Harbour")
    yield make_bronze_trip(
        EDGE_CASE_TIMES[4],
        region="Tiny",
        feed="cell_phone",
        origin_coord="POINT (0.0005 -0.00000004)",
    )
    yield from [trip(region="Lonely")] * 3
    yield from [trip(**dict.fromkeys(FIELDS))] * 3
    # Data skew: a single duplicate group accounts for a third of all rows.
    yield from (make_bronze_trip(EDGE_CASE_TIMES[1]) for _ in range(750))


def _generate_places() -> Iterator[dict]:
    responses = {
        "Dateline": '{"address": {"country": "Fi\\u0135i \\"East\\""}}',
        "Pole": '{"address": {"country": "Cut"}',
        "Crossing": '{"address": {"country": 7}}',
        "Alder": '{"address": {"country": "Trailing"}} x',
        "Ribbon": "{'address': {'country': 'Quoted'}}",
        "Chain": '{"address": {"country": ""}}',
        "Broken": '[{"address": {"country": "Listed"}}]',
    }
    addresses = ["Town,  Land ", "Town,", None, "Solo", "Town,\tTab"]
    for i, (region, raw) in enumerate(responses.items()):
        lon, lat = REGION_CENTRES.get(region, (3.1, 10))
        match = {
            "region": region,
            "raw": raw,
            "display_address": addresses[i % len(addresses)],
        }
        yield match | {
            "match_rank": None,
            "raw": None,
            "longitude": lon - 0.01,
            "latitude": lat - 0.01,
        }
        yield match | {
            "match_rank": 2,
            "longitude": 0.01 - lon,
            "latitude": lat if i % 3 else 91,
        }
        yield match | {
            "match_rank": 2,
            "raw": "{}",
            "longitude": lon - 0.01,
            "latitude": lat - 0.01,
        }
        yield match | {"match_rank": 3, "longitude": 0.001 - lon, "latitude": lat}
    yield {
        "region": "Lonely",
        "match_rank": 1,
        "longitude": float("nan"),
        "latitude": 45,
    }


def _generate_events(rng: random.Random) -> list[dict]:
    events = []
    for i in range(900):
        start = EDGE_CASE_TIMES[0] + timedelta(
            hours=rng.randrange(-200, 200) * rng.choice([1, 24])
        )
        step = {
            "run_id": i // 7,
            "table_name": rng.choice(
                ["silver.trips_events"] * 8 + ["gold.events_fact"]
            ),
            "source_file": rng.choice([None, "a.csv"]),
        }
        end_statuses = rng.choices(
            ["success", "fail", None, "FAIL"],
            [12, 7, 1, 1],
            k=rng.choice([0, 1, 1, 1, 2]),
        )
        if rng.random() < 0.9:
            events.append(make_log_event(f"step-{i}", "processing", start, **step))
        for status in end_statuses:
            seconds = rng.choice(
                [None, -5, 0, 1800, 1800.000001, *[10, 10.5, 30, 31.5] * 4]
            )
            outcome = {
                "records_inserted": rng.choice([None, 0, 500]),
                "error_message": rng.choice(
                    [None, "", f"disk {i} full\nline 2", "timeout"]
                ),
            }
            end = None if seconds is None else start + timedelta(seconds=seconds)
            events.append(
                make_log_event(f"step-{i}", status, start, end, **step, **outcome)
            )
    events_with_ids = [
        row | {"event_id": event_id} for event_id, row in enumerate(events)
    ]
    return (
        rng.sample(events_with_ids, len(events_with_ids))
        + events_with_ids[::9]
        + [events_with_ids[5]] * 800
    )


def _requests(rng: random.Random) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "requested_at": rng.choice(LOAD_TIMES)
            - timedelta(microseconds=rng.randrange(2)),
            "region": rng.choice(
                [*REGION_CENTRES, "Alder", "Alder", "Harbour", "", "Nowhere", None]
            ),
            "week": rng.choice([1, 9, 13, 43, 43, 43, 99, None]),
            "year": rng.choice([2024, 2024, 2024, 2025, None]),
        }
        for request_id in range(-5, 600)
    ]
    return requests + requests[::7]


def _generate_areas(rng: random.Random) -> Iterator[dict]:
    for region in ["Alder"] * 40 + ["Crossing"] * 20 + ["Pole"] * 2:
        lon, lat = REGION_CENTRES[region]
        (south, north), (west, east) = (
            sorted(centre + rng.gauss(0, 0.01) for _ in "ab") for centre in (lat, lon)
        )
        yield {
            "region": region,
            "bounding_box": f"{south:.3f}, {west:.3f} ,{north:.3f},{east:.3f}",
        }
    for bbox in [
        None,
        "",
        "1,2,3",
        "2,1,1,2",
        "1,1,2,2,",
        "None,None,None,None",
        "-90,-180,90,180",
    ]:
        yield from (
            {"region": region, "bounding_box": bbox}
            for region in ("Dateline", "Nowhere", None)
        )
    yield from [{"region": "Alder", "bounding_box": "45.01,7.61,45.01,7.61"}] * 50


def _landing() -> tuple[list[dict], list[dict]]:
    headers = [
        HEADER,
        HEADER,
        None,
        '" Region ","origin_coord",DESTINATION_COORD,datetime,datasource',
        'a,"b,c","d""e",f,g',
        HEADER + ",party_size,layer",
        HEADER + ",region",
        "datetime,region,destination_coord,origin_coord",
    ]
    csv_lines = [
        line(),
        line(9, '"Alder, East"', '"say ""hi"", twice"'),
        line(10, " Alder ", "0042"),
        line(11, "#N/A", '"NULL"'),
        line(12, datasource="back\\"),
        line(13, datasource='"back\\"'),
        line(14, datasource='""""'),
        line(15, datasource='" "'),
        line() + ",",
        line() + ',""',
        line() + ",2,x",
        line() + ",2,x,y",
        HEADER,
        "Alder",
        ",,,,",
        '""',
        "",
        "   ",
    ]
    names = ["cell_phone_trips.csv", "app_logs.csv", "APP_LOGS.csv"]
    mtimes = [
        datetime(2025, 1, 30),
        datetime(2025, 1, 30),
        datetime(2025, 1, 28),
        datetime(2025, 1, 29, 23, 59, 59),
    ]
    files = [
        {
            "file_id": 9 + 10 * i + j,
            "file_name": name,
            "header": header,
            "modified_at": mtimes[j % 4],
        }
        for i, name in enumerate(names)
        for j, header in enumerate(headers)
    ]
    file_ids = [file["file_id"] for file in files] + [777]
    return files, [
        {"file_id": file_id, "line_text": text}
        for text in csv_lines
        for file_id in file_ids
    ]
