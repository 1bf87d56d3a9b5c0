"""Names, schemas and partitioning of the warehouse tables."""

from dataclasses import dataclass, replace

from tripflow.feeds import FEEDS, TRIP_FIELDS
from tripflow.functions.boxes import BOUNDS
from tripflow.operators.steps import FAIL, PROCESSING, SUCCESS


@dataclass(frozen=True)
class TableSpec:
    """The definition of a table named `<layer>.<name>`. `key` is its primary key: non-null and unique.

    The partition column comes last, matching the order in which Spark reads it. An `evolving` table also exposes
    any additional columns found in its files. `other_keys` are additional unique keys, `checks` are SQL constraints
    that must not be false for any row, and files are `sorted_by` the columns that readers filter on.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    evolving: bool = False
    other_keys: tuple[tuple[str, ...], ...] = ()
    checks: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    @property
    def keys(self) -> list[tuple[str, ...]]:
        return [key for key in (self.key, *self.other_keys) if key]

    @property
    def layer(self) -> str:
        return self.name.partition(".")[0]


_TRIP_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in TRIP_FIELDS)
_BOUNDS_SCHEMA = ", ".join(f"{name} double" for name in BOUNDS)
_GOLD_AUDIT_SCHEMA = (
    "inserted_at timestamp_ntz, last_updated timestamp_ntz, layer string"
)

# `row_id` is unique across the warehouse. Ordering by `input_offset`, then `row_id`, gives a run's input order.
LINEAGE_SCHEMA = (
    "extracted_at timestamp_ntz, inserted_at timestamp_ntz, layer string, source_file string, "
    "input_offset bigint, row_id bigint, load_id string"
)

BRONZE = {
    feed: TableSpec(
        feed.table_name,
        f"{_TRIP_FIELDS_SCHEMA}, {LINEAGE_SCHEMA}",
        partition_by="load_id",
    )
    for feed in FEEDS
}

BRONZE_BY_NAME = TableSpec(
    "bronze.trips_by_name",
    f"feed string, {_TRIP_FIELDS_SCHEMA}, {LINEAGE_SCHEMA}",
    partition_by="load_id",
    evolving=True,
)

OVERLONG_LINES = TableSpec(
    "bronze.overlong_lines",
    f"feed string, overlong_line string, {LINEAGE_SCHEMA}",
    partition_by="load_id",
)

# `write_no` is this table's load sequence number, which the gold tables use to detect new trips.
SILVER_TRIPS = TableSpec(
    "silver.trips_events",
    "trip_id string, region string, origin_geohash string, destination_geohash string, "
    "departure_time timestamp_ntz, datasource string, similarity_key string, inserted_at timestamp_ntz, "
    "layer string, feed string, extracted_at timestamp_ntz, load_id string, row_id bigint, "
    "write_no bigint, departure_month date",
    key=("similarity_key",),
    other_keys=(("trip_id",),),
    partition_by="departure_month",
)

REJECTED_TRIPS = TableSpec(
    "silver.rejected_trips",
    f"row_id bigint, feed string, extracted_at timestamp_ntz, {_TRIP_FIELDS_SCHEMA}, reason string, load_id string, "
    "load_month date",
    key=("feed", "extracted_at", "load_id", "row_id"),
    partition_by="load_month",
)

# Rejected rows that were repaired, with their corrected values. They no longer count as quarantined.
RELEASED_ROWS = replace(REJECTED_TRIPS, name="silver.released_rows")

# Exact journey origins, which silver's geohashes are too coarse to give. `journey` hashes the identifying fields.
JOURNEY_ORIGINS = TableSpec(
    "silver.journey_origins",
    "journey binary, region string, lat double, lon double, week_start date, departure_month date",
    key=("journey",),
    partition_by="departure_month",
    sorted_by=("region", "lat"),
)

TRIP_FACT = TableSpec(
    "gold.events_fact",
    f"trip_id string, origin_geohash string, destination_geohash string, region string, {_GOLD_AUDIT_SCHEMA}, "
    "departure_month date",
    key=("trip_id",),
    partition_by="departure_month",
)

WEEKLY_STATS = TableSpec(
    "gold.weekly_region_stats_fact",
    f"region string, week_number int, avg_trips_daily double, total_trips bigint, {_GOLD_AUDIT_SCHEMA}, year int",
    key=("region", "week_number", "year"),
    partition_by="year",
)

REGION_DIMENSION = TableSpec(
    "gold.geolocation_dim",
    f"region string, country string, region_bounding_box string, {_BOUNDS_SCHEMA}, {_GOLD_AUDIT_SCHEMA}",
    key=("region",),
)

LOG_EVENTS = TableSpec(
    "audit.log_events",
    "event_id bigint, log_id string, run_id bigint, table_name string, source_file string, "
    "execution_start timestamp_ntz, execution_end timestamp_ntz, status string, records_inserted bigint, "
    "error_message string",
    checks=(f"status IN ('{PROCESSING}', '{SUCCESS}', '{FAIL}')",),
)

HIGH_WATER_MARKS = TableSpec(
    "audit.high_water_marks", "consumer string, mark timestamp_ntz"
)

# A single record holding the highest `row_id` assigned to any bronze row.
USED_ROW_IDS = TableSpec("audit.used_row_ids", "last_row_id bigint")

# A view over `LOG_EVENTS` with the latest row for each step.
INGESTION_LOGS = "audit.ingestion_logs"

CORE_TABLES = (
    *BRONZE.values(),
    SILVER_TRIPS,
    TRIP_FACT,
    WEEKLY_STATS,
    REGION_DIMENSION,
)
SUPPORT_TABLES = (OVERLONG_LINES, REJECTED_TRIPS, LOG_EVENTS, HIGH_WATER_MARKS)
