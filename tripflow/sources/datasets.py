"""Read input tables stored as `<data_dir>/<name>.parquet` and build small in-memory tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

INPUT_SCHEMAS = {
    # Raw trips from all feeds. `row_id` is unique and defines the row order within a delivery.
    "bronze_trips": "row_id bigint, feed string, region string, origin_coord string, destination_coord string, "
    "datetime string, datasource string, extracted_at timestamp_ntz",
    # Geocoder matches for region names. Rank 1 is the best match, and `raw` is the JSON response.
    "geocoder_places": "place_id bigint, region string, match_rank int, display_address string, raw string, "
    "latitude double, longitude double",
    # Step start and end events from the run log.
    "log_events": "event_id bigint, log_id string, run_id bigint, table_name string, source_file string, "
    "execution_start timestamp_ntz, execution_end timestamp_ntz, status string, records_inserted bigint, "
    "error_message string",
    # Raw, unvalidated client requests.
    "stats_requests": "request_id bigint, requested_at timestamp_ntz, region string, week int, year int",
    "area_requests": "area_id bigint, region string, bounding_box string",
    # An inventory of delivered files and their data lines, excluding headers.
    "landing_files": "file_id bigint, file_name string, modified_at timestamp_ntz, header string",
    "landing_lines": "line_id bigint, file_id bigint, line_text string",
}

_UNLIMITED_FILE_AGE = f"{2**62}ms"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_trips")


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocoder_places")


def read_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_events")


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create the reader used by all file streams, with no file age limit.

    By default, Spark ignores files more than a week older than the newest file seen.
    """
    return spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream an input table from Parquet files arriving in `input_dir` or its subdirectories."""
    return create_file_stream_reader(spark, INPUT_SCHEMAS[name]).parquet(
        input_dir, recursiveFileLookup=True
    )


def to_arrow_table(records: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame of metadata such as file names, using Arrow to avoid triggering a Spark job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(to_arrow_table(records, struct_type), struct_type)
