"""Register warehouse directories as external tables for SQL users."""

import json

from pyspark.sql import SparkSession

from tripflow.warehouse.schemas import INGESTION_LOGS, LOG_EVENTS, TableSpec

_INGESTION_LOGS_SQL = """
    SELECT log_id, step.*, step.execution_end - step.execution_start AS execution_time_seconds
    FROM (
        SELECT log_id,
               max_by(struct(run_id, table_name, source_file, execution_start, execution_end,
                             status, records_inserted, error_message), event_id) AS step
        FROM {events}
        GROUP BY log_id
    )
"""


class Catalog:
    """Registers tables in one database per layer. A `prefix` such as `test_` lets warehouses share a catalog."""

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self._spark = spark
        self._root = root
        self.prefix = prefix

    def name_of(self, table_name: str) -> str:
        return self.prefix + table_name

    def register(self, spec: TableSpec, location: str) -> None:
        """Create an external table at `location` if it does not exist, and discover its existing data."""
        name = self.name_of(spec.name)
        if not self._spark.catalog.tableExists(name):
            self._create(spec, location)
        elif (registered_location := self._location_of(name)) != _normalise_location(
            location
        ):
            raise ValueError(
                f"{name} is already defined over {registered_location}; choose another catalog prefix"
            )
        self.sync(spec)

    def register_ingestion_logs(self) -> None:
        """Create a view of the latest row per step over the registered log events table."""
        query = _INGESTION_LOGS_SQL.format(events=self.name_of(LOG_EVENTS.name))
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.name_of(INGESTION_LOGS)} AS {query}"
        )

    def sync(self, spec: TableSpec) -> None:
        """Refresh the catalog's file and partition metadata for a registered table."""
        name = self.name_of(spec.name)
        if not self._spark.catalog.tableExists(name):
            return
        if spec.partition_by:
            self._spark.catalog.recoverPartitions(name)
        else:
            self._spark.catalog.refreshTable(name)

    def _create(self, spec: TableSpec, location: str) -> None:
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name_of(spec.layer)} LOCATION {{folder}}",
            folder=f"{self._root}/{spec.layer}",
        )
        partition_clause = (
            f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name_of(spec.name)} ({spec.columns}) "
            f"USING parquet {partition_clause} LOCATION {{folder}}",
            folder=location,
        )

    def _location_of(self, name: str) -> str:
        (description,) = self._spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()
        return _normalise_location(json.loads(description[0])["location"])


def _normalise_location(location: str) -> str:
    """Normalise a URI for comparison, since Spark uses both `file:/a` and `file:///a` for the same directory."""
    return location.replace(":///", ":/", 1)
