"""Map the fields of a delivered file to bronze columns, by position or by name."""

from collections.abc import Callable
from dataclasses import dataclass

from tripflow.feeds import REQUIRED_FIELDS, TRIP_FIELDS, Feed
from tripflow.sources.landing import BadHeader
from tripflow.warehouse.schemas import BRONZE, BRONZE_BY_NAME, LINEAGE_SCHEMA, TableSpec

# Column names reserved by the loader. A provider column with a conflicting name is stored as `provider_<name>`.
_LINEAGE_COLUMNS = [column.split()[0] for column in LINEAGE_SCHEMA.split(",")]
_LOADER_COLUMNS = {*_LINEAGE_COLUMNS, "", "feed", "overlong_line", "target"}


@dataclass(frozen=True)
class Binding:
    """Map a feed to its target table and a file header to column names. An invalid header raises an error.

    `multi_line` allows line breaks in quoted fields, but each file must then be read by a single task.
    """

    table_for: Callable[[Feed], TableSpec]
    columns_for: Callable[[tuple[str, ...]], tuple[str, ...]]
    multi_line: bool = False


def _columns_by_position(header: tuple[str, ...]) -> tuple[str, ...]:
    if len(header) != len(TRIP_FIELDS):
        raise BadHeader(
            f"expected {len(TRIP_FIELDS)} columns, but the header has {len(header)}"
        )
    return TRIP_FIELDS


def _columns_by_name(header: tuple[str, ...]) -> tuple[str, ...]:
    columns = tuple(
        f"provider_{name}" if name in _LOADER_COLUMNS else name for name in header
    )
    if missing := [name for name in REQUIRED_FIELDS if name not in columns]:
        raise BadHeader(f"the header lacks {', '.join(missing)}")
    if len(set(columns)) < len(columns):
        raise BadHeader("the header names a column twice")
    return columns


# Load five fields in the standard order into the feed's own table, ignoring the header names.
BY_POSITION = Binding(BRONZE.__getitem__, _columns_by_position)

# Load fields by header name, in any order, into a shared table whose schema evolves to include new columns.
BY_NAME = Binding(lambda feed: BRONZE_BY_NAME, _columns_by_name)
