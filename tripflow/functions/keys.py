"""Deduplication keys and feed priority for trip records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.feeds import FEEDS
from tripflow.functions import ColumnOrName, as_column
from tripflow.functions.documents import to_json_document
from tripflow.functions.times import format_hour

PREFIX_CELL_LENGTH = 10


def prefix_cell(point_wkt: ColumnOrName) -> Column:
    """Return the warehouse's coarse cell key: `POINT (` plus three characters of longitude. Latitude is ignored."""
    return F.substring(point_wkt, 1, PREFIX_CELL_LENGTH)


def similarity_key(
    region: ColumnOrName = "region",
    origin_wkt: ColumnOrName = "origin_coord",
    destination_wkt: ColumnOrName = "destination_coord",
    departure_time: ColumnOrName = "departure_time",
) -> Column:
    """Hash a trip's region, coarse origin and destination cells, and departure hour into a deduplication key."""
    return F.md5(
        F.concat(
            region,
            prefix_cell(origin_wkt),
            prefix_cell(destination_wkt),
            format_hour(departure_time),
        )
    )


def trip_id(key: ColumnOrName) -> Column:
    """Format a similarity key as a UUID, keeping IDs deterministic across task retries and rebuilds."""
    uuid_segments = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return F.concat_ws(
        "-", *(F.substring(key, start, length) for start, length in uuid_segments)
    )


def content_digest(*cols: ColumnOrName) -> Column:
    """Compute a null-safe SHA-256 digest of the columns as a fixed 32-byte key for shuffles and stored state."""
    return F.unhex(F.sha2(to_json_document(*cols), 256))


def feed_rank(feed: ColumnOrName) -> Column:
    """Return a feed's priority rank, with 0 for the most trusted. Unknown feeds rank last."""
    feed = as_column(feed)
    return F.coalesce(
        *(F.when(feed == known.name, rank) for rank, known in enumerate(FEEDS)),
        F.lit(len(FEEDS))
    )
