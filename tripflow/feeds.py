"""Trip provider feeds and their shared input schema."""

from dataclasses import dataclass

# Source file columns in their default order. Only the last is optional.
TRIP_FIELDS = ("region", "origin_coord", "destination_coord", "datetime", "datasource")
REQUIRED_FIELDS = TRIP_FIELDS[:4]


@dataclass(frozen=True)
class Feed:
    """A provider's data feed. Source files are matched to feeds by exact file name."""

    name: str
    file_name: str

    @property
    def table_name(self) -> str:
        return f"bronze.{self.name}_data"


# The three provider feeds and their expected file names.
CELL_PHONE = Feed("cell_phone", "cell_phone_trips.csv")
CAR_NAVIGATION = Feed("car_navigation", "navigation_trips.csv")
APP_USAGE = Feed("app_usage", "app_logs.csv")

# Priority order, most trusted first: when several feeds report a trip, the first listed takes precedence.
FEEDS = (CELL_PHONE, CAR_NAVIGATION, APP_USAGE)
FEED_BY_NAME = {feed.name: feed for feed in FEEDS}
FEED_BY_FILE_NAME = {feed.file_name: feed for feed in FEEDS}
