"""Region history as a slowly changing dimension (SCD Type 2), so that past reports can be reproduced."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.boxes import BOUNDS, aggregate_outer_bound
from tripflow.operators.regions import region_bounding_boxes
from tripflow.warehouse.schemas import TableSpec

REGION_HISTORY = TableSpec(
    "gold.geolocation_history",
    "region string, version int, min_lat double, min_lon double, max_lat double, max_lon double, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    key=("region", "version"),
)


def build_region_history(bronze: DataFrame) -> DataFrame:
    """Return one version of a region per load that expanded its bounding box, valid until the next version.

    Rows are pre-aggregated to one box per region and load, so the windows run over loads rather than trips.
    """
    load_boxes = region_bounding_boxes(bronze, "extracted_at").filter(
        F.isnotnull("min_lat")
    )
    load_window = Window.partitionBy("region").orderBy("extracted_at")
    cumulative_boxes = load_boxes.withColumns(
        {name: aggregate_outer_bound(name).over(load_window) for name in BOUNDS}
    )
    # Cumulative boxes only expand, so a superseded box never recurs and each distinct box is one version.
    versions = cumulative_boxes.groupBy("region", *BOUNDS).agg(
        F.min("extracted_at").alias("valid_from")
    )
    version_window = Window.partitionBy("region").orderBy("valid_from")
    return versions.select(
        "region",
        F.row_number().over(version_window).alias("version"),
        *BOUNDS,
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
    ).withColumn("is_current", F.isnull("valid_to"))
