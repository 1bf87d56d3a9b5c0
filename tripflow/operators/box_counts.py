"""Count the points in many overlapping bounding boxes without materialising point-box pairs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.boxes import BOUNDS, box_contains
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordered import with_running_total
from tripflow.session import ROWS_PER_TASK, Threshold
from tripflow.sources.scratch import Snapshot, snapshot

MAX_DIRECT_BOXES = Threshold("spark.tripflow.directBoxes", 32)

# At equal coordinates, lower edges sort before points and upper edges after, so bounds are inclusive.
_LOWER_EDGE, _POINT, _UPPER_EDGE = -1, 0, 1


class BoxCounter:
    """Range-count requests (a `box` and its `keys`), prepared once and reusable across point datasets.

    Duplicate requests are computed once. Keys with few boxes test each point directly, which avoids
    shuffling the points. Keys with many boxes use a sweep-line algorithm, whose cost per point is
    logarithmic in the number of boxes.
    """

    def __init__(self, requests: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        requests = requests.select("*", "box.*")
        # Checkpoint to keep the generated ids stable.
        distinct_boxes = requests.select(*keys, *BOUNDS).distinct()
        self._boxes = snapshot(
            distinct_boxes.withColumn("box_id", F.monotonically_increasing_id())
        )
        self._requests = lookup_join(requests, self._boxes, [*keys, *BOUNDS]).drop(
            *BOUNDS
        )
        needs_sweep = F.col("count") > MAX_DIRECT_BOXES.of(requests.sparkSession)
        self._swept_keys = snapshot(
            self._boxes.rows.groupBy(*keys).count().filter(needs_sweep),
            most=F.max("count"),
        )

    def count(self, points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return one row per request and `by` group, with `points` counting the same-key points inside its box.

        Zero counts are omitted. The input may be read several times. Besides `point`, it should have a column
        that distinguishes duplicate points, so that a hot key's rows can be salted across tasks.
        """
        if self._swept_keys.count:
            keys, group_keys = self._keys, [*self._keys, *by]
            sweep_points = lookup_join(points, self._swept_keys, keys, "left_semi")
            corner_counts = self._swept_keys.rows.select(
                *keys, (4 * F.col("count")).alias("corners")
            )
            group_counts = lookup_join(
                sweep_points.groupBy(*group_keys).count(), corner_counts, keys
            )
            row_count = F.col("count") + F.col("corners")
            group_sizes = snapshot(
                group_counts, most=F.max(row_count), total=F.sum(row_count)
            )
            max_rows, total_rows = (
                group_sizes.metrics[name] or 0 for name in ("most", "total")
            )
            boxes = lookup_join(self._boxes.rows, group_sizes, keys)
            sweep_terms = _sweep_line_terms(
                sweep_points,
                boxes,
                group_keys,
                self._swept_keys.metrics["most"],
                max_rows,
                total_rows,
            )
            direct_terms = self._tested(
                points,
                lookup_join(self._boxes.rows, self._swept_keys, keys, "left_anti"),
            )
            terms = direct_terms.select("box_id", *by, "term").unionByName(
                sweep_terms.select("box_id", *by, "term")
            )
        else:
            terms = self._tested(points, self._boxes)
        counts = (
            terms.groupBy("box_id", *by)
            .agg(F.sum("term").alias("points"))
            .filter(F.col("points") > 0)
        )
        return lookup_join(self._requests, counts, ["box_id"]).drop("box_id")

    def _tested(self, points: DataFrame, boxes: DataFrame | Snapshot) -> DataFrame:
        contained_points = lookup_join(points, boxes, self._keys).filter(
            box_contains(F.struct(*BOUNDS), "point")
        )
        return contained_points.withColumn("term", F.lit(1))


def _sweep_line_terms(
    points: DataFrame,
    boxes: DataFrame,
    keys: Sequence[str],
    max_boxes: int,
    max_rows: int,
    total_rows: int,
) -> DataFrame:
    """Return an inclusion-exclusion `term` per box corner: the signed count of the points south-west of it.

    A west-to-east sweep numbers the box sides and labels each point with the number of sides before it.
    A point is west of side `s` if its number is less than `s`, i.e. if the point has a 0 and the side a 1
    at their highest differing bit. Points are assigned to one strip per 0 bit and sides to one strip per
    1 bit, so they share a strip if and only if the point is west of the side. A south-to-north sweep
    within each strip then counts the points below each corner.

    Rows are exploded into strips after the shuffle, so adaptive query execution cannot see the growth. The task
    count is therefore derived from `total_rows`, the number of points and corners across all keys. `max_rows` is
    the maximum for a single key.
    """
    spark = points.sparkSession
    num_bits = (2 * max_boxes).bit_length()
    rows_per_task = ROWS_PER_TASK.of(spark) / num_bits
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_rows / rows_per_task)
    )
    weighted_points = points.groupBy(*keys, "point.lon", "point.lat").agg(
        F.count("*").alias("weight")
    )
    sides = boxes.select(
        *keys, "box_id", "min_lat", "max_lat", F.inline(_edges("lon", "side"))
    )
    lon_events = weighted_points.unionByName(sides, allowMissingColumns=True).fillna(
        {"weight": 0, "side": _POINT}
    )
    is_side = F.abs("side")
    numbered = with_running_total(
        lon_events,
        keys,
        ["lon", "side", "lat", "box_id"],
        is_side,
        "number",
        max_rows,
        num_tasks,
    )

    bit_positions = F.lit(list(range(num_bits)))
    strip_rows = (
        numbered.withColumn("bit", F.explode(bit_positions))
        .filter(F.bit_get("number", "bit") == is_side)
        .withColumn("strip", F.expr("shiftright(number, bit + 1)"))
    )
    point_event = F.array(F.struct("lat", F.lit(_POINT).alias("corner")))
    row_events = F.when(F.isnull("box_id"), point_event).otherwise(
        _edges("lat", "corner")
    )
    lat_events = strip_rows.select(
        *keys,
        "bit",
        "strip",
        "number",
        "box_id",
        "side",
        "weight",
        F.inline(row_events),
    )
    strip_keys = [*keys, "bit", "strip"]
    # Keep a key's strips in the same partition unless they exceed the per-task row limit.
    order_cols = ["lat", "corner", "number"]
    strip_tasks = num_tasks if max_rows > rows_per_task else None
    running_totals = with_running_total(
        lat_events,
        strip_keys,
        order_cols,
        F.col("weight"),
        "below",
        max_rows,
        strip_tasks,
    )
    return running_totals.filter(F.isnotnull("box_id")).withColumn(
        "term", F.col("side") * F.col("corner") * F.col("below")
    )


def _edges(axis: str, sign_field: str) -> Column:
    bounds = (("min", _LOWER_EDGE), ("max", _UPPER_EDGE))
    return F.array(
        *(
            F.struct(
                F.col(f"{bound}_{axis}").alias(axis), F.lit(sign).alias(sign_field)
            )
            for bound, sign in bounds
        )
    )
