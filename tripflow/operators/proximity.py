"""Match trips by departure time, origin and destination without enumerating every pair in dense clusters.

A **bundle** groups trips with the same feed, departure second, and small origin and destination grid cells.
Most bundles hold a single trip, but any number of duplicates or near-duplicates collapse into a few.
Bundles are joined on time slots and tiles. If even the farthest members of two bundles are within range,
the pair is `settled` and resolved from aggregates. Only borderline pairs, which straddle the distance
threshold, are expanded and compared position by position.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.points import (
    KM_PER_DEGREE,
    TRIP_ENDS,
    lon_lat,
    make_point,
    within_km,
)
from tripflow.functions.times import epoch_seconds
from tripflow.operators.components import symmetrise_edges, connected_components
from tripflow.operators.joins import block_join, lookup_join, sparse_join
from tripflow.operators.tiles import proximity_join
from tripflow.sources.scratch import checkpoint, snapshot

_PATCHES_PER_RADIUS = 2
# Wider tiles and slots replicate each bundle less, but produce more candidate pairs.
_TILE_RADII = 6
_SLOT_TOLERANCES = 2
# Spreads are rounded up to this unit so that floating-point error never marks a borderline pair as settled.
_SPREAD_UNIT_KM = 1e-6

_BUNDLE_KEY = ["second", "origin_patch", "destination_patch", "feed", "region"]
_POSITION_KEY = ["feed", "second", *TRIP_ENDS]


@dataclass(frozen=True)
class ProximityRule:
    """Two trips in a region are partners if they depart within `seconds`, and start and end within `km`.

    `same_feed` specifies whether they must come from the same feed or from different feeds.
    """

    seconds: int
    km: float
    same_feed: bool


class TripProximityIndex:
    """Find partners among located trips, which must have a unique `row_id`. Results include `passthrough_cols`."""

    def __init__(
        self, located_df: DataFrame, rule: ProximityRule, *passthrough_cols: str
    ):
        self._rule = rule
        self._columns = ["row_id", *passthrough_cols]
        keys = {"second": epoch_seconds("departure_time")} | {
            f"{end}_patch": _patch(end, rule.km) for end in TRIP_ENDS
        }
        trips = checkpoint(
            located_df.withColumns(keys).select(
                *dict.fromkeys([*self._columns, *_BUNDLE_KEY, *TRIP_ENDS])
            )
        )
        bundles = snapshot(_bundle_trips(trips), widest=F.max("spread"))
        # A bundle's id is the lowest `row_id` of its trips.
        multi_trip_bundles = bundles.rows.filter(F.col("size") > 1).select(
            *_BUNDLE_KEY, F.col("row_id").alias("bundle")
        )
        membership_cols = {
            "bundle": F.coalesce("bundle", "row_id"),
            "shares_bundle": F.isnotnull("bundle"),
        }
        self._trips = sparse_join(
            trips, multi_trip_bundles, _BUNDLE_KEY, "left"
        ).withColumns(membership_cols)
        self._pairs = _find_candidate_bundle_pairs(
            bundles.rows, rule, bundles.metrics["widest"] or 0.0
        )

    def partners(self) -> DataFrame:
        """Return every trip with its number of `partners`.

        Cross-feed rules also add `closest`, the nearest partner in time, or null if there is none. It is a
        struct with the partner's `row_id`, `feed` and `offset` in seconds. Ties go to the lowest `row_id`.
        """
        # In one pass, aggregate a bundle's settled links into a single row and keep one row per borderline link.
        borderline_bundle = F.when(~F.col("settled"), F.col("other.row_id")).alias(
            "other_bundle"
        )
        grouped_links = _symmetrise_pairs(self._pairs).groupBy(
            F.col("own.row_id").alias("bundle"), borderline_bundle
        )
        links = snapshot(
            grouped_links.agg(self._summary().alias("shared")),
            straddling=F.count("other_bundle"),
        )
        partner_count = F.zeroifnull("shared.partners")
        closest = F.col("shared.closest")

        if links.metrics["straddling"]:
            is_settled = F.isnull("other_bundle")
            trip_links = self._opened(
                links.rows.filter(~is_settled).select("bundle", "other_bundle")
            )
            trips = lookup_join(
                self._members(), links.rows.filter(is_settled), ["bundle"], "left"
            ).join(
                trip_links.groupBy("own.row_id").agg(self._summary().alias("single")),
                "row_id",
                "left",
            )
            partner_count = partner_count + F.zeroifnull("single.partners")
            closest = F.least(closest, "single.closest")
        else:
            trips = lookup_join(self._members(), links, ["bundle"], "left")

        if self._rule.same_feed:
            return trips.select(*self._columns, partner_count.alias("partners"))
        return trips.select(
            *self._columns, partner_count.alias("partners"), closest.alias("closest")
        )

    def components(self) -> DataFrame:
        """Return every trip with its connected `component` in the partner graph, or null if it has no partners.

        `shares_bundle` is false only for trips that have no duplicate in their own feed.
        """
        edges = self._pairs.select("earlier.row_id", "later.row_id", "settled").toDF(
            "node", "neighbour", "settled"
        )
        pairs = snapshot(edges, straddling=F.count_if(~F.col("settled")))
        labels = connected_components(pairs.rows.filter("settled")).toDF(
            "bundle", "component"
        )
        trips = sparse_join(
            self._members("shares_bundle"), labels, ["bundle"], "left"
        ).drop("bundle")
        if not pairs.metrics["straddling"]:
            return trips
        trip_links = self._opened(
            symmetrise_edges(pairs.rows.filter(~F.col("settled"))).toDF(
                "bundle", "other_bundle"
            )
        )
        return _merge_components(
            checkpoint(trips),
            trip_links.select("own.row_id", F.col("other.row_id").alias("other_id")),
        )

    def _members(self, *extra_cols: str) -> DataFrame:
        return self._trips.select(*self._columns, "bundle", *extra_cols)

    def _summary(self) -> Column:
        """Aggregate links from `own` to `other` into a partner count and, for cross-feed rules, the closest partner."""
        aggs = [F.sum("other.size").alias("partners")]
        if not self._rule.same_feed:
            offset = F.col("other.second") - F.col("own.second")
            sort_key = F.struct(
                F.abs(offset).alias("apart"),
                "other.row_id",
                "other.feed",
                offset.alias("offset"),
            )
            aggs.append(F.min(sort_key).alias("closest"))
        return F.struct(*aggs)

    def _opened(self, borderline_pairs: DataFrame) -> DataFrame:
        """Expand bundle pairs into links from each trip in `bundle` to its partners in `other_bundle`.

        `own` is a single trip, and `other` represents the `size` exact duplicates at one position.
        """
        borderline_trips = sparse_join(
            self._trips, borderline_pairs.select("bundle").distinct(), ["bundle"]
        )
        members = checkpoint(
            borderline_trips.select("bundle", "row_id", *_POSITION_KEY)
        )
        positions = (
            members.groupBy("bundle", *_POSITION_KEY)
            .agg(F.min("row_id").alias("row_id"), F.count("*").alias("size"))
            .select(
                F.col("bundle").alias("other_bundle"),
                F.struct("row_id", "size", *_POSITION_KEY).alias("other"),
            )
        )
        trips = members.select(
            "bundle", F.struct("row_id", *_POSITION_KEY).alias("own")
        )
        candidates = block_join(
            block_join(trips, borderline_pairs, ["bundle"]).drop("bundle"),
            positions,
            ["other_bundle"],
        )
        return candidates.filter(
            _both_ends_within("own", "other", self._rule.km)
        ).select("own", "other")


def _patch(point_col: str, radius_km: float) -> Column:
    cell_degrees = radius_km / _PATCHES_PER_RADIUS / KM_PER_DEGREE
    lon, lat = lon_lat(point_col)
    return F.shiftleft(F.floor(lat / cell_degrees), 32) + F.floor(lon / cell_degrees)


def _bundle_trips(trips: DataFrame) -> DataFrame:
    """Return each bundle's lowest `row_id`, `size`, origin and destination centres, and `spread` in km.

    The spread is an upper bound on any member's distance from the centre at either end. It is 0 for exact duplicates.
    """
    centres, diagonals = [], []
    for end in TRIP_ENDS:
        (west, east), (south, north) = (
            (F.min(axis), F.max(axis)) for axis in lon_lat(end)
        )
        centres.append(make_point((west + east) / 2, (south + north) / 2).alias(end))
        diagonals.append(F.hypot(east - west, north - south))
    spread = (
        F.ceil(F.greatest(*diagonals) * (KM_PER_DEGREE / 2 / _SPREAD_UNIT_KM))
        * _SPREAD_UNIT_KM
    )
    return trips.groupBy(*_BUNDLE_KEY).agg(
        F.min("row_id").alias("row_id"),
        F.count("*").alias("size"),
        *centres,
        spread.alias("spread"),
    )


def _find_candidate_bundle_pairs(
    bundles: DataFrame, rule: ProximityRule, max_spread_km: float
) -> DataFrame:
    """Return one row, with `earlier` and `later`, for each pair of bundles that may contain partners.

    `settled` is true if all their trip pairs must be partners. A bundle whose own members are partners is
    paired with itself.
    """
    join_keys = ["slot", "region", "feed"] if rule.same_feed else ["slot", "region"]
    slot_seconds = max(_SLOT_TOLERANCES * rule.seconds, 1)
    current_slot, last_slot = (
        F.floor((F.col("second") + offset) / slot_seconds)
        for offset in (0, rule.seconds)
    )
    bundle = F.struct("row_id", "size", "spread", *_POSITION_KEY)
    candidates = proximity_join(
        bundles.withColumn("slot", current_slot).select(
            *join_keys, bundle.alias("later")
        ),
        bundles.withColumn(
            "slot", F.explode(F.sequence(current_slot, last_slot))
        ).select(*join_keys, bundle.alias("earlier")),
        join_keys,
        points={f"later.{end}": f"earlier.{end}" for end in TRIP_ENDS},
        radius_km=rule.km + 2 * max_spread_km,
        tile_km=_TILE_RADII * rule.km,
    )

    gap_seconds = F.col("later.second") - F.col("earlier.second")
    earlier_id = F.col("earlier.row_id")
    later_id = F.col("later.row_id")
    is_ordered = (gap_seconds > 0) | (earlier_id < later_id)
    if rule.same_feed:
        is_eligible = is_ordered | (
            (earlier_id == later_id) & (F.col("earlier.size") > 1)
        )
    else:
        is_eligible = is_ordered & (F.col("earlier.feed") != F.col("later.feed"))
    margin_km = F.col("earlier.spread") + F.col("later.spread")
    may_be_near = _both_ends_within("earlier", "later", rule.km + margin_km)
    is_settled = (margin_km == 0) | _both_ends_within(
        "earlier", "later", rule.km - margin_km
    )
    nearby_pairs = candidates.filter(
        gap_seconds.between(0, rule.seconds) & is_eligible & may_be_near
    )
    return nearby_pairs.select("earlier", "later", is_settled.alias("settled"))


def _both_ends_within(
    left_col: str, right_col: str, radius_km: Column | float
) -> Column:
    origins_near, destinations_near = (
        within_km(f"{left_col}.{end}", f"{right_col}.{end}", radius_km)
        for end in TRIP_ENDS
    )
    return origins_near & destinations_near


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions as `own` and `other`. Self-pairs appear once and exclude the trip itself."""
    is_self_pair = F.col("earlier.row_id") == F.col("later.row_id")
    earlier, later = (
        F.struct(
            f"{side}.row_id",
            f"{side}.feed",
            f"{side}.second",
            (F.col(f"{side}.size") - is_self_pair.cast("long")).alias("size"),
        )
        for side in ("earlier", "later")
    )
    directed_pairs = F.stack(
        F.lit(2), earlier, later, F.lit(False), later, earlier, is_self_pair
    )
    return pairs.select(
        directed_pairs.alias("own", "other", "is_repeat"), "settled"
    ).filter(~F.col("is_repeat"))


def _merge_components(trips: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the components of `trips` that are connected by additional `links` from `row_id` to `other_id`."""
    links = checkpoint(links)
    trips = trips.withColumn("node", F.coalesce("component", "row_id"))
    nodes = snapshot(
        sparse_join(
            trips.select("row_id", "node"),
            links.select("row_id").distinct(),
            ["row_id"],
        )
    )
    neighbours = (
        lookup_join(links, nodes, ["row_id"])
        .select("other_id", "node")
        .toDF("row_id", "neighbour")
        .distinct()
    )
    edges = checkpoint(
        lookup_join(neighbours, nodes, ["row_id"])
        .select("node", "neighbour")
        .distinct()
    )
    merged_df = sparse_join(
        trips, connected_components(edges).toDF("node", "merged"), ["node"], "left"
    )
    return merged_df.withColumn("component", F.coalesce("merged", "component")).drop(
        "node", "merged"
    )
