"""Gravity model of destination choice, weighting each destination by its popularity times exp(-decay * distance)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geohash import cell_centre
from tripflow.functions.points import TRIP_ENDS, distance_km, within_km
from tripflow.network.graph import cell_flows
from tripflow.operators.joins import lookup_join, spread_over_cores
from tripflow.sources.scratch import checkpoint, snapshot

MAX_DECAY = 5.0

_CELL_LENGTH = 5
# A fit has converged once the bracket around the maximum is no wider than this.
_TOLERANCE = 0.0015
# Newton's method rarely needs this many iterations. Any further iterations fall back to bisection.
_NEWTON_STEPS = 6
_MARGIN = 0.4 * _TOLERANCE
_ROUNDING_FACTOR = 1 - 1e-12
_EPSILON = 1e-100
_FIT_COLUMNS = ("region", "trips", "mean_cell_km", "at_least", "at_most", "trial")
# Upper bound on how much the distance between cell centres can exceed the actual trip distance.
_CELL_DIAGONAL_KM = 7
# A weight smaller than another by a factor of e to this power is negligible in double precision.
_VANISHING_EXPONENT = 50


def fit_decay(
    journeys_df: DataFrame, max_km: float = 50, min_trips: int = 50, min_cells: int = 3
) -> DataFrame:
    """Estimate the maximum-likelihood `decay` per km for each region with enough trips, origin and destination cells.

    The likelihood is maximal where the predicted mean distance equals the observed mean. The predicted mean
    decreases with decay, so the root is found with a safeguarded Newton's method. Trips are aggregated by
    cell first, so the cost of the fit depends on a region's area rather than its trip volume.
    """
    flows_df = cell_flows(
        journeys_df.filter(distance_km("origin", "destination") <= max_km), _CELL_LENGTH
    )
    flows_df = checkpoint(
        flows_df.withColumns(
            {end: cell_centre(f"{end}_cell", _CELL_LENGTH) for end in TRIP_ENDS}
        )
    )
    fit_state = snapshot(
        flows_df.groupBy("region")
        .agg(
            F.sum("trips").alias("trips"),
            (
                F.sum(F.col("trips") * distance_km("origin", "destination"))
                / F.sum("trips")
            ).alias("mean_cell_km"),
            F.least(
                F.count_distinct("origin_cell"), F.count_distinct("destination_cell")
            ).alias("cells"),
        )
        .filter((F.col("trips") >= min_trips) & (F.col("cells") >= min_cells))
        .withColumns({"at_least": F.lit(0.0), "at_most": F.lit(MAX_DECAY)})
        .withColumn(
            "trial",
            _inside(
                1 / (F.col("mean_cell_km") + _EPSILON),
                F.col("at_least"),
                F.col("at_most"),
            ),
        )
        .select(*_FIT_COLUMNS)
    )
    origins_df = flows_df.groupBy("region", "origin").agg(
        F.sum("trips").alias("departures")
    )
    origins_df = checkpoint(spread_over_cores(origins_df, "region", "origin"))
    destinations = snapshot(
        flows_df.groupBy("region", "destination").agg(F.sum("trips").alias("arrivals"))
    )

    is_active = F.col("at_most") - F.col("at_least") > _TOLERANCE
    for iteration in count():
        pairs_df = lookup_join(
            lookup_join(origins_df, fit_state, ["region"]).filter(is_active),
            destinations,
            ["region"],
        )
        narrowed_df = _narrow_brackets(
            _predict_mean_distances(pairs_df, max_km + _CELL_DIAGONAL_KM),
            by_halving=iteration >= _NEWTON_STEPS,
        )
        fit_state = snapshot(
            narrowed_df.unionByName(fit_state.rows.filter(~is_active)),
            open=F.count_if(is_active),
        )
        if not fit_state.metrics["open"]:
            break
    decay = (F.col("at_least") + F.col("at_most")) / 2
    return fit_state.rows.select(
        "region", "trips", "mean_cell_km", decay.alias("decay")
    )


def _predict_mean_distances(pairs_df: DataFrame, max_nearest_km: float) -> DataFrame:
    """Compute each region's predicted mean distance (`km`) and its negative derivative (`fall`) at the `trial` decay.

    Origin-destination pairs are aggregated per origin within their partition. Every origin has a destination
    within `max_nearest_km`, so much more distant destinations have negligible weight and are pruned.
    """
    km = F.col("km")
    trial_decay = F.col("trial")
    origin_share = F.col("departures") / F.col("trips")
    cutoff_km = max_nearest_km + (F.log("trips") + _VANISHING_EXPONENT) / trial_decay
    weight = F.col("arrivals") * F.exp(-trial_decay * km)
    return (
        pairs_df.filter(within_km("origin", "destination", cutoff_km))
        .withColumn("km", distance_km("origin", "destination"))
        .groupBy(*_FIT_COLUMNS, "origin.lon", "origin.lat", "departures")
        .agg(
            (F.sum(weight * km) / F.sum(weight)).alias("km"),
            (F.sum(weight * km * km) / F.sum(weight)).alias("square"),
        )
        .groupBy(*_FIT_COLUMNS)
        .agg(
            F.sum(origin_share * km).alias("km"),
            F.sum(origin_share * (F.col("square") - km * km)).alias("fall"),
        )
    )


def _narrow_brackets(distances_df: DataFrame, by_halving: bool) -> DataFrame:
    """Move one bound of each bracket to its trial decay, then choose the next trial within the new bracket."""
    km, trial_decay, lower, upper = map(F.col, ("km", "trial", "at_least", "at_most"))
    is_decay_too_low = km >= F.col("mean_cell_km") * _ROUNDING_FACTOR
    # Take the Newton step on the log of the mean distance, overshooting slightly so the bracket shrinks from both sides.
    log_ratio = F.log(
        F.greatest(km, F.lit(_EPSILON)) / F.greatest("mean_cell_km", F.lit(_EPSILON))
    )
    newton_estimate = (
        trial_decay
        + log_ratio * km / F.greatest("fall", F.lit(_EPSILON))
        + F.when(is_decay_too_low, 1).otherwise(-1) * _MARGIN
    )
    next_trial = (
        (lower + upper) / 2 if by_halving else _inside(newton_estimate, lower, upper)
    )
    new_lower = F.when(is_decay_too_low, trial_decay).otherwise(lower)
    new_upper = F.when(is_decay_too_low, upper).otherwise(trial_decay)
    return (
        distances_df.withColumns({"at_least": new_lower, "at_most": new_upper})
        .withColumn("trial", next_trial)
        .select(*_FIT_COLUMNS)
    )


def _inside(decay: Column, lower: Column, upper: Column) -> Column:
    return F.least(F.greatest(decay, lower + _MARGIN), upper - _MARGIN)
