"""Classify requests that returned no results and suggest corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import any_null
from tripflow.functions.names import normalize_name
from tripflow.operators.joins import lookup_join
from tripflow.operators.keyed import filter_new_keys, most_common
from tripflow.sources.scratch import checkpoint, snapshot
from tripflow.warehouse.schemas import WEEKLY_STATS

_MIN_WEEKS_PER_YEAR = 52
_MAX_YEAR = 9999
# Shorter names have too many false matches at edit distance 1.
_MIN_FUZZY_MATCH_LENGTH = 4


def classify_unanswered_requests(
    weekly_stats: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return one row per distinct request with no match in `weekly_stats`, with the first `cause` that applies.

    The causes are `incomplete`, `impossible_week`, `unknown_region`, `misspelt_region` and `no_trips`. A
    region is misspelt if one with more trips differs only in case, accents or spacing; that is the `suggestion`.
    Otherwise, an unknown name is misspelt if it is at edit distance 1 from a known one, and the match with the
    most trips is suggested. A week is impossible if no date in its year has that week number.
    """
    stats = snapshot(weekly_stats.select(*WEEKLY_STATS.key, "total_trips"))
    distinct_requests = requests.select(
        "request_id", "region", F.col("week").alias("week_number"), "year"
    ).distinct()
    unmatched = checkpoint(
        lookup_join(distinct_requests, stats, WEEKLY_STATS.key, "left_anti")
    )

    stored_regions = stats.rows.select("region", "total_trips")
    requested_regions = unmatched.select("region").dropna()
    names = checkpoint(
        stored_regions.unionByName(requested_regions, allowMissingColumns=True)
        .groupBy("region")
        .agg(F.sum("total_trips").alias("trips"))
        .withColumn("folded", normalize_name("region"))
    )
    spellings = names.filter(F.isnotnull("trips")).groupBy("folded")
    known = spellings.agg(
        most_common("region", "trips").alias("usual"), F.max("trips").alias("trips")
    )
    canonical = known.drop("trips").unionByName(
        _find_fuzzy_matches(filter_new_keys(names, known, ["folded"]), known)
    )
    is_misspelt = F.col("usual") != F.col("region")
    cause = (
        F.when(any_null(*WEEKLY_STATS.key), "incomplete")
        .when(~_is_valid_week(), "impossible_week")
        .when(F.isnull("usual"), "unknown_region")
        .when(is_misspelt, "misspelt_region")
        .otherwise("no_trips")
    )
    return lookup_join(
        unmatched,
        names.join(canonical, "folded").select("region", "usual"),
        ["region"],
        "left",
    ).select(
        "request_id",
        "region",
        cause.alias("cause"),
        F.when(is_misspelt, F.col("usual")).alias("suggestion"),
    )


def _is_valid_week() -> Column:
    """Check that the week number occurs in the year. Week 53 can end the year or carry over from the previous one."""
    year = F.when(F.col("year").between(1, _MAX_YEAR), F.col("year"))
    boundary_weeks = (
        F.weekofyear(F.make_date(year, F.lit(month), F.lit(day)))
        for month, day in [(1, 1), (12, 31)]
    )
    return F.isnotnull(year) & F.col("week_number").between(
        1, F.greatest(F.lit(_MIN_WEEKS_PER_YEAR), *boundary_weeks)
    )


def _find_fuzzy_matches(unknown: DataFrame, known: DataFrame) -> DataFrame:
    """Map each unknown normalized name (`folded`) to the canonical name (`usual`) of a match at edit distance 1.

    Such names are equal after deleting at most one character from each, so the deletion variants serve as
    blocking keys to limit comparisons.
    """
    name = F.col("folded")
    deletion_hashes = F.transform(
        F.sequence(F.lit(0), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.left(name, i), F.substr(name, i + 2))),
    )
    block_key = F.explode(F.array_distinct(deletion_hashes)).alias("block")
    unknown_keys = (
        unknown.select("folded")
        .filter(F.length(name) >= _MIN_FUZZY_MATCH_LENGTH)
        .distinct()
        .select("folded", block_key)
    )
    candidates = unknown_keys.join(
        known.select(name.alias("known"), "usual", "trips", block_key), "block"
    )
    matches = candidates.filter(F.levenshtein("folded", "known", threshold=1) == 1)
    return matches.groupBy("folded").agg(most_common("usual", "trips").alias("usual"))
