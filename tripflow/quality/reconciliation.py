"""Reconcile row counts to verify that no rows were lost or duplicated between layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.trips import silver_trips, filter_usable_rows
from tripflow.warehouse import Warehouse
from tripflow.warehouse.schemas import (
    REJECTED_TRIPS,
    SILVER_TRIPS,
    TRIP_FACT,
    WEEKLY_STATS,
)


def reconcile_layers(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Count each table's rows per region, including null, and set `balanced` if the counts reconcile.

    `merged_rows` is computed from bronze alone rather than as a remainder, so it cannot mask data loss.
    """
    row_weight = F.lit(1)
    measure_sources = [
        ("bronze_rows", bronze, row_weight),
        ("rejected_rows", warehouse.read(REJECTED_TRIPS), row_weight),
        ("merged_rows", filter_usable_rows(bronze), row_weight),
        ("merged_rows", silver_trips(bronze, "region"), -row_weight),
        ("silver_rows", warehouse.read(SILVER_TRIPS), row_weight),
        ("fact_rows", warehouse.read(TRIP_FACT), row_weight),
        ("weekly_trips", warehouse.read(WEEKLY_STATS), F.col("total_trips")),
    ]
    measures = list(dict.fromkeys(measure for measure, _, _ in measure_sources))
    unioned = reduce(
        DataFrame.unionByName,
        (
            df.select("region", F.lit(measure).alias("measure"), amount.alias("amount"))
            for measure, df, amount in measure_sources
        ),
    )
    totals = [
        F.sum(F.when(F.col("measure") == name, F.col("amount")).otherwise(0)).alias(
            name
        )
        for name in measures
    ]
    silver_count = F.col("silver_rows")
    is_balanced = (
        (
            F.col("bronze_rows")
            == F.col("rejected_rows") + F.col("merged_rows") + silver_count
        )
        & (F.col("fact_rows") == silver_count)
        & (F.col("weekly_trips") == silver_count)
    )
    return unioned.groupBy("region").agg(*totals).withColumn("balanced", is_balanced)
