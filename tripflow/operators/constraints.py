"""Unique key, not-null and check constraints, which Parquet tables do not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import any_null


class ConstraintViolation(ValueError):
    """Raised when rows violate the target table's constraints. `broken` maps each rule to its violation count."""

    def __init__(self, violation_counts: Mapping[str, int]):
        super().__init__(
            "violated: "
            + ", ".join(
                f"{rule} ({count} rows)" for rule, count in violation_counts.items()
            )
        )
        self.broken = dict(violation_counts)


@dataclass(frozen=True)
class Rule:
    """A named constraint defined by two aggregates: the number of rows checked and the number of violations."""

    name: str
    checked_rows: Column
    violations: Column


def check(name: str, condition: Column) -> Rule:
    """Build a check constraint. As in SQL, a condition that evaluates to null is not a violation."""
    return Rule(name, F.count("*"), F.count_if(~condition))


def not_null(name: str, *columns: str) -> Rule:
    return check(name, ~any_null(*columns))


def unique(name: str, key: Column) -> Rule:
    """Build a unique constraint that counts rows beyond the first per key. As in SQL, null keys are ignored."""
    return Rule(name, F.count(key), F.count(key) - F.count_distinct(key))


def evaluate_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in one pass, returning `rule`, `checked_rows`, `violations` and `passed` for each."""
    results = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            rule.checked_rows.alias("checked_rows"),
            rule.violations.alias("violations"),
        )
        for rule in rules
    ]
    report = rows.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return report.withColumn("passed", F.col("violations") == 0)


def raise_on_violations(report: DataFrame) -> None:
    """Raise `ConstraintViolation` if any rule in a report from `evaluate_rules` failed."""
    if violation_counts := dict(
        report.filter(~F.col("passed")).select("rule", "violations").collect()
    ):
        raise ConstraintViolation(violation_counts)


def violations(
    new_rows: DataFrame,
    existing_rows: DataFrame,
    keys: Sequence[Sequence[str]],
    checks: Mapping[str, Column],
) -> DataFrame:
    """Count the `new_rows` that cannot be appended to `existing_rows`, grouped by the first `rule` each violates.

    A row must pass all `checks`, and each of its `keys` must be non-null and unique among existing rows and other
    insertable rows. Rows are aggregated by key before joining, so duplicate keys cannot cause skew.
    """
    key_cols = list(dict.fromkeys(name for key in keys for name in key))
    conditions = {
        **checks,
        **{f"{name} must not be null": F.isnotnull(name) for name in key_cols},
    }
    first_violation = F.coalesce(
        *(F.when(~condition, rule) for rule, condition in conditions.items())
    )
    checked = new_rows.select(*key_cols, first_violation.alias("rule"))
    violation_counts = checked.filter(F.isnotnull("rule")).select(
        "rule", F.lit(1).alias("rows")
    )
    candidates = checked.filter(F.isnull("rule"))
    for key in keys:
        other_key_aggs = [
            F.min(name).alias(name) for name in key_cols if name not in key
        ]
        existing_keys = existing_rows.select(*key, F.lit(True).alias("is_stored"))
        key_counts = (
            candidates.groupBy(*key)
            .agg(F.count("*").alias("rows"), *other_key_aggs)
            .join(existing_keys, list(key), "left")
        )
        duplicate_count = F.col("rows") - F.isnull("is_stored").cast("int")
        violation_counts = violation_counts.union(
            key_counts.select(
                F.lit(f"{', '.join(key)} must be unique"), duplicate_count
            )
        )
        candidates = key_counts.filter(F.isnull("is_stored")).select(key_cols)
    return (
        violation_counts.filter(F.col("rows") > 0)
        .groupBy("rule")
        .agg(F.sum("rows").alias("rows"))
    )


def enforce_unique_key(rows: DataFrame, key: Sequence[str], message: str) -> DataFrame:
    """Return `rows` with a lazy check that fails on duplicate keys. Adds no shuffle if already partitioned by `key`."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    checked = rows.withColumn(
        "_refusal", F.when(row_number > 1, F.raise_error(message).cast("boolean"))
    )
    return checked.filter(F.isnull("_refusal")).drop("_refusal")
