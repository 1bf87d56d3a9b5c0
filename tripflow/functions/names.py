"""Normalization of region names, whose formatting varies across providers and callers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName
from tripflow.kernels.unicode_text import without_accents_and_case


def normalize_name(name: ColumnOrName) -> Column:
    """Normalize a name's case, accents and spacing. This runs a pandas UDF, so deduplicate the names first."""
    normalized = F.pandas_udf(without_accents_and_case, "string")(name)
    return F.trim(F.regexp_replace(normalized, " +", " "))
