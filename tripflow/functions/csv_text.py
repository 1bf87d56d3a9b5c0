"""CSV line parsing. Fields are comma-delimited, and quotes inside a quoted field are escaped by doubling."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and DataFrame libraries.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_FIELD_PATTERN = r',((?:"[^"]*+")*+[^,]*+)'


def null_if_token(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes and trailing empty fields."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquoted(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def field_count(line: Column) -> Column:
    return F.array_size(split_raw_fields(line))


def split_fields(line: Column) -> Column:
    """Split a line with any number of fields and unquote each one."""
    return F.transform(split_raw_fields(line), unquoted)


def parse_header_fields(line: str) -> list[str]:
    """Parse a header line on the driver, using the same rules as `split_fields`."""
    fields = re.findall(_FIELD_PATTERN, "," + line)
    return [
        field[1:-1].replace('""', '"') if re.fullmatch('".*"', field) else field
        for field in fields
    ]
