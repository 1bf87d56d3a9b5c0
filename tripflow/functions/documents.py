"""Expressions for parsing geocoder responses and serializing JSON output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column


def extract_response_country(response: ColumnOrName) -> Column:
    """Extract `address.country` if the geocoder response is valid JSON and the value is a non-empty string."""
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    parsed = F.try_parse_json(
        F.concat(F.lit("["), as_column(response), F.lit(',"end"]'))
    )
    country = F.try_variant_get(parsed, "$[0].address.country", "variant")
    is_fully_parsed = F.try_variant_get(parsed, "$[1]", "string") == "end"
    country_name = F.nullif(country.cast("string"), F.lit(""))
    return F.when(
        is_fully_parsed & (F.schema_of_variant(country) == "STRING"), country_name
    )


def extract_address_country(address: ColumnOrName) -> Column:
    """Extract the country as the last comma-separated component of an address."""
    return F.trim(F.substring_index(address, ",", -1))


def to_json_document(*cols: ColumnOrName) -> Column:
    """Serialize columns to a JSON object, including null fields."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
