"""Independent DuckDB SQL reference implementations for cross-checking query results.

Each query's SQL file is named after it and stored in its package's `sql` directory. The SQL favours clear
correctness over performance and may use the CTEs in `terms.sql` and the macros below.
"""

import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable

BRONZE_TRIPS_SQL = "raw_trips AS (SELECT * FROM bronze_trips)"

# Macros available to the reference SQL. Arguments must be plain column names or numbers.
SQL_MACROS = {
    "COORDINATE": r"try_cast(regexp_extract({0}, '^POINT \((-?\d+(?:\.\d+)?) (-?\d+(?:\.\d+)?)\)$', {1}) AS DOUBLE)",
    "DISTANCE": """12742 * asin(sqrt(least(1, pow(sin(radians({3} - {1}) / 2), 2)
        + cos(radians({1})) * cos(radians({3})) * pow(sin(radians({2} - {0}) / 2), 2))))""",
    "GEOHASH7": """array_to_string(list_transform(range(7), lambda c: '0123456789bcdefghjkmnpqrstuvwxyz'[
        1 + list_sum(list_transform(range(5 * c, 5 * c + 5), lambda b: (1 << (4 - b % 5)) * (1 & if(b % 2 = 0,
            least(floor({0} / 360 * 262144)::BIGINT + 131072, 262143) >> (17 - b // 2),
            least(floor({1} / 180 * 131072)::BIGINT + 65536, 131071) >> (16 - b // 2)))))::INT]), '')""",
    # The longitude (axis 0) or latitude (axis 1) of a geohash cell's centre.
    "MIDPOINT": """180 / (1 + {1}) * list_sum(list_transform(range({1}, 5 * length({0}), 2), lambda b:
        (((strpos('0123456789bcdefghjkmnpqrstuvwxyz', {0}[b // 5 + 1]) - 1) >> (4 - b % 5)) % 2 - 0.5)
        / pow(2, b // 2)))""",
    "BOUND_TEXT": r"""coalesce(regexp_replace({0}::TEXT::DECIMAL(38, 24)::TEXT, '(\.\d+?)0*$', '\1'), 'None')""",
    "CSV_FIELDS": """list_transform(regexp_extract_all(',' || {0}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f))""",
}

_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\(([\w., ]+)\)")


def with_shared_ctes(statement: str, source_cte: str = BRONZE_TRIPS_SQL) -> str:
    """Prepend `source_cte`, which must define `raw_trips`, and the shared CTEs to a statement, then expand macros."""
    shared_ctes = files(__name__).joinpath("terms.sql").read_text(encoding="utf-8")
    query = f"WITH {source_cte},\n{shared_ctes}SELECT * FROM (\n{statement}\n)"
    return _MACRO_CALL_PATTERN.sub(
        lambda match: f"({SQL_MACROS[match[1]].format(*match[2].split(', '))})", query
    )


def has_sql(query: Callable) -> bool:
    return _get_sql_file(query).is_file()


def load_query_sql(query: Callable, source_cte: str = BRONZE_TRIPS_SQL) -> str:
    """Load the reference SQL for a query function. The SQL expects views named after the input tables."""
    return with_shared_ctes(
        _get_sql_file(query).read_text(encoding="utf-8"), source_cte
    )


def _get_sql_file(query: Callable) -> Traversable:
    return (
        files(import_module(query.__module__).__package__)
        / "sql"
        / f"{query.__name__}.sql"
    )
