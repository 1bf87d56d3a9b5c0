"""Column expressions independent of the session time zone. All except `normalize_name` run entirely in the JVM."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def any_null(*cols: ColumnOrName) -> Column:
    return reduce(or_, map(F.isnull, cols))


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"
