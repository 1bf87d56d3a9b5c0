"""Statistical expressions for small array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName


def array_median(values: ColumnOrName) -> Column:
    """Return an array's median, averaging the middle two values for even sizes, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
