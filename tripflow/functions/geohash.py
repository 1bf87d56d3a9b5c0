"""Standard geohash encoding and decoding.

Jobs group and join on integer cell IDs, which are more compact than geohash strings and sort in the same order,
and convert them to strings only for output. `precision` is the geohash length in characters, from 1 to 12.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions import ColumnOrName, as_column
from tripflow.functions.points import lon_lat, make_point

# The geohash base32 alphabet: each character encodes five bits.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BITS_PER_CHARACTER = 5


def grid_size(precision: int) -> tuple[int, int]:
    """Return the number of columns and rows in the global grid."""
    num_bits = precision * _BITS_PER_CHARACTER
    return 1 << (num_bits - num_bits // 2), 1 << (num_bits // 2)


def grid_position(point: ColumnOrName, precision: int) -> tuple[Column, Column]:
    """Return a point's grid column and row from the south-west. Boundary points map to the cell north or east."""

    def to_grid_index(degrees: Column, span: int, num_cells: int) -> Column:
        # Divide before adding the offset so that a point just west or south of a boundary does not round onto it.
        return (
            F.floor(degrees / (span / num_cells))
            + num_cells // 2
            - (degrees == span / 2).cast("long")
        )

    (lon, lat), (num_columns, num_rows) = lon_lat(point), grid_size(precision)
    return to_grid_index(lon, 360, num_columns), to_grid_index(lat, 180, num_rows)


def grid_point(column: ColumnOrName, row: ColumnOrName, precision: int) -> Column:
    """Convert a grid position to a point. Integer positions map to a cell's south-west corner."""
    num_columns, num_rows = grid_size(precision)
    return make_point(
        as_column(column) * (360 / num_columns) - 180,
        as_column(row) * (180 / num_rows) - 90,
    )


def encode_cell(column: ColumnOrName, row: ColumnOrName, precision: int) -> Column:
    """Encode a cell ID by interleaving the bits of its grid column and row, column first."""
    # Parsing a binary string as base 4 spreads its bits into alternating positions.
    column, row = (F.conv(F.bin(index), 4, 10).cast("long") for index in (column, row))
    return column + 2 * row if precision % 2 else 2 * column + row


def point_to_cell(point: ColumnOrName, precision: int) -> Column:
    return encode_cell(*grid_position(point, precision), precision)


def decode_cell(cell: ColumnOrName, precision: int) -> tuple[Column, Column]:
    """Decode a cell ID into its grid column and row; the inverse of `encode_cell`."""
    base4_digits = F.conv(as_column(cell).cast("string"), 10, 4)
    high, low = (
        F.conv(F.translate(base4_digits, "0123", bits), 2, 10).cast("long")
        for bits in ("0011", "0101")
    )
    return (low, high) if precision % 2 else (high, low)


def cell_centre(cell: ColumnOrName, precision: int) -> Column:
    column, row = decode_cell(cell, precision)
    return grid_point(column + 0.5, row + 0.5, precision)


def parent_cell(cell: ColumnOrName, levels: int) -> Column:
    """Return the ID of the enclosing cell whose geohash is `levels` characters shorter."""
    return F.shiftright(cell, levels * _BITS_PER_CHARACTER)


def enclosing_cells(cell: ColumnOrName, precisions: range) -> Column:
    """Return an array of `(cell_length, cell)` structs, one per precision, given a cell at the highest precision."""
    max_precision = max(precisions)
    return F.array(
        *(
            F.struct(
                F.lit(precision).alias("cell_length"),
                parent_cell(cell, max_precision - precision).alias("cell"),
            )
            for precision in precisions
        )
    )


def cell_to_geohash(cell: ColumnOrName, precision: int) -> Column:
    # Indexing bytes takes constant time, whereas indexing a string requires a linear scan.
    alphabet = F.lit(ALPHABET.encode())
    base = F.lit(len(ALPHABET))
    one = F.lit(1)
    digits = (
        F.pmod(parent_cell(cell, levels), base) for levels in reversed(range(precision))
    )
    return F.concat(*(F.substr(alphabet, digit + one, one) for digit in digits)).cast(
        "string"
    )


def geohash_columns(precision: int, *col_names: str) -> dict[str, Column]:
    """Build a `withColumns` mapping that converts the given cell ID columns to geohash strings."""
    return {name: cell_to_geohash(name, precision) for name in col_names}
