"""Integer grid cell IDs for use as join and grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import flatten, floor, sequence, transform

# Exceeds the number of rows between the equator and the pole in any grid used here.
CELL_ID_STRIDE = 1 << 32


def cell_id(cell_x: Column, cell_y: Column) -> Column:
    """Encode grid indices as a single ID that sorts by `cell_x`, then `cell_y`."""
    return cell_x.cast("bigint") * CELL_ID_STRIDE + cell_y


def point_to_cell(
    x: Column, y: Column, cell_width: Column | float, cell_height: Column | float
) -> Column:
    """Return the ID of the cell containing a point."""
    return cell_id(floor(x / cell_width), floor(y / cell_height))


def bbox_to_cells(
    west: Column,
    south: Column,
    east: Column,
    north: Column,
    cell_width: Column | float,
    cell_height: Column | float,
) -> Column:
    """Return the IDs of all cells that intersect a bounding box."""
    x_indices = sequence(floor(west / cell_width), floor(east / cell_width))
    y_indices = sequence(floor(south / cell_height), floor(north / cell_height))
    return flatten(
        transform(x_indices, lambda x: transform(y_indices, lambda y: cell_id(x, y)))
    )
