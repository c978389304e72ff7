"""Bin positions into a geographic grid and cluster adjacent cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.bounded import hint_shuffle_join
from signalyard.operators.components import with_connected_component
from signalyard.workspace import materialize

CELLS_PER_DEGREE = 1000
CELL_COLUMNS = ["lat_cell", "lon_cell"]

# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def with_grid_cell(points: DataFrame) -> DataFrame:
    """Add the grid cell, about 100 metres long, that contains each point's ``Latitude`` and ``Longitude``."""
    return points.withColumns(
        {
            cell_col: F.floor(F.col(coord_col) * CELLS_PER_DEGREE)
            for cell_col, coord_col in zip(CELL_COLUMNS, ["Latitude", "Longitude"])
        }
    )


def _cell_id(lat_offset: int = 0, lon_offset: int = 0) -> Column:
    return F.concat_ws(
        ",", F.col("lat_cell") + lat_offset, F.col("lon_cell") + lon_offset
    )


def find_sites(points: DataFrame) -> DataFrame:
    """Cluster occupied grid cells that share a side or a corner into sites.

    ``points`` must have ``vehicle``, ``Latitude`` and ``Longitude``. Each site is identified by its smallest cell.
    """
    visits = materialize(
        with_grid_cell(points)
        .groupBy(*CELL_COLUMNS, "vehicle")
        .agg(
            F.count("*").alias("n_points"),
            F.sum("Latitude").alias("lat_sum"),
            F.sum("Longitude").alias("lon_sum"),
        )
        .withColumn("cell", _cell_id())
    )
    cells = visits.select(*CELL_COLUMNS, "cell").distinct()
    edges = cells.select(
        "cell",
        F.explode(F.array(*[_cell_id(*offset) for offset in _NEIGHBOUR_OFFSETS])).alias(
            "neighbour"
        ),
    ).join(
        hint_shuffle_join(cells.select(F.col("cell").alias("neighbour"))),
        "neighbour",
        "left_semi",
    )
    min_cell = F.min(F.struct(*CELL_COLUMNS))
    site_visits = with_connected_component(visits, edges, "cell", "site")
    return (
        site_visits.groupBy("site")
        .agg(
            *[min_cell[name].alias(name) for name in CELL_COLUMNS],
            F.count_distinct("cell").alias("n_cells"),
            F.sum("n_points").alias("n_points"),
            F.count_distinct("vehicle").alias("n_vehicles"),
            (F.sum("lat_sum") / F.sum("n_points")).alias("latitude"),
            (F.sum("lon_sum") / F.sum("n_points")).alias("longitude"),
        )
        .drop("site")
    )
