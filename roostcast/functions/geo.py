"""Geospatial helpers using 3D Cartesian coordinates, which avoid special cases at the antimeridian and poles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred coordinates in kilometres, keyed by ``AXES``."""
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians({lat}))"
    return {
        "x": F.expr(f"{xy_radius} * cos(radians({lon}))"),
        "y": F.expr(f"{xy_radius} * sin(radians({lon}))"),
        "z": F.expr(f"{EARTH_RADIUS_KM} * sin(radians({lat}))"),
    }


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))


def grid_cell_id(cell_size_km: float) -> Column:
    """Return the id of the cubic grid cell that contains a row's position."""
    return F.expr(
        _grid_cell_id_sql(
            cell_size_km, [f"floor({axis} / {cell_size_km}D)" for axis in AXES]
        )
    )


def grid_cell_ids_within(radius_km: float, cell_size_km: float) -> Column:
    """Return the ids of all grid cells within ``radius_km`` of a row's position along every axis."""
    x, y, z = (
        f"sequence(floor(({axis} - {radius_km}D) / {cell_size_km}D), floor(({axis} + {radius_km}D) / {cell_size_km}D))"
        for axis in AXES
    )
    cell_id = _grid_cell_id_sql(cell_size_km, ["i", "j", "k"])
    return F.expr(
        f"flatten(flatten(transform({x}, i -> transform({y}, j -> transform({z}, k -> {cell_id})))))"
    )


def _grid_cell_id_sql(cell_size_km: float, indexes: list[str]) -> str:
    return f"concat_ws('/', {', '.join(indexes)}, '{cell_size_km:.2g}')"
