"""Validation rules for weather measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The physically valid range of each measure.
VALID_RANGES = {
    "temperature_c": ">= -273.15D",
    "humidity_pct": "BETWEEN 0 AND 100",
    "wind_speed_kmh": ">= 0",
    "precipitation_mm": ">= 0",
    "pressure_hpa": "> 0",
    "cloud_cover_pct": "BETWEEN 0 AND 100",
}


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.expr(f"IF(abs({value}) < double('Infinity'), {value}, NULL)")


def valid_measure_or_null(measure: str) -> Column:
    """Return the measure, or null if it is non-finite or outside its valid range."""
    return F.when(F.expr(f"{measure} {VALID_RANGES[measure]}"), finite_or_null(measure))
