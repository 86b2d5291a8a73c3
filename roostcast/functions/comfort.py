"""Thermal comfort classification for poultry. Inputs must be finite or null; nulls propagate."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display severity of each temperature status, ordered from hottest to coldest.
SEVERITIES = {
    "heat_stress": "error",
    "warm": "warning",
    "comfortable": "success",
    "cold": "warning",
    "freezing": "error",
}


@dataclass(frozen=True)
class Comfort:
    """Coop thresholds for temperature (Celsius) and humidity (percent). All thresholds are exclusive."""

    heat_stress_above: float = 30
    warm_above: float = 25
    cold_below: float = 8
    freezing_below: float = 2
    humid_above: float = 80

    def status(self, temperature: Column) -> Column:
        return self.range_status(temperature, temperature)

    def range_status(self, min_temperature: Column, max_temperature: Column) -> Column:
        """Classify a period by its minimum and maximum temperatures; heat takes precedence over cold."""
        return (
            F.when(max_temperature > self.heat_stress_above, "heat_stress")
            .when(max_temperature > self.warm_above, "warm")
            .when(min_temperature < self.freezing_below, "freezing")
            .when(min_temperature < self.cold_below, "cold")
            .when(min_temperature.isNotNull(), "comfortable")
        )

    def humidity_alert(self, humidity: Column) -> Column:
        return humidity > self.humid_above


HEN_COMFORT_THRESHOLDS = Comfort()


def severity(status: str) -> Column:
    cases = " ".join(
        f"WHEN '{name}' THEN '{level}'" for name, level in SEVERITIES.items()
    )
    return F.expr(f"CASE {status} {cases} END")
