"""Estimate each city's temperature offset from other cities, controlling for the hours in which it reported.

The model is ``temperature = city offset + hour level``, fitted by least squares. Given the levels, a city's
offset is its mean residual, so only the levels are solved for. There is one level per calendar hour (8,760 a
year regardless of the number of cities), stored on the driver like MLlib model coefficients. Each solver
iteration is one distributed pass over the hourly temperatures.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostcast.functions.clock import HOUR, time_bucket_index
from roostcast.operators.components import label_components
from roostcast.operators.lookup import salted_lookup_join
from roostcast.operators.observations import filter_complete_observations
from roostcast.sources.folders import cached, materialize


def estimate_temperature_offsets(
    observations: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Return each city's hour count, unadjusted mean temperature, and offset to within ``tolerance`` degrees.

    Only cities connected through shared hours are comparable, so offsets average 0 per connected component.
    """
    hourly_means = (
        filter_complete_observations(observations, "temperature_c")
        .groupBy("city", time_bucket_index("observed_at", HOUR).alias("hour"))
        .agg(F.avg("temperature_c").alias("value"))
    )
    with cached(
        hourly_means.repartition("city").sortWithinPartitions("city")
    ) as city_hours:
        hour_ops = _HourVectorOps(city_hours)
        per_city = (
            hour_ops.attach(
                level=hour_ops.levels(tolerance), component=hour_ops.components()
            )
            .groupBy("city")
            .agg(
                F.count("*").alias("hour_count"),
                F.avg("value").alias("raw_mean_c"),
                F.avg(F.col("value") - F.col("level")).alias("residual"),
                F.min("component").alias("component"),
            )
        )
        city_stats = materialize(per_city, "city-offsets")
    component_means = city_stats.groupBy("component").agg(
        F.avg("residual").alias("centre")
    )
    return salted_lookup_join(
        city_stats, component_means, ["component"], "city"
    ).selectExpr("city", "hour_count", "raw_mean_c", "residual - centre AS offset_c")


class _HourVectorOps:
    """Operations on hour-indexed vectors, computed as distributed passes over the city-hour rows."""

    def __init__(self, city_hours: DataFrame):
        self.cells = city_hours
        deviations = city_hours.withColumn(
            "deviation",
            F.col("value") - F.avg("value").over(Window.partitionBy("city")),
        )
        self.hours, self.cities, self.deviations = self._per_hour(
            deviations, F.count("*"), F.sum("deviation")
        )

    def attach(self, **vectors: np.ndarray) -> DataFrame:
        """Join the vectors to the city-hour rows on ``hour``. Spark broadcasts them if they are small enough."""
        vectors_df = self.cells.sparkSession.createDataFrame(
            pa.table({"hour": self.hours, **vectors})
        )
        return self.cells.join(vectors_df, "hour")

    def levels(self, tolerance: float) -> np.ndarray:
        """Solve the normal equations for the hourly levels by preconditioned conjugate gradients."""
        levels = direction = np.zeros(len(self.hours))
        residual, previous_rho = self.deviations, np.inf
        # The system is a graph Laplacian whose effective resistances are at most twice the number of hours.
        # The residual therefore bounds the error of every offset, down to double precision.
        residual_tolerance = max(
            tolerance / max(len(self.hours), 1), 1e-12 * np.abs(residual).sum()
        )
        for _ in range(10 * len(self.hours) + 1):
            if not np.abs(residual).sum() > residual_tolerance:
                return levels
            preconditioned = residual / self.cities
            rho = residual @ preconditioned
            direction = preconditioned + rho / previous_rho * direction
            matvec = self.cities * direction - self._through_cities(
                direction, F.avg, F.sum
            )
            step_size = rho / (direction @ matvec)
            levels = levels + step_size * direction
            residual = residual - step_size * matvec
            previous_rho = rho
        raise ArithmeticError("The hourly levels did not converge")

    def components(self) -> np.ndarray:
        """Return each hour's connected component label, where hours are connected if they share a city."""
        hour_idx = labels = np.arange(len(self.hours))
        while labels.any():
            propagated = self._through_cities(labels, F.min, F.min)
            if np.array_equal(propagated, labels):
                break
            labels = label_components(
                len(labels), np.tile(hour_idx, 2), np.concatenate([labels, propagated])
            )
        return labels

    def _through_cities(
        self,
        vector: np.ndarray,
        city_agg: Callable[[str], Column],
        hour_agg: Callable[[str], Column],
    ) -> np.ndarray:
        """Aggregate a vector over each city's hours, then aggregate the results over each hour's cities."""
        city_values = self.attach(entry=vector).withColumn(
            "entry", city_agg("entry").over(Window.partitionBy("city"))
        )
        return self._per_hour(city_values, hour_agg("entry"))[1]

    @staticmethod
    def _per_hour(city_hours: DataFrame, *aggregates: Column) -> list[np.ndarray]:
        table = city_hours.groupBy("hour").agg(*aggregates).toArrow().sort_by("hour")
        return [column.to_numpy() for column in table.columns]
