"""Spatial operators on neighbouring stations: temperature outliers and connected alert regions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostcast.functions.comfort import HEN_COMFORT_THRESHOLDS, Comfort
from roostcast.functions.geo import grid_cell_id
from roostcast.operators.components import components
from roostcast.operators.lookup import salted_lookup_join
from roostcast.operators.nearby import Neighbourhoods
from roostcast.operators.observations import (
    OBSERVATION_KEY,
    aggregate_daily_weather,
    filter_complete_observations,
)
from roostcast.sources.folders import materialize

BIN_DEGREES = 0.5


def disagreeing_temperatures(
    observed: DataFrame,
    nearby: Neighbourhoods,
    min_neighbours: int = 3,
    min_difference: float = 5,
) -> DataFrame:
    """Find temperatures more than ``min_difference`` from their neighbours' lower median at the same timestamp.

    For an outlier, at least half of the neighbours differ by that much in the same direction. Grid cell
    histograms bound the neighbour counts on both sides of that threshold and prune most observations, so only
    the remaining candidates are joined to their neighbours.
    """
    temperatures = materialize(
        filter_complete_observations(observed, "temperature_c"), "temperatures"
    )
    group_cols = [*OBSERVATION_KEY, "temperature_c"]
    neighbour_window = Window.partitionBy(*OBSERVATION_KEY)
    self_count = (F.col("temperature_c") <= F.col("near_value")).cast("long")
    candidates = find_outlier_candidates(
        temperatures, nearby, min_neighbours, min_difference
    )
    return (
        nearby.around(candidates, temperatures, ["observed_at"], "temperature_c")
        .withColumn(
            "reached",
            F.sum("near_count").over(neighbour_window.orderBy("near_value"))
            - self_count,
        )
        .withColumn("neighbours", F.sum("near_count").over(neighbour_window) - 1)
        .filter(f"neighbours >= {min_neighbours} AND reached >= (neighbours + 1) div 2")
        .groupBy(*group_cols, "neighbours")
        .agg(F.min("near_value").alias("neighbour_median_c"))
        .filter(f"abs(temperature_c - neighbour_median_c) > {min_difference}")
    )


def find_outlier_candidates(
    temperatures: DataFrame,
    nearby: Neighbourhoods,
    min_neighbours: int = 3,
    min_difference: float = 5,
) -> DataFrame:
    """Find observations where at least half the neighbours could differ by over ``min_difference`` in one direction.

    A bin counts as deviating if any of its values could exceed the threshold, and as agreeing only if none can
    and its cell is entirely within the search radius. The agreeing count may include the observation itself.
    """

    def build_condition(difference_sql: str) -> str:
        max_deviating = f"IF({difference_sql} > {min_difference}, bin.count, 0)"
        min_agreeing = f"IF({difference_sql} > {min_difference}, 0, bin.count)"
        return f"sum({max_deviating}) >= greatest(sum(IF(covered, {min_agreeing}, 0)) - 1, {min_neighbours} / 2)"

    condition = f"{build_condition('temperature_c - bin.low')} OR {build_condition('bin.high - temperature_c')}"
    cells = nearby.bounds_around(
        temperatures, ["observed_at"], "temperature_c", BIN_DEGREES
    )
    bins = cells.withColumn("bin", F.explode("bins"))
    flagged = bins.groupBy("shard", *OBSERVATION_KEY, "temperature_c").agg(
        F.expr(condition).alias("is_suspect")
    )
    return flagged.filter("is_suspect").drop("shard", "is_suspect")


def regions(
    observed: DataFrame,
    nearby: Neighbourhoods,
    comfort: Comfort = HEN_COMFORT_THRESHOLDS,
) -> DataFrame:
    """Group neighbouring stations into connected components per day and alert (heat stress or freezing).

    All stations in a small enough grid cube are neighbours, so each such clique is collapsed into one node.
    The graph size is then bounded by the area covered rather than the number of stations.
    """
    graph_keys = ["local_date", "alert"]
    cell_size = 0.999 * nearby.reach / math.sqrt(3)
    alerts = F.array(
        F.when(F.col("max_temp") > comfort.heat_stress_above, "heat_stress"),
        F.when(F.col("min_temp") < comfort.freezing_below, "freezing"),
    )
    station_alerts = materialize(
        aggregate_daily_weather(observed)
        .select("city", "local_date", F.explode(alerts).alias("alert"))
        .filter("alert IS NOT NULL")
        .join(nearby.points.withColumn("cube", grid_cell_id(cell_size)), "city"),
        "alerted-stations",
    )
    cliques = station_alerts.groupBy(*graph_keys, "cube").agg(
        F.min("city").alias("least_city"), F.count("*").alias("size")
    )
    cliques = materialize(
        cliques.withColumn("node", F.monotonically_increasing_id()), "cliques"
    )
    members = materialize(
        salted_lookup_join(
            station_alerts,
            cliques.drop("least_city", "size"),
            [*graph_keys, "cube"],
            "city",
        ),
        "members",
    )
    labelled_cliques = cliques.join(
        components(nearby.linked_nodes(members, graph_keys, cell_size)), "node", "left"
    )
    labelled_cliques = materialize(
        labelled_cliques.withColumn("component", F.coalesce("component", "node")),
        "regions",
    )
    region_stats = labelled_cliques.groupBy("component").agg(
        F.expr("min(least_city) region_city"), F.expr("sum(size) region_size")
    )
    # Join stations by clique rather than by region so a large region doesn't become a skewed join key.
    region_lookup = labelled_cliques.join(region_stats, "component").select(
        "node", "region_city", "region_size"
    )
    return salted_lookup_join(members, region_lookup, ["node"], "city").select(
        *graph_keys, "city", "region_city", "region_size"
    )
