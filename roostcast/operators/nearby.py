"""Exact distance joins between stations that avoid enumerating all pairs in dense areas."""

from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostcast.functions.geo import (
    AXES,
    chord_km,
    grid_cell_id,
    grid_cell_ids_within,
    to_cartesian,
)
from roostcast.sources.folders import materialize
from roostcast.sources.shards import Shards

NEARBY_KM = 25
SPLIT_FACTOR = 4
CELLS_PER_RADIUS = 4
# The Earth's surface intersects about 20,000 cubes with this side length.
SECTION_KM = 200
# Join and grouping keys within a task. The shard comes last, as sorts are fastest with a selective leading key.
PLACE = ["section", "shard"]
SEAT = ["seat", "shard"]


class _GridCells(NamedTuple):
    """Station-to-cell links, with the members of the sparse cells and of the covered cells, if any."""

    links: DataFrame
    sparse_members: DataFrame
    covered_members: DataFrame | None


class _SpatialPartitions(NamedTuple):
    """Each station's home section, and its surrogate key (``seat``) in every section with a station in range of its cell.

    ``members`` maps each seat to its cell. ``links`` maps each station's home-section seat to the cells in range.
    """

    homes: DataFrame
    seats: DataFrame
    members: DataFrame
    links: DataFrame


class Neighbourhoods:
    """Spatial index from each station to the grid cells that contain all stations within ``radius_km`` of it.

    A cell with at most ``crowd`` stations is 'sparse', and its members are checked individually. A denser cell
    entirely within the radius is 'covered' and is aggregated into one histogram, regardless of its station
    count. A denser cell that crosses the radius boundary is 'cut' and is subdivided until no cut cells remain.
    Dense areas therefore produce station pairs only along the boundary, and co-located clusters produce none.
    """

    def __init__(
        self, stations: DataFrame, radius_km: float = NEARBY_KM, crowd: int = 128
    ):
        self.reach = chord_km(radius_km)
        self.crowd = crowd
        self.points = stations.withColumns(to_cartesian("lat", "lon")).select(
            "city", *AXES
        )

    def around(
        self,
        targets: DataFrame,
        sources: DataFrame,
        join_keys: Sequence[str],
        value_column: str,
    ) -> DataFrame:
        """Join each target row to the values of nearby source rows that match on ``join_keys``.

        Rows are located by ``city``, and a station is its own neighbour. The result has the target columns plus
        ``near_value`` and ``near_count``, the number of source rows that the pair represents.

        Targets are co-partitioned with the sources. If ``bounds_around`` partitions the same rows in the same
        query, the shuffle is reused.
        """
        shards, partitioned = self._deal(sources, join_keys)
        members = self._cells.sparse_members.selectExpr(
            "city", "cell", *(f"{axis} AS near_{axis}" for axis in AXES)
        )
        if covered := self._cells.covered_members:
            members = members.unionByName(
                covered.select("city", "cell"), allowMissingColumns=True
            )
        members = shards.deal(
            shards.copy(members.join(self._sections.seats, "city").drop("city"))
        )
        source_values = partitioned.select(
            *SEAT, *join_keys, F.col(value_column).alias("near_value")
        )
        cell_values = source_values.join(members.hint("shuffle_hash"), SEAT).drop(
            "seat"
        )
        cell_values = (
            cell_values.groupBy(*cell_values.columns).count()
            if covered
            else cell_values.selectExpr("*", "1L AS count")
        )
        target_cells = targets.join(self._sections.homes, "city").join(
            self._cells.links, "city"
        )
        return (
            shards.deal(shards.assign(target_cells, join_keys))
            .join(
                cell_values.withColumnRenamed("count", "near_count").hint("merge"),
                [*join_keys, "cell", *PLACE],
            )
            .filter(f"near_x IS NULL OR {self._within('{0} - near_{0}')}")
            .select(*targets.columns, "near_value", "near_count")
        )

    def bounds_around(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        value_column: str,
        bin_width: float,
    ) -> DataFrame:
        """Join each row to the grid cells in range that contain rows matching on ``join_keys``.

        Each cell is summarized as histogram ``bins`` (``low``, ``high``, ``count``) and is ``covered`` if it lies
        entirely within the radius. The number of cells per row is bounded, regardless of station density.

        Rows are partitioned by area and ``join_keys``, and values just outside a ``shard`` are replicated into it.
        Pairs are therefore generated after the last shuffle, and grouping that includes ``shard`` needs no other.
        """
        shards, partitioned = self._deal(df, join_keys)
        members, links = (
            shards.deal(shards.copy(table))
            for table in (self._sections.members, self._sections.links)
        )
        cell_values = partitioned.join(members.hint("shuffle_hash"), SEAT)
        bins = cell_values.groupBy(
            *PLACE, *join_keys, "cell", F.rint(F.col(value_column) / bin_width)
        ).agg(
            F.expr(
                f"struct(min({value_column}) AS low, max({value_column}) AS high, count(*) AS count) AS bin"
            )
        )
        histograms = bins.groupBy(*PLACE, *join_keys, "cell").agg(
            F.collect_list("bin").alias("bins")
        )
        # Hash join: a shard's seat keys and histograms fit in memory, and a sort-merge join would sort all its pairs.
        return (
            partitioned.join(links.hint("merge"), SEAT)
            .join(histograms.hint("shuffle_hash"), [*PLACE, *join_keys, "cell"])
            .select(*df.columns, "shard", "bins", "covered")
        )

    def linked_nodes(
        self, members: DataFrame, graph_keys: Sequence[str], cell_size: float
    ) -> DataFrame:
        """Return each graph's edges: ``source`` and ``target`` nodes with a pair of ``members`` within the radius.

        Each ``node`` must fit in a cube of side ``cell_size``. Two bounding boxes are linked if their representative
        stations are in range, and pruned if the boxes are out of range. Only unresolved pairs are refined: into
        smaller cubes in dense cells, otherwise by exact position. Refinement of a node pair stops at its first link.
        """
        members = members.withColumns({"parent": F.col("node"), "cell": F.col("node")})
        boxes = _compute_bounding_boxes(members, graph_keys)
        search_radius = self.reach + 2 * cell_size
        sources = _prefix_box_columns(
            boxes.withColumn(
                "area",
                F.explode(grid_cell_ids_within(search_radius, 2 * search_radius)),
            ),
            "source",
        )
        targets = _prefix_box_columns(
            boxes.withColumn("area", grid_cell_id(2 * search_radius)), "target"
        )
        pairs = sources.join(targets, [*graph_keys, "area"]).filter("source <= target")
        in_range_sql = self._within(
            "greatest(source_low_{0} - target_high_{0}, target_low_{0} - source_high_{0}, 0D)"
        )
        linked_sql = f"{self._within('source_{0} - target_{0}')} AS linked"
        edge_keys = [*graph_keys, "source", "target"]
        edges = []
        while True:
            evaluated = materialize(
                pairs.filter(in_range_sql).selectExpr(
                    *edge_keys, "source_cell", "target_cell", linked_sql
                ),
                "boxes",
            )
            edges.append(evaluated.filter("linked").select(*edge_keys).distinct())
            unresolved = evaluated.filter("NOT linked").join(
                edges[-1], edge_keys, "anti"
            )
            if unresolved.isEmpty():
                return _union(edges)
            cell_size /= SPLIT_FACTOR
            cells = unresolved.select(
                *graph_keys,
                F.explode(F.array("source_cell", "target_cell")).alias("cell"),
            )
            station_counts = boxes.join(cells, [*graph_keys, "cell"], "semi").select(
                *graph_keys, "cell", "stations"
            )
            subcell_id = F.when(
                F.col("stations") > self.crowd, grid_cell_id(cell_size)
            ).otherwise(F.concat_ws("/", *AXES))
            members = members.join(station_counts, [*graph_keys, "cell"]).select(
                *graph_keys,
                "node",
                *AXES,
                F.col("cell").alias("parent"),
                F.concat_ws("/", "cell", subcell_id).alias("cell"),
            )
            members = materialize(members, "box-members")
            boxes = _compute_bounding_boxes(members, graph_keys)
            pairs = unresolved.selectExpr(
                *edge_keys,
                "source_cell AS source_parent",
                "target_cell AS target_parent",
            )
            for endpoint in ("source", "target"):
                pairs = pairs.join(
                    _prefix_box_columns(boxes, endpoint),
                    [*graph_keys, endpoint, f"{endpoint}_parent"],
                )

    def _deal(
        self, df: DataFrame, join_keys: Sequence[str]
    ) -> tuple[Shards, DataFrame]:
        """Distribute each row to every shard that needs it, replacing ``city`` with the ``seat`` surrogate key."""
        seats = self._sections.seats
        section_sizes = (
            df.groupBy("city")
            .count()
            .join(seats, "city")
            .groupBy("section")
            .agg(F.sum("count").alias("count"))
        )
        # A task holds each row twice: once as an input row and once in its cell's histogram.
        shards = Shards(section_sizes, weight=2)
        return shards, shards.deal(
            shards.assign(df.join(seats, "city"), join_keys).drop("city", "section")
        )

    @cached_property
    def _sections(self) -> _SpatialPartitions:
        members = self.points.withColumns(
            {
                "cell": grid_cell_id(self.reach / CELLS_PER_RADIUS),
                "parent": grid_cell_id(2 * self.reach),
            }
        )
        candidates = self.points.withColumn(
            "parent", F.explode(grid_cell_ids_within(self.reach, 2 * self.reach))
        )
        links = self._classify(candidates, members, crowd=0).selectExpr(
            "city", "cell", "kind = 'covered' AS covered"
        )
        home_sections = self.points.groupBy("city").agg(
            F.min(F.xxhash64(grid_cell_id(SECTION_KM))).alias("section")
        )
        links = materialize(links.join(home_sections, "city"), "cell-links")
        section_members = members.select("city", "cell").join(
            links.select("cell", "section").distinct(), "cell"
        )
        # A city listed twice has one cell per entry, but its rows are shuffled only once per section.
        seats = section_members.groupBy("city", "section").agg(
            F.collect_list("cell").alias("cells")
        )
        seats = materialize(
            seats.withColumn("seat", F.monotonically_increasing_id()), "seats"
        )
        return _SpatialPartitions(
            home_sections,
            seats.drop("cells"),
            seats.select("seat", "section", F.explode("cells").alias("cell")),
            links.join(seats.drop("cells"), ["city", "section"]),
        )

    @cached_property
    def _cells(self) -> _GridCells:
        cell_size = 2 * self.reach
        members = self.points.withColumns(
            {"cell": grid_cell_id(cell_size), "parent": grid_cell_id(cell_size)}
        )
        candidates = self.points.withColumn(
            "parent", F.explode(grid_cell_ids_within(self.reach, cell_size))
        )
        links, sparse, covered = [], [], []
        while True:
            classified = materialize(
                self._classify(candidates, members, self.crowd), "station-cells"
            )
            kinds = {row.kind for row in classified.select("kind").distinct().collect()}
            links.append(classified.filter("kind != 'cut'").drop("kind"))
            sparse.append(
                members
                if kinds <= {"sparse"}
                else _filter_by_cell_kind(members, classified, "sparse")
            )
            if "covered" in kinds:
                covered.append(_filter_by_cell_kind(members, classified, "covered"))
            if "cut" not in kinds:
                return _GridCells(_union(links), _union(sparse), _union(covered))
            cell_size /= SPLIT_FACTOR
            members = _filter_by_cell_kind(members, classified, "cut").withColumns(
                {"parent": F.col("cell"), "cell": grid_cell_id(cell_size)}
            )
            candidates = classified.filter("kind = 'cut'").selectExpr(
                "city", *AXES, "cell AS parent"
            )

    def _classify(
        self, candidates: DataFrame, members: DataFrame, crowd: int
    ) -> DataFrame:
        cells = members.groupBy("parent", "cell").agg(*_extent_aggregates())
        nearest_corner_within = self._within(
            "greatest(low_{0} - {0}, {0} - high_{0}, 0D)"
        )
        farthest_corner_within = self._within("greatest({0} - low_{0}, high_{0} - {0})")
        kind_sql = f"""CASE WHEN stations <= {crowd} THEN 'sparse'
                        WHEN {farthest_corner_within} THEN 'covered'
                        ELSE 'cut' END AS kind"""
        return (
            candidates.join(cells, "parent")
            .filter(nearest_corner_within)
            .selectExpr("city", *AXES, "cell", kind_sql)
        )

    def _within(self, delta_template: str) -> str:
        """Build a SQL predicate that checks a distance against the radius, given a template for the per-axis delta."""
        squares = (
            f"({delta_template.format(axis)}) * ({delta_template.format(axis)})"
            for axis in AXES
        )
        return f"{' + '.join(squares)} <= {self.reach**2}D"


def _union(dfs: Sequence[DataFrame]) -> DataFrame | None:
    return reduce(DataFrame.unionByName, dfs) if dfs else None


def _extent_aggregates() -> list[Column]:
    """Return aggregate expressions for a group's station count (``stations``) and bounding box."""
    lower_bounds = (F.min(axis).alias(f"low_{axis}") for axis in AXES)
    upper_bounds = (F.max(axis).alias(f"high_{axis}") for axis in AXES)
    return [F.count("*").alias("stations"), *lower_bounds, *upper_bounds]


def _compute_bounding_boxes(members: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Compute each cell's bounding box and the position of one representative station."""
    boxes = members.groupBy(*graph_keys, "node", "parent", "cell").agg(
        *_extent_aggregates(), F.min(F.struct(*AXES)).alias("one")
    )
    return boxes.select("*", "one.*").drop("one")


def _prefix_box_columns(boxes: DataFrame, endpoint: str) -> DataFrame:
    box_columns = [
        "parent",
        "cell",
        *(f"{bound}{axis}" for bound in ("", "low_", "high_") for axis in AXES),
    ]
    return boxes.drop("stations").withColumnsRenamed(
        {"node": endpoint} | {name: f"{endpoint}_{name}" for name in box_columns}
    )


def _filter_by_cell_kind(members: DataFrame, links: DataFrame, kind: str) -> DataFrame:
    return members.join(
        links.filter(F.col("kind") == kind).select("cell").distinct(), "cell", "semi"
    )
