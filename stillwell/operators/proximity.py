"""Exact geospatial neighbor searches that avoid all-pairs comparisons in dense areas.

Points are indexed in a 3D grid of cubic cells. Each search is compared with every target in a sparse cell, but with
only one target in a dense cell. A dense cell is subdivided and searched only if it could still contain a nearer target.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
)

from stillwell.functions.geo import to_cartesian, arc_to_chord_m, distance_m
from stillwell.operators.joins import join_lookup, union_all
from stillwell.storage.scratch import materialize

# A cell with more targets than this is split into SUBDIVISION_FACTOR parts along each axis.
MAX_SPARSE_CELL_TARGETS = 32
SUBDIVISION_FACTOR = 4

# Distances are compared to the micrometer, roughly the limit of double precision at Earth scale.
DISTANCE_DIGITS = 6
RESOLUTION_M = 10.0**-DISTANCE_DIGITS

_AXES = ("x", "y", "z")


def nearest_within(
    origins: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """Return the ``label`` and ``distance_m`` of the nearest target for each distinct ``position`` in ``origins``.

    ``targets`` must have ``position`` and ``label`` columns. Ties are broken by the smallest label. Origins with no
    target within the radius are omitted. If positions have a ``kind`` field, only targets of the same kind match.
    """
    indexed_targets = _with_grid_cell(
        targets.groupBy("position").agg(F.min("label").alias("label")), radius_m
    )
    searches = _explode_neighbor_cells(
        _with_grid_cell(origins.select("position").distinct(), radius_m), 1
    )
    matches = _search_grid(
        searches.withColumn("search", col("position")),
        indexed_targets,
        radius_m,
        radius_m,
        any_will_do=False,
    )
    nearest = F.min(
        struct(F.round("distance_m", DISTANCE_DIGITS), "label", "distance_m")
    ).alias("nearest")
    return (
        matches.groupBy("position")
        .agg(nearest)
        .select("position", "nearest.label", "nearest.distance_m")
    )


def spanning_edges(locations: DataFrame, radius_m: float) -> DataFrame:
    """Return label edges (``a``, ``b``) that yield the same connected components as all pairs within the radius.

    ``locations`` must have ``position`` and ``label`` columns. The cell diagonal is shorter than the radius, so each
    cell can be represented by its smallest label. Two cells are connected if any pair of their locations is within
    the radius.
    """
    cell_size = 0.99 * radius_m / math.sqrt(3)
    indexed = _with_grid_cell(locations, cell_size)
    cell_labels = indexed.groupBy("cube").agg(F.min("label").alias("cube_label"))
    indexed = materialize(join_lookup(indexed, cell_labels, ["cube"]))
    intra_cell_edges = indexed.select(
        col("label").alias("a"), col("cube_label").alias("b")
    )

    neighbors = occupied_neighbor_cells(
        indexed, math.ceil(radius_m / cell_size)
    ).filter(col("cube") < col("near_cube"))
    distinct_points = indexed.select(
        "position", "point", "cube", col("cube_label").alias("label")
    ).distinct()
    searches = join_lookup(distinct_points, neighbors, ["cube"]).withColumn(
        "search", struct("label", "cube", "near_cube")
    )
    matches = _search_grid(
        materialize(searches), distinct_points, cell_size, radius_m, any_will_do=True
    )
    return intra_cell_edges.unionByName(
        matches.select(col("search.label").alias("a"), col("label").alias("b"))
    )


def occupied_neighbor_cells(df: DataFrame, max_offset: int) -> DataFrame:
    """Pair each ``cube`` in ``df`` with every occupied ``near_cube`` within ``max_offset`` cells, including itself."""
    occupied = df.select("cube").distinct()
    return _explode_neighbor_cells(occupied, max_offset).join(
        occupied.toDF("near_cube"), "near_cube", "left_semi"
    )


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the grid cell that contains a point produced by :func:`to_cartesian`."""
    return struct(*[floor(point[axis] / cell_size).alias(axis) for axis in _AXES])


def _explode_neighbor_cells(df: DataFrame, max_offset: int) -> DataFrame:
    """Explode each row into one row per ``near_cube`` within ``max_offset`` cells of its ``cube`` along each axis."""
    exploded = df
    for axis in _AXES:
        index = col("cube")[axis]
        exploded = exploded.withColumn(
            axis, explode(sequence(index - max_offset, index + max_offset))
        )
    kind = [col("cube.kind")] if _has_kind(df, "cube") else []
    return exploded.select(*df.columns, struct(*_AXES, *kind).alias("near_cube"))


def _with_grid_cell(df: DataFrame, cell_size: float) -> DataFrame:
    """Add the Cartesian ``point`` and its grid cell ``cube``, using a separate grid for each position ``kind``."""
    cell = grid_cell(col("point"), cell_size)
    if _has_kind(df, "position"):
        cell = cell.withField("kind", col("position.kind"))
    return df.withColumn("point", to_cartesian(col("position"))).withColumn(
        "cube", cell
    )


def _has_kind(df: DataFrame, column: str) -> bool:
    return "kind" in df.schema[column].dataType.names


def _search_grid(
    searches: DataFrame,
    targets: DataFrame,
    cell_size: float,
    radius_m: float,
    any_will_do: bool,
) -> DataFrame:
    """Return a few targets within the radius for each ``search``, including the nearest unless ``any_will_do`` is set.

    Each search has one row per origin ``position`` and ``near_cube`` to scan. Pruning uses chord distances, which are
    cheap to compute and rank targets in the same order as great-circle distances.
    """
    chord_radius = arc_to_chord_m(radius_m)
    chord_distance = col("straight")
    best_distance = col("best")
    distance_bound = least(best_distance, lit(chord_radius)) + 2 * RESOLUTION_M
    can_stop_early = (best_distance < chord_radius - RESOLUTION_M) & lit(any_will_do)

    matches = []
    searches = searches.select(
        "search", "position", "point", col("near_cube").alias("parent")
    )
    targets = targets.withColumn("parent", col("cube"))
    while True:
        candidates = materialize(_select_candidates(targets, cell_size))
        best_distances = (
            _join_candidates(searches, candidates)
            .groupBy("search")
            .agg(F.min(chord_distance).alias("best"))
        )
        should_descend = (
            col("crowded")
            & ~can_stop_early
            & (_min_distance_to_cell(cell_size) <= distance_bound)
        )
        pairs = _join_candidates(
            join_lookup(searches, best_distances, ["search"]), candidates
        ).withColumn("descends", should_descend)
        pairs = materialize(
            pairs.filter(col("descends") | (chord_distance <= distance_bound))
        )
        matches.append(pairs.filter(chord_distance <= distance_bound))

        searches = pairs.filter("descends").select(
            "search", "position", "point", col("cube").alias("parent")
        )
        if searches.isEmpty():
            with_distance = union_all(matches).withColumn(
                "distance_m", distance_m(col("position"), col("target"))
            )
            return with_distance.filter(col("distance_m") <= radius_m)
        cell_size /= SUBDIVISION_FACTOR
        subdivided = _with_grid_cell(
            targets.withColumn("parent", col("cube")), cell_size
        )
        targets = materialize(
            join_lookup(
                subdivided,
                searches.select("parent").distinct(),
                ["parent"],
                "left_semi",
            )
        )


def _select_candidates(targets: DataFrame, cell_size: float) -> DataFrame:
    """Return every target in each sparse cell and one representative of each dense (``crowded``) cell."""
    cell_window = Window.partitionBy("parent", "cube")
    if cell_size > RESOLUTION_M:
        # One target over the limit is enough to detect a dense cell. Spark drops the rest before the shuffle.
        targets = (
            targets.withColumn(
                "place", row_number().over(cell_window.orderBy(F.hash("position")))
            )
            .filter(col("place") <= MAX_SPARSE_CELL_TARGETS + 1)
            .withColumn(
                "crowded", F.max("place").over(cell_window) > MAX_SPARSE_CELL_TARGETS
            )
            .filter(~col("crowded") | (col("place") == 1))
        )
    else:
        targets = targets.withColumn("crowded", lit(False))
    renamed = targets.withColumnsRenamed(
        {"position": "target", "point": "target_point"}
    )
    return renamed.select(
        "parent", "cube", "crowded", "label", "target", "target_point"
    )


def _join_candidates(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    chord_distance = _euclidean_norm(
        [col("point")[axis] - col("target_point")[axis] for axis in _AXES]
    )
    return join_lookup(searches, candidates, ["parent"]).withColumn(
        "straight", chord_distance
    )


def _min_distance_to_cell(cell_size: float) -> Column:
    """Return the Euclidean distance from a search point to a cell, a lower bound for every target in that cell."""
    corner_offsets = [
        col("point")[axis] - col("cube")[axis] * cell_size for axis in _AXES
    ]
    return _euclidean_norm(
        [greatest(-offset, offset - cell_size, lit(0.0)) for offset in corner_offsets]
    )


def _euclidean_norm(components: Sequence[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
