"""K-nearest-neighbour search without an all-pairs comparison.

The space is partitioned into cells of bounded size by recursively splitting each oversized cell in four along
its highest-variance axis. A point's neighbours in its own cell give an upper bound on its search radius, and
only cells that intersect that radius are probed. In high dimensions the number of such cells grows with the
data, so the search can be limited to the closest few, which contain nearly all true neighbours.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelworks.functions.numbers import total
from panelworks.operators.skew import lookup_join, repartition_by_keys
from panelworks.storage.scratch import materialize

# Split a cell at these standard deviations from its mean: the quartiles of a normal distribution.
_SPLIT_Z_SCORES = (-0.6745, 0.0, 0.6745)
_FAN_OUT = len(_SPLIT_Z_SCORES) + 1

# A cell ID encodes the path from the root cell and must fit in 64 bits.
_ROOT_CELL = 1
_MAX_LEVELS = 30

# Allows for floating-point error between a distance and the same distance along rotated axes.
_DISTANCE_TOLERANCE = 1e-9

_PROBES_PER_BLOCK = 128
_MAX_PROBES_PER_POINT = 8


def find_nearest_neighbours(
    points_df: DataFrame,
    k: int,
    axes: np.ndarray,
    cell_size: int = 1024,
    closest_cells: int | None = None,
) -> DataFrame:
    """Return `name, rank, neighbour, distance` for the k nearest other points of each `name, vector` row.

    Ties are broken by name. The rows of `axes` are orthonormal directions along which cells are split. Any
    choice gives the same result, but axes aligned with the data's variance are faster. The search is exact unless
    `closest_cells` caps the cells probed per point, which bounds the work per point regardless of data size.
    """
    points_df = materialize(points_df)
    # Duplicate vectors are queried once. A point is among its own k + 1 nearest, and since ties are broken by
    # name, only the first k + 1 names per vector can be returned as neighbours.
    num_nearest = k + 1
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("name"))
    vector = F.col("vector")
    projection = F.array(
        *(
            total(vector[i] * weight for i, weight in enumerate(axis))
            for axis in axes.tolist()
        )
    )
    candidates_df = (
        points_df.withColumn("copy", duplicate_rank)
        .where(F.col("copy") <= num_nearest)
        .withColumn("position", projection)
    )
    indexed_df, levels = _assign_cells(candidates_df, len(axes), cell_size)

    def build_queries(cell_pdf: pd.DataFrame) -> pd.DataFrame:
        """Return one query per distinct vector, reset to the root cell, with a search radius from its own cell."""
        radii = np.concatenate(
            [
                max_distances
                for _, _, max_distances in _iter_distance_blocks(
                    cell_pdf, cell_pdf, num_nearest
                )
            ]
        )
        return cell_pdf.assign(radius=radii, cell=_ROOT_CELL)[cell_pdf["copy"] == 1]

    def search_cell(probes_pdf: pd.DataFrame, cell_pdf: pd.DataFrame) -> pd.DataFrame:
        """Return each probe's nearest points within one cell, including ties."""
        matches = []
        for block_pdf, distances, max_distances in _iter_distance_blocks(
            probes_pdf, cell_pdf, num_nearest
        ):
            probe_idx, point_idx = np.nonzero(distances <= max_distances[:, None])
            names = {
                "searcher": block_pdf["name"].to_numpy()[probe_idx],
                "neighbour": cell_pdf["name"].to_numpy()[point_idx],
            }
            matches.append(
                pd.DataFrame({**names, "distance": distances[probe_idx, point_idx]})
            )
        return pd.concat(matches)

    queries_df = materialize(
        repartition_by_keys(indexed_df, "cell")
        .groupBy("cell")
        .applyInPandas(build_queries, indexed_df.schema)
    )
    probes_df = _find_candidate_cells(
        queries_df, levels, len(axes), closest_cells
    ).select("cell", "name", "vector", "radius")
    probes_df = materialize(probes_df)
    # Salt cells that receive many probes, replicating the cell's points for each salt.
    salt_counts_df = probes_df.groupBy("cell").agg(
        F.ceil(F.count("*") / (_MAX_PROBES_PER_POINT * cell_size)).alias("sittings")
    )
    salt_counts_df = materialize(salt_counts_df)
    salted_probes = lookup_join(probes_df, salt_counts_df, ["cell"]).withColumn(
        "sitting", F.pmod(F.xxhash64("name"), "sittings")
    )
    cell_points = indexed_df.select("cell", "name", "vector").join(
        salt_counts_df, "cell"
    )
    cell_points = cell_points.withColumn(
        "sitting", F.explode(F.sequence(F.lit(0), F.col("sittings") - 1))
    )
    cogroup_keys = ("cell", "sitting")
    salted_probes, cell_points = (
        repartition_by_keys(df.drop("sittings"), *cogroup_keys).groupBy(*cogroup_keys)
        for df in (salted_probes, cell_points)
    )
    cogrouped = salted_probes.cogroup(cell_points)
    matches_df = cogrouped.applyInPandas(
        search_cell, "searcher string, neighbour string, distance double"
    )

    distance_rank = F.row_number().over(
        Window.partitionBy("searcher").orderBy("distance", "neighbour")
    )
    nearest_df = (
        matches_df.withColumn("turn", distance_rank)
        .where(F.col("turn") <= num_nearest)
        .groupBy(F.col("searcher").alias("name"))
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "nearest"
            )
        )
        .join(queries_df, "name")
        .select("vector", "nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda candidate: candidate["neighbour"] != F.col("name")),
        1,
        k,
    )
    return (
        lookup_join(points_df, nearest_df, ["vector"])
        .select("name", F.posexplode(neighbours).alias("index", "near"))
        .select(
            "name",
            (F.col("index") + 1).alias("rank"),
            "near.neighbour",
            "near.distance",
        )
    )


def _assign_cells(
    points_df: DataFrame, num_dims: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their `cell` and initial `radius`, and the cell bounding boxes per non-root level."""
    coordinates = [F.col("position")[i] for i in range(num_dims)]
    agg_funcs = {"low": F.min, "high": F.max, "mean": F.avg, "spread": F.stddev_pop}
    indexed_df = materialize(
        points_df.withColumns(
            {"cell": F.lit(_ROOT_CELL).cast("long"), "radius": F.lit(math.inf)}
        )
    )
    levels = []
    for level in range(_MAX_LEVELS + 1):
        cells_df = materialize(
            indexed_df.where(F.col("cell") >= _FAN_OUT**level)
            .groupBy("cell")
            .agg(
                F.count("*").alias("size"),
                *(
                    F.array(*map(func, coordinates)).alias(name)
                    for name, func in agg_funcs.items()
                ),
            )
        )
        levels.append(cells_df)
        oversized_cells_df = cells_df.where(
            (F.col("size") > cell_size) & (F.array_max("spread") > 0)
        )
        if level == _MAX_LEVELS or oversized_cells_df.isEmpty():
            break
        indexed_df = materialize(_split_cells(indexed_df, oversized_cells_df, num_dims))
    return indexed_df, levels[1:]


def _split_cells(
    indexed_df: DataFrame, oversized_cells_df: DataFrame, num_dims: int
) -> DataFrame:
    split_axis = (F.array_position("spread", F.array_max("spread")) - 1).cast("int")
    splits_df = oversized_cells_df.select(
        "cell",
        split_axis.alias("axis"),
        F.array(
            *(
                F.get("mean", split_axis) + z * F.get("spread", split_axis)
                for z in _SPLIT_Z_SCORES
            )
        ).alias("cuts"),
        _euclidean_norm(
            F.col("high")[i] - F.col("low")[i] for i in range(num_dims)
        ).alias("diagonal"),
    )
    child_idx = total(
        (F.get("position", "axis") > F.col("cuts")[i]).cast("int")
        for i in range(len(_SPLIT_Z_SCORES))
    )
    # An oversized cell has enough neighbours for all its points, so its diagonal bounds their search radius.
    updates = {
        "cell": F.coalesce(F.col("cell") * _FAN_OUT + child_idx, "cell"),
        "radius": F.coalesce(F.col("diagonal") + _DISTANCE_TOLERANCE, "radius"),
    }
    return (
        lookup_join(indexed_df, splits_df, ["cell"], "left")
        .withColumns(updates)
        .select(*indexed_df.columns)
    )


def _find_candidate_cells(
    queries_df: DataFrame, levels: list[DataFrame], num_dims: int, max_cells: int | None
) -> DataFrame:
    """Traverse from the root, returning one row per query and leaf cell whose bounding box intersects its radius."""
    position = F.col("position")
    low = F.col("low")
    high = F.col("high")
    box_distance = _euclidean_norm(
        F.greatest(low[i] - position[i], position[i] - high[i], F.lit(0.0))
        for i in range(num_dims)
    )
    cell_rank = F.row_number().over(Window.partitionBy("name").orderBy("gap", "cell"))
    probes_df = queries_df.withColumn("gap", F.lit(0.0))
    for depth, cells_df in enumerate(levels, start=1):
        children_df = cells_df.select(
            F.expr(f"cell div {_FAN_OUT}").alias("cell"),
            F.col("cell").alias("part"),
            low,
            high,
        )
        probes_df = (
            lookup_join(probes_df, children_df, ["cell"], "left")
            .withColumn(
                "gap", F.when(F.isnull("part"), F.col("gap")).otherwise(box_distance)
            )
            .where(F.col("gap") <= F.col("radius") + _DISTANCE_TOLERANCE)
            .withColumn("cell", F.coalesce("part", "cell"))
            .select(*queries_df.columns, "gap")
        )
        if max_cells is not None and _FAN_OUT**depth > max_cells:
            probes_df = (
                probes_df.withColumn("turn", cell_rank)
                .where(F.col("turn") <= max_cells)
                .drop("turn")
            )
    return probes_df


def _euclidean_norm(components: Iterator[Column]) -> Column:
    return F.sqrt(total(component**2 for component in components))


def _iter_distance_blocks(
    probes_pdf: pd.DataFrame, cell_pdf: pd.DataFrame, num_nearest: int
) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Yield each block of probes, its distance matrix to the cell's points, and each probe's distance cutoff."""
    cell_coords = np.stack(cell_pdf["vector"], axis=1)
    for start in range(0, len(probes_pdf), _PROBES_PER_BLOCK):
        block_pdf = probes_pdf.iloc[start : start + _PROBES_PER_BLOCK]
        deltas = (
            probe_coord[:, None] - cell_coord
            for probe_coord, cell_coord in zip(
                np.stack(block_pdf["vector"], axis=1), cell_coords, strict=True
            )
        )
        distances = np.sqrt(sum(delta * delta for delta in deltas))
        max_distances = block_pdf["radius"].to_numpy()
        if len(cell_pdf) >= num_nearest:
            max_distances = np.minimum(
                max_distances,
                np.partition(distances, num_nearest - 1, axis=1)[:, num_nearest - 1],
            )
        yield block_pdf, distances, max_distances
