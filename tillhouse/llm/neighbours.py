"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Adding one dimension maps all vectors onto a sphere, where the highest inner product is the shortest distance. Queries
and data are partitioned into cells by their nearest pivot. Small per-cell summaries then bound the distance from a
pivot to any neighbour of its queries, and each data row is replicated only to the query groups whose bound it
satisfies. How much this prunes depends on how clustered the vectors are; the result is always exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.arrays import (
    to_list_array,
    unpack_list_array,
    map_slices,
    counts_to_offsets,
    ranges,
    offsets_to_row_indices,
    run_offsets,
)
from tillhouse.sources.tables import create_empty_df

_SCORES_AT_ONCE = 2**20
# Scores that overflow 64 bits are clamped to plus or minus this value, and raise an error only if they reach the top k.
_OVERFLOW = 2**63 - 1
_SAMPLE_PER_PIVOT = 8
_LLOYD_STEPS = 4
# Floating-point tolerance for comparing distances on the unit sphere. It also keeps ties from being pruned.
_SLACK = 1e-6


@dataclass(frozen=True)
class Partitioning:
    """Use at most ``max_pivots`` cells. A task scores about ``group_queries`` queries against ``block_rows`` rows."""

    max_pivots: int = 1024
    group_queries: int = 1024
    block_rows: int = 8192


@dataclass(frozen=True)
class Sphere:
    """Maps vectors of up to ``width`` components onto the unit sphere. ``radius`` is the largest data vector norm."""

    width: int
    radius: float

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        values, offsets = unpack_list_array(vectors)
        padded = np.zeros((len(vectors), self.width), np.int64)
        padded[offsets_to_row_indices(offsets), ranges(0, np.diff(offsets))] = (
            values.to_numpy()
        )
        return padded

    def points(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        """Map vectors onto the sphere. Data gains a coordinate; queries are normalized, which preserves rankings."""
        dense = self.matrix(vectors).astype(float)
        norms = np.linalg.norm(dense, axis=1, keepdims=True)
        if are_queries:
            return np.hstack([dense / np.maximum(norms, 1), np.zeros_like(norms)])
        return (
            np.hstack([dense, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))])
            / self.radius
        )


@dataclass(frozen=True)
class RoutingPlan:
    """Assigns rows to tiles. Cells with queries are listed by group, each with its pivot and search radius ``reach``.

    A group's queries are split into ``parts`` and its candidate data into ``blocks``; a tile is a (part, block) pair.
    """

    cells: np.ndarray
    pivots: np.ndarray
    reach: np.ndarray
    groups: np.ndarray
    parts: np.ndarray
    blocks: np.ndarray

    def query_tiles(self, cells: np.ndarray, salts: np.ndarray) -> pa.Array:
        order = np.argsort(self.cells)
        groups = self.groups[order[np.searchsorted(self.cells, cells, sorter=order)]]
        blocks = self.blocks[groups]
        start_tiles = self._first_tiles()[groups] + salts % self.parts[groups] * blocks
        return to_list_array(ranges(start_tiles, blocks), counts_to_offsets(blocks))

    def data_tiles(self, points: np.ndarray, salts: np.ndarray) -> pa.Array:
        within_radius = _pairwise_distances(points, self.pivots) <= self.reach
        is_candidate = np.logical_or.reduceat(
            within_radius, run_offsets(self.groups)[:-1], axis=1
        )
        rows, groups = np.nonzero(is_candidate)
        parts = self.parts[groups]
        blocks = self.blocks[groups]
        start_tiles = self._first_tiles()[groups] + salts[rows] % blocks
        tiles = np.repeat(start_tiles, parts) + ranges(0, parts) * np.repeat(
            blocks, parts
        )
        return to_list_array(tiles, counts_to_offsets(is_candidate @ self.parts))

    def _first_tiles(self) -> np.ndarray:
        return counts_to_offsets(self.parts * self.blocks)


def quantize(vector: Column, scale: int) -> Column:
    """Convert each component ``x`` to the integer ``floor(scale * x)``. Null and non-finite values become null."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < float("inf"), F.floor(x)))


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    partitioning: Partitioning = Partitioning(),
) -> DataFrame:
    """Return each query's top ``k`` data rows by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored, whatever their names. Rows
    with a null id, vector or component are dropped, and duplicate ids are deduplicated to their smallest vector. Short
    vectors are zero-padded.

    A query never matches its own id, and gets fewer than ``k`` rows if there are not enough candidates. Ties go to the
    smaller id. Scores are exact for vectors of any magnitude; the job fails only if a returned score overflows 64
    bits. If either input is empty, so is the result.
    """
    queries = materialize(_prepare_vectors(queries))
    data = materialize(_prepare_vectors(data))
    row_count, data_width, max_squared_norm = data.agg(
        F.count("*"), F.max(F.size("vector")), F.max("square")
    ).first()
    query_width = queries.agg(F.max(F.size("vector"))).first()[0]
    if not row_count or query_width is None:
        return create_empty_df(
            data.sparkSession, "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT"
        )

    sphere = Sphere(max(data_width, query_width), max(max_squared_norm, 1) ** 0.5)
    pivots = _fit_pivots(data, sphere, min(isqrt(row_count), partitioning.max_pivots))
    queries = materialize(_assign_cells(queries, sphere, pivots, are_queries=True))
    data_cells_df = materialize(
        _assign_cells(data, sphere, pivots, are_queries=False).select(
            "cell", "distance"
        )
    )
    # Plan for k + 1 neighbours, since one of them may be the query itself.
    tiled_queries, tiled_data = _tiled(
        queries,
        data,
        sphere,
        _plan_routes(queries, data_cells_df, pivots, k + 1, partitioning),
    )

    tiles = tiled_queries.groupBy("tile").cogroup(tiled_data.groupBy("tile"))
    candidates_df = tiles.applyInArrow(
        lambda a, b: _top_k_in_tile(a, b, sphere, k),
        "query_id BIGINT, vec_id BIGINT, score BIGINT",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_k_df = candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
    overflow_error = F.raise_error(
        F.format_string(
            "The score of %d and %d does not fit 64 bits.", "query_id", "vec_id"
        )
    )
    return top_k_df.withColumn(
        "score",
        F.when(F.abs("score") < _OVERFLOW, F.col("score")).otherwise(overflow_error),
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    typed_df = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(F.col("vec_id").isNotNull() & squared_norm.isNotNull())
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("square", squared_norm)
    )


def _fit_pivots(data: DataFrame, sphere: Sphere, count: int) -> np.ndarray:
    """Return the k-means centroids of a bounded sample. Pivots affect only replication, never the result."""
    sample = (
        data.orderBy(F.xxhash64("vec_id")).limit(_SAMPLE_PER_PIVOT * count).toArrow()
    )
    points = sphere.points(sample["vector"], are_queries=False)
    pivots = points[:count]
    for _ in range(_LLOYD_STEPS):
        nearest = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.stack(
            [points[nearest == cell].mean(axis=0) for cell in np.unique(nearest)]
        )
    return pivots


def _assign_cells(
    rows: DataFrame, sphere: Sphere, pivots: np.ndarray, are_queries: bool
) -> DataFrame:
    broadcast_pivots = rows.sparkSession.sparkContext.broadcast(pivots)

    def assign_batch(batch: pa.RecordBatch) -> dict:
        distances = _pairwise_distances(
            sphere.points(batch["vector"], are_queries), broadcast_pivots.value
        )
        nearest = {"cell": distances.argmin(axis=1), "distance": distances.min(axis=1)}
        return {"vec_id": batch["vec_id"], "vector": batch["vector"]} | nearest

    return map_slices(
        rows,
        assign_batch,
        "vec_id BIGINT, vector ARRAY<BIGINT>, cell BIGINT, distance DOUBLE",
        "vector",
    )


def _plan_routes(
    queries: DataFrame,
    data_cells_df: DataFrame,
    pivots: np.ndarray,
    k: int,
    partitioning: Partitioning,
) -> RoutingPlan:
    """Build the routing plan and its distance bounds from summaries of at most ``k`` rows per cell."""

    def collect_columns(summary_df: DataFrame) -> list[np.ndarray]:
        return [
            column.to_numpy() for column in summary_df.toArrow().sort_by("cell").columns
        ]

    cells, query_counts, query_radii = collect_columns(
        queries.groupBy("cell").agg(F.count("*"), F.max("distance"))
    )
    data_cells, data_counts, data_radii = collect_columns(
        data_cells_df.groupBy("cell").agg(F.count("*"), F.max("distance"))
    )
    ranked_df = data_cells_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    )
    nearest_cells, nearest_distances = collect_columns(
        ranked_df.filter(F.col("rank") <= k).select("cell", "distance")
    )

    # By the triangle inequality, k rows lie within ``kth_bound`` of a cell's pivot. A query's k-th neighbour is thus
    # within that bound plus the cell's radius of the query, and within that bound plus twice the radius of the pivot.
    pivot_distances = _pairwise_distances(pivots[cells], pivots)
    kth_bound = np.array(
        [
            np.sort(row[nearest_cells] + nearest_distances)[:k][-1]
            for row in pivot_distances
        ]
    )
    search_radii = kth_bound + 2 * query_radii + _SLACK

    order = _nearest_neighbour_order(pivot_distances[:, cells])
    counts = query_counts[order]
    groups = offsets_to_row_indices(
        run_offsets(counts_to_offsets(counts)[:-1] // partitioning.group_queries)
    )
    group_starts = run_offsets(groups)[:-1]
    overlaps = np.logical_or.reduceat(
        (pivot_distances[:, data_cells] - data_radii <= search_radii[:, None])[order],
        group_starts,
    )
    parts = np.maximum(
        np.add.reduceat(counts, group_starts) // partitioning.group_queries, 1
    )
    blocks = np.maximum(-(-(overlaps @ data_counts) // partitioning.block_rows), 1)
    return RoutingPlan(
        cells[order], pivots[cells[order]], search_radii[order], groups, parts, blocks
    )


def _nearest_neighbour_order(distances: np.ndarray) -> list[int]:
    """Order cells by greedily visiting the nearest unvisited one, which keeps groups compact."""
    distances, order = distances.copy(), [0]
    while len(order) < len(distances):
        distances[:, order[-1]] = np.inf
        order.append(int(distances[order[-1]].argmin()))
    return order


def _tiled(
    queries: DataFrame, data: DataFrame, sphere: Sphere, routes: RoutingPlan
) -> tuple[DataFrame, DataFrame]:
    """Replicate each query and data row to every ``tile`` that needs it. Salting by id avoids skew on equal vectors."""
    broadcast_routes = data.sparkSession.sparkContext.broadcast(routes)

    def route_batch(batch: pa.RecordBatch) -> dict:
        salts = batch["draw"].to_numpy()
        if "cell" in batch.column_names:
            tiles = broadcast_routes.value.query_tiles(batch["cell"].to_numpy(), salts)
        else:
            tiles = broadcast_routes.value.data_tiles(
                sphere.points(batch["vector"], are_queries=False), salts
            )
        return {"vec_id": batch["vec_id"], "vector": batch["vector"], "tiles": tiles}

    def replicate(rows: DataFrame) -> DataFrame:
        schema = "vec_id BIGINT, vector ARRAY<BIGINT>, tiles ARRAY<BIGINT>"
        routed_df = map_slices(
            rows.withColumn("draw", F.xxhash64("vec_id")), route_batch, schema, "vector"
        )
        return routed_df.select(F.explode("tiles").alias("tile"), "vec_id", "vector")

    return replicate(queries), replicate(data)


def _top_k_in_tile(
    queries: pa.Table, data: pa.Table, sphere: Sphere, k: int
) -> pa.Table:
    """Return each query's top ``k`` matches within one tile."""
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix = sphere.matrix(queries["vector"])
    data_matrix = sphere.matrix(data["vector"])
    matches = [np.empty((3, 0), np.int64)]
    masked_score = np.iinfo(np.int64).min
    batch_size = max(_SCORES_AT_ONCE // max(len(data_ids), 1), 1)
    for start in range(0, len(query_ids), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        scores = _inner_products(query_matrix[start : start + batch_size], data_matrix)
        rows = np.arange(len(batch_ids))
        scores[batch_ids[:, None] == data_ids] = masked_score
        for _ in range(min(k, len(data_ids))):
            best = scores.argmax(axis=1)
            matches.append(np.stack([batch_ids, data_ids[best], scores[rows, best]]))
            scores[rows, best] = masked_score
    matches = np.hstack(matches)
    return pa.table(
        dict(
            zip(("query_id", "vec_id", "score"), matches[:, matches[2] != masked_score])
        )
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using doubles (much faster, and exact) when every sum stays below 2 ** 53."""
    left_norms, right_norms = (np.linalg.norm(side, axis=1) for side in (left, right))
    if left_norms.max(initial=0) * right_norms.max(initial=0) < 2**52:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    scores = left @ right.T
    for row, norm in enumerate(left_norms):
        may_overflow = np.flatnonzero(norm * right_norms >= 2**62)
        exact_scores = right[may_overflow].astype(object) @ left[row].astype(object)
        scores[row, may_overflow] = [
            max(-_OVERFLOW, min(score, _OVERFLOW)) for score in exact_scores
        ]
    return scores


def _pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)
    )
