"""Exact top-k search by integer inner product, as a Voronoi kNN join.

An extra coordinate maps all candidates onto a sphere, reducing maximum inner product search to
nearest neighbour search. Queries and candidates are partitioned by their nearest pivot. Per-cell
statistics (the radius and the vectors closest to the pivot) give an upper bound on each query's
k-th neighbour distance, which determines the cells to search. A candidate is replicated only to the
query groups whose search radius covers it, and small groups that search the same cell are packed
into a bundle that shares one copy. Each (bundle, cell) pair is split into tiles of bounded size,
which are scored in exact arithmetic. The bounds only prune comparisons and never change the result.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
)

from panelmend.llm.batches import list_array, list_offsets, map_column, sizes_to_offsets
from panelmend.llm.frames import checkpoint_and_cleanup
from panelmend.session import literal_table

TOP_K = 5
QUANTIZATION_SCALE = 256

# Cap the pivot count because cell statistics and the cell pair table are sent to every executor.
MIN_PIVOTS, MAX_PIVOTS = 16, 256
QUERIES_PER_PIVOT = 4_096
MAX_K = 1_000

# Each side is replicated once per split of the other, so square tiles minimize shuffle volume for
# a given memory budget.
TILE_QUERIES = TILE_CANDIDATES = 32_768

# Well above the floating-point error of a distance on the unit sphere.
_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 128
_COMPONENT_BATCH_SIZE = 1 << 16

_PAIR_SCHEMA = "group int, cell int, bundle int, n_queries bigint, n_candidates bigint"
_HIT_SCHEMA = "query_id bigint, variant bigint, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


def quantize(vector: Column, scale: int = QUANTIZATION_SCALE) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or not finite."""
    is_valid = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = TOP_K,
    tile_queries: int = TILE_QUERIES,
    tile_candidates: int = TILE_CANDIDATES,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``(query_id, rank, vec_id, score)``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Rows with a null in either are dropped,
    and other columns are ignored. A candidate never matches a query with the same id. Ties go to
    the smaller ``vec_id``. Shorter vectors are zero-padded, and scores are clamped to the int64
    range. Duplicate candidates are ranked separately, while queries are deduplicated. The result is
    empty if either input is empty.
    """
    if not 1 <= k <= MAX_K:
        raise ValueError(f"k must be from 1 to {MAX_K}")
    routed = route_to_cells(
        _filter_valid_vectors(queries).distinct(),
        _filter_valid_vectors(candidates),
        k,
        tile_queries,
    )
    if routed is None:
        return literal_table(queries.sparkSession, [], _RESULT_SCHEMA)
    routed_queries, routed_candidates, pairs = routed
    split_counts = broadcast(
        pairs.select(
            "group",
            "cell",
            "bundle",
            ceil(col("n_queries") / tile_queries).alias("query_parts"),
            ceil(col("n_candidates") / tile_candidates).alias("candidate_parts"),
        )
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        return (
            df.join(split_counts, ["group", "cell"])
            .withColumn(
                f"{side}_part", pmod(xxhash64("vec_id"), col(f"{side}_parts")) + 1
            )
            .withColumn(
                f"{other_side}_part", explode(sequence(lit(1), f"{other_side}_parts"))
            )
            .withColumn("group", col("bundle"))
            .drop("bundle", "query_parts", "candidate_parts")
            .groupBy("group", "cell", "query_part", "candidate_part")
        )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _tile_top_k(queries, candidates, k)

    tiles = group_by_tile(routed_queries, "query", "candidate").cogroup(
        group_by_tile(routed_candidates, "candidate", "query")
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        desc("score"), "vec_id"
    )
    hits = tiles.applyInArrow(search_tile, _HIT_SCHEMA)
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def route_to_cells(
    queries: DataFrame, candidates: DataFrame, k: int, tile_queries: int = TILE_QUERIES
) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Return the queries, candidates and row counts for each ``(group, cell)`` pair.

    Groups with at most ``tile_queries`` queries in total share one copy of a cell's candidates.
    That copy is routed to the group that identifies their ``bundle``, and row counts are per
    bundle. Return None if either input is empty.
    """
    n_queries, query_dim = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    n_candidates, candidate_dim, max_norm = candidates.agg(
        F.count("*"), F.max(F.size("vector")), sqrt(F.max(squared_norm))
    ).first()
    if n_queries == 0 or n_candidates == 0:
        return None
    sphere = _SphereProjection(max(candidate_dim, query_dim), max_norm or 1.0)
    n_pivots = min(
        MAX_PIVOTS, max(MIN_PIVOTS, math.ceil(n_queries / QUERIES_PER_PIVOT))
    )
    pivots = np.unique(
        sphere.lift(_sample(candidates, n_candidates, n_pivots)["vector"]), axis=0
    )

    assign_cells = partial(_assign_candidate_cells, sphere, pivots)
    assigned_candidates = checkpoint_and_cleanup(
        _with_fields(candidates, assign_cells, "cell int, distance double", "vector")
    )
    cells = _Cells.summarize(assigned_candidates, sphere, pivots, k)
    bounds_schema = "group int, reach double, cells array<int>"
    bounded_queries = checkpoint_and_cleanup(
        _with_fields(queries, cells.bound, bounds_schema, "vector", "vec_id")
    )
    routed_queries = bounded_queries.withColumn("cell", explode("cells"))

    reach = np.full((len(pivots), len(pivots)), -np.inf)
    query_counts = np.zeros(reach.shape, np.int64)
    for group, cell, count, max_reach in (
        routed_queries.groupBy("group", "cell")
        .agg(F.count("*"), F.max("reach"))
        .collect()
    ):
        query_counts[cell, group], reach[cell, group] = count, max_reach
    bundles = np.array([_pack_bundles(counts, tile_queries) for counts in query_counts])
    pairs = []
    for cell, group in np.argwhere(query_counts).tolist():
        bundle = bundles[cell, group]
        n_bundle_queries = query_counts[cell, bundles[cell] == bundle].sum()
        pairs.append(
            (group, cell, int(bundle), int(n_bundle_queries), int(cells.counts[cell]))
        )

    find_bundles = partial(_find_required_bundles, sphere, pivots, reach, bundles)
    groups = map_column(
        find_bundles, "array<int>", "vector", "cell", slice_size=_COMPONENT_BATCH_SIZE
    )
    return (
        routed_queries.select(
            "group", "cell", "vec_id", "vector", xxhash64("vector").alias("variant")
        ),
        assigned_candidates.select(
            "cell", "vec_id", "vector", groups.alias("groups")
        ).select(explode("groups").alias("group"), "cell", "vec_id", "vector"),
        literal_table(queries.sparkSession, pairs, _PAIR_SCHEMA),
    )


@dataclass(frozen=True)
class _SphereProjection:
    """Maps vectors with dimension up to ``size`` and norm up to ``longest`` to the unit sphere."""

    size: int
    longest: float

    def lift(self, candidates: pa.Array) -> np.ndarray:
        points = _to_matrix(candidates, self.size) / self.longest
        return np.column_stack(
            [points, np.sqrt((1 - (points**2).sum(axis=1)).clip(min=0))]
        )

    def project(self, queries: pa.Array) -> np.ndarray:
        """Normalize queries, since only direction matters. A zero vector stays at the origin."""
        points = _to_matrix(queries, self.size + 1).astype(np.float64)
        return points / np.linalg.norm(points, axis=1, keepdims=True).clip(min=1)


@dataclass(frozen=True)
class _Cells:
    """Per-cell statistics: candidate count, radius and the candidates closest to the pivot."""

    sphere: _SphereProjection
    pivots: np.ndarray
    k: int
    counts: np.ndarray
    radii: np.ndarray
    inner_ids: np.ndarray
    inner_points: np.ndarray

    @classmethod
    def summarize(
        cls,
        candidates: DataFrame,
        sphere: _SphereProjection,
        pivots: np.ndarray,
        k: int,
    ) -> "_Cells":
        counts = np.zeros(len(pivots), np.int64)
        radii = np.full(len(pivots), -np.inf)
        for cell, *stats in (
            candidates.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
        ):
            counts[cell], radii[cell] = stats
        rank = row_number().over(
            Window.partitionBy("cell").orderBy("distance", "vec_id")
        )
        closest = (
            candidates.withColumn("place", rank).filter(col("place") <= k + 1).toArrow()
        )
        points = sphere.lift(closest["vector"])
        return cls(
            sphere, pivots, k, counts, radii, closest["vec_id"].to_numpy(), points
        )

    def bound(self, vectors: pa.Array, ids: pa.Array) -> pa.Array:
        """Return each query's group, search radius around the group's pivot and cells to search."""
        points = self.sphere.project(vectors)
        inner_distances = _pairwise_distances(points, self.inner_points)
        inner_distances[ids.to_numpy()[:, None] == self.inner_ids] = np.inf
        inner_distances = np.pad(
            inner_distances, [(0, 0), (0, self.k)], constant_values=np.inf
        )
        # Distances on the unit sphere never exceed 2.
        upper_bounds = (
            np.partition(inner_distances, self.k - 1, axis=1)[:, self.k - 1].clip(max=2)
            + _TOLERANCE
        )
        pivot_distances = _pairwise_distances(points, self.pivots)
        min_distances = pivot_distances.min(axis=1)
        lower_bounds = np.maximum(
            pivot_distances - self.radii, (pivot_distances - min_distances[:, None]) / 2
        )
        fields = [
            pivot_distances.argmin(axis=1).astype(np.int32),
            min_distances + upper_bounds,
        ]
        required_cells = _true_column_indices(lower_bounds <= upper_bounds[:, None])
        return pa.StructArray.from_arrays(
            [*fields, required_cells], ["group", "reach", "cells"]
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    return typed.dropna().filter(forall("vector", lambda x: x.isNotNull()))


def _sample(df: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Sample up to ``size`` rows by hash, prefiltering so that each task emits few rows."""
    row_hash = xxhash64("vec_id", "vector")
    is_sampled = row_hash % max(1, n_rows // (4 * size)) == 0
    sampled = df.filter(is_sampled).orderBy(row_hash).limit(size).toArrow()
    return sampled if sampled.num_rows else df.limit(size).toArrow()


def _with_fields(
    df: DataFrame, kernel: Callable, schema: str, *input_cols: str
) -> DataFrame:
    struct_col = map_column(
        kernel, schema, *input_cols, slice_size=_COMPONENT_BATCH_SIZE
    )
    return df.withColumn("added", struct_col).select(*df.columns, "added.*")


def _assign_candidate_cells(
    sphere: _SphereProjection, pivots: np.ndarray, vectors: pa.Array
) -> pa.Array:
    distances = _pairwise_distances(sphere.lift(vectors), pivots)
    fields = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
    return pa.StructArray.from_arrays(fields, ["cell", "distance"])


def _pack_bundles(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Bin-pack groups into bundles, smallest first. A bundle takes the id of its first group.

    A group larger than ``capacity`` gets its own bundle.
    """
    bundles = np.arange(len(counts))
    bundle_id, remaining = 0, 0
    for group in np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]:
        if counts[group] > remaining:
            bundle_id, remaining = group, capacity
        bundles[group], remaining = bundle_id, remaining - counts[group]
    return bundles


def _find_required_bundles(
    sphere: _SphereProjection,
    pivots: np.ndarray,
    reach: np.ndarray,
    bundles: np.ndarray,
    vectors: pa.Array,
    cells: pa.Array,
) -> pa.Array:
    cell_ids = cells.to_numpy()
    rows, groups = np.nonzero(
        _pairwise_distances(sphere.lift(vectors), pivots) <= reach[cell_ids]
    )
    is_required = np.zeros((len(cell_ids), len(pivots)), bool)
    is_required[rows, bundles[cell_ids[rows], groups]] = True
    return _true_column_indices(is_required)


def _tile_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates within one tile.

    Candidates are sorted by id and ``argmax`` returns the first maximum, so ties go to the
    smallest id.
    """
    hits = [np.empty((4, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("vec_id")
        query_ids = queries["vec_id"].to_numpy()
        variants = queries["variant"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        query_matrix, candidate_matrix = _exact_operands(
            queries["vector"], candidates["vector"]
        )
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(query_matrix)))
            scores = query_matrix[rows] @ candidate_matrix.T
            if scores.dtype == object:
                scores = scores.clip(-(2**63), 2**63 - 1)
            scores[query_ids[rows, None] == candidate_ids] = -np.inf
            for _ in range(min(k, len(candidate_ids))):
                top_indices = scores.argmax(axis=1)
                top_scores = scores[rows - start, top_indices]
                scores[rows - start, top_indices] = -np.inf
                found = top_scores > -np.inf
                columns = (
                    query_ids[rows],
                    variants[rows],
                    candidate_ids[top_indices],
                    np.where(found, top_scores, 0),
                )
                hits.append(
                    np.stack([column.astype(np.int64) for column in columns])[:, found]
                )
    return pa.table(
        list(np.concatenate(hits, axis=1)), ["query_id", "variant", "vec_id", "score"]
    )


def _exact_operands(*operands: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert to float64 matrices if all partial sums stay exact, otherwise to Python integers."""
    dim = max(int(np.diff(list_offsets(operand)).max()) for operand in operands)
    matrices = [_to_matrix(operand, dim) for operand in operands]
    max_product = math.prod(
        np.abs(matrix.astype(np.float64)).max(initial=0) for matrix in matrices
    )
    return [
        matrix.astype(np.float64 if dim * max_product < 2**52 else object)
        for matrix in matrices
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    has_value = np.arange(dim) < np.diff(list_offsets(vectors))[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(squared_distances.clip(min=0))


def _true_column_indices(mask: np.ndarray) -> pa.Array:
    return list_array(
        np.nonzero(mask)[1].astype(np.int32), sizes_to_offsets(mask.sum(axis=1))
    )
