"""Exact top-k inner product search, using a pivot table to prune candidates.

Distances from each vector to a set of pivots are precomputed. By the triangle inequality, the distance
between a query and a candidate is at least the difference of their distances to any pivot, and the largest
difference is the tightest lower bound (Micó, Oncina and Vidal, 1994). Since `2 q·x = |q|² + |x|² - d(q, x)²`,
this gives an upper bound on the inner product. Candidates are scored in descending order of that bound until
no remaining bound reaches the k-th best score. Pruning saves most work on clustered vectors, little on uniform ones.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from ledgerhound.llm import arrays, blocks
from ledgerhound.llm.documents import bounded_sample
from ledgerhound.sources.scratch import materialize

PIVOT_SAMPLE_ROWS = 2048
INITIAL_BATCH_SIZE = 32
# Relative margin added to the upper bounds, well above any floating-point rounding error.
ROUNDING_MARGIN = 1e-6


class PivotTable(NamedTuple):
    """A block of vectors. `distances` has a row for each pivot and a column for each vector."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component `x` to `floor(scale * x)`. Return null if any component is null or not finite."""
    components = embedding.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    pivots: int = 32,
    block_rows: int = 4096,
    exclude_self: bool = True,
) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, `rank`, `vec_id` and `score`. Ties go to the smaller id.

    Both inputs need `vec_id` and an integer `vector`. They are partitioned into blocks of about `block_rows`,
    and each task searches one candidate block for one query block, so either input can be of any size.

    Rows with a null id, vector or component are dropped, and other columns are ignored. Shorter
    or empty vectors are zero-padded. Duplicate candidates are ranked separately. Queries are
    deduplicated, and different vectors with the same query id share one ranking. A score that
    overflows 64 bits raises an error.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be positive")
    candidates = _filter_valid_vectors(candidates)
    distance_udf = blocks.block_udf(
        partial(_compute_pivot_distances, choose_pivots(candidates, pivots)), "binary"
    )
    candidate_table = materialize(
        candidates.withColumn("distances", distance_udf("vector")), "pivot_table"
    )
    query_table = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("distances", distance_udf("vector")),
        "queries",
    )

    grid = {
        "query_block": query_table.count // block_rows + 1,
        "candidate_block": candidate_table.count // block_rows + 1,
    }
    query_tiles = _replicate_to_grid(
        query_table.rows, grid, own="query_block", other="candidate_block"
    )
    candidate_tiles = _replicate_to_grid(
        candidate_table.rows, grid, own="candidate_block", other="query_block"
    )

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows, k, exclude_self)

    tiles = query_tiles.groupBy(*grid).cogroup(candidate_tiles.groupBy(*grid))
    matches = tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    return valid_rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _replicate_to_grid(
    rows: DataFrame, grid: dict[str, int], own: str, other: str
) -> DataFrame:
    """Hash each materialized row to a block on the `own` axis and replicate it across the `other` axis."""
    block_id = pmod(xxhash64("vec_id", "_metadata.row_index"), grid[own]).cast("int")
    return rows.withColumn(own, block_id).withColumn(
        other, explode(sequence(lit(0), lit(grid[other] - 1)))
    )


def choose_pivots(candidates: DataFrame, num_pivots: int) -> pa.ListArray:
    """Select pivots from a bounded sample by farthest-first traversal. The choice affects only performance."""
    sample = bounded_sample(candidates, PIVOT_SAMPLE_ROWS, "vec_id", "vector").toArrow()
    vectors = pa.array([[], *sample["vector"].to_pylist()], pa.list_(pa.int64()))
    matrix = _to_matrices(vectors)[0].astype(np.float64)
    pivot_indices = []
    min_sq_distances = np.full(len(matrix), np.inf)
    for _ in range(num_pivots):
        pivot_indices.append(np.argmax(min_sq_distances))
        min_sq_distances = np.minimum(
            min_sq_distances, _squared_norms(matrix - matrix[pivot_indices[-1]])
        )
    return vectors.take(pivot_indices)


def _to_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(length.max(initial=0) for length in lengths)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[np.arange(width) < length[:, None]] = column.flatten().to_numpy()
    return matrices


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def _compute_pivot_distances(pivots: pa.ListArray, vectors: pa.ListArray) -> pa.Array:
    matrix, pivot_matrix = _to_matrices(vectors, pivots)
    distances = np.sqrt(
        np.maximum(
            _squared_norms(matrix)[:, None]
            + _squared_norms(pivot_matrix)
            - matrix @ (2.0 * pivot_matrix.T),
            0,
        )
    )
    return arrays.to_binary(
        distances.ravel(), len(pivots) * np.arange(len(vectors) + 1)
    )


def _build_pivot_table(rows: pa.Table, vectors: np.ndarray) -> PivotTable:
    distances, _ = arrays.from_binary(rows["distances"], np.float64)
    return PivotTable(
        rows["vec_id"].to_numpy(),
        vectors,
        _squared_norms(vectors),
        distances.reshape(len(rows), -1).T.copy(),
    )


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    matches = [np.zeros((3, 0), np.int64)]
    if len(query_rows) and len(candidate_rows):
        sides = (query_rows, candidate_rows)
        queries, candidates = map(
            _build_pivot_table,
            sides,
            _to_matrices(*(side["vector"].combine_chunks() for side in sides)),
        )
        for query_id, vector, distances in zip(
            queries.ids, queries.vectors, queries.distances.T
        ):
            ids, scores, _ = search(
                candidates, vector, distances, k, query_id if exclude_self else None
            )
            matches.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(
        list(np.concatenate(matches, axis=1)), ["query_id", "vec_id", "score"]
    )


def search(
    table: PivotTable,
    query: np.ndarray,
    distances: np.ndarray,
    k: int,
    excluded_id: int | None = None,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the ids and scores of a block's top `k` candidates, and the number of candidates evaluated."""
    distance_bounds = np.abs(table.distances - distances[:, None]).max(axis=0)
    sq_norm_sums = table.squares + _squared_norms(query[None])
    score_bounds = (sq_norm_sums - distance_bounds**2) / 2 + ROUNDING_MARGIN * (
        sq_norm_sums + distances.max() ** 2
    )
    pending = np.argsort(-score_bounds)
    if excluded_id is not None:
        pending = pending[table.ids[pending] != excluded_id]
    if (
        sq_norm_sums.max() >= 2**63
        and (np.abs(table.vectors[pending] @ query.astype(np.float64)) >= 2**63).any()
    ):
        raise OverflowError(
            "A score doesn't fit in 64 bits; quantize the vectors with a smaller scale"
        )
    ids = np.zeros(0, np.int64)
    scores = np.zeros(0, np.int64)
    num_evaluated = 0
    while len(pending):
        batch, pending = np.split(pending, [max(k, INITIAL_BATCH_SIZE, num_evaluated)])
        num_evaluated += len(batch)
        ids = np.append(ids, table.ids[batch])
        scores = np.append(scores, table.vectors[batch] @ query)
        top_with_ties = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
        top_indices = top_with_ties[
            np.lexsort((ids[top_with_ties], -scores[top_with_ties]))[:k]
        ]
        ids = ids[top_indices]
        scores = scores[top_indices]
        pending = pending[score_bounds[pending] >= scores[-1]]
    return ids, scores, num_evaluated
