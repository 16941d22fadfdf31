"""Exact top-k maximum inner product search, based on LEMP (Teflioudi et al., 2015) and FEXIPRO (Li
et al., 2017).

Candidates are scanned by descending norm, so a query terminates early once the product of the two
norms falls below its k-th best score. Until then, vectors are compared in the candidates' SVD
basis, where the leading coordinates account for most of an inner product. By Cauchy-Schwarz, the
rest adds at most the product of the two residual norms. Only pairs whose upper bound still
qualifies are scored exactly, using the original components.

The sorted candidates are partitioned into bands and the queries into blocks, both of bounded size.
A seed set of the largest-norm candidates gives each query an initial score threshold, and the query
is routed only to bands that can meet it. Pruning efficiency depends on the data; results stay exact.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tablewash.concurrency import estimate_tasks_for_bytes
from tablewash.operators.dedup import top_per_group
from tablewash.operators.ordering import with_position
from tablewash.storage import materialize

BLOCK_BYTES = 16 * 2**20
# Partial products use the singular vectors covering this fraction of the candidates' squared norm.
LEADING_ENERGY_RATIO = 0.9
# Limits on the seed set that initializes thresholds, and on the norm boundaries that route queries.
SEED_ROWS = 2048
MAX_MARKS = 1024

_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 1024
# Slack on upper bounds, relative to the product of two norms. It far exceeds any rounding error.
_EPSILON = 1e-9


class SvdBasis(NamedTuple):
    """Singular vectors as columns, by descending singular value, and how many count as leading."""

    axes: np.ndarray
    leading: int


class VectorBlock(NamedTuple):
    """In-memory vectors. The inner product of two `sketches` is an upper bound on the exact one."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    sketches: np.ndarray


def _to_matrix(list_array: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    values = pc.list_flatten(list_array).to_numpy()
    sizes = pc.list_value_length(list_array).to_numpy()
    matrix = np.zeros((len(sizes), dim), values.dtype)
    matrix[np.arange(dim) < sizes[:, None]] = values
    return matrix


def _build_block(rows: pa.Table, basis: SvdBasis) -> VectorBlock:
    vectors = _to_matrix(rows["vector"], len(basis.axes))
    norms = rows["length"].to_numpy()
    leading, residual = np.hsplit(vectors @ basis.axes, [basis.leading])
    sketches = np.column_stack(
        [leading, np.linalg.norm(residual, axis=1), _EPSILON**0.5 * norms]
    )
    return VectorBlock(rows["id"].to_numpy(), vectors, norms, sketches)


def _products(
    queries: VectorBlock, candidates: VectorBlock, pairs: np.ndarray
) -> np.ndarray:
    chunks = np.array_split(pairs, 1 + len(pairs) * queries.vectors[0].nbytes // 2**20)
    operands = (
        (queries.vectors[chunk[:, 0]], candidates.vectors[chunk[:, 1]])
        for chunk in chunks
    )
    return np.concatenate(
        [np.einsum("ij,ij->i", left, right) for left, right in operands]
    )


def _scan_top_k(
    queries: VectorBlock, candidates: VectorBlock, thresholds: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top (query, candidate) pairs that meet its threshold, and their scores.

    Candidates must be sorted by descending norm. `thresholds` is raised in place to each query's
    k-th best score as the scan proceeds.
    """
    pairs = np.empty((0, 2), int)
    scores = np.empty(0, queries.vectors.dtype)
    start = 0
    while start < len(candidates.ids):
        norm_bounds = (1 + _EPSILON) * queries.lengths * candidates.lengths[start]
        if not len(active := np.flatnonzero(norm_bounds >= thresholds)):
            break
        stop = start + min(start + 2 * count, _CANDIDATE_BATCH_SIZE)
        sketch_bounds = queries.sketches[active] @ candidates.sketches[start:stop].T
        rows, columns = np.nonzero(sketch_bounds >= thresholds[active, None])
        new_pairs = np.column_stack([active[rows], start + columns])
        new_pairs = new_pairs[
            queries.ids[new_pairs[:, 0]] != candidates.ids[new_pairs[:, 1]]
        ]
        exact_scores = _products(queries, candidates, new_pairs)
        qualifies = exact_scores >= thresholds[new_pairs[:, 0]]
        pairs = np.vstack([pairs, new_pairs[qualifies]])
        scores = np.append(scores, exact_scores[qualifies])

        order = np.lexsort((candidates.ids[pairs[:, 1]], -scores, pairs[:, 0]))
        query_indices = pairs[order, 0]
        ranks = np.arange(len(order)) - np.searchsorted(query_indices, query_indices)
        thresholds[query_indices[ranks == count - 1]] = scores[
            order[ranks == count - 1]
        ]
        pairs = pairs[order[ranks < count]]
        scores = scores[order[ranks < count]]
        start = stop
    return pairs, scores


def _iter_query_batches(rows: pa.Table) -> Iterator[pa.Table]:
    return (
        rows.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, len(rows), _QUERY_BATCH_SIZE)
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Return one valid (id, vector, length) per id. The norm is null or NaN if any component is."""
    components = col("vector").cast("array<double>")
    norm = sqrt(aggregate(components, lit(0.0), lambda acc, x: acc + x * x))
    max_norm = (1 - _EPSILON) * 2**31.5 if element_type == "bigint" else float("inf")
    return (
        df.select("id", col("vector").cast(f"array<{element_type}>"))
        .filter(col("id").isNotNull() & (norm < max_norm))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", norm)
    )


def _compute_svd_basis(candidates: DataFrame, dim: int) -> SvdBasis:
    """Compute the right singular vectors from the sum of the per-partition Gram matrices."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (_to_matrix(batch["vector"], dim).astype(float) for batch in batches)
        gram = sum((matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim)))
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partials_df = candidates.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, value double"
    )
    sums = partials_df.groupBy("cell").agg(F.sum("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[sums[0].to_numpy()] = np.nan_to_num(sums[1].to_numpy())
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram.reshape(dim, dim) / (gram.max() or 1)
    )
    cum_energy = np.cumsum(eigenvalues[::-1])
    return SvdBasis(
        eigenvectors[:, ::-1],
        1 + int(np.argmax(cum_energy >= LEADING_ENERGY_RATIO * cum_energy[-1])),
    )


def _route_queries(
    queries: DataFrame,
    seed: pa.Table,
    boundaries: np.ndarray,
    basis: SvdBasis,
    count: int,
) -> DataFrame:
    """Add each query's score threshold from the seed candidates as `floor`.

    Also adds `reach`, the number of descending norm `boundaries` that could meet that threshold.
    """

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed_block = _build_block(seed, basis)
        for rows in (
            rows for batch in batches for rows in _iter_query_batches(pa.table(batch))
        ):
            query_block = _build_block(rows, basis)
            thresholds = np.full(len(rows), -np.inf)
            _scan_top_k(query_block, seed_block, thresholds, count)
            num_reachable = (
                np.outer(query_block.lengths, (1 + _EPSILON) * boundaries)
                >= thresholds[:, None]
            ).sum(axis=1)
            routed = rows.append_column("floor", [thresholds]).append_column(
                "reach", [num_reachable]
            )
            yield from routed.to_batches()

    return queries.mapInArrow(
        route_partition, f"{queries.schema.toDDL()}, floor double, reach bigint"
    )


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (query_id, rank, id, score) for each query's top `count` candidates, excluding its id.

    Both inputs need `id` and `vector` columns; extra columns are ignored. Ties go to the smaller id.
    Integer vectors get exact integer scores. Shorter vectors are zero-padded, and duplicate ids are
    deduplicated by keeping the maximum vector. A row is dropped if its id, vector or any component
    is null or non-finite, or if its squared norm overflows. An empty input returns no rows.
    """
    input_types = [
        df.schema["vector"].dataType.elementType for df in (queries, candidates)
    ]
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    queries = materialize(_filter_valid_vectors(queries, element_type))
    # Of identical vectors, only the `count` smallest ids can rank. Keep one extra for a self-match.
    pruned_df = top_per_group(
        _filter_valid_vectors(candidates, element_type), ["vector"], ["id"], count + 1
    )
    ranked_df = with_position(pruned_df.drop("place"), [desc("length"), "id"])

    sizes_df = queries.select(size("vector").alias("size")).union(
        ranked_df.select(size("vector"))
    )
    dim = sizes_df.agg(F.max("size")).first()[0] or 1
    num_candidates = ranked_df.count()
    basis = _compute_svd_basis(ranked_df, dim)
    block_rows = ceil(block_bytes / (8 * dim))
    num_blocks = ceil(queries.count() / block_rows) or 1
    num_tasks = estimate_tasks_for_bytes(queries.sparkSession)
    band_rows = min(
        block_rows, max(SEED_ROWS, num_candidates * num_blocks // num_tasks)
    )
    num_bands = ceil(num_candidates / band_rows) or 1

    position = col("position")
    bands_per_boundary = ceil(num_bands / MAX_MARKS)
    seed = (
        ranked_df.filter(position < min(SEED_ROWS, block_rows))
        .toArrow()
        .sort_by("position")
    )
    boundaries = (
        ranked_df.filter(position % (bands_per_boundary * band_rows) == 0)
        .select("length")
        .toArrow()
    )
    last_band = least(col("reach") * bands_per_boundary, lit(num_bands)) - 1
    query_tiles = (
        _route_queries(queries, seed, boundaries["length"].to_numpy(), basis, count)
        .filter("reach > 0")
        .withColumn("band", explode(sequence(lit(0), last_band)))
        .withColumn("tile", col("band") * num_blocks + pmod(xxhash64("id"), num_blocks))
    )
    first_tile = floor(position / band_rows) * num_blocks
    candidate_tiles = ranked_df.withColumn(
        "tile", explode(sequence(first_tile, first_tile + num_blocks - 1))
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("position")
        band = _build_block(candidate_table, basis)
        results = []
        for rows in list(_iter_query_batches(query_table)) or [query_table]:
            thresholds = rows["floor"].to_numpy().copy()
            pairs, scores = _scan_top_k(
                _build_block(rows, basis), band, thresholds, count
            )
            ids = rows["id"].take(pairs[:, 0]), candidate_table["id"].take(pairs[:, 1])
            results.append(pa.table([*ids, scores], ["query_id", "id", "score"]))
        return pa.concat_tables(results)

    # Repartition explicitly: AQE would coalesce tiles by byte size, which understates their cost.
    num_partitions = min(num_bands * num_blocks, 2**20)
    id_type = dict(queries.dtypes)["id"]
    query_tiles, candidate_tiles = (
        df.repartition(num_partitions, "tile").groupBy("tile")
        for df in (query_tiles, candidate_tiles)
    )
    scored_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, f"query_id {id_type}, id {id_type}, score {element_type}"
    )
    top_k_df = top_per_group(
        scored_df, ["query_id"], [desc("score"), "id"], count, "rank"
    )
    return top_k_df.select("query_id", "rank", "id", "score")
