"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot-based candidate pruning.

By the triangle inequality, the difference between two fingerprints' distances to a pivot is a lower
bound on their distance to each other. Each fingerprint's Hamming distance to many pivots is
precomputed. A pair is pruned if its largest lower bound exceeds the threshold, and only the
remaining candidates are verified.

Pivots prune pairs but cannot partition them across tasks. For that, the bits are split into blocks:
similar fingerprints match on all but a few blocks, so they share a bucket (the `cell` column).
The search scales without losing connectivity because:

- identical fingerprints are deduplicated first, however many documents share them;
- an oversized bucket is split into shards, and each shard pair is compared in a bounded-size tile;
- if that would need too many shards, the bucket's fingerprints are rebucketed using more, shorter
  blocks, which avoids quadratic work on large clusters of near duplicates;
- any remaining fingerprints use a meet-in-the-middle search over all values within half the
  maximum distance;
- each task returns a spanning forest of its edges, which preserves the connected components.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count, islice, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewash.concurrency import estimate_tasks_for_bytes
from tablewash.llm.documents import (
    join_on_document_key,
    document_key,
    select_keyed_texts,
    document_sort_key,
)
from tablewash.llm.pieces import to_utf8_bytes, map_texts
from tablewash.operators.columns import column
from tablewash.operators.dedup import keep_first
from tablewash.operators.graph import connected_components
from tablewash.operators.joins import join_balanced
from tablewash.storage import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
NUM_PIVOTS = 32
# Target rows per shard of an oversized bucket, and per bin of tiles processed as one batch.
SHARD_ROWS = 1024
BIN_ROWS = 100_000
# Shuffling one row costs about as much as comparing this many pairs.
PAIRS_PER_ROW = 100
# Factor by which the block count grows each time fingerprints are rebucketed.
REFINEMENT_FACTOR = 1.5

_TILE_ROW_BYTES = 16


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text from the XXH64 hashes of its word shingles.

    A bit is set if it is set in more than half of the hashes. Words are split on ASCII whitespace,
    and only A-Z are lowercased. A text shorter than `shingle_words` forms a single shingle, and a
    text with no words has fingerprint 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(encoded, shingle_words)
                for encoded in to_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return map_texts(text, hash_batch, "bigint")


def choose_block_count(num_rows: int, max_distance: int) -> int:
    """Return the lowest-cost block count. More blocks give smaller buckets but need more masks."""

    def estimate_cost(num_blocks: int) -> float:
        rows_per_bucket = num_rows / 2 ** (
            FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
        )
        return comb(num_blocks, max_distance) * (PAIRS_PER_ROW + rows_per_bucket)

    return min(range(max_distance + 1, max_distance + 6), key=estimate_cost)


def build_bucket_masks(num_blocks: int, max_distance: int) -> list[int]:
    """Build bit masks so that any two fingerprints within `max_distance` match on at least one."""
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each (left, right) pair and return every node's root."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _spanning_links(rows: pa.Table, pivots: np.ndarray, max_distance: int) -> pa.Table:
    """Return the (a, b) edges of a spanning forest over the near-duplicate pairs in each tile."""
    fingerprints, nodes = np.unique(rows["fingerprint"].to_numpy(), return_inverse=True)
    bits = fingerprints.view(np.uint64)
    distances = np.bitwise_count(bits[:, None] ^ pivots.view(np.uint64)).astype(np.int8)

    # Sort each tile by distance to the first pivot so that a row's candidates directly follow it.
    tiles = rows["tile"].to_numpy()
    sort_distances = distances[nodes, 0]
    order = np.lexsort((sort_distances, tiles))
    tiles = tiles[order]
    sort_distances = sort_distances[order]
    nodes = nodes[order]
    roots = np.arange(len(fingerprints))
    indices = np.arange(len(nodes))
    for offset in count(1):
        indices = indices[indices + offset < len(nodes)]
        in_range = (
            sort_distances[indices + offset] - sort_distances[indices] <= max_distance
        )
        indices = indices[in_range & (tiles[indices + offset] == tiles[indices])]
        if not len(indices):
            break
        left = nodes[indices]
        right = nodes[indices + offset]
        is_disconnected = roots[left] != roots[right]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_candidate = (
            np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        roots = _union_find(roots, left[is_match], right[is_match])
    has_parent = fingerprints != fingerprints[roots]
    return pa.table(
        {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
    )


def _hamming_ball_tiles(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return (fingerprint, tile) for every value within Hamming distance `radius` of it."""
    tiles = fingerprints.selectExpr("fingerprint", "fingerprint AS tile", "-1 AS bit")
    for _ in range(radius):
        higher_bits = expr(
            f"explode(sequence(least(bit + 1, {FINGERPRINT_BITS}), {FINGERPRINT_BITS}))"
        )
        flipped = expr(f"if(bit < {FINGERPRINT_BITS}, tile ^ shiftleft(1L, bit), tile)")
        tiles = tiles.withColumn("bit", higher_bits).withColumn("tile", flipped)
    return tiles.drop("bit")


def _assign_cells(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Return one (fingerprint, cell) bucket assignment per fingerprint and mask."""
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("cell")
    return fingerprints.withColumn("mask", explode(lit(masks))).select(
        "fingerprint", bucket
    )


def _shard_tiles(buckets: DataFrame) -> DataFrame:
    """Return (fingerprint, tile) rows, with one tile for each pair of a bucket's `shards`."""
    shard_id = pmod(xxhash64("fingerprint"), col("shards"))
    tile = xxhash64(
        "cell", least(shard_id, "other"), greatest(shard_id, "other")
    ).alias("tile")
    other_shard_id = explode(sequence(lit(0), col("shards") - 1))
    return buckets.withColumn("other", other_shard_id).select("fingerprint", tile)


def generate_tile_tables(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> Iterator[tuple[DataFrame, int]]:
    """Yield progressively finer (fingerprint, tile) tables, each with a bound on its row count.

    Any two fingerprints within `max_distance` share a bucket. Either they share one of its tiles,
    or the bucket is so large that rebucketing is cheaper and both are deferred to the next table.
    """
    radius = ceil(max_distance / 2)
    num_rows = fingerprints.count()
    ball_size = sum(
        comb(FINGERPRINT_BITS, num_flips) for num_flips in range(radius + 1)
    )
    num_blocks = choose_block_count(num_rows, max_distance)
    num_shards = col("shards")
    while (fanout := comb(num_blocks, max_distance)) < ball_size:
        buckets = _assign_cells(
            fingerprints, build_bucket_masks(num_blocks, max_distance)
        )
        shard_counts = buckets.groupBy("cell").agg(
            F.ceil(F.count("*") / shard_rows).alias("shards")
        )
        oversized_buckets = materialize(shard_counts.filter(num_shards > 1))
        buckets = join_balanced(buckets, oversized_buckets, ["cell"], "left").fillna(
            1, ["shards"]
        )

        num_blocks = ceil(REFINEMENT_FACTOR * num_blocks)
        next_fanout = min(comb(num_blocks, max_distance), ball_size)
        within_shard_limit = num_shards <= ceil(
            PAIRS_PER_ROW * next_fanout / SHARD_ROWS
        )
        extra_rows, num_deferred = oversized_buckets.agg(
            F.sum(when(within_shard_limit, shard_rows * num_shards * num_shards)),
            count_if(~within_shard_limit),
        ).first()
        yield _shard_tiles(buckets.filter(within_shard_limit)), num_rows * fanout + (
            extra_rows or 0
        )
        if not num_deferred:
            return
        fingerprints = materialize(
            buckets.filter(~within_shard_limit).select("fingerprint").distinct()
        )
        num_rows = fingerprints.count()
        # A small input explodes into a large table, so repartition by the estimated output size.
        num_partitions = estimate_tasks_for_bytes(
            fingerprints.sparkSession, num_rows * next_fanout * _TILE_ROW_BYTES
        )
        fingerprints = fingerprints.repartition(num_partitions, "fingerprint")
    yield _hamming_ball_tiles(fingerprints, radius), num_rows * ball_size


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return (a, b) edges with the same connected components as all pairs within `max_distance`.

    `fingerprints` must be unique on `fingerprint`. It is read several times, so materialize it.
    """
    fingerprints = fingerprints.select("fingerprint")
    pivot_rows = fingerprints.orderBy(xxhash64("fingerprint")).take(NUM_PIVOTS)
    pivots = np.array([row.fingerprint for row in pivot_rows], np.int64)
    tile_tables, row_counts = zip(
        *generate_tile_tables(fingerprints, max_distance, shard_rows)
    )
    num_bins = max(
        estimate_tasks_for_bytes(fingerprints.sparkSession), sum(row_counts) // BIN_ROWS
    )
    return (
        reduce(DataFrame.union, tile_tables)
        .withColumn("bin", pmod(xxhash64("tile"), num_bins))
        .groupBy("bin")
        .applyInArrow(
            lambda rows: _spanning_links(rows, pivots, max_distance), "a long, b long"
        )
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return (key, fingerprint, leader) for each row and (leader, first) for each group."""
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = materialize(select_keyed_texts(docs).select("key", fingerprint_col))
    edges = link_fingerprints(
        materialize(hashed_docs.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "leader")
    members = join_balanced(hashed_docs, components, ["fingerprint"], "left")
    members = materialize(
        members.withColumn("leader", coalesce("leader", "fingerprint"))
    )
    return members, members.groupBy("leader").agg(
        F.min(document_sort_key())["key"].alias("first")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Cluster near duplicates and return (doc_id, fingerprint, component_id).

    `component_id` is the smallest ID in the document's connected component. The result has one row
    per input row, including duplicates, and is empty for empty input. Texts are hashed in full.
    Null and empty texts have fingerprint 0, which is matched like any other value. `component_id`
    is null only if every ID in the group is null. Other input columns are ignored.
    """
    members, groups = _cluster_documents(docs, shingle_words, max_distance)
    return join_balanced(members, groups, ["leader"]).select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the full row with the smallest ID from each group in `near_duplicate_groups`.

    Ties on ID are broken by row content, so the result is deterministic.
    """
    members, groups = _cluster_documents(docs, shingle_words, max_distance)
    representatives = join_balanced(members, groups, ["leader"]).filter("key = first")
    key_counts = materialize(representatives.groupBy("key").count())
    unique_keys, duplicate_keys = (
        key_counts.filter(f"count {op} 1").select("key") for op in "=>"
    )

    # Only the few rows with duplicate keys need a second shuffle to break ties.
    tiebreaker = xxhash64(to_json(struct(*map(column, docs.drop("text").columns))))
    tied_rows = join_on_document_key(docs, materialize(duplicate_keys), "left_semi")
    tied_rows = tied_rows.select(
        document_key(), struct("*").alias("row"), tiebreaker.alias("details")
    )
    deduplicated = keep_first(tied_rows, ["key"], ["details"]).select("row.*")
    return join_on_document_key(docs, unique_keys, "left_semi").union(deduplicated)
