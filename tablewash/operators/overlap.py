"""Exact nearest neighbours by member set overlap, such as films that share fans.

A self-join on the member would produce a row for every pair of that member's items. Instead, items
are assigned to buckets (the `cell` column) of similar workload. Each bucket receives the item lists
of its items' members as arrays and counts overlaps in NumPy, so only candidate pairs become rows.
All lists use the same sort order and a pair is counted at its earlier item, so a bucket needs only
a suffix of each list.

Most edges and pairs belong to the largest items, a fixed number of which are broadcast. Their edges
are not shuffled by item, and a bucket prunes the pairs among them that are outside the top k of
both items. Small items sort first, so a bucket has many pairs of each later item to prune from.

Skew is handled without approximation:

- An item with too much work for one bucket is sharded by member, and the partial counts are summed.
  Sharded items sort last, so only pairs of two sharded items have partial counts.
- Among items with identical member sets, only the first few can be a neighbour of any item. The
  remaining duplicates are excluded from the search and get those few as their neighbours.
- The item lists of hot members, those with the most items, are never expanded. Each item records
  its hot members in a bitmask, which is used to complete the counts afterwards. Among items that
  share only hot members, the smallest are the most similar, so only those become candidates.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewash.operators.dedup import top_per_group
from tablewash.operators.joins import join_balanced
from tablewash.operators.ordering import with_position
from tablewash.storage import materialize

# Maximum list entries expanded per shard of an item, and the number of full shards per bucket.
SHARD_WORK = 1_000_000
SHARDS_PER_CELL = 16
# With more buckets than this, each task processes several buckets sequentially.
MAX_TASKS = 50_000
# A member is hot (a "giant") if it alone would generate this many pairs per input edge.
GIANT_PAIRS_PER_LINK = 20
MAX_GIANTS = 10
# Broadcast at most this many items and this many members, which amounts to a few megabytes.
MAX_BROADCAST_ROWS = 100_000


def _make_overlap_counter(batch_work: int) -> Callable[[pa.Table], pa.Table]:
    """Build the per-bucket overlap counter as a closure, so executors do not need this package."""

    def count_overlaps(bucket: pa.Table) -> pa.Table:
        thresholds = bucket["needs"].combine_chunks()
        item_lists = bucket["items"]
        encoded = pc.list_flatten(item_lists).dictionary_encode().combine_chunks()
        items = encoded.dictionary.to_numpy().astype(np.int64)
        item_codes = encoded.indices.to_numpy()

        # A list starts with one anchor item per threshold. Each anchor pairs with all later items.
        rows = thresholds.value_parent_indices().to_numpy()
        list_sizes = pc.list_value_length(item_lists).to_numpy().astype(np.int64)
        suffix_sizes = (
            list_sizes[rows] - (np.arange(len(rows)) - np.searchsorted(rows, rows)) - 1
        )
        list_ends = np.cumsum(list_sizes)[rows]
        anchor_codes = item_codes[list_ends - suffix_sizes - 1].astype(np.int64)
        item_thresholds = np.zeros(len(items), np.int64)
        item_thresholds[anchor_codes] = thresholds.flatten().to_numpy()

        # Expand pairs in batches to limit memory use. An anchor is never split across batches.
        batch_ids = (np.cumsum(np.bincount(anchor_codes, suffix_sizes)) // batch_work)[
            anchor_codes
        ]
        order = np.argsort(batch_ids, kind="stable")
        results = []
        for batch in np.split(order, np.flatnonzero(np.diff(batch_ids[order])) + 1):
            sizes = suffix_sizes[batch]
            other_codes = item_codes[
                np.arange(sizes.sum())
                + np.repeat(list_ends[batch] - np.cumsum(sizes), sizes)
            ]
            pair_codes = (
                np.repeat(anchor_codes[batch] * len(items), sizes) + other_codes
            )
            pairs, shared = np.unique(pair_codes, return_counts=True)
            keep = shared >= item_thresholds[pairs // len(items)]
            first, second = (
                items[codes] for codes in np.divmod(pairs[keep], len(items))
            )
            columns = [
                np.minimum(first, second),
                np.maximum(first, second),
                shared[keep],
            ]
            results.append(pa.table(columns, ["first", "second", "shared"]))
        return pa.concat_tables(results)

    return count_overlaps


def _make_pair_pruner(
    largest_items: pa.Table, count: int, min_shared: int, batch_size: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that drops pairs of `largest_items` outside both items' local top `count`.

    Pairs that involve any other item or have only a partial count cannot be scored yet and are kept.
    """
    largest_items = largest_items.sort_by("item").select(
        ["item", "size", "mask", "shards"]
    )
    items, sizes, masks, shards = (
        values.to_numpy() for values in largest_items.columns
    )
    bit_counts = np.array([mask.bit_count() for mask in range(2**MAX_GIANTS)])

    def prune_batch(pairs: pa.RecordBatch) -> pa.RecordBatch:
        # `items` is sorted, so its indices break ties the same way as the item IDs.
        first, second = (
            pc.index_in(pairs[side], pa.array(items)).fill_null(-1).to_numpy()
            for side in ("first", "second")
        )
        rows = np.flatnonzero((first >= 0) & (second >= 0))
        rows = rows[(shards[first[rows]] == 1) | (shards[second[rows]] == 1)]
        first, second = first[rows], second[rows]
        shared = (
            pairs["shared"].to_numpy()[rows] + bit_counts[masks[first] & masks[second]]
        )
        similarity = (
            (shared >= min_shared) * shared / (sizes[first] + sizes[second] - shared)
        )

        src = np.concatenate([first, second])
        dst = np.concatenate([second, first])
        order = np.lexsort([dst, -np.tile(similarity, 2), src])
        ranks = np.arange(len(src)) - np.searchsorted(src[order], src[order])
        keep = np.ones(len(pairs), bool)
        keep[rows] = False
        keep[np.tile(rows, 2)[order[ranks < count]]] = True
        return pairs.filter(keep)

    def prune(pairs: pa.Table) -> pa.Table:
        batches = pairs.combine_chunks().to_batches(batch_size)
        return pa.Table.from_batches(map(prune_batch, batches), pairs.schema)

    return prune


def _top_rows_for_broadcast(rows: DataFrame, metric_col: str, key: str) -> DataFrame:
    """Return the top rows by `metric_col`, capped so that they are always safe to broadcast."""
    return materialize(rows.orderBy(desc(metric_col), key).limit(MAX_BROADCAST_ROWS))


def _assign_cells(
    items: DataFrame, min_shared: int, shard_work: int
) -> tuple[DataFrame, int]:
    """Return the items that have work, with `shards`, `spare` and `turn`, and the bucket count.

    For an unsharded item, `turn` is its bucket ID. Sharded items sort after the last bucket.
    """
    shards = ceil(col("work") / shard_work)
    total_work, unsharded_work = items.agg(
        F.sum("work"), F.sum(when(shards == 1, col("work")))
    ).first()
    parallelism = items.sparkSession.sparkContext.defaultParallelism
    num_buckets = max((total_work or 0) // (shard_work * SHARDS_PER_CELL), parallelism)
    # Hot members can add to a pair's overlap later, so its threshold is lowered by `spare`. Items
    # with the least slack sort first, so a pair uses the stricter threshold of its two items.
    # A shard has only partial counts, so it cannot filter and emits every pair.
    max_slack = lit(min_shared - 1)
    slack = when(shards > 1, max_slack).otherwise(least(bit_count("mask"), max_slack))
    items = items.dropna(subset=["work"]).withColumns(
        {"shards": shards, "spare": slack}
    )
    ordered = with_position(items, ["shards", "spare", "size", "item"], "work")
    cumulative_fraction = col("position") / (unsharded_work or 1)
    bucket_id = (
        when(shards > 1, num_buckets)
        .otherwise(cumulative_fraction * num_buckets)
        .cast("int")
    )
    return (
        materialize(ordered.withColumn("turn", bucket_id).drop("position", "work")),
        num_buckets,
    )


def _hash_bucket(num_buckets: Column, *values: Column | str) -> Column:
    return pmod(xxhash64(*values), num_buckets)


def _partition_links_by_member(
    edges: DataFrame, items: DataFrame, largest_items: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition the edges of `items` by member, adding `shards`, `spare` and `turn`.

    `largest_items` is joined after the shuffle, so its edges are shuffled only once and stay narrow.
    """
    route = struct("shards", "spare", "turn")
    broadcast_routes = broadcast(largest_items.select("item", route.alias("sent")))
    item_routes = items.select("item", route.alias("joined"))
    other_edges = join_balanced(
        edges.join(broadcast_routes, "item", "left_anti"), item_routes, ["item"]
    )
    return (
        edges.join(broadcast_routes, "item", "left_semi")
        .unionByName(other_edges, allowMissingColumns=True)
        .repartition(num_partitions, "member")
        .join(broadcast_routes, "item", "left")
        .withColumn("route", coalesce("sent", "joined"))
        .select("member", "item", "route.*")
    )


def _shared_counts(
    edges: DataFrame, items: DataFrame, count: int, min_shared: int, shard_work: int
) -> DataFrame:
    """Return partial (first, second, shared) counts of non-hot members for candidate pairs."""
    items, num_buckets = _assign_cells(items, min_shared, shard_work)
    largest_items = _top_rows_for_broadcast(items, "size", "item")
    num_partitions = min(num_buckets, MAX_TASKS)
    count_overlaps = _make_overlap_counter(shard_work)
    prune = _make_pair_pruner(largest_items.toArrow(), count, min_shared, shard_work)

    # Each list is replicated to many buckets, so downcast the IDs to int when they all fit.
    int_id = col("item").try_cast("int")
    shards = col("shards")
    item = int_id if items.agg(bool_and(int_id.isNotNull())).first()[0] else col("item")
    shard_bucket = _hash_bucket(
        lit(num_buckets), "item", _hash_bucket(shards, "member")
    ).cast("int")
    bucket = when(shards > 1, shard_bucket).otherwise(col("turn"))
    entry = struct("spare", "turn", item.alias("item"), bucket.alias("cell"))
    thresholds = transform("entries.spare", lambda slack: min_shared - slack).alias(
        "needs"
    )
    # For each run of consecutive items in the same bucket, emit the list suffix starting at that run.
    buckets = col("cells")
    start = col("start")
    length = size("items")
    run_starts = F.filter(
        sequence(lit(1), length - 1),
        lambda pos: ~get(buckets, pos - 1).eqNullSafe(get(buckets, pos - 2)),
    )
    stop = coalesce(get("starts", col("run_no") + 1), length)
    return (
        _partition_links_by_member(edges, items, largest_items, num_partitions)
        .groupBy("member")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .filter(size("entries") > 1)
        .select(
            col("entries.cell").alias("cells"),
            thresholds,
            col("entries.item").alias("items"),
        )
        .withColumn("starts", run_starts)
        .select("*", posexplode_outer("starts").alias("run_no", "start"))
        .select(
            get(buckets, start - 1).alias("cell"),
            F.slice("needs", start, stop - start).alias("needs"),
            F.slice("items", start, length).alias("items"),
        )
        .repartitionById(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda table: prune(count_overlaps(table)),
            "first bigint, second bigint, shared bigint",
        )
    )


def _pairs_through_giants(
    items: DataFrame, num_hot_members: int, count: int, min_shared: int
) -> DataFrame:
    """Return (first, second, 0) candidate pairs that can qualify on hot members alone.

    Each item is paired with the smallest other items for each number of shared hot members.
    """
    eligible = items.filter(bit_count("mask") >= min_shared)
    order = ["size", "other"]
    candidates = (
        top_per_group(
            eligible.withColumnRenamed("item", "other"), ["mask"], order, count + 1
        )
        .withColumn("asker", explode(sequence(lit(0), lit(2**num_hot_members - 1))))
        .withColumn("common", bit_count(col("mask").bitwiseAND(col("asker"))))
        .filter(col("common") >= min_shared)
    )
    top_candidates = top_per_group(candidates, ["asker", "common"], order, count + 1)
    return (
        join_balanced(
            eligible, top_candidates.selectExpr("asker AS mask", "other"), ["mask"]
        )
        .filter("item != other")
        .select(least("item", "other"), greatest("item", "other"), lit(0))
    )


def _prune_duplicate_items(
    edges: DataFrame, count: int, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Keep only the first `count` + 1 items with each identical member set.

    Returns the remaining edges and the final neighbour rows of the dropped items.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "member")) for seed in range(2))
    fingerprint = struct(F.count("*").alias("size"), *hashes).alias("members")
    has_enough_members = col("members.size") >= min_shared
    items = materialize(
        edges.groupBy("item").agg(fingerprint).filter(has_enough_members)
    )
    representatives = materialize(
        top_per_group(items, ["members"], ["item"], count + 1)
    )
    duplicates = materialize(items.join(representatives, "item", "left_anti"))
    neighbours = representatives.filter(col("place") <= count).withColumnRenamed(
        "item", "other"
    )
    duplicate_results = join_balanced(duplicates, neighbours, ["members"]).selectExpr(
        "item", "place", "other", "members.size AS shared", "1D AS similarity"
    )
    if not duplicates.isEmpty():
        edges = materialize(join_balanced(edges, duplicates, ["item"], "left_anti"))
    return edges, duplicate_results


def _scored_pairs(
    edges: DataFrame, count: int, min_shared: int, shard_work: int
) -> DataFrame:
    """Return (item, other, shared, similarity) for a superset of each item's top `count` pairs."""
    degrees = edges.groupBy("member").agg(F.count("*").alias("degree"))
    degrees = materialize(degrees.filter(col("degree") > 1))
    max_pairs = GIANT_PAIRS_PER_LINK * (degrees.agg(F.sum("degree")).first()[0] or 0)
    top_members = _top_rows_for_broadcast(degrees, "degree", "member")
    ranked_members = enumerate(
        top_members.orderBy(desc("degree"), "member").take(MAX_GIANTS), 1
    )
    # Fewer than `min_shared` hot members cannot qualify a pair on their own, so they add no cost.
    hot_members = [
        row.member
        for rank, row in ranked_members
        if rank < min_shared or row.degree**2 > max_pairs
    ]
    hot_conditions = [col("member") == member for member in hot_members]
    hot_bit = sum(
        (cond.cast("int") * (1 << i) for i, cond in enumerate(hot_conditions)), lit(0)
    )

    # The work estimate only affects load balancing, so a mean degree suffices for other members.
    other_members = degrees.join(broadcast(top_members), "member", "left_anti")
    mean_degree = other_members.agg(
        ceil(F.sum(F.pow("degree", 2)) / F.sum("degree"))
    ).first()[0]
    work = F.sum(when(hot_bit == 0, coalesce("degree", lit(mean_degree))))
    items = materialize(
        edges.join(broadcast(top_members), "member", "left")
        .groupBy("item")
        .agg(
            F.count("*").alias("size"),
            bit_or(hot_bit).alias("mask"),
            work.alias("work"),
        )
        .filter(col("size") >= min_shared)
    )
    counts = _shared_counts(
        edges.filter(hot_bit == 0), items, count, min_shared, shard_work
    )
    if len(hot_members) >= min_shared:
        counts = counts.union(
            _pairs_through_giants(items, len(hot_members), count, min_shared)
        )
    first_items, second_items = (
        items.drop("work").toDF(side, f"{side}_size", f"{side}_mask")
        for side in ("first", "second")
    )
    # Repartition once so that the aggregation and the first join share a shuffle.
    grouped = counts.repartition("first").groupBy("first", "second")
    pairs = grouped.agg(F.sum("shared").alias("shared")).join(first_items, "first")
    pairs = join_balanced(pairs, second_items, ["second"])

    shared = col("shared") + bit_count(col("first_mask").bitwiseAND(col("second_mask")))
    return pairs.filter(shared >= min_shared).select(
        stack(lit(2), "first", "second", "second", "first").alias("item", "other"),
        shared.alias("shared"),
        (shared / (col("first_size") + col("second_size") - shared)).alias(
            "similarity"
        ),
    )


def nearest_by_overlap(
    memberships: DataFrame,
    item_col: str,
    member_col: str,
    count: int,
    min_shared: int,
    shard_work: int = SHARD_WORK,
) -> DataFrame:
    """Find each item's top `count` neighbours by Jaccard similarity, breaking ties by lowest ID.

    Item IDs must be integers. Returns (item, place, other, shared, similarity) for pairs that share
    at least `min_shared` members.
    """
    raw_edges = memberships.select(item_col, member_col).toDF("item", "member")
    edges, duplicate_results = _prune_duplicate_items(
        materialize(raw_edges.dropna().distinct()), count, min_shared
    )
    scored = _scored_pairs(edges, count, min_shared, shard_work)
    top_neighbours = top_per_group(
        scored, ["item"], [desc("similarity"), "other"], count
    )
    return top_neighbours.select(*duplicate_results.columns).union(duplicate_results)
