"""Graph algorithms implemented as iterative joins and aggregations with checkpointing.

Groups such as a film's cast are modelled as nodes, so a group of n members needs n edges, not n^2.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    least,
    lit,
)

from tablewash.operators.iteration import repeated_join
from tablewash.operators.joins import join_balanced
from tablewash.storage import checkpoint, materialize

# Number of breadth-first search levels to run before pruning the edges of visited members.
LEVELS_PER_SWEEP = 8


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter("a != b").distinct()


def _choose_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Pick each node's lowest-hash neighbour as its leader. On even steps it may pick itself."""
    a, b = (
        expr(f"struct(xxhash64({step}, {side}) AS lot, {side} AS id)") for side in "ab"
    )
    choices = array(b, a) if step % 2 else array_repeat(least(a, b), 2)
    candidates = edges.select(inline(arrays_zip(array("a", "b"), choices))).toDF(
        "node", "offer"
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, leader) for the endpoints of (a, b) edges, with one leader per component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each step merges every node into
    its leader, which removes a constant fraction of the nodes, so even a chain of n nodes takes
    O(log n) steps on a shrinking graph. On alternate steps a node cannot be its own leader, so that
    all the leaves of a hub merge at once.
    """
    # Unlike a checkpoint, a materialized table has accurate size stats, so small joins broadcast.
    edges = materialize(_drop_self_loops(edges))
    leaders_by_step = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, len(leaders_by_step)))
        for side in "ab":
            joined = join_balanced(
                edges, leaders.withColumnRenamed("node", side), [side]
            )
            edges = joined.drop(side).withColumnRenamed("leader", side)
        edges = materialize(_drop_self_loops(edges))
        leaders_by_step.append(leaders)
    labels = leaders_by_step.pop() if leaders_by_step else edges.toDF("node", "leader")
    for leaders in reversed(leaders_by_step):
        resolved = join_balanced(
            leaders, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = materialize(
            resolved.select("node", coalesce("final", "leader").alias("leader"))
        )
    return labels


def cluster_members(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Cluster members that are transitively connected by shared groups. Null groups add no edges.

    Returns one row per member, with `cluster_id` (the smallest member) and `cluster_size`.
    """
    edges = checkpoint(
        memberships.select(member_col, group_col).distinct().toDF("a", "group")
    )
    hubs = edges.groupBy("group").agg(F.min("a").alias("b"))
    leaders = connected_components(join_balanced(edges, hubs, ["group"]))
    labelled = checkpoint(
        edges.selectExpr("a AS node")
        .distinct()
        .join(leaders, "node", "left")
        .select(
            col("node").alias(member_col), coalesce("leader", "node").alias("leader")
        )
    )
    cluster_stats = labelled.groupBy("leader").agg(
        F.min(member_col).alias("cluster_id"), count("*").alias("cluster_size")
    )
    return join_balanced(labelled, cluster_stats, ["leader"]).drop("leader")


def member_pagerank(
    edges: DataFrame,
    member_col: str,
    group_col: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Run PageRank on the undirected member-group graph and return (member, degree, score).

    `edges` must be distinct, and should be materialized because every iteration reads it. The graph
    is bipartite, so member scores depend only on the previous group scores and vice versa. Each
    iteration therefore computes only the side that contributes to the final member scores.
    """
    node_count = (
        sum(edges.agg(count_distinct(member_col), count_distinct(group_col)).first())
        or 1
    )
    src_col, dst_col = (
        (group_col, member_col) if iterations % 2 else (member_col, group_col)
    )
    degree = count("*").alias("degree")
    contribution = (col("score") / col("degree")).alias("share")
    score = ((1 - damping) / node_count + damping * F.sum("share")).alias("score")
    scores = edges.groupBy(src_col).agg(degree, lit(1 / node_count).alias("score"))
    with repeated_join(edges, member_col) as join_members, repeated_join(
        edges, group_col
    ) as join_groups:
        joins = {member_col: join_members, group_col: join_groups}
        for _ in range(iterations):
            scores = (
                joins[src_col](scores.select(src_col, contribution))
                .groupBy(dst_col)
                .agg(degree, score)
            )
            src_col, dst_col = dst_col, src_col
            if src_col == member_col:
                scores = checkpoint(scores)
    return scores


def _expand_frontier(
    edges: DataFrame, member_col: str, group_col: str, frontier: DataFrame, depth: int
) -> list[DataFrame]:
    """Return `frontier`, at distance `depth`, and up to `LEVELS_PER_SWEEP` further BFS levels.

    Stops at the first empty level. A member's neighbours can only be in its own level or an
    adjacent one, so only the last two levels are checked for visited members.
    """
    levels = [frontier]
    min_distance = F.min("distance").alias("distance")
    with repeated_join(edges, member_col) as join_members, repeated_join(
        edges, group_col
    ) as join_groups:
        while len(levels) <= LEVELS_PER_SWEEP and not levels[-1].isEmpty():
            groups = join_members(levels[-1]).groupBy(group_col).agg(min_distance)
            neighbours = join_groups(groups).selectExpr(
                member_col, "distance + 1 AS distance"
            )
            distances = (
                reduce(DataFrame.union, levels[-2:], neighbours)
                .groupBy(member_col)
                .agg(min_distance)
            )
            levels.append(
                checkpoint(distances.filter(col("distance") == depth + len(levels)))
            )
    return levels


def hop_distances(
    edges: DataFrame, member_col: str, group_col: str, sources: DataFrame
) -> DataFrame:
    """Return (member, distance) for every member reachable from `sources`, by breadth-first search.

    The distance is the number of shared groups on the shortest path from any source. `edges` must
    be distinct, and should be materialized because every level reads it. Most members are reached
    within a few levels, so the remaining long chains are traversed on a much smaller, pruned graph.
    """
    frontier = checkpoint(
        sources.select(member_col, lit(0).alias("distance")).distinct()
    )
    visited = []
    while True:
        *levels, frontier = _expand_frontier(
            edges, member_col, group_col, frontier, len(visited) * LEVELS_PER_SWEEP
        )
        if frontier.isEmpty():
            return reduce(DataFrame.union, [*visited, *levels], frontier)
        visited.append(materialize(reduce(DataFrame.union, levels)))
        edges = materialize(
            join_balanced(edges, visited[-1], [member_col], "left_anti")
        )
        # A checkpoint would keep the plan's size estimate, which multiplies at every level.
        frontier = materialize(frontier)
