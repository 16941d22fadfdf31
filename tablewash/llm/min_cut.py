"""Minimum-cost binary graph labeling via a minimum s-t cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def find_min_cut_source_side(
    node_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the node set that maximizes total node weight minus cut edge capacity.

    A positive weight is a capacity from the source, and a negative weight a capacity to the sink.
    Flow is pushed along shortest augmenting paths until it is maximal; the nodes still reachable
    from the source form its side of the cut. If several sets are optimal, this is the smallest.
    """
    excess = list(node_weights)
    residual = [{} for _ in node_weights]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[dict[int, int], int | None]:
        """Return the BFS predecessor map and the nearest node with capacity to the sink, if any."""
        predecessors, queue = {start: start}, [start]
        for node in queue:
            for neighbor, capacity in residual[node].items():
                if (
                    capacity
                    and neighbor not in predecessors
                    and not is_source_side[neighbor]
                ):
                    predecessors[neighbor] = node
                    if excess[neighbor] < 0:
                        return predecessors, neighbor
                    queue.append(neighbor)
        return predecessors, None

    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, target = find_augmenting_path(start)
            if target is None:
                # These nodes can never reach the sink again, so later searches skip them.
                for node in predecessors:
                    is_source_side[node] = True
                break
            path, node = [], target
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start], -excess[target], *(residual[u][v] for u, v in path)
            )
            excess[start] -= flow
            excess[target] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return is_source_side
