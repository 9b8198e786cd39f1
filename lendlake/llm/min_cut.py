"""Find the minimum-cost binary labelling of a small graph using maximum flow."""

from collections.abc import Iterable, Sequence


def find_min_cut_labels(
    terminal_weights: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labels, breaking ties in favour of the fewest True labels.

    A positive terminal weight is the cost of labelling a node False (its capacity from the source),
    and a negative one gives the cost of labelling it True (its capacity to the sink). An edge
    (a, b, weight) costs its weight if its endpoints have different labels. Dinic's algorithm finds
    the maximum flow, and nodes still reachable from the source in the residual graph are True.
    """
    excess = list(terminal_weights)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight
    while True:
        levels = _bfs_levels(excess, residual)
        if all(excess[node] >= 0 for node in levels):
            return [node in levels for node in range(len(excess))]
        level_graph = {
            node: [
                neighbour
                for neighbour in residual[node]
                if levels.get(neighbour) == level + 1
            ]
            for node, level in levels.items()
        }
        for node in levels:
            _push_blocking_flow(node, excess, residual, level_graph)


def _bfs_levels(excess: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return the BFS level of each node reachable from the source in the residual graph."""
    queue = [node for node, amount in enumerate(excess) if amount > 0]
    levels = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in levels:
                levels[neighbour] = levels[node] + 1
                queue.append(neighbour)
    return levels


def _push_blocking_flow(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push a node's excess through the level graph until no excess or augmenting path remains."""
    path = [start]
    while path and excess[start] > 0:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            bottleneck = min(
                excess[start], -excess[node], *(residual[a][b] for a, b in path_edges)
            )
            for a, b in path_edges:
                residual[a][b] -= bottleneck
                residual[b][a] += bottleneck
            excess[start] -= bottleneck
            excess[node] += bottleneck
            path = [start]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
