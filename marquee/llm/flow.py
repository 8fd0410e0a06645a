"""Plan byte transfers from old shards to new shards as a minimum-cost flow problem.

The network has one node per old shard and one per new shard. Bytes stay in their shard at no cost, move through their
zone's hub at a cost of 1, or cross zones at a higher cost. Routing through hubs needs only a few arcs per shard.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

CROSS_ZONE_COST = 5
_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"


@dataclass(slots=True, eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    back: _Arc | None = None


_FlowNetwork = dict[Hashable, list[_Arc]]


def plan_min_cost_transfers(
    old_sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> dict[tuple[int, int], int]:
    """Return the bytes per ``(old shard, new shard)`` pair, including bytes that stay in place.

    Shards without a zone share a default zone.
    """
    total_bytes, zones = sum(old_sizes.values()), zones or {}
    if sum(capacities) < total_bytes:
        raise ValueError(
            f"The new shards hold {sum(capacities)} bytes, but there are {total_bytes}."
        )
    arcs = [
        (_SOURCE, ("old", shard), size, 0) for shard, size in sorted(old_sizes.items())
    ]
    arcs += [
        (("new", shard), _SINK, capacity, 0)
        for shard, capacity in enumerate(capacities)
    ]
    arcs += [
        (("old", shard), ("new", shard), total_bytes, 0)
        for shard in range(len(capacities))
    ]
    arcs += [
        (("old", shard), ("hub", zones.get(shard)), total_bytes, 1)
        for shard in sorted(old_sizes)
    ]
    arcs += [
        (("hub", zones.get(shard)), ("new", shard), total_bytes, 0)
        for shard in range(len(capacities))
    ]
    for zone in dict.fromkeys([None, *zones.values()]):
        arcs += [
            (("hub", zone), _BACKBONE, total_bytes, CROSS_ZONE_COST - 1),
            (_BACKBONE, ("hub", zone), total_bytes, 0),
        ]

    transfers = Counter()
    for path, amount in _augment_paths(_min_cost_flow(arcs), lambda tail, arc: True):
        transfers[path[0].head[1], path[-2].head[1]] += amount
    return dict(transfers)


def _min_cost_flow(arcs: Sequence[tuple[Hashable, Hashable, int, int]]) -> _FlowNetwork:
    """Compute a minimum-cost flow by successive shortest paths. In the result, each arc's ``room`` holds its flow."""
    residual, forward_arcs = defaultdict(list), []
    for tail, head, capacity, cost in arcs:
        arc = _Arc(head, capacity, cost)
        arc.back = _Arc(tail, 0, -cost, arc)
        residual[tail].append(arc)
        residual[head].append(arc.back)
        forward_arcs.append(arc)

    def is_on_shortest_path(tail: Hashable, arc: _Arc) -> bool:
        return distances.get(arc.head) == (
            distances[tail][0] + arc.cost,
            distances[tail][1] + 1,
        )

    while _SINK in (distances := _find_shortest_distances(residual)):
        for path, amount in _augment_paths(residual, is_on_shortest_path):
            for arc in path:
                arc.back.room += amount
    flow = defaultdict(list)
    for arc in forward_arcs:
        flow[arc.back.head].append(_Arc(arc.head, arc.back.room, arc.cost))
    return flow


def _find_shortest_distances(network: _FlowNetwork) -> dict[Hashable, tuple[int, int]]:
    """Return the minimum cost to each reachable node and the fewest hops at that cost (queue-based Bellman-Ford)."""
    distances = {_SOURCE: (0, 0)}
    queue = deque([_SOURCE])
    while queue:
        cost, hops = distances[tail := queue.popleft()]
        for arc in network[tail]:
            if arc.room and (
                new_distance := (cost + arc.cost, hops + 1)
            ) < distances.get(arc.head, (math.inf, 0)):
                distances[arc.head] = new_distance
                queue.append(arc.head)
    return distances


def _augment_paths(
    network: _FlowNetwork, is_admissible: Callable[[Hashable, _Arc], bool]
) -> Iterator[tuple[list[_Arc], int]]:
    """Saturate source-to-sink paths in place and yield each with its flow. The admissible arcs must be acyclic."""
    remaining_arcs = {tail: deque(arcs) for tail, arcs in network.items()}
    path = []
    while remaining_arcs.get(_SOURCE):
        node = path[-1].head if path else _SOURCE
        if node == _SINK:
            bottleneck = min(arc.room for arc in path)
            for arc in path:
                arc.room -= bottleneck
            yield path, bottleneck
            path = []
        elif not remaining_arcs.get(node):
            path.pop()
            remaining_arcs[path[-1].head if path else _SOURCE].popleft()
        elif (arc := remaining_arcs[node][0]).room and is_admissible(node, arc):
            path.append(arc)
        else:
            remaining_arcs[node].popleft()
