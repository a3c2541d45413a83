"""Shard rebalancing after a capacity change, planned as a minimum-cost flow problem."""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

Arc = tuple[Hashable, Hashable]

_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"


class Transfer(NamedTuple):
    """``size`` bytes assigned from shard ``old`` to shard ``new``. Nothing moves if the ids match."""

    old: int
    new: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Mapping[int, int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Assign every byte of the old shards to a new shard, minimising data movement.

    A byte costs nothing to keep in place, one to move within a zone, and two to move across zones.
    Among the plans that move the least data, this picks the one with the least traffic between
    ``zones``. Routing through per-zone hub nodes keeps the graph size linear in the shard count.
    """
    total_bytes = sum(sizes.values())
    if (
        min(capacities.values(), default=0) < 0
        or sum(capacities.values()) < total_bytes
    ):
        raise ValueError(
            f"Capacities must not be negative, and must hold all {total_bytes} bytes"
        )
    arc_capacities: dict[Arc, int] = {}
    costs: dict[Arc, int] = {}

    def add_arc(
        tail: Hashable, head: Hashable, capacity: int = total_bytes, cost: int = 0
    ) -> None:
        arc_capacities[tail, head], costs[tail, head] = capacity, cost

    for shard, size in sorted(sizes.items()):
        zone = (zones or {}).get(shard)
        add_arc(_SOURCE, ("old", shard), size)
        add_arc(("old", shard), ("new", shard))
        add_arc(("old", shard), ("leaving", zone), cost=1)
        add_arc(("leaving", zone), ("arriving", zone))
        add_arc(("leaving", zone), _BACKBONE, cost=1)
    for shard, capacity in sorted(capacities.items()):
        zone = (zones or {}).get(shard)
        add_arc(_BACKBONE, ("arriving", zone))
        add_arc(("arriving", zone), ("new", shard))
        add_arc(("new", shard), _SINK, capacity)

    flow_paths = _augment_paths(
        _solve_min_cost_flow(arc_capacities, costs), lambda arc: True
    )
    return [Transfer(path[1][1], path[-2][1], size) for path, size in flow_paths]


def _solve_min_cost_flow(
    capacities: Mapping[Arc, int], costs: Mapping[Arc, int]
) -> dict[Arc, int]:
    """Compute a min-cost max flow by saturating successive shortest paths in the residual graph."""
    residual = {**capacities, **{(head, tail): 0 for tail, head in capacities}}
    costs = {**costs, **{(head, tail): -cost for (tail, head), cost in costs.items()}}
    while _SINK in (distances := _compute_shortest_distances(residual, costs)):
        admissible_arcs = {
            (tail, head)
            for (tail, head), cost in costs.items()
            if tail in distances and distances[tail] + cost == distances.get(head)
        }
        for path, flow in _augment_paths(residual, admissible_arcs.__contains__):
            for tail, head in pairwise(path):
                residual[head, tail] += flow
    return {(tail, head): residual[head, tail] for tail, head in capacities}


def _compute_shortest_distances(
    residual: Mapping[Arc, int], costs: Mapping[Arc, int]
) -> dict[Hashable, int]:
    """Return the minimum cost from the source to each reachable node, using Bellman-Ford."""
    adjacency = _build_adjacency(residual, lambda arc: True)
    distances, updated = {_SOURCE: 0}, {_SOURCE}
    while updated:
        frontier, updated = updated, set()
        for tail in frontier:
            for head in adjacency[tail]:
                if (cost := distances[tail] + costs[tail, head]) < distances.get(
                    head, math.inf
                ):
                    distances[head] = cost
                    updated.add(head)
    return distances


def _augment_paths(
    residual: dict[Arc, int], is_admissible: Callable[[Arc], bool]
) -> Iterator[tuple[list, int]]:
    """Yield source-to-sink paths and their flow, deducting it from ``residual`` until none remain."""
    adjacency, path = _build_adjacency(residual, is_admissible), [_SOURCE]
    while path:
        tail = path[-1]
        if tail == _SINK:
            bottleneck = min(residual[arc] for arc in pairwise(path))
            for arc in pairwise(path):
                residual[arc] -= bottleneck
            yield path, bottleneck
            path = [_SOURCE]
        elif not adjacency[tail]:
            path.pop()
            if path:
                adjacency[path[-1]].popleft()
        elif residual[tail, adjacency[tail][0]] and adjacency[tail][0] not in path:
            path.append(adjacency[tail][0])
        else:
            adjacency[tail].popleft()


def _build_adjacency(
    residual: Mapping[Arc, int], is_admissible: Callable[[Arc], bool]
) -> dict[Hashable, deque]:
    adjacency = defaultdict(deque)
    for (tail, head), capacity in residual.items():
        if capacity and is_admissible((tail, head)):
            adjacency[tail].append(head)
    return adjacency
