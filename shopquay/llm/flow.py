"""Plan resharding transfers by solving a minimum-cost flow problem."""

from __future__ import annotations

import math
from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

CROSS_ZONE_COST = 4


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from old shard ``source`` to new shard ``target``."""

    source: int
    target: int
    size: int


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
    cross_zone_cost: int = CROSS_ZONE_COST,
) -> list[Transfer]:
    """Plan minimum-cost transfers given old shard ``sizes`` and new shard ``capacities``.

    Bytes that keep their shard ID cost nothing. Moving a byte costs 1, or ``cross_zone_cost`` if
    the shards are in different ``zones``. Transfers are routed through one hub per zone, so the
    network grows linearly rather than quadratically with the number of shards.
    """
    total, zones = sum(sizes.values()), zones or {}
    if total > sum(capacities):
        raise ValueError(
            f"{total} bytes do not fit into capacities of {sum(capacities)}"
        )
    if cross_zone_cost < 1:
        raise ValueError("A move between zones cannot cost less than one inside a zone")
    network = _FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.add("source", ("old", shard), size, 0)
        network.add(("old", shard), ("new", shard), total, 0)
        network.add(("old", shard), ("out of", zones.get(shard)), total, 1)
    for shard, capacity in enumerate(capacities):
        network.add(("into", zones.get(shard)), ("new", shard), total, 0)
        network.add(("new", shard), "sink", capacity, 0)
    for zone in dict.fromkeys([None, *zones.values()]):
        network.add(("out of", zone), ("into", zone), total, 0)
        network.add(("out of", zone), "backbone", total, cross_zone_cost - 1)
        network.add("backbone", ("into", zone), total, 0)
    network.fill("source", "sink")
    pair_bytes: Counter[tuple[int, int]] = Counter()
    for path, size in network.paths("source", "sink"):
        pair_bytes[path[0][1], path[-2][1]] += size
    return [
        Transfer(source, target, size)
        for (source, target), size in sorted(pair_bytes.items())
    ]


@dataclass(eq=False)
class _Arc:
    head: Hashable
    room: int
    cost: int
    forward: bool
    reverse: _Arc | None = None


class _FlowNetwork:
    """A flow network, solved by successive shortest paths."""

    def __init__(self) -> None:
        self._arcs: defaultdict[Hashable, list[_Arc]] = defaultdict(list)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int) -> None:
        arc = _Arc(head, capacity, cost, True)
        reverse = _Arc(tail, 0, -cost, False)
        arc.reverse, reverse.reverse = reverse, arc
        self._arcs[tail].append(arc)
        self._arcs[head].append(reverse)

    def fill(self, source: Hashable, sink: Hashable) -> None:
        """Compute a minimum-cost maximum flow, saturating the cheapest augmenting paths first."""
        while sink in (distances := self._distances(source)):
            level_graph = {
                node: deque(
                    arc
                    for arc in self._arcs[node]
                    if distances.get(arc.head) == (cost + arc.cost, hops + 1)
                )
                for node, (cost, hops) in distances.items()
            }
            while self._push(level_graph, source, sink, math.inf):
                pass

    def paths(self, source: Hashable, sink: Hashable) -> Iterator[tuple[list, int]]:
        """Decompose the flow into paths, yielding the nodes after ``source`` and the path flow."""
        flow_arcs = {
            node: deque(arc for arc in arcs if arc.forward and arc.reverse.room)
            for node, arcs in self._arcs.items()
        }
        while flow_arcs.get(source):
            path = [source]
            while path[-1] != sink:
                path.append(flow_arcs[path[-1]][0].head)
            flow = min(flow_arcs[node][0].reverse.room for node in path[:-1])
            for node in path[:-1]:
                flow_arcs[node][0].reverse.room -= flow
                if not flow_arcs[node][0].reverse.room:
                    flow_arcs[node].popleft()
            yield path[1:], flow

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Return the minimum cost to each reachable node and the fewest hops at that cost."""
        distances = {source: (0, 0)}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            cost, hops = distances[node]
            for arc in self._arcs[node]:
                new_distance = (cost + arc.cost, hops + 1)
                if arc.room and new_distance < distances.get(arc.head, (math.inf, 0)):
                    distances[arc.head] = new_distance
                    queue.append(arc.head)
        return distances

    def _push(
        self, level_graph: dict, node: Hashable, sink: Hashable, limit: float
    ) -> float:
        if node == sink:
            return limit
        while level_graph[node]:
            arc = level_graph[node][0]
            if arc.room and (
                flow := self._push(level_graph, arc.head, sink, min(limit, arc.room))
            ):
                arc.room -= flow
                arc.reverse.room += flow
                return flow
            level_graph[node].popleft()
        return 0
