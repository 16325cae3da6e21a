"""Min-cost max-flow solver using the primal-dual method.

Each shortest-path search finds the cost of the next unit of flow, and blocking flows then push as
much as possible at that cost. Runtime scales with the number of arcs times the number of distinct
costs, rather than with the number of paths.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Hashable


class FlowNetwork:
    """Flow network with integer capacities and non-negative costs. Arc `n ^ 1` reverses arc `n`."""

    def __init__(self) -> None:
        self._nodes: dict[Hashable, int] = {}
        self._arcs_from: dict[int, list[int]] = defaultdict(list)
        self._head: list[int] = []
        self._room: list[int] = []
        self._cost: list[int] = []

    def add_arc(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> int:
        """Add an arc and return its index. Parallel arcs of increasing cost model a convex cost."""
        arc = len(self._head)
        tail = self._node(tail)
        head = self._node(head)
        self._arcs_from[tail].append(arc)
        self._arcs_from[head].append(arc + 1)
        self._head += [head, tail]
        self._room += [capacity, 0]
        self._cost += [cost, -cost]
        return arc

    def flow(self, arc: int) -> int:
        """Return the flow on an arc."""
        return self._room[arc ^ 1]

    def solve(self, source: Hashable, sink: Hashable) -> None:
        """Compute the minimum-cost maximum flow from `source` to `sink`."""
        source = self._node(source)
        sink = self._node(sink)
        potential = [0] * len(self._nodes)
        while sink in (distances := self._distances(source, potential)):
            for node, distance in distances.items():
                potential[node] += distance
            while sink in (level_graph := self._layers(source, potential)):
                self._push_blocking_flow(source, sink, level_graph)

    def _node(self, name: Hashable) -> int:
        return self._nodes.setdefault(name, len(self._nodes))

    def _distances(self, source: int, potential: list[int]) -> dict[int, int]:
        """Run Dijkstra's algorithm, using potentials to keep reverse arc costs non-negative."""
        distances, queue = {source: 0}, [(0, source)]
        while queue:
            distance, node = heapq.heappop(queue)
            if distance > distances[node]:
                continue
            for arc in self._arcs_from[node]:
                head = self._head[arc]
                new_distance = (
                    distance + self._cost[arc] + potential[node] - potential[head]
                )
                if self._room[arc] and new_distance < distances.get(head, math.inf):
                    distances[head] = new_distance
                    heapq.heappush(queue, (new_distance, head))
        return distances

    def _layers(self, source: int, potential: list[int]) -> dict[int, list[int]]:
        """Build the level graph, mapping each shortest-path node to its arcs into the next level."""
        depth = {source: 0}
        level_graph = {}
        queue = [source]
        for node in queue:
            level_graph[node] = []
            for arc in self._arcs_from[node]:
                head = self._head[arc]
                if (
                    self._room[arc]
                    and self._cost[arc] + potential[node] == potential[head]
                ):
                    if head not in depth:
                        depth[head] = depth[node] + 1
                        queue.append(head)
                    if depth[head] > depth[node]:
                        level_graph[node].append(arc)
        return level_graph

    def _push_blocking_flow(
        self, source: int, sink: int, level_graph: dict[int, list[int]]
    ) -> None:
        """Saturate augmenting paths until none remain, pruning saturated and dead-end arcs."""
        path = []
        while level_graph[source]:
            node = self._head[path[-1]] if path else source
            if node == sink:
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                path.clear()
            elif not level_graph[node]:
                level_graph[self._head[path.pop() ^ 1]].pop()
            elif self._room[level_graph[node][-1]]:
                path.append(level_graph[node][-1])
            else:
                level_graph[node].pop()
