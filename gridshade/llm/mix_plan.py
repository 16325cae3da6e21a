"""Compute per-source word targets and allocate them across overlapping sources.

Planning uses one word count per membership *pattern*: the set of sources a document belongs to.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from fractions import Fraction

from gridshade.llm.min_cost_flow import FlowNetwork

Source = str | None
Pattern = tuple[Source, ...]

# Number of steps by which the per-word cost increases during each epoch over a pattern.
_STEPS_PER_EPOCH = 4


def by_code_point(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


def compute_source_sizes(pattern_sizes: Mapping[Pattern, int]) -> dict[Source, int]:
    """Return word counts sorted by source. A shared document counts toward each of its sources."""
    sizes = Counter()
    for pattern, size in pattern_sizes.items():
        sizes.update(dict.fromkeys(pattern, size))
    return {source: sizes[source] for source in sorted(sizes, key=by_code_point)}


def compute_capped_targets(
    budget: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Split `budget` by weight, capping each source at its limit and redistributing the excess."""
    targets = dict.fromkeys(limits, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in limits
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: limits[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight, Fraction(limits[source])
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def allocate_words(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, list[int]]:
    """Return the number of words allocated from each pattern to each of its sources.

    The per-word cost increases as more of a pattern is used, so the min-cost flow meets the quotas
    with the least repetition. If shared documents cannot satisfy all competing sources within
    `max_epochs`, as many words as are available are allocated.
    """
    allocations = {}
    for patterns in _group_overlapping_patterns(pattern_sizes):
        network, arcs_by_pattern = FlowNetwork(), {}
        for pattern in patterns:
            size, node = pattern_sizes[pattern], ("pattern", pattern)
            for step in range(max_epochs * _STEPS_PER_EPOCH):
                capacity = (
                    size * (step + 1) // _STEPS_PER_EPOCH
                    - size * step // _STEPS_PER_EPOCH
                )
                network.add_arc("corpus", node, capacity, cost=2 * step + 1)
            arcs_by_pattern[pattern] = [
                network.add_arc(node, ("source", source), size * max_epochs)
                for source in pattern
            ]
        for source in dict.fromkeys(
            source for pattern in patterns for source in pattern
        ):
            network.add_arc(("source", source), "mix", quotas[source])
        network.solve("corpus", "mix")
        allocations |= {
            pattern: list(map(network.flow, arcs))
            for pattern, arcs in arcs_by_pattern.items()
        }
    return allocations


def _group_overlapping_patterns(
    pattern_sizes: Mapping[Pattern, int],
) -> Iterator[list[Pattern]]:
    """Yield connected components of patterns that share sources. Each is a separate flow problem."""
    sorted_patterns = sorted(
        pattern_sizes, key=lambda pattern: list(map(by_code_point, pattern))
    )
    patterns_by_source = defaultdict(list)
    for pattern in sorted_patterns:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    for start_pattern in sorted_patterns:
        component = {}
        pending_sources = list(start_pattern)
        while pending_sources:
            for pattern in patterns_by_source.pop(pending_sources.pop(), []):
                component[pattern] = None
                pending_sources.extend(pattern)
        if component:
            yield list(component)
