"""Composite text density (Sun, Song and Liao, "DOM based content extraction via text density")."""

import math
from collections.abc import Iterable, Sequence

from gridshade.llm.html_tree import Node, SubtreeCounts, iter_ancestors


def composite_density(
    characters: int, tags: int, link_characters: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that grows as link density falls."""
    if not characters:
        return 0.0
    tags = max(tags, 1)
    non_link_characters = max(characters - link_characters, 1)
    penalty = (
        characters / non_link_characters * link_characters
        + page_link_ratio * characters
    )
    inverse_link_ratio = characters / max(link_characters, 1) * tags / max(links, 1)
    return (
        characters
        / tags
        * math.log(max(inverse_link_ratio, 1), math.log(penalty + 1 + math.e))
    )


class NodeDensities:
    """Each node's text density and its density sum (the total of its children's densities).

    Args:
        page_counts: unfiltered counts for the page. Used for the body's density, so that the
            threshold falls between the boilerplate and the article.
        content: counts used for all other nodes.
        trust: per-node weight applied to the density.
    """

    def __init__(
        self,
        nodes: list[Node],
        page_counts: SubtreeCounts,
        content: SubtreeCounts,
        trust: Sequence[float] = (),
    ) -> None:
        self._nodes = nodes
        link_ratio = page_counts.link_characters[0] / max(page_counts.characters[0], 1)
        self.own = [
            composite_density(*counts, link_ratio) for counts in _counts(content)
        ]
        self.own[0] = composite_density(*next(_counts(page_counts)), link_ratio)
        for idx, weight in enumerate(trust):
            self.own[idx] *= weight
        self.sums = [0.0] * len(nodes)
        for node, density in zip(nodes[1:], self.own[1:], strict=True):
            self.sums[node.parent] += density

    def densest(self, indices: Iterable[int]) -> int:
        """Return the node index with the highest density sum, breaking ties by document order."""
        return max(indices, key=lambda idx: (self.sums[idx], -idx))

    def threshold(self, target: int) -> float:
        """Return the minimum density on the path from the body to `target`."""
        return min(self.own[idx] for idx in iter_ancestors(self._nodes, target))

    def reached(self, threshold: float) -> list[bool]:
        """Flag the nodes reachable from the body without density dropping below `threshold`."""
        reachable = [True]
        for node, density in zip(self._nodes[1:], self.own[1:], strict=True):
            reachable.append(reachable[node.parent] and density >= threshold)
        return reachable


def _counts(counts: SubtreeCounts) -> zip:
    return zip(
        counts.characters,
        counts.tags,
        counts.link_characters,
        counts.links,
        strict=True,
    )
