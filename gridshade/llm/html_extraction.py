"""Extract a page's main text by composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011). Each node is
scored by characters per tag, boosted if its link density is below the page's and penalised if it is
above. The node whose children have the highest total density is the top candidate. The minimum
density on its path from the body is the threshold that additional article parts must meet.

Markup that is explicitly not content, such as `<nav>`, is excluded from the sums and the output.
A block that only resembles boilerplate by name or structure is down-weighted instead. It is kept if
it still contains the top candidate, or if the signal is weak and it is a dense part of the same
article. A headline, `<article>` or `<main>` is a hint that can add parts to the article.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.llm import html_tree, tasks
from gridshade.llm.html_density import NodeDensities
from gridshade.llm.html_furniture import BoilerplateDetector
from gridshade.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    TEXT,
    Node,
    SubtreeCounts,
    iter_ancestors,
    get_text_children,
)
from gridshade.llm.tasks import Batches

_CONTAINER_TAGS = BLOCK_TAGS - HEADING_TAGS - {"p", "pre", "br", "hr"}
_PROSE_STRUCTURE_TAGS = frozenset(
    "blockquote dd dl figure li ol table tbody thead tr ul".split()
)
_PROSE_TAGS = _PROSE_STRUCTURE_TAGS | HEADING_TAGS | {"p", "pre"}
# Minimum fraction of the page's content that semantic markup must contain to count as a hint.
_MIN_HINT_SHARE = 0.2
# Additional parts must exceed this fraction of the top candidate's density sum and character count.
_MIN_PART_SHARE = 0.3
# Stricter thresholds for parts outside an article with a headline, or with explicit article markup.
_LEAST_PART_BESIDE_HEADLINE = 0.6
_LEAST_PART_BESIDE_ARTICLE = 1.0
# Minimum density sum to keep a weakly flagged block, relative to the top candidate's own density.
_MIN_SUSPECT_SHARE = 0.25
# Within the article, a container with multiple links and a link density above this is a menu.
_MENU_LINK_SHARE = 0.7


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `text` and `n_chars` (code points) in one scan with no shuffle.

    Each input row produces one output row, including duplicates. A null `page_id` or `url` is
    passed through. Null or empty `html`, or a page with no article, produces an empty string. Pages
    are never truncated. If containers tie on density sum, the first is the top candidate. Extra
    columns are ignored.
    """
    inputs = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), "html"
    )
    extracted = tasks.map_batches(
        inputs, _extract_text_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def main_text(page: str | None) -> str:
    """Return the article's blocks in document order, one per line, with whitespace collapsed."""
    document = _Page(html_tree.parse_html((page or "").removeprefix("\ufeff")))
    return "\n".join(
        block for root in document.article() for block in document.blocks(root)
    )


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in tasks.text_blocks(batches, "html"):
        texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
        yield batch.drop_columns("html").append_column("text", texts)


class _Page:
    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        page_counts = SubtreeCounts(nodes, [False] * len(nodes))
        self.enclosing = self._find_enclosing()
        self.furniture = self._settle(
            BoilerplateDetector(nodes, page_counts, self.enclosing), page_counts
        )
        self.content = SubtreeCounts(nodes, self.furniture)
        self.densities = NodeDensities(nodes, page_counts, self.content)

    def article(self) -> list[int]:
        """Return the roots of the disjoint subtrees that form the article, in document order."""
        containers = self._containers(0, self.content)
        if not containers:
            return []
        top_candidate = self.densities.densest(containers)
        reachable = self.densities.reached(self.densities.threshold(top_candidate))
        parts = self._rivals(
            [idx for idx in containers if reachable[idx]], top_candidate
        )
        main_root = self._prose_around(top_candidate)
        hints = self._hints()
        if not hints and (sections := self._titled_sections(main_root, parts)):
            main_root, parts = sections[0], set(sections)
        # Heavy markup can lower an article's density, so also keep the densest hinted container.
        hinted = [idx for hint in hints for idx in self._containers(hint, self.content)]
        main_roots = (
            {main_root, self._prose_around(self.densities.densest(hinted))}
            if hinted
            else {main_root}
        )
        parts |= {part for idx in main_roots for part in (idx, *self._companions(idx))}
        parts.update(self._rest_of_articles(sorted(parts), reachable))

        roots = []
        for idx in sorted(parts):
            if not roots or idx >= self.nodes[roots[-1]].end:
                roots.append(idx)
        return self._with_headline(roots, reachable)

    def blocks(self, root: int) -> Iterator[str]:
        """Return the non-empty text blocks in a subtree."""
        fragments: list[list[str]] = [[]]
        block_ends, idx = set(), root
        while idx < self.nodes[root].end:
            node = self.nodes[idx]
            if node.tag in BLOCK_TAGS or idx in block_ends:
                fragments.append([])
            if node.tag in BLOCK_TAGS:
                block_ends.add(node.end)
            if self.furniture[idx] or self._is_menu(idx):
                idx = node.end
                continue
            if node.tag == TEXT:
                fragments[-1].append(node.text)
            idx += 1
        blocks = (
            b" ".join("".join(block).encode().split()).decode() for block in fragments
        )
        return (block for block in blocks if block and not block.isspace())

    def _find_enclosing(self) -> list[int]:
        """Return each node's enclosing `<article>` index, falling back to `<main>` and then 0."""
        enclosing = [0]
        for idx, node in enumerate(self.nodes[1:], 1):
            parent_scope = enclosing[node.parent]
            starts_scope = node.tag == "article" or (
                node.tag == "main" and not parent_scope
            )
            enclosing.append(idx if starts_scope else parent_scope)
        return enclosing

    def _settle(
        self, detector: BoilerplateDetector, page_counts: SubtreeCounts
    ) -> list[bool]:
        """Return a per-node boilerplate mask, using density to classify the suspect blocks."""
        nodes = self.nodes
        suspects = detector.doubts
        weights = [1.0]
        for idx, node in enumerate(nodes[1:], 1):
            weights.append(
                min(weights[node.parent], suspects[idx].trust if idx in suspects else 1)
            )
        content = SubtreeCounts(nodes, detector.certain)
        weighted = NodeDensities(nodes, page_counts, content, weights)
        unweighted = NodeDensities(nodes, page_counts, content)
        top_candidate = weighted.densest([0, *self._containers(0, content)])
        article = self._story_around(top_candidate)
        min_sum = _MIN_SUSPECT_SHARE * unweighted.own[top_candidate]
        exempt = set(iter_ancestors(nodes, top_candidate))
        for idx, score in suspects.items():
            if (
                score.is_slight
                and self._overlap(idx, article)
                and unweighted.sums[idx] >= min_sum
            ):
                exempt.add(idx)
        excluded = [False]
        for idx, node in enumerate(nodes[1:], 1):
            is_boilerplate = detector.certain[idx] or (
                idx in suspects and idx not in exempt
            )
            excluded.append(excluded[node.parent] or is_boilerplate)
        return excluded

    def _story_around(self, candidate: int) -> int:
        """Return the enclosing `<article>`, or the container of this section or prose structure."""
        if self.nodes[self.enclosing[candidate]].tag == "article":
            return self.enclosing[candidate]
        ancestors = iter_ancestors(self.nodes, self._prose_around(candidate))
        return next(idx for idx in ancestors if self.nodes[idx].tag != "section")

    def _hints(self) -> list[int]:
        """Return likely article roots, based on `<article>`, `<main>` or the headline."""
        characters = self.content.characters
        min_characters = _MIN_HINT_SHARE * characters[0]
        landmarks = sorted(set(self.enclosing) - {0})
        outermost = [
            idx for idx in landmarks if not self.enclosing[self.nodes[idx].parent]
        ]
        if sum(characters[idx] for idx in outermost) < min_characters:
            outermost = []
        for headline in reversed(self._headlines(len(self.nodes))):
            for idx in iter_ancestors(self.nodes, headline):
                has_enough_text = (
                    characters[idx] - characters[headline] >= min_characters
                )
                if has_enough_text and self.nodes[idx].tag in _CONTAINER_TAGS:
                    # An article that does not overlap the headline's container is a teaser.
                    return [i for i in outermost if self._overlap(i, idx)] or [idx]
        return outermost

    def _overlap(self, left: int, right: int) -> bool:
        return left < self.nodes[right].end and right < self.nodes[left].end

    def _rest_of_articles(
        self, parts: list[int], reachable: list[bool]
    ) -> Iterator[int]:
        """Expand parts to their `<article>`, skipping children that are neither dense nor prose.

        An article with inline text outside any block is yielded whole to avoid splitting its lines.
        """
        visited = set()
        for part in parts:
            article = self.enclosing[part]
            if self.nodes[article].tag != "article" or article in visited:
                continue
            visited.add(article)
            children = self._parts(article)
            selected = [
                idx for idx in children if reachable[idx] or self._holds_prose(idx)
            ]
            has_inline_text = any(
                self.nodes[idx].tag not in BLOCK_TAGS for idx in children
            )
            yield from (
                [article] if selected == children or has_inline_text else selected
            )

    def _holds_prose(self, idx: int) -> bool:
        subtree = range(idx, self.nodes[idx].end)
        return any(
            self.nodes[i].tag in _PROSE_TAGS and self.content.characters[i]
            for i in subtree
        )

    def _containers(self, root: int, content: SubtreeCounts) -> list[int]:
        return [
            idx
            for idx in range(root, self.nodes[root].end)
            if self.nodes[idx].tag in _CONTAINER_TAGS and content.characters[idx]
        ]

    def _headlines(self, end: int) -> list[int]:
        """Return the `<h1>` indices before `end`, skipping link-only ones such as a site name."""
        characters = self.content.characters
        link_chars = self.content.link_characters
        return [
            i
            for i in range(end)
            if self.nodes[i].tag == "h1" and characters[i] > link_chars[i]
        ]

    def _rivals(self, containers: list[int], top_candidate: int) -> set[int]:
        """Return containers comparable to the top candidate in density sum and character count."""
        article = self.enclosing[top_candidate] or self._story_around(top_candidate)
        tags = {node.tag for node in self.nodes[article : self.nodes[article].end]}
        min_outside_ratio = (
            _LEAST_PART_BESIDE_HEADLINE if "h1" in tags else _MIN_PART_SHARE
        )
        if self.enclosing[top_candidate] and tags & HEADING_TAGS:
            min_outside_ratio = _LEAST_PART_BESIDE_ARTICLE

        def exceeds_threshold(idx: int) -> bool:
            min_ratio = (
                _MIN_PART_SHARE if self._overlap(idx, article) else min_outside_ratio
            )
            metrics = (self.densities.sums, self.content.characters)
            return all(
                metric[idx] > min_ratio * metric[top_candidate] for metric in metrics
            )

        return set(filter(exceeds_threshold, containers)) - set(
            iter_ancestors(self.nodes, top_candidate)
        )

    def _titled_sections(self, main_root: int, candidates: set[int]) -> list[int]:
        """Return the longest part, if titled, followed by the others with the same heading level.

        These delimit the article when the markup does not. If `main_root` is the body and holds
        only containers, those containers are used as the parts.
        """
        children = self._parts(0)
        is_wrapper = not main_root and all(
            self.nodes[i].tag in _CONTAINER_TAGS for i in children
        )
        sections = children if is_wrapper else sorted({main_root, *candidates})
        sections.sort(key=self.content.characters.__getitem__, reverse=True)
        tag = self._opening(sections[0])
        return [
            idx for idx in sections if self._opening(idx) == tag and tag in HEADING_TAGS
        ]

    def _parts(self, idx: int) -> list[int]:
        return get_text_children(self.nodes, self.content, idx)

    def _opening(self, idx: int) -> str:
        """Return the tag of a container's first child that contains text."""
        return self.nodes[self._parts(idx)[0]].tag

    def _prose_around(self, idx: int) -> int:
        """Resolve a list, quotation or data table to the container of its surrounding text."""
        ancestors = iter_ancestors(self.nodes, idx)
        return next(
            i for i in ancestors if self.nodes[i].tag not in _PROSE_STRUCTURE_TAGS
        )

    def _companions(self, root: int) -> Iterator[int]:
        """Yield related siblings: matching tag and class, lead paragraphs and surrounding prose."""
        parent = self.nodes[root].parent
        siblings = self._parts(parent) if root else []
        title = next(
            (i for i in siblings if parent and self.nodes[i].tag in HEADING_TAGS), root
        )
        tag, class_name = tag_and_class = self._kind(root)
        is_explicit_section = tag == "section" or class_name is not None
        is_paragraph = title < root and self._is_paragraph(root)
        is_in_prose = any(
            title < i < root and self.nodes[i].tag == "p" for i in siblings
        )
        for idx in siblings:
            if self._kind(idx) == tag_and_class:
                if is_explicit_section or (
                    is_paragraph and title < idx and self._is_paragraph(idx)
                ):
                    yield idx
            if title < idx < root and self._is_lead(idx):
                yield idx
            if (
                title < min(idx, root)
                and self.nodes[idx].tag in _PROSE_TAGS
                and is_in_prose
            ):
                yield idx

    def _kind(self, idx: int) -> tuple[str, str | None]:
        node = self.nodes[idx]
        return node.tag, None if node.tag == TEXT else node.attributes().get("class")

    def _is_paragraph(self, idx: int) -> bool:
        return all(
            self.nodes[child].tag not in BLOCK_TAGS for child in self._parts(idx)
        )

    def _is_lead(self, idx: int) -> bool:
        child_tags = {self.nodes[child].tag for child in self._parts(idx)}
        return self.nodes[idx].tag == "p" or child_tags == {"p"}

    def _with_headline(self, roots: list[int], reachable: list[bool]) -> list[int]:
        """Prepend the nearest preceding headline, unless the article already has one.

        If the article is untitled and the headline is in a separate container, also include the
        headline's lead paragraphs that meet the density threshold.
        """
        first = roots[0]
        is_titled = self._opening(first) in HEADING_TAGS
        if headlines := self._headlines(self.nodes[first].end):
            headline = self.nodes[headlines[-1]]
            is_separate = self.nodes[headline.parent].end <= first
            if is_separate and not is_titled:
                siblings = [
                    i
                    for i in self._parts(headline.parent)
                    if i >= headline.end and reachable[i]
                ]
                roots = [*filter(self._is_lead, siblings), *roots]
            is_site_name = is_titled and is_separate and self._is_menu(headline.parent)
            return (
                [headlines[-1], *roots]
                if headline.end <= first and not is_site_name
                else roots
            )
        siblings = (
            self._parts(self.nodes[first].parent) if first and not is_titled else []
        )
        previous = [idx for idx in siblings if idx < first][-1:]
        return [
            *(idx for idx in previous if self.nodes[idx].tag in HEADING_TAGS),
            *roots,
        ]

    def _is_menu(self, idx: int) -> bool:
        """Return whether a node is a container of mostly links, or a link-only `<div>`."""
        node, counts = self.nodes[idx], self.content
        if (
            node.tag == "div"
            and 0 < counts.link_characters[idx] == counts.characters[idx]
        ):
            return True
        return (
            counts.links[idx] > 1
            and node.tag in _CONTAINER_TAGS
            and counts.link_characters[idx] > _MENU_LINK_SHARE * counts.characters[idx]
        )
