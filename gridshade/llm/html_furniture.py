"""Detect the boilerplate around an article.

Only elements that the HTML standard defines as menus, sidebars, forms or hidden are definite
boilerplate. A block's class or id, or a structure resembling a comment thread, only marks it as
suspect: the block is down-weighted, and density determines the final classification.
"""

import re
from typing import NamedTuple

from gridshade.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    TEXT,
    Node,
    SubtreeCounts,
    iter_ancestors,
    get_text_children,
)

# Elements and ARIA roles that mark boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
# Class and id tokens: strong boilerplate signals, ambiguous words that could also be an article's
# topic, and words that only describe layout.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment commentlist comments "
    "disqus footer header masthead nav navbar newsletter pager pagination popup promo sidebar "
    "signup sponsored subscribe toolbar topbar widget".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "advertising alert aside banner consent cookie cookies copyright disclaimer foot gdpr head "
    "legal menu modal navigation notice promotion rail recommended related replies reply responses "
    "share sharing side social sponsor".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container left links list main page panel posts "
    "right site stories top wrap wrapper".split()
)
_HEADER_WORDS = frozenset(("head", "header"))
_ARTICLE_WORDS = frozenset(("article", "entry", "post"))
_COMMENT_WORDS = frozenset("comment comments replies reply responses".split())

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[a-z]+")
# Names such as "has-sidebar" or "tag-cookies" describe an element's contents, not its role.
_QUALIFIER = re.compile(r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*")
_POST_TAGS = frozenset(("article", "div", "li"))
_POST_SIBLING_TAGS = HEADING_TAGS | {"form"}
_BYLINE_TAGS = frozenset(("a", "address", "cite", "time"))
# Maximum length of an author name, date or reply link.
_BYLINE_CHARACTERS = 50
# Minimum length for text without a headline to count as an article.
_ARTICLE_CHARACTERS = 300
# Fewer paragraphs than this may start with the same markup by chance.
_MIN_INLINE_POSTS = 3
# A form with links and at least this fraction of all text is a framework-generated page wrapper.
_PAGE_FORM_SHARE = 0.9
_SOME_TRUST, _LITTLE_TRUST = 0.5, 0.1


class BoilerplateScore(NamedTuple):
    """Heuristic score for a block suspected of being boilerplate.

    Attributes:
        trust: weight applied to the block's density when ranking article candidates.
        is_slight: whether the signal is weak, so the block may belong to an enclosing article.
    """

    trust: float
    is_slight: bool


class BoilerplateDetector:
    """Flag definite boilerplate subtrees in `certain` and score suspect blocks in `doubts`.

    Args:
        enclosing: index of each node's enclosing `<article>` or `<main>`, or 0 if there is none.
    """

    def __init__(
        self, nodes: list[Node], counts: SubtreeCounts, enclosing: list[int]
    ) -> None:
        self._nodes = nodes
        self._totals = counts
        self._enclosing = enclosing
        self._wrappers = self._find_wrappers()
        self.certain = [False]
        for idx, node in enumerate(nodes[1:], 1):
            self.certain.append(self.certain[node.parent] or self._is_declared(idx))
        self.doubts = self._find_doubts()

    def _find_wrappers(self) -> set[int]:
        """Return the ancestors of the page's only `<main>` or its only `<h1>` within an article."""
        mains = [idx for idx, node in enumerate(self._nodes) if node.tag == "main"]
        headlines = [idx for idx, node in enumerate(self._nodes) if node.tag == "h1"]
        headlines = [idx for idx in headlines if self._enclosing[idx]]
        landmarks = [matches[0] for matches in (mains, headlines) if len(matches) == 1]
        return {
            idx
            for landmark in landmarks
            for idx in iter_ancestors(self._nodes, landmark)
        }

    def _is_declared(self, idx: int) -> bool:
        node = self._nodes[idx]
        if node.tag != TEXT and node.source:
            attrs = node.attributes()
            is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(
                attrs.get("style", "")
            )
            if is_hidden or attrs.get("role") in _BOILERPLATE_ROLES:
                return True
        if node.tag == "form" or (node.tag == "header" and not self._enclosing[idx]):
            return not (idx in self._wrappers or self._belongs_to_story(idx))
        return node.tag in _BOILERPLATE_TAGS

    def _belongs_to_story(self, idx: int) -> bool:
        node, counts = self._nodes[idx], self._totals
        if node.tag == "header" and any(
            words & _ARTICLE_WORDS for words in _tokenize_classes_and_id(node)
        ):
            return True
        text_ratio = counts.characters[idx] / max(counts.characters[0], 1)
        if counts.landmarks[idx]:
            return text_ratio > 0.5
        return (
            node.tag == "form"
            and counts.links[idx] > 1
            and text_ratio >= _PAGE_FORM_SHARE
        )

    def _find_doubts(self) -> dict[int, BoilerplateScore]:
        suspects, suspect_end, prose_length = {}, 0, 0
        headline_ancestors = set(iter_ancestors(self._nodes, self._headline()))
        for idx, node in enumerate(self._nodes):
            if self.certain[idx] or idx in self._wrappers:
                continue
            if node.tag == TEXT and idx >= suspect_end and self._is_prose(idx):
                prose_length += self._totals.characters[idx]
            if not idx or node.tag not in BLOCK_TAGS or node.tag in HEADING_TAGS:
                continue
            follows_prose = prose_length > _BYLINE_CHARACTERS
            scores = filter(
                None, (self._by_name(idx), self._by_shape(idx, follows_prose))
            )
            if not (score := min(scores, default=None)):
                continue
            if not score.is_slight:
                # If the article is known to be elsewhere, even a long thread must not outrank it.
                article_found = self._wrappers or prose_length > _ARTICLE_CHARACTERS
                if article_found or self._totals.characters[idx] < _ARTICLE_CHARACTERS:
                    score = score._replace(trust=0)
            if idx in headline_ancestors:
                score = score._replace(trust=_SOME_TRUST)
            elif not score.is_slight:
                suspect_end = max(suspect_end, node.end)
            suspects[idx] = score
        return suspects

    def _headline(self) -> int:
        """Return the index of the first `<h1>`, falling back to the first `<h2>`.

        Return 0 (the body) if there is neither, or if article-length prose precedes all headings.
        """
        first_seen, prose_length = {}, 0
        for idx, node in enumerate(self._nodes):
            if prose_length > _ARTICLE_CHARACTERS:
                break
            if self._totals.characters[idx] and not self.certain[idx]:
                first_seen.setdefault(node.tag, idx)
                if (
                    node.tag == TEXT
                    and not first_seen.keys() & HEADING_TAGS
                    and self._is_prose(idx)
                ):
                    prose_length += self._totals.characters[idx]
        return first_seen.get("h1") or first_seen.get("h2", 0)

    def _is_prose(self, text_idx: int) -> bool:
        parent_tag = self._nodes[self._nodes[text_idx].parent].tag
        is_long = self._totals.characters[text_idx] > _BYLINE_CHARACTERS
        return parent_tag == "p" or (
            is_long and parent_tag != "a" and parent_tag not in HEADING_TAGS
        )

    def _by_name(self, idx: int) -> BoilerplateScore | None:
        names = _tokenize_classes_and_id(self._nodes[idx])
        if self._enclosing[idx] or any(words & _ARTICLE_WORDS for words in names):
            names = [words - _HEADER_WORDS for words in names]
        ambiguous = [words for words in names if words & _AMBIGUOUS_WORDS]
        has_full_match = any(
            words - _LAYOUT_WORDS <= _AMBIGUOUS_WORDS for words in ambiguous
        )
        if has_full_match or any(words & _BOILERPLATE_WORDS for words in names):
            return BoilerplateScore(_LITTLE_TRUST, is_slight=False)
        return BoilerplateScore(_SOME_TRUST, is_slight=True) if ambiguous else None

    def _by_shape(self, idx: int, follows_prose: bool) -> BoilerplateScore | None:
        children = self._parts(idx)
        if self._is_teaser_list(children):
            return BoilerplateScore(_LITTLE_TRUST, is_slight=False)
        if not (follows_prose and (bylines := self._signatures(children))):
            return None
        # How-to steps and FAQ entries also have short titles, but no author links or dates.
        is_thread = self._announces_comments(children[0]) or all(
            map(self._is_byline, bylines)
        )
        return BoilerplateScore(_LITTLE_TRUST, is_slight=not is_thread)

    def _is_teaser_list(self, children: list[int]) -> bool:
        """Return whether the non-heading children are all articles with linked titles."""
        nodes, counts = self._nodes, self._totals
        entries = [child for child in children if nodes[child].tag not in HEADING_TAGS]
        if len(entries) < 2 or any(nodes[entry].tag != "article" for entry in entries):
            return False
        return all(
            nodes[title].tag in HEADING_TAGS - {"h1"}
            and counts.link_characters[title] == counts.characters[title]
            for title in (self._parts(entry)[0] for entry in entries)
        )

    def _signatures(self, children: list[int]) -> list[int]:
        """Return each post's candidate byline (its short first or last child).

        The result is empty unless `children`, ignoring headings and forms, are similar posts.
        """
        nodes = self._nodes
        posts = [
            child for child in children if nodes[child].tag not in _POST_SIBLING_TAGS
        ]
        if (
            any(nodes[child].tag == "h1" for child in children)
            or any(
                nodes[p].tag not in _POST_TAGS or self._totals.landmarks[p]
                for p in posts
            )
            or len(
                {
                    nodes[post].attributes().get("class", "").split(" ")[0]
                    for post in posts
                }
            )
            != 1
        ):
            return []
        contents = list(map(self._parts, posts))
        bylines = list(map(self._signature, contents))
        if all(
            any(nodes[child].tag in BLOCK_TAGS for child in content)
            for content in contents
        ):
            has_enough_posts = len(posts) > 1
        else:
            # List items in an article often share their leading markup too, such as a bold term.
            leading_tags = {
                (nodes[nodes[content[0]].parent].tag, nodes[content[0]].tag)
                for content in contents
            }
            is_uniform = len(leading_tags) == 1 and {"li", TEXT}.isdisjoint(
                *leading_tags
            )
            has_enough_posts = is_uniform and len(posts) >= _MIN_INLINE_POSTS
        is_post_list = has_enough_posts or self._announces_comments(children[0])
        return bylines if is_post_list and all(bylines) else []

    def _signature(self, children: list[int]) -> int | None:
        for child in (children[0], children[-1]) if len(children) > 1 else ():
            node = self._nodes[child]
            is_plain = node.tag == "p" and not (node.source or self._totals.tags[child])
            is_short = self._totals.characters[child] <= _BYLINE_CHARACTERS
            if is_short and not is_plain and node.tag not in ("h2", "h3"):
                return child
        return None

    def _is_byline(self, idx: int) -> bool:
        subtree = self._nodes[idx : self._nodes[idx].end]
        byline_nodes = (node for node in subtree if node.tag in _BYLINE_TAGS)
        return any(
            not node.attributes().get("href", "").startswith("#")
            for node in byline_nodes
        )

    def _announces_comments(self, idx: int) -> bool:
        node = self._nodes[idx]
        if (
            node.tag not in HEADING_TAGS
            or self._totals.characters[idx] > _BYLINE_CHARACTERS
        ):
            return False
        title = " ".join(
            text.source for text in self._nodes[idx : node.end] if text.tag == TEXT
        )
        return not _COMMENT_WORDS.isdisjoint(_NAME_WORD.findall(title.lower()))

    def _parts(self, idx: int) -> list[int]:
        return get_text_children(self._nodes, self._totals, idx)


def _tokenize_classes_and_id(node: Node) -> list[set[str]]:
    """Return one set of words for each of an element's classes and for its id."""
    attrs = node.attributes() if node.source else {}
    names = _QUALIFIER.sub("", f"{attrs.get('class', '')} {attrs.get('id', '')}")
    return [set(_NAME_WORD.findall(name)) for name in names.split()]
