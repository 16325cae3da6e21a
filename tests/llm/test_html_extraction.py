"""Tests for HTML main-text extraction. All pages are synthetic."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridshade.llm.html_density import NodeDensities, composite_density
from gridshade.llm.html_extraction import extract_main_text, main_text
from gridshade.llm.html_tree import SubtreeCounts, parse_html
from tests.fleet import collect_sorted_rows
from tests.llm.texts import add_conflicting_columns, create_pages_df, generate_text

NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
HTML_HEAD = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>a='</p>'</script>"
HTML_FRAGMENTS = [
    *"<>/=\"'& x",
    "<p",
    "</p>",
    "<a>",
    "<li>",
    "<h1>",
    "</b>",
    "<!--",
    "<main>",
    "<article>",
]
HTML_FRAGMENTS += [
    "<div>",
    "</div>",
    "<h2>",
    "</h2>",
    "</a>",
    "</article>",
    "<form>",
    "replies",
    "x" * 60,
]

LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><p>{line}</p></header><nav>{links}</nav><main><article><header>"
        "<h1>{title}</h1></header>{body}<footer>{line}</footer></article><section id=comments>"
        "<article>{chatter}</article></section></main><aside>{chatter}</aside><footer>{line}"
    ),
    "named": (
        '<div class="page with-sidebar"><div id="header">{line}</div><div class=menu>{links}</div>'
        '<div class="cookie-notice"><p>{line}</p></div><div class="post"><h1>{title}</h1>'
        '<div class="entry">{body}<div class="ad-slot">{line}</div><form><p>{line}</form></div>'
        '</div><div class="comment-list">{chatter}</div><div class=sidebar>{chatter}</div></div>'
    ),
    "unnamed": (
        "<div>{links}</div><div><div><h1>{title}</h1>{body}<div>{links}</div></div>"
        "<div><h3>More</h3>{links}</div></div><div>{line} <a href=/>Imprint</a></div>"
    ),
    "meaningless names": (
        "<div class=c1>{links}</div><div class=c2>{line}</div><div class=c3><h1>{title}</h1>{body}"
        "</div><div class=c4><h3>Replies</h3>{signed}</div><div class=c5><p>{line}</p></div>"
    ),
    "long thread under the headline": (
        "<div>{links}</div><div><h1>{title}</h1><div>{body}</div><div>{signed}{signed}</div></div>"
    ),
    "table": (
        "<table><tr><td>{links}<td><h1>{title}</h1>{body}<td>{links}"
        "<tr><td colspan=3><a href=/>Home</a> {line}</table>"
    ),
    "form around the page": "<form><nav>{links}</nav><div><h1>{title}</h1>{body}</div></form>",
    "form around a page without landmarks": (
        "<form><div>{links}</div><div><h2>{title}</h2>{body}</div><div>{links}</div></form>"
    ),
    "topics as class names": (
        '<nav>{links}</nav><article class="post category-social tag-cookies"><h1>{title}</h1>{body}'
        "</article><div id=comments>{chatter}{chatter}</div>"
    ),
    "wrapper that has a sidebar": (
        '<div class="layout has-sidebar"><div class=story><h2>{title}</h2>{body}</div>'
        "<div class=sidebar>{chatter}</div></div><div class=footer>{line}</div>"
    ),
    "wrapper smaller than the comments": (
        "<div class=content-sidebar-wrap><main><h1>{title}</h1>{body}</main><aside>{links}</aside>"
        "</div><div id=comments>{chatter}{chatter}</div>"
    ),
    "boxes as paragraphs": "<div>{links}</div><div><h1>{title}</h1>{marked_boxes}</div>",
    "marked-up article and plain footer": (
        "<div>{links}</div><div><h2>{title}</h2>{marked}</div><div><p>{line} {line}</p></div>"
    ),
    "lesser title beside the body": "<div>{links}</div><div><h2>{title}</h2><div>{body}</div>",
    "site name as top heading": (
        "<div><h1>Site</h1>{links}</div><div><h2>{title}</h2>{body}</div><div>{line}</div>"
    ),
    "lead outside the body": "<div>{links}</div><div><h1>{title}</h1>{lead}<div>{rest}</div></div>",
    "lead in a box": "<div><h1>{title}</h1><div>{lead}</div><div>{rest}</div></div>{links}",
    "advert as one link": "<div><h1>{title}</h1>{lead}<div><a href=/x>{line}</a></div>{rest}</div>",
    "unnamed notice": (
        "<div><p>{line} {line} {line}</p></div><div>{links}</div><div><h2>{title}</h2>{body}</div>"
    ),
    "teasers as articles": "<div>{teasers}</div><div><h1>{title}</h1>{body}</div>",
    "remarks without blocks": "<div>{links}</div><div><h1>{title}</h1>{body}<div>{remarks}</div>",
    "one announced comment": (
        "<main><h1>{title}</h1>{body}<div><h3>1 comment</h3><div><b>user</b> {line}</div></div>"
    ),
    "thread after line breaks": "<div><h1>{title}</h1>{broken}<div>{signed}</div></div>",
    "topic as the name of a box": (
        '<div>{links}</div><div class="post category-social"><h2>{title}</h2>{body}</div>'
    ),
    "story in a box that is named like furniture": (
        "<div>{links}</div><div class=content-sidebar-wrap><h2>{title}</h2>{body}</div>"
        "<div><p>{line}</p></div><div id=comments>{chatter}{chatter}</div>"
    ),
    "story in a widget under the site's name": (
        "<div><h1>Site</h1>{links}</div><div class=widget><h2>{title}</h2>{body}</div>"
    ),
    "sections that are named like furniture": (
        "<nav>{links}</nav><article><h1>{title}</h1><section id=side-effects>{lead}</section>"
        "<section id=related-work>{rest}</section><div class=share-this>Share</div></article>"
    ),
    "such sections without an article element": (
        "<div>{links}</div><div><h1>{title}</h1><section id=related-work>{lead}</section>"
        "<section>{rest}</section></div>"
    ),
    "small print and comments after a complete article": (
        "{links}<article><h1>{title}</h1>{body}</article><div class=legal><p>{line}<p>{line}</div>"
        "<div id=disqus_thread>{chatter}</div>"
    ),
    "unnamed text after a complete article": (
        "{links}<article><h1>{title}</h1>{body}</article><div class=x1>{rest}</div>"
    ),
}


def add_random_markup(rng, text):
    templates = ["<b>{}</b>", "<em>{}</em>", "<a href=/x>{}</a>", *["{}"] * 22]
    return " ".join(rng.choice(templates).format(word) for word in text.split(" "))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("seed", range(8))
def test_extracts_article_without_boilerplate(layout, seed):
    rng = random.Random(seed)
    title = generate_text(rng, 6)
    paragraphs = [
        generate_text(rng, rng.randrange(30, 120)) for _ in range(rng.randrange(3, 9))
    ]
    paragraphs.insert(2, "Short.")
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{text}</p>\n" for text in paragraphs),
        links=NAV_LINKS_HTML,
        line=generate_text(rng, 12),
        chatter="".join(f"<p>{generate_text(rng, 90)}</p>" for _ in range(4)),
        signed="".join(
            f"<div><a href=/u>user</a><p>{generate_text(rng, 45)}</p></div>"
            for _ in range(4)
        ),
        remarks="".join(
            f"<div><a href=/u>user</a> {generate_text(rng, 45)}</div>" for _ in range(4)
        ),
        teasers=f"<article><h3><a href=/t>Next story</a></h3><p>{generate_text(rng, 40)}</article>"
        * 4,
        lead=f"<p>{paragraphs[0]}</p>",
        rest="".join(f"<p>{text}</p>" for text in paragraphs[1:]),
        marked="".join(f"<p>{add_random_markup(rng, text)}</p>" for text in paragraphs),
        marked_boxes="".join(
            f"<div>{add_random_markup(rng, text)}</div>" for text in paragraphs
        ),
        broken="<br><br>".join(paragraphs),
    )
    assert main_text(f"{HTML_HEAD}</head><body>{page}") == "\n".join(
        [title, *paragraphs]
    )


def as_paragraphs(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("layout", ["{story}{teaser}", "{teaser}{story}"])
def test_prefers_dense_content_over_teaser_in_semantic_tag(tag, layout):
    rng = random.Random(3)
    paragraphs = [generate_text(rng, 80) for _ in range(6)]
    page = layout.format(
        story=f"<div><h1>Title</h1>{as_paragraphs(paragraphs)}</div>",
        teaser=f"<{tag}>{as_paragraphs(generate_text(rng, 65) for _ in range(2))}</{tag}>",
    )
    assert main_text(NAV_LINKS_HTML + page).split("\n") == ["Title", *paragraphs]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_includes_body_outside_headline_container(tag):
    rng = random.Random(4)
    lead = [generate_text(rng, 65) for _ in range(2)]
    body = [generate_text(rng, 80) for _ in range(6)]
    page = f"<{tag}><h1>Title</h1>{as_paragraphs(lead)}</{tag}><div>{as_paragraphs(body)}</div>"
    assert main_text(NAV_LINKS_HTML + page).split("\n") == ["Title", *lead, *body]


def test_density_threshold_applies_inside_and_outside_article():
    rng = random.Random(5)
    texts = [generate_text(rng, 80) for _ in range(7)]
    counters = f"<div>{'<span>12</span>' * 6}</div>"
    first = as_paragraphs(texts[:4])
    second = as_paragraphs(texts[4:])
    page = f"<article><div>{first}</div>{counters}</article><div>{second}</div>"
    assert main_text(NAV_LINKS_HTML + page).split("\n") == texts


def test_keeps_markup_heavy_article_next_to_plain_notice():
    rng = random.Random(6)
    texts = [generate_text(rng, 80) for _ in range(4)]
    spans = (
        " ".join(f"<span>{word}</span>" for word in text.split()) for text in texts
    )
    notice = as_paragraphs(generate_text(rng, 20) for _ in range(2))
    page = f"<article>{as_paragraphs(spans)}</article><div>{notice}</div>"
    assert main_text(page).split("\n")[:4] == texts


def test_keeps_posts_when_page_has_no_other_content():
    posts = "".join(
        f"<div><a href=/u>user</a><p>{'post ' * 20}</p></div>" for _ in range(3)
    )
    assert main_text(f"<div>{posts}</div>").count("post") == 60


def test_bold_term_list_is_not_treated_as_comment_thread():
    rng = random.Random(2)
    intro, *items = (generate_text(rng, 40) for _ in range(5))
    items_html = "".join(f"<li><b>Term</b> {item}" for item in items)
    extracted = main_text(f"<div><h1>Title</h1><p>{intro}<ul>{items_html}</ul></div>")
    assert extracted.split("\n") == [
        "Title",
        intro,
        *(f"Term {item}" for item in items),
    ]


@pytest.mark.parametrize("story", ["article", "div"])
@pytest.mark.parametrize("intro_words", [20, 400])
@pytest.mark.parametrize("ending", [[], ["That is all."]])
@pytest.mark.parametrize(
    ("box", "entry"),
    [
        ("ol", "<li><strong>{}</strong><p>{}</p></li>"),
        ("div", "<div><h4>{}</h4><p>{}</p></div>"),
    ],
)
def test_step_and_faq_lists_are_not_treated_as_comment_threads(
    story, intro_words, ending, box, entry
):
    rng = random.Random(7)
    intro = generate_text(rng, intro_words)
    steps = [(f"Step {n}", generate_text(rng, 50)) for n in range(5)]
    steps_html = "".join(entry.format(*step) for step in steps)
    page = f"<{story}><h1>Title</h1><p>{intro}</p><{box}>{steps_html}</{box}>{as_paragraphs(ending)}"
    assert main_text(NAV_LINKS_HTML + page).split("\n") == [
        "Title",
        intro,
        *sum(steps, ()),
        *ending,
    ]


def test_density_tie_selects_first_article():
    first, second = (
        f"<article><h2>{c}</h2>{f'<p>{c * 90}' * 3}</article>" for c in "ab"
    )
    assert main_text(first + second).split() == ["a", *["a" * 90] * 3]
    assert main_text(second + first).split() == ["b", *["b" * 90] * 3]


def random_tree(rng, depth=0, in_link=False):
    """Generate a random (tag, children) tree whose text nodes are character counts."""
    if depth > 3 or rng.random() < 0.1 * depth:
        return "span", [rng.choice([1, 20, 20, 300])]
    tag = (
        rng.choice(["div", "section", "span"] + ["a"] * (not in_link))
        if depth
        else "body"
    )
    child_indices = range(rng.randrange(not depth, 4))
    return tag, [
        random_tree(rng, depth + 1, in_link or tag == "a") for _ in child_indices
    ]


@pytest.mark.parametrize("seed", range(60))
def test_densities_sums_and_threshold_match_recursive_reference(seed):
    def get_children(tree):
        return [] if isinstance(tree, int) else tree[1]

    def get_descendants(tree):
        return [
            node
            for child in get_children(tree)
            for node in (child, *get_descendants(child))
        ]

    def render_html(tree):
        inner_html = "".join(map(render_html, get_children(tree)))
        return (
            "x" * tree
            if isinstance(tree, int)
            else f"<{tree[0]}>{inner_html}</{tree[0]}>"
        )

    def count_chars(tree):
        return render_html(tree).count("x")

    def filter_links(trees):
        return [tree for tree in trees if not isinstance(tree, int) and tree[0] == "a"]

    def compute_density(tree):
        chars = count_chars(tree)
        link_chars = sum(map(count_chars, filter_links([tree, *get_descendants(tree)])))
        tag_count = (
            sum(not isinstance(node, int) for node in get_descendants(tree)) or 1
        )
        if not chars:
            return 0
        page_link_ratio = sum(
            map(count_chars, filter_links(get_descendants(body)))
        ) / count_chars(body)
        base = math.log(
            chars / (chars - link_chars or 1) * link_chars
            + page_link_ratio * chars
            + 1
            + math.e
        )
        inverse_link_ratio = (
            chars
            / (link_chars or 1)
            * tag_count
            / (len(filter_links(get_descendants(tree))) or 1)
        )
        return chars / tag_count * math.log(inverse_link_ratio, base)

    def visit(tree, min_density):
        min_density = min(min_density, compute_density(tree))
        yield compute_density(tree), sum(
            map(compute_density, get_children(tree))
        ), min_density
        for child in get_children(tree):
            yield from visit(child, min_density)

    body = random_tree(random.Random(seed))
    densities, sums, thresholds = zip(*visit(body, math.inf), strict=True)
    nodes = parse_html(render_html(body))
    totals = SubtreeCounts(nodes, [False] * len(nodes))
    actual = NodeDensities(nodes, totals, totals)
    densest_node = actual.densest(range(len(nodes)))
    assert (actual.own, actual.sums) == (pytest.approx(densities), pytest.approx(sums))
    assert (sums[densest_node], actual.threshold(densest_node)) == pytest.approx(
        (max(sums), thresholds[densest_node])
    )
    assert (
        actual.reached(0) == [True] * len(nodes)
        and actual.reached(actual.threshold(densest_node))[densest_node]
    )


def test_concatenates_multipart_article_in_document_order():
    rng = random.Random(1)
    texts = [generate_text(rng, 60) for _ in range(7)]
    first, second = (
        "".join(f"<p>{text}" for text in part) for part in (texts[:3], texts[3:])
    )
    page = f"<div>{NAV_LINKS_HTML}</div><div>{first}</div><div>{NAV_LINKS_HTML}</div><div>{second}</div>"
    assert main_text(page).split("\n") == texts


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a &amp; b &lt;p&gt; &#233;&#x1F600; &copy &am", "a & b <p> é😀 © &am"),
        ("<p> a \n\t b<i>c</i> <a href='x>y'>d</a> </p>", "a bc d"),
        pytest.param(
            f"&#{'0' * 5000}65; &#{'9' * 5000};", "A \ufffd", id="overlong references"
        ),
        ("<p>a<div id=siteFooter>no</div><p>b", "a\nb"),
        ("<p>up <span class=share-price>12</span>%", "up 12%"),
        ("<pre>x <span class=hljs-comment># why</span></pre>", "x # why"),
        ("<p><b>open<br><p>next</b> on</p>tail", "open\nnext on\ntail"),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul>", "a\nb\nc\nd"),
        ("<p>a<!-- <p>no --> b<SCRIPT>'<p>no'</SCRIPT> 1 < 2", "a b 1 < 2"),
        ("<p>a<span hidden>no</span><span style='display: none'>no</span>b", "ab"),
        ("<h2>title</h3></div></span><p>text<p class='cut", "title\ntext"),
    ],
)
def test_repairs_malformed_html_and_decodes_entities(markup, text):
    assert main_text(f"<article>{markup}") == text


def test_links_and_tags_lower_the_density():
    baseline = composite_density(500, 5, 0, 0, 0.2)
    assert (
        baseline
        > composite_density(500, 5, 100, 2, 0.2)
        > composite_density(500, 5, 500, 5, 0.2)
    )
    assert baseline > composite_density(500, 50, 0, 0, 0.2)


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_only_trimmed_nonempty_lines(fragments):
    assert all(
        line and line == line.strip()
        for line in main_text("".join(fragments)).splitlines()
    )


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><b>" * 30_000 + "deep") == "deep"
    assert main_text("<article>" + "<p>some words" * 50_000).count("\n") == 49_999


def test_returns_one_output_row_per_input_row(spark):
    rows = [
        (1, "u", "<p>é😀"),
        (1, "u", "<p>é😀"),
        (None, None, None),
        (2, "v", f"<nav>{NAV_LINKS_HTML}"),
    ]
    pages_df = add_conflicting_columns(create_pages_df(spark, rows))
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (None, None, "", 0),
        (1, "u", "é😀", 2),
        (1, "u", "é😀", 2),
        (2, "v", "", 0),
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
