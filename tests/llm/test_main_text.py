"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sunfleet.llm import queries
from sunfleet.llm.dom import parse_pages
from sunfleet.llm.main_text import (
    fit_boosted_trees,
    decode,
    extract_main_text,
    fit_extractor,
    generate_synthetic_pages,
    weakly_label_pages,
)
from sunfleet.llm.node_features import node_features
from sunfleet.llm.page_layouts import example_page
from tests.builders import make_df_from_tuples
from tests.llm.corpus import LONG_TEXT, prose, with_conflicting_columns
from tests.llm.handwritten_pages import HANDWRITTEN_PAGES
from tests.support import get_data_dir, collect_sorted

FIRST, SECOND, REMARK = (prose(random.Random(seed), 60) for seed in range(3))
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{number}">Section {number}</a>' for number in range(6)
)


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_synthetic_pages(spark))


def extract_texts(spark, extractor, pages: list[str | None]) -> list[str]:
    pages_df = with_conflicting_columns(
        make_df_from_tuples(
            spark,
            "page_id bigint, html string, text int",
            [(*row, 0) for row in enumerate(pages)],
        )
    )
    result_df = extractor.extract(pages_df)
    assert result_df.columns == pages_df.columns
    return [text for _, text in collect_sorted(result_df, "page_id", "text")]


def test_parses_text_blocks():
    page = """<title>no</title><script>a = "</p><p>no"</script><!-- <p>no -->
        <P title="a > b">One&nbsp;&amp;\n t<b>w</b>o<br>3 < 4<p>&#x1F600; &lt;b&gt;</div>
        <ul><li>a<li>b</ul>tail<svg/><button>no</button> end<style>no"""
    assert list(parse_pages([page]).texts.values()) == [
        "One & two 3 < 4",
        "😀 <b>",
        "a",
        "b",
        "tail end",
    ]


def test_inline_elements_with_class_or_id_become_nodes_and_preserve_spacing():
    nodes = parse_pages(
        [
            '<p>a<span class="x">b <span>c</span> d</span> <i id=y> e</i>f<p><code>g</code>'
        ]
    )
    text_node_ids = list(nodes.texts)
    assert list(nodes.texts.values()) == ["a", "b c d", "e", "f", "g"]
    assert (
        nodes.joined(text_node_ids),
        nodes.joined([text_node_ids[0], text_node_ids[3]]),
    ) == ("ab c d ef\ng", "a f")


TAGS = [
    "<div>",
    "</div>",
    "<p>",
    "</p>",
    "<li>",
    "<a ",
    "<!--",
    "<svg>",
    "<b id=x>",
    "<b>",
    "</b>",
    "<code>",
    "<hr>",
]
MARKUP_STRATEGY = st.lists(st.sampled_from([*TAGS, ">", '="', "x"]))


@given(MARKUP_STRATEGY.map("".join))
def test_arbitrary_markup_parses_to_valid_tree(page):
    nodes = parse_pages([page, page])
    assert (nodes.end <= nodes.end[nodes.parent]).all()
    assert (nodes.above(np.ones(len(nodes.end))) == nodes.depth + 1).all()
    assert np.array_equal(*np.hsplit(node_features(nodes), 2))


def test_decode_finds_highest_scoring_consistent_labeling():
    nodes = parse_pages(["<div>a<p>b</p><div><p>c</div></div><p>d"])
    rng = np.random.default_rng(0)
    masks = [np.array(mask) for mask in product([False, True], repeat=len(nodes.end))]
    consistent_masks = [mask for mask in masks if (mask <= mask[nodes.parent]).all()]
    for log_odds in rng.normal(size=(50, len(nodes.end))):
        assert (
            decode(nodes, log_odds)
            == max(consistent_masks, key=lambda mask: log_odds @ mask)
        ).all()


def test_extracts_main_text_from_handwritten_layouts(spark, extractor):
    body = (
        f"<h1>A title</h1><p>{FIRST}</p>{{}}<h2>Part two</h2><p>Yes.</p><p>{SECOND}</p>"
    )
    comments = f'<section id="comments"><h3>Replies</h3><div><p>{REMARK} {REMARK}</p></div></section>'
    pages = [
        f"""<header><h1>The site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>
            {body.format('<div class="ad-slot">Buy one now, and get two.</div>')}</article>{comments}</main>
            <aside><p>{REMARK}</p></aside><footer>All rights reserved.</footer>""",
        f"""<div class="cookieNotice">We use cookies, as all do.</div><ul id="menu">{NAV_LINKS_HTML}</ul>
            <div class="page has-sidebar"><div class="post">{body.format("<form><p>Sign up here.</p></form>")}</div>
            {comments}<div class="sidebar"><p>{REMARK}</p></div></div>""",
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{body.format('')}</div><div>© The site. <a href=/>Imprint</a></div>",
    ]
    assert (
        extract_texts(spark, extractor, pages)
        == [f"A title\n{FIRST}\nPart two\nYes.\n{SECOND}"] * 3
    )


def test_subtree_and_ancestor_sums_match_naive_traversal():
    nodes = parse_pages([example_page(seed)[0] for seed in range(3)])
    values = np.arange(len(nodes.end)) % 7
    subtree_sums = np.zeros(len(nodes.end))
    ancestor_sums = np.zeros(len(nodes.end))
    for node, value in enumerate(values):
        path = [node]
        while nodes.depth[path[-1]]:
            path.append(nodes.parent[path[-1]])
        subtree_sums[path] += value
        ancestor_sums[node] = values[path].sum()
    assert (nodes.below(values).tolist(), nodes.above(values).tolist()) == (
        subtree_sums.tolist(),
        ancestor_sums.tolist(),
    )


def test_boosting_matches_newton_steps_with_exhaustive_stump_search():
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (4, 300))
    label = features[0] + features[2] + rng.integers(0, 4, 300) > 6
    log_odds = np.zeros(300)
    for tree in fit_boosted_trees(features, label, n_trees=6, max_depth=1):
        probability = 1 / (1 + np.exp(-log_odds))
        residual, hessian = label - probability, probability * (1 - probability)
        splits = [
            (feature <= threshold, feature > threshold)
            for feature in features
            for threshold in range(5)
        ]
        best_split = max(
            splits,
            key=lambda split: sum(
                residual[mask].sum() ** 2 / hessian[mask].sum() for mask in split
            ),
        )
        step = sum(
            mask * 0.4 * residual[mask].sum() / (hessian[mask].sum() + 3)
            for mask in best_split
        )
        assert next(tree.values_at(features, [1]))[0] == pytest.approx(step)
        log_odds += step


def story(inner: str = "", after: str = "", attributes: str = "") -> str:
    article = f"<article{attributes}><h1>A title</h1><p>{FIRST}</p>{inner}<p>{SECOND}</p></article>"
    return f"<nav><ul>{NAV_LINKS_HTML}</ul></nav><main>{article}{after}</main><footer>All rights reserved.</footer>"


def test_keeps_article_text_with_misleading_class_or_id(spark, extractor):
    cases = {
        f'<section id="binary-search"><h2>Binary search</h2><p>{REMARK}</p></section>': f"Binary search\n{REMARK}\n",
        f'<section id="social-impact"><h2>Social impact</h2><p>{REMARK}</p></section>': f"Social impact\n{REMARK}\n",
        '<h2 id="related-work">Related work</h2>': "Related work\n",
        '<p><a href="/paper">The full report of the committee</a></p>': "The full report of the committee\n",
        '<pre><code><span class="comment"># add them up</span></code></pre>': "# add them up\n",
        '<pre>x = 1 <span class="comment"># the start</span></pre>': "x = 1 # the start\n",
    }
    pages = [*map(story, cases), story(attributes=' class="post category-social"')]
    assert extract_texts(spark, extractor, pages) == [
        f"A title\n{FIRST}\n{text}{SECOND}" for text in (*cases.values(), "")
    ]


def test_removes_comments_and_inline_ads_regardless_of_class_name(spark, extractor):
    def make_comments(tag: str) -> str:
        return "".join(
            f"<{tag}><b>Reader {length}</b><p>{REMARK[:length]}</p></{tag}>"
            for length in (90, 200)
        )

    threads = [
        f'<ol class="commentlist">{make_comments("li")}</ol>',
        *(
            f'<div class="{name}">{make_comments("div")}</div>'
            for name in ("kommentare", "discussion", "yorumlar")
        ),
    ]
    pages = [
        story(after=thread)
        for thread in (
            *threads,
            make_comments("article"),
            f"<article><p>{REMARK}</p></article>",
        )
    ]
    pages += [
        story().replace("</article>", f"{thread}</article>") for thread in threads
    ]
    pages.append(
        story().replace(
            FIRST, f'{FIRST} <span class="advert">Buy one now, and get two.</span>'
        )
    )
    assert extract_texts(spark, extractor, pages) == [
        f"A title\n{FIRST}\n{SECOND}"
    ] * len(pages)


def test_generalizes_to_held_out_handwritten_pages(spark, extractor):
    results = list(
        zip(
            extract_texts(spark, extractor, list(HANDWRITTEN_PAGES)),
            HANDWRITTEN_PAGES.values(),
            strict=True,
        )
    )
    assert [
        block
        for text, expected in results
        for block in expected.split("\n")
        if block not in text
    ] == []
    assert sum(text == expected for text, expected in results) >= 11


def test_generalizes_to_unseen_layouts(spark, extractor):
    pages, expected_texts = zip(*map(example_page, range(10_000, 10_300)), strict=True)
    assert (
        np.mean(
            np.array(extract_texts(spark, extractor, list(pages)), object)
            == expected_texts
        )
        > 0.95
    )


def test_extracts_article_text_from_sample_pages(spark):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    data_dir = get_data_dir("sf0.01")
    pages = collect_sorted(queries.read_corpus_table(spark, data_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(queries.page_texts(spark, data_dir)) == expected


def test_handles_edge_case_pages(spark, extractor):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>", ""),
        ("<a <!--" * 50_000, ""),
        *[(f"<article><p>{FIRST}", FIRST)] * 2,
        (f"<article>{'<div>' * 5000}<p>{FIRST}", FIRST),
        (f"<article><p>{LONG_TEXT}</p></article>", LONG_TEXT),
        (f"<article>{f'<p>{FIRST}' * 5000}</article>", "\n".join([FIRST] * 5000)),
    ]
    texts = extract_texts(spark, extractor, [page for page, _ in cases])
    assert [
        text == expected for text, (_, expected) in zip(texts, cases, strict=True)
    ] == [True] * len(cases)


def test_handles_empty_input(spark):
    assert (
        extract_main_text(
            make_df_from_tuples(spark, "page_id bigint, html string", [])
        ).count()
        == 0
    )


def test_training_sample_reaches_max_pages_with_null_ids(spark):
    pages_df = spark.range(30).selectExpr(
        "bigint(NULL) AS page_id", "'<article>Story ' || id || '</article>' AS html"
    )
    assert weakly_label_pages(pages_df, max_pages=20).count() == 20
