import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from gatetally.llm import queries
from gatetally.llm.main_text import extract_main_text, fit_extractor
from gatetally.llm.main_text.boosting import BoostedTrees
from gatetally.llm.main_text.dom import parse_pages
from gatetally.llm.main_text.extraction import decode
from gatetally.llm.main_text.layouts import generate_example_layouts
from tests.compare import collect_sorted_rows
from tests.llm.corpora import generate_text, table, add_extra_columns

# Handwritten synthetic pages that are not in the model's training data.
FIRST_PARAGRAPH = "The river rose by two metres overnight, and the lower town was cleared before dawn without any injuries."
SECOND_PARAGRAPH = "Engineers will inspect the old bridge on Monday, once the water has fallen far enough to reach its piers."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World", "Sport", "Contact us")
)
COMMENT_TEXT = (
    "I have lived here for forty years and I have never seen anything like it, whatever the council says. "
    * 4
)
PAGES = {
    "semantic": f"<header><h1>Daily</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><h2>About</h2><p>{COMMENT_TEXT}</p></aside><footer><p>All rights reserved.</p></footer>",
    "named": f'<div id="topNav"><ul>{NAV_LINKS}</ul></div><div class="cookie-banner"><p>We use cookies on this site.</p>'
    f'<button>OK</button></div><div class="post-body">{ARTICLE_HTML}</div><div id="footer">Printed in town</div>',
    "bare": f"<div><ul>{NAV_LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>Copyright 2020 <a href=/>Daily</a></div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE_HTML}<tr><td colspan=2><a href=/>Imprint</a></table>",
    "long comments": f'<article>{ARTICLE_HTML}<section id="comments"><h2>Comments</h2>'
    + f'<article class="comment"><div class="text"><p>{COMMENT_TEXT}</p></div></article>'
    * 5,
    "inserts": f'<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">Buy boots today</div>'
    f"<aside><p>{COMMENT_TEXT}</p></aside><p>{SECOND_PARAGRAPH}</p><form><label>Your address</label><input></form></article>",
    "wrapped": f'<form id="page"><div class="layout has-sidebar"><div class="content">{ARTICLE_HTML}</div>'
    f'<div class="sidebar"><ul>{NAV_LINKS}</ul></div></div></form>',
    "article alone": ARTICLE_HTML,
    "no container": f"<nav><ul>{NAV_LINKS}</ul></nav>{ARTICLE_HTML}<footer>Printed in town</footer>",
}

PAGE_TEMPLATE = f"<nav><ul>{NAV_LINKS}</ul></nav>{{}}<footer>Printed in town</footer>"
TOPICS = "side-effects social-impact legal-background discussion rail-transport related-work cookie-recipes feedback"
TOPICS += " advertising-history searchEngines Head_of_state popular-culture ad-hoc-networks notice-periods consent"
BOILERPLATE_SNIPPETS = [
    '<ins class="adsbygoogle">Buy boots today</ins>',
    '<span class="advert">Buy boots today</span>',
    '<a class="sponsored-link" href="/boots">Buy <b>boots</b> today</a>',
    '<cookie-banner class="cookie">We use cookies on this site.</cookie-banner>',
    "<newsletter-box><p>Get our weekly letter by mail.</p></newsletter-box>",
    "<amp-ad><div>Buy boots today</div></amp-ad>",
    '<div id="div-gpt-ad-17">Buy boots today</div>',
]


def extract_text_blocks(page):
    return [node.text for node in parse_pages([page]) if node.text]


def test_extracts_article_from_handwritten_layouts(spark):
    extracted_df = extract_main_text(
        table(spark, "name string, html string", PAGES.items())
    )
    assert dict(collect_sorted_rows(extracted_df)) == dict.fromkeys(
        PAGES, f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
    )


def find_extraction_mismatches(spark, articles, *expected):
    pages_df = table(
        spark,
        "article string, html string",
        ((article, PAGE_TEMPLATE.format(article)) for article in articles),
    )
    return [
        row
        for row in collect_sorted_rows(extract_main_text(pages_df))
        if row[1] != "\n\n".join(expected)
    ]


def test_keeps_article_text_with_boilerplate_like_topic_ids(spark):
    templates = [
        '<section id="{}"><h2>Outlook</h2><p>{}</p></section>',
        '<div class="section" id="{}"><h3>Outlook</h3><p>{}</p></div>',
        '<h2 id="{}">Outlook</h2><p>{}</p>',
        '<h2><span id="{}">Outlook</span></h2><p>{}</p>',
    ]
    sections = (
        template.format(topic, SECOND_PARAGRAPH)
        for template, topic in product(templates, TOPICS.split())
    )
    articles = (
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{section}</article>"
        for section in sections
    )
    assert (
        find_extraction_mismatches(
            spark, articles, "Flood", FIRST_PARAGRAPH, "Outlook", SECOND_PARAGRAPH
        )
        == []
    )


def test_keeps_article_text_with_category_and_styling_classes(spark):
    body = ARTICLE_HTML.replace("h1", "h2")
    classes = [
        "category-social tag-search",
        "tag-ads",
        "category-cookies has-comments",
        "topic-legal",
    ]
    articles = [
        f'<{tag} class="post {names}">{body}</{tag}>'
        for tag, names in product(["article", "div"], classes)
    ]
    styles = [
        '<a class="related" href="/">{}</a>',
        '<span class="search">{}</span>',
        "<my-word>{}</my-word>",
    ]
    articles += [
        f"<article>{ARTICLE_HTML.replace('ridg', style.format('ridg'))}</article>"
        for style in styles
    ]
    articles.append(
        f'<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}<pre><span class="comment">{SECOND_PARAGRAPH}</span></pre></article>'
    )
    assert (
        find_extraction_mismatches(
            spark, articles, "Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH
        )
        == []
    )


def test_removes_inline_ads_custom_banners_and_unlabeled_comments(spark):
    articles = [
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{snippet}<p>{SECOND_PARAGRAPH}</p></article>"
        for snippet in BOILERPLATE_SNIPPETS
    ]
    articles += [
        f"<article>{ARTICLE_HTML.replace('Monday,', f'Monday, {snippet}')}</article>"
        for snippet in BOILERPLATE_SNIPPETS[:3]
    ]
    reply = f"<article><p>{COMMENT_TEXT}</p></article>"
    replies = [
        reply,
        reply * 4,
        f"<section><h2>Letters</h2>{reply.replace('<p>', '<h4>Kim</h4><p>') * 2}</section>",
    ]
    replies.append(
        f'<section id="discussion">{reply.replace("article", "div") * 3}</section>'
    )
    articles += [f"<article>{ARTICLE_HTML}{snippet}</article>" for snippet in replies]
    assert (
        find_extraction_mismatches(
            spark, articles, "Flood", FIRST_PARAGRAPH, SECOND_PARAGRAPH
        )
        == []
    )


def test_exact_match_rate_is_high_on_held_out_layouts(spark):
    extracted = collect_sorted_rows(
        extract_main_text(generate_example_layouts(spark, 400, first_seed=10**6))
    )
    assert np.mean([expected == actual for expected, actual in extracted]) > 0.9


def test_extracted_text_matches_article_element_of_sample_pages(spark, sample_dir):
    def extract_article(page):
        parts = re.split(
            "<p>", re.search("<article>(.*?)(</article>|$)", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", p)).split())
                    for p in parts
                ),
            )
        )

    pages = collect_sorted_rows(queries.read_corpus_table(spark, sample_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_articles(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;amp; b&#33;&#x3f; &eacute;<br>c\n\t d", ["a &amp; b!? é c d"]),
        (
            "<p>un<b>bro</b>ken<p><b>open<p>next</p>tail",
            ["unbroken", "open", "next", "tail"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->seen',
            ["seen"],
        ),
        (
            '<p hidden>no<p>a<span style="display: none">no</span><div hidden><p>no</div>b',
            ["a", "b"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul></span></div>1 < 2",
            ["a", "b", "c", "d", "1 < 2"],
        ),
        ("<b><p>mis</b>nested</p>cut <a href='off", ["misnested", "cut"]),
        (f"<![if x]><![odd[ y ]]>&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
    ],
    ids=[
        "references",
        "unclosed",
        "invisible",
        "hidden",
        "lists",
        "misnested",
        "hostile",
    ],
)
def test_extracts_text_blocks_from_malformed_html(page, expected):
    assert extract_text_blocks(page) == expected


def test_decode_returns_highest_scoring_consistent_labeling():
    nodes = parse_pages(["<div><p>a<p>b</div><div><div><p>c<p>d</div>e</div>"])

    def is_consistent(keep_mask):
        has_parents = all(
            keep_mask[node.parent] for node, is_kept in zip(nodes, keep_mask) if is_kept
        )
        return has_parents and all(
            n.text or any(keep_mask[i + 1 : n.end])
            for i, n in enumerate(nodes)
            if keep_mask[i]
        )

    valid_masks = list(filter(is_consistent, product([False, True], repeat=len(nodes))))
    for log_odds in np.random.default_rng(0).normal(size=(300, len(nodes))):
        assert tuple(decode(nodes, log_odds.tolist())) == max(
            valid_masks, key=log_odds.dot
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4)).astype(np.float32)
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    model = BoostedTrees.fit(features[:3000], labels[:3000])
    assert np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.95


def test_extractor_learns_from_custom_labels(spark):
    rng = Random(0)
    texts = [
        (generate_text(rng, rng.randint(3, 30)), generate_text(rng, rng.randint(3, 30)))
        for _ in range(60)
    ]
    rows = [
        (f"<article>{boilerplate}</article><aside>{main_text}</aside>", main_text)
        for main_text, boilerplate in texts
    ]
    model = fit_extractor(
        table(spark, "html string, main_text string", [*rows[:50], (None, None)])
    )
    extracted = collect_sorted_rows(
        extract_main_text(
            table(spark, "html string, main_text string", rows[50:]), model
        )
    )
    assert all(expected == actual for expected, actual in extracted)


def test_handles_edge_case_rows(spark):
    paragraphs = [generate_text(Random(seed), 60) for seed in range(6000)]
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, f"<nav><ul>{NAV_LINKS}</ul></nav><footer>Printed in town</footer>", ""),
        (3, FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (3, FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (4, "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (
            5,
            "<div>" * 20_000 + ARTICLE_HTML,
            f"Flood\n\n{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}",
        ),
    ]
    pages_df = add_extra_columns(
        table(spark, "page_id long, html string", (case[:2] for case in cases)),
        "text",
        "_0",
        "a.b",
    )
    assert collect_sorted_rows(extract_main_text(pages_df)) == [
        (page_id, "_0", "a.b", text) for page_id, _, text in cases
    ]
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []
