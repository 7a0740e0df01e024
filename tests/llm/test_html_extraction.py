import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from arqueo.llm.html_blocks import extract_content_blocks
from arqueo.llm.html_extraction import (
    extract_text,
    learn_templates,
    find_shared_runs,
    build_suffix_array,
)
from arqueo.llm.queries import page_texts
from arqueo.llm.tables import PAGES
from tests.llm.corpus import sort_rows, generate_text, table, collect_tuples

# All pages in this module are synthetic.
COOKIE_NOTICE = "We and our partners store small files on your device to count visits"


def make_plain_page(body):
    """Build a page whose markup does not distinguish boilerplate from content."""
    return f"<div>Home</div><div>{COOKIE_NOTICE}</div><div>{body}</div><div>Printed in 2026</div>"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&nbsp;\n c</p><p> </p>un<b>brok</b>en<br>x",
            ["a&b <i> é c", "unbroken", "x"],
        ),
        (
            "<title>t</title><script>'</p><p>'</script><style>p{}</style><!-- <p>c --><p title='>'>1 < 2",
            ["1 < 2"],
        ),
        (
            "<header>h</header><nav>n</nav>kept<aside>a</aside><form>f</form><footer>f</footer>",
            ["kept"],
        ),
        (
            '<div class="top-ad">a</div><div id=cookieNotice>c</div><div class="shadow has-sidebar">kept',
            ["kept"],
        ),
        (
            "out<article><header><h1>T</h1>by me</header><p>in<div class=comments>c</div></article>out",
            ["T", "in"],
        ),
        (
            '<main>text</main><section id="comments"><article>me too</article></section>',
            ["text"],
        ),
        (
            "<ul><li><a href=/>Home</a> | <a href=/a>More</a></ul><p>See <a href=/x>this</a>",
            ["See this"],
        ),
        (
            '<p class="ad">buy<p>kept</span></div><p hidden>no<p>cut <a href="',
            ["kept", "cut"],
        ),
        (
            '<pre><span class="comment"># why</span></pre><script>never closed',
            ["# why"],
        ),
        (
            "<form><nav>menu</nav><article>wrapped</article><aside><article>teaser",
            ["wrapped"],
        ),
        (
            "<form><aside><article>teaser</article></aside><article>wrapped</article></form>",
            ["wrapped"],
        ),
        (
            '<div class="sidebar-layout"><div class="post-content">wrapped</div>links</div>',
            ["wrapped"],
        ),
        ('<main></main><section id="comments"><article>me too</article></section>', []),
        ('<form><div class="related"><article>teaser</article></div></form>', []),
        ("<nav>menu</nav><footer>and nothing else</footer>", []),
        ("<article></article><div>not the article</div>", []),
    ],
)
def test_extracts_content_blocks(markup, blocks):
    assert extract_content_blocks(markup)[0] == blocks


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 9))
def test_suffix_array_is_sorted(tokens, depth):
    suffix_array, is_new_prefix = build_suffix_array(np.array(tokens, np.uint64), depth)
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )
    prefixes = [tokens[start : start + depth] for start in suffix_array]
    assert is_new_prefix.tolist() == [
        current != previous for current, previous in zip(prefixes, [None, *prefixes])
    ]


def test_shared_runs_count_once_per_page_and_stop_at_page_boundaries():
    assert find_shared_runs([b"a b a b a b", b"a b c", b"d", b"c d"], 2, 2)[
        1
    ].tolist() == [2]


def test_removes_boilerplate_and_preserves_unique_text(spark):
    bodies = [f"The {generate_text(seed, 30)}" for seed in range(30)]
    rows = [
        (page_id, f"https://Big.example:80/{page_id}", make_plain_page(body), body)
        for page_id, body in enumerate(bodies)
    ]
    rows += [
        (40, "http://big.example/copy", make_plain_page(bodies[0]), bodies[0])
    ] * 30
    rows += [
        (
            41,
            "http://big.example/",
            make_plain_page(f"before {COOKIE_NOTICE} after"),
            "before after",
        ),
        (
            42,
            "http://big.example/",
            make_plain_page(generate_text(99, 60_000)),
            generate_text(99, 60_000),
        ),
        (
            43,
            "http://other.example/",
            make_plain_page("alone"),
            f"Home {COOKIE_NOTICE} alone Printed in 2026",
        ),
        (44, "http://big.example/", None, ""),
        (45, "http://big.example/", "", ""),
        (None, None, "<p>no host", "no host"),
        (46, "not a url", "<b>" * 20_000 + "deep", "deep"),
    ]
    result_df = extract_text(table(spark, rows, PAGES.ddl))
    assert collect_tuples(result_df) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )


def test_preserves_quotes_shared_between_articles(spark, no_broadcasts):
    bodies = [
        f"{generate_text(seed, 20)} {generate_text(seed % 2, 60)}"
        for seed in range(2, 22)
    ]
    rows = [
        (1, "//a.example", f"<article><p>{body}<p>Tell a friend</article>")
        for body in bodies
    ]
    assert collect_tuples(
        extract_text(table(spark, rows, PAGES.ddl)), "text"
    ) == sort_rows((body,) for body in bodies)


def test_sharding_does_not_change_host_template(spark):
    rows = [
        (
            i,
            "//a.example",
            make_plain_page(f"{generate_text(100 + i, 9)} {generate_text(i % 3, 12)}"),
        )
        for i in range(30)
    ]
    unsharded, sharded = (
        collect_tuples(learn_templates(table(spark, rows, PAGES.ddl), shard_pages=size))
        for size in (100, 3)
    )
    assert unsharded == sharded and len(unsharded[0][1]) > len(unsharded[0][2]) > 0


def test_handles_empty_input(spark):
    assert extract_text(table(spark, [], PAGES.ddl)).count() == 0


def test_page_texts_extracts_sample_articles(spark, data_dir):
    def extract_article(page_html):
        element = re.search("<article>.*</article>", page_html, re.DOTALL)[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", element)).split())
        return text, len(text)

    expected = [
        (row.page_id, row.url, *extract_article(row.html))
        for row in PAGES.scan(spark, data_dir).collect()
    ]
    assert collect_tuples(page_texts(spark, data_dir)) == sort_rows(expected)
