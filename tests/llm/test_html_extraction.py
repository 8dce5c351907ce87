import html
import itertools
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellargrade.llm import html_pairing, queries
from cellargrade.llm.html_extraction import (
    longest_common_subsequence,
    extract_main_text,
)
from cellargrade.llm.html_lines import line_text, outline_of
from cellargrade.llm.tables import read_table
from tests.llm import corpus

# All pages and URLs in this module are synthetic.
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "plain &amp; simple&#33; &lt;b&gt;": "plain & simple! <b>",
    "<p>a<b>b</b> <i>c</i>\n\t d<br>e<p>f &#x1F600;": "ab c d\ne\nf 😀",
    '<head><title>t</title><script>x = "</p>"</script><p>no end of head': "no end of head",
    "<p>before<!-- <p>hidden --> after<![odd[ x ]]><p hidden>no</p>": "before after",
    '<nav>menu</nav><div class="top-ad">buy</div><p>text</p><form>find</form>': "text",
    "<div><a href=a>Home</a> <a href=b>News</a></div><p>See <a href=c>this</a></p>": "See this",
    '<form><div class="has-sidebar"><main>text</main><aside>more</aside></div></form>': "text",
    "<p>teaser</p><article><header><h1>Title</h1><p class=byline>by me<p>Lead</p></header>"
    "<ul><li>one<li>two</ul><footer>tags</footer>"
    '<div id="userComments"><article><p>first!</article></div></article>': "Title\nLead\none\ntwo",
    '<div class="content-sidebar-wrap"><article>story</article><div class=sidebar>ad': "story",
    '<article>more</article><div class="content-sidebar-wrap"><article>the story': "the story",
    '<form><div class="builder-widget"><p>the story</div><div class="x-widget">ad': "the story",
    "<main><p>the whole story</p></main><article><h1>teaser</h1></article>": "the whole story",
    "<article><h2>teaser</h2></article><article><p>the whole story</article>": "the whole story",
    "<article><h1>A</h1>a longer post</article>all<article><h1>B</h1>b": "A\na longer post\nB\nb",
    "<div>a long list of things</div><article><h1>Hi</h1></article>": "Hi",
    '<article>the story<section id="related-work">a</section><h2 id="social-impact">b</h2>'
    '<div id="cookie-recipes">c</div><div class="related-posts">d</div>': "the story\na\nb\nc",
    '<article>story</article><div class="comments"><article>a long thread</article>': "story",
    '<div class="sidebar-left"><p>the story</p><div class="sidebar">more</div></div>': "the story",
    '<article>story</article><div class="sidebar">a long list of things</div>': "story",
    "<main><h1>Title</h1><article>the whole story</article>more</main>": "Title\nthe whole story",
    "<main><header><h1>Title</h1><p>Lead</p>today</header>story</main>": "Title\nLead\nstory",
    '<article><pre>x = 1 <span class="comment"># note</span></pre></article>': "x = 1 # note",
    '<div class="cookie-notice">We use cookies</div>': "",
    "a &lt\nb &nbsp;<b>&am</b>p; &#" + "9" * 5000 + "; < c": "a < b &amp; \ufffd < c",
    '<article class="comments-open"><div class="post-header"><h2>Title</h2>today</div>text': (
        "Title\ntext"
    ),
    "<article><p>story<article><footer>Sam</footer><p>a long comment<article><p>a reply</article>"
    "</article><article><p>another<address>Kim</address></article><p>end": "story\nend",
    "<article><p>live<article><h2>Noon</h2><p>update<footer>share": "live\nNoon\nupdate",
    "<article><header><p>Lead</header><article><p>story<footer>tags": "Lead\nstory",
    "<article><p>a<article><blockquote>b<footer>c</footer></blockquote>": "a\nb\nc",
    '<article>story<div itemprop="comment">a long one</div><p role="comment">another': "story",
    '<p>the story<div itemscope itemtype="https://schema.org/WPSideBar">more': "the story",
    '<article>story<section aria-label="Cookies">bake</section><section aria-label>on</section>'
    '<section aria-label="Reader comments">a very long thread': "story\nbake\non",
    "<a href=a>Home<a href=b>News</a><p>story</p>": "story",
    '<a name="top"><h2><a id="one">Title</a></h2><a name="text"><p>story': "Title\nstory",
    '<table><tr class="nav"><td>menu<tr><td>cell</table><p>the story': "cell\nthe story",
    '<table><thead class="nav"><tr><th>menu<tbody><tr><td>cell</table>the story': "cell\nthe story",
    '<article><ul><li class="ad"><b>buy<li>one</ul>the story': "one\nthe story",
    '<article><ul><li class="ad">buy<ul><li>now</ul><li>one</ul>the story': "one\nthe story",
    "<p>before<noscript><p>scripts are off</p></noscript> after": "before after",
    "<p>before<button><div>press</div></button> after": "before after",
    '<p>one<span style="visibility: hidden">no<p>two<p hidden="until-found">3': "one\ntwo\n3",
    '\ufeff<!doctype html><div role="Navigation list">menu</div><search>find</search>a': "a",
    '<div role="article"><h1>Hi</h1></div><div>a long list of things</div>': "Hi",
    "<article><blockquote><p>quoted<footer>Someone</footer></blockquote>": "quoted\nSomeone",
    '<body class="post"><header><h1>Site</h1></header>'
    '<div class="post"><header><h1>Title</h1>today</header>story': "Title\nstory",
    '<header class="entry-header"><h1>Title</h1></header><p>story': "Title\nstory",
    "<article><h1>Hi</h1><form><p>Please leave your address</p></form>all": "Hi\nall",
    **{
        f'<article><h1>Hi</h1>all<div class="{name}"><p>a long thread</div>': "Hi\nall"
        for name in (
            "comments-wrapper",
            "commentlist",
            "comment-body",
            "comment-content",
        )
    },
    "<a href=a><li>" * 20_000 + "</a>unclosed": "unclosed",
    "<div>" * 20_000 + "deep": "deep",
    "<article>" + "<p>line" * 30_000: "\n".join(["line"] * 30_000),
}


def make_pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).repartition(3)


def render_template(section, *paragraphs):
    lines = [
        "Welcome to the site",
        f"Section {section}",
        *paragraphs,
        "All rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


@given(*[st.lists(st.integers(0, 5), max_size=25)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    table = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        matched = table[i, j] + (left[i] == right[j])
        table[i + 1, j + 1] = max(matched, table[i, j + 1], table[i + 1, j])
    pairs = longest_common_subsequence(np.array(left), np.array(right))
    assert len(pairs) == table[-1, -1] and all(left[i] == right[j] for i, j in pairs)
    assert all(
        a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:], strict=False)
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>/![]-&#;?\"'= x9\0", "<p", "<script>", "CDATA", "&#xD800;"]
        )
    )
)
def test_parser_handles_malformed_html(fragments):
    page = "".join(fragments)
    assert all(line_text(page, spans).encode() for spans in outline_of(page).spans)


def test_unpaired_page_falls_back_to_markup_heuristics(spark):
    urls = [
        None,
        "no scheme",
        *(f"http://site{n}.test/" for n in range(len(EXPECTED_TEXT_BY_HTML) - 2)),
    ]
    rows = [
        (n, *page)
        for n, page in enumerate(zip(urls, EXPECTED_TEXT_BY_HTML, strict=True))
    ]
    actual = sorted(extract_main_text(make_pages(spark, rows)).collect())
    assert [(row.text, row.partner_id) for row in actual] == [
        (t, None) for t in EXPECTED_TEXT_BY_HTML.values()
    ]


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_unmarked_boilerplate_by_diffing_with_nearest_page(spark, use_markup):
    articles = {n: [corpus.prose(n, 30), corpus.prose(-n, 20)] for n in range(1, 400)}
    rows = [
        (n, f"http://A.test/{n % 7}/{n}?q", render_template(n % 7, *articles[n]))
        for n in articles
    ]
    rows.append((0, "http://other.test/1/1", render_template(1, "Alone")))
    actual = corpus.index_by_id(
        extract_main_text(make_pages(spark, rows), use_markup), "page_id"
    )
    assert (
        actual.pop(0).text
        == "Welcome to the site\nSection 1\nAlone\nAll rights reserved"
    )
    assert {n: row.text.split("\n") for n, row in actual.items()} == articles
    assert all(
        row.partner_id % 7 == n % 7 and row.n_shared == 3 for n, row in actual.items()
    )


def test_preserves_text_of_duplicate_pages_and_quoted_paragraphs(spark):
    text = corpus.prose(1, 50)
    other = corpus.prose(2, 50)
    quote = corpus.prose(3, 20)
    article_template = "<article><p>{}<p>{}</p><div>Print this page</div></article>"
    rows = [
        (1, "http://a.test/x", render_template(1, text)),
        (2, "http://a.test/x", render_template(1, text)),
        (3, "http://a.test/w", render_template(1, other)),
        (4, "http://a.test/y", render_template(1, other)),
        (5, "http://b.test/1", article_template.format(text, quote)),
        (6, "http://b.test/2", article_template.format(other, quote)),
    ]
    actual = [
        row.text for row in sorted(extract_main_text(make_pages(spark, rows)).collect())
    ]
    assert actual == [text, text, other, other, f"{text}\n{quote}", f"{other}\n{quote}"]


def test_consecutive_duplicates_are_paired_with_nearest_distinct_page(spark):
    base = corpus.prose(1, 200)
    other = corpus.prose(2, 200)
    menu = [corpus.prose(n, 40) for n in range(10, 20)]
    duplicates = {n: render_template(1, base) for n in range(100, 400)}
    duplicates |= {200: "<div>New</div>" + render_template(1, base), 399: ""}
    rows = [(n, f"http://a.test/{n}", page) for n, page in duplicates.items()]
    rows.append((400, "http://a.test/400", render_template(1, other)))
    articles = {1: other, 2: "Short one", 3: "Short two", 4: "Short three"}
    rows += [
        (n, f"http://b.test/{n}", render_template(1, *menu, text))
        for n, text in articles.items()
    ]
    # Page 6 is a superset of page 5, so page 5 must be paired with a later page.
    a, b, c = "a" * 60, "b" * 60, "c" * 70
    variants = {5: ["x" * 800, a], 6: ["x" * 800, a, c], 7: ["x" * 800, b], 8: [other]}
    rows += [
        (n, f"http://c.test/{n}", render_template(1, *lines))
        for n, lines in variants.items()
    ]
    actual = corpus.index_by_id(extract_main_text(make_pages(spark, rows)), "page_id")
    expected = (
        dict.fromkeys(duplicates, base)
        | {200: f"New\n{base}", 399: "", 400: other}
        | articles
    )
    assert {n: actual[n].text for n in expected} == expected
    assert [actual[n].partner_id for n in (5, 6, 100, 250)] == [7, 7, 400, 400]
    assert [actual[n].text for n in (5, 6)] == [a, f"{a}\n{c}"]


def test_removes_shared_notices_and_menus_from_short_articles(spark):
    menu = "".join(f"<div>{corpus.prose(n, 20)}</div>" for n in range(10))
    notice_template = "<main><p>We use cookies to follow you around.<p>{}</main>"
    teaser_template = "<article><h2>Also read</h2></article><div>{}</div>"
    views_template = (
        "<div>Ad {0}</div><main><h1>Title</h1><p>Story</p><div>{0} views</div></main>"
    )
    stories = ["The first story", "The second story"]
    templates = [
        menu + "<div>{}</div>",
        notice_template,
        teaser_template,
        views_template,
    ]
    rows = [
        (2 * site + n, f"http://{site}.test/{n}", template.format(story))
        for site, template in enumerate(templates)
        for n, story in enumerate(stories)
    ]
    actual = [
        row.text for row in sorted(extract_main_text(make_pages(spark, rows)).collect())
    ]
    assert actual == stories * 3 + [f"Title\nStory\n{story} views" for story in stories]


def reference_partner_page(page, site_pages):
    """Find a page's partner by scanning its site in both directions, in path order.

    Each scan stops once it has seen two pages where neither's lines are a subset of the other's.
    Return the stopping page with the longer common path prefix, or None if there is none.
    """
    site_pages = sorted(
        (other for other in site_pages if other[2]), key=lambda p: (p[1], str(p[0]))
    )
    index, candidates = site_pages.index(page), []
    for scan in (site_pages[index:], site_pages[index::-1]):
        seen = set()
        for other in scan:
            seen.add(frozenset(other[2]))
            if any(a - b and b - a for a, b in itertools.combinations(seen, 2)):
                candidates.append(
                    (len(os.path.commonprefix([page[1], other[1]])), other)
                )
                break
    return max(candidates)[1] if candidates else None


@pytest.mark.parametrize("per_range", [4, 1000])
def test_partners_and_removed_lines_match_reference(spark, monkeypatch, per_range):
    monkeypatch.setattr(html_pairing, "FEWEST_PER_RANGE", per_range)
    rng = random.Random(per_range)
    sites = {}
    ids = itertools.count(-50)
    for host, size in enumerate([1, 2, 3, 5, 8, 40, 60, 150, 300]):
        lines, mutation_rate, sites[host] = {0, 1}, rng.choice([0.03, 0.2, 1]), []
        for path in sorted(f"/{rng.randrange(500)}" for _ in range(size)):
            if rng.random() < mutation_rate:
                lines = lines ^ set(rng.sample(range(6), rng.choice([1, 1, 2])))
            sites[host].append((next(ids), path, sorted(lines)))
    rows, expected = [], []
    for host, site in sites.items():
        for page_id, path, lines in site:
            rows.append(
                (
                    page_id,
                    f"http://{host}.test{path}",
                    "".join(f"<p>{n}" for n in lines),
                )
            )
            partner = (
                lines and reference_partner_page((page_id, path, lines), site)
            ) or (None, "", [])
            # Lines are sorted on every page, so the longest common subsequence is the intersection.
            unique_lines = [str(n) for n in lines if n not in partner[2]]
            expected.append((page_id, partner[0], "\n".join(unique_lines)))
    result_df = extract_main_text(make_pages(spark, rows)).select(
        "page_id", "partner_id", "text"
    )
    assert sorted(result_df.collect()) == expected


def test_job_count_does_not_grow_with_host_size_for_alternating_versions(
    spark, monkeypatch
):
    monkeypatch.setattr(html_pairing, "FEWEST_PER_RANGE", 4)
    sc, job_counts = spark.sparkContext, []
    for size in (40, 1000):
        texts = {n: ["Story", "Story\nUpdate"][n % 2] for n in range(size)} | {
            size: "Other"
        }
        rows = [
            (n, f"http://a.test/{n:04}", render_template(1, *t.split()))
            for n, t in texts.items()
        ]
        sc.setLocalProperty("spark.jobGroup.id", f"alternating {size}")
        actual = (
            extract_main_text(make_pages(spark, rows))
            .select("page_id", "text")
            .collect()
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"alternating {size}"))
        )
        assert dict(actual) == texts
    assert 0 < job_counts[1] <= job_counts[0]


def test_extracts_exact_article_text_from_example_pages(spark, medium):
    actual = corpus.index_by_id(queries.page_texts(spark, medium), "page_id")
    for page in read_table(spark, medium, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page.page_id][1:4] == (page.url, text, len(text))
