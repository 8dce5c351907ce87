import random
import re
from collections import Counter

import pytest

from cellargrade.llm import queries, url_filter
from cellargrade.llm.tables import SCHEMAS, read_table, table_path
from cellargrade.llm.url_filter import (
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm import corpus

SITES = [
    *queries.SITE_RULES,
    ("A.test", None, "block"),
    ("a.test", "/Doc", "allow"),
    ("b.test", "/x+(y)", "block"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "allow"),
    (None, "/", "block"),
]
PATTERNS = [
    *(
        "||ads.",
        "||ads.",
        "/Banner/*.gif|",
        "|ftp:",
        "track^",
        "*pix*l*",
        "@@||ads.*/ok^",
    ),
    *("a.b", "\\e$(", "?ref=", "! a comment", "", "|", None),
]
# Synthetic test URLs.
URLS = [
    *(
        None,
        "",
        "no scheme/ads.",
        "://",
        "http://net/",
        "http://a.net",
        "http://a.net?x=/",
    ),
    *(
        "http://internet/",
        "http://a.net:80/",
        "http://É.NET/é",
        "http://u@example.net/en/#x",
    ),
    *(
        "http://a.test",
        "http://a.testy/",
        "http://b.test/x+(y)z",
        "http://tie.test/",
        "x://\\E$(",
    ),
    "http://a.org/?to=http://a.net/",
    "http://a\n.net/\n",
    "http://long.test/" + "path/" * 20_000 + "track",
]


def compile_reference_pattern(pattern):
    body = corpus.lower_ascii(pattern).removeprefix("@@")
    start_anchor = (
        r"^[^:/?#]*://([^/?#]*\.)?"
        if body.startswith("||")
        else "^" * body.startswith("|")
    )
    wildcards = {"*": ".*", "^": r"([^a-z0-9_.%-]|\Z)"}
    body_regex = "".join(
        wildcards.get(char) or re.escape(char) for char in body.strip("|").lstrip("*")
    )
    return re.compile(start_anchor + body_regex + r"\Z" * body.endswith("|"), re.DOTALL)


def reference_filter_decision(url, sites=SITES, patterns=PATTERNS):
    """Return (host, path, rule, pattern, verdict) by matching the URL against the rules by brute force."""
    _, _, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = corpus.lower_ascii(host), slash + path
    sites = [(corpus.lower_ascii(h), p or "", verdict) for h, p, verdict in sites if h]
    matches = [
        (len(h + p), verdict == "allow", h + p, verdict)
        for h, p, verdict in sites
        if (host == h or host.endswith(f".{h}")) and path.startswith(p)
    ]
    if matches:
        return host, path, max(matches)[2], None, max(matches)[3]
    valid_patterns = [
        p for p in patterns if p and p.strip("|") and not p.startswith("!")
    ]
    lowercase_url = corpus.lower_ascii(url)
    matches = [
        (p[:2] == "@@", p)
        for p in valid_patterns
        if compile_reference_pattern(p).search(lowercase_url)
    ]
    is_allowed, pattern = max(matches, default=(True, None))
    return host, path, None, pattern, "allow" if is_allowed else "block"


@pytest.fixture(scope="module")
def rules(spark):
    sites = spark.createDataFrame(SITES, "host string, path string, verdict string")
    patterns = spark.createDataFrame(zip(PATTERNS), "pattern string")
    return compile_site_rules(sites).union(compile_pattern_rules(patterns))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_indexed_rule_lookup_matches_reference(
    spark, rules, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(url_filter, "URLS_PER_SLICE", 40)
    rng = random.Random(1)
    parts = [
        ["http://", "HTTPS://", "ftp://"],
        ["", "www.", "ads.", "bads.", "x.ADS.", "notexample."],
        ["example.net", "example.com", "example.org", "a.test", "c.test", "a.b"],
        [
            "",
            "/",
            "/en/",
            "/EN/",
            "/de/1",
            "/fr/",
            "/fr",
            "/Docs",
            "/doc",
            "/banner/a/b.gif",
        ],
        ["", "?ref=1", "#track", "/backtrack/", "/tracks", "/pixel", "?/en/", "/ok"],
    ]
    urls = URLS + ["".join(map(rng.choice, parts)) for _ in range(1500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    actual = sorted(apply_url_rules(pages, rules).collect())
    assert actual == [
        (n, url, *reference_filter_decision(url)) for n, url in enumerate(urls)
    ]


@pytest.mark.parametrize(("broadcast_rows", "per_slice"), [(1000, 100), (10, 401)])
def test_skewed_token_is_salted_across_slices(
    spark, monkeypatch, broadcast_rows, per_slice
):
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(url_filter, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(url_filter, "URLS_PER_SLICE", 100)
    token_expr = "CASE id % 3 WHEN 0 THEN 'ads' WHEN 1 THEN 'unruled' ELSE string(id) END AS token"
    page_tokens = spark.range(6000).selectExpr("id AS page_id", token_expr)
    rules = compile_pattern_rules(
        spark.createDataFrame([("||ads.",)], "pattern string")
    )
    actual = url_filter._join_candidate_rules(page_tokens, rules).collect()
    expected = [(n, None if n % 3 else "||ads.") for n in range(6000)]
    assert sorted((row.page_id, row.rule) for row in actual) == expected
    max_slice_size = max(Counter((row.token, row.slice) for row in actual).values())
    assert 0.9 * per_slice <= max_slice_size <= 1.4 * per_slice


def test_empty_rule_set_allows_all_urls(spark, rules):
    pages = spark.createDataFrame(
        [(1, "http://a.net/"), (2, None)], "page_id long, url string"
    )
    assert [
        row.verdict for row in apply_url_rules(pages, rules.limit(0)).collect()
    ] == ["allow"] * 2


def test_query_plan_has_no_python_udfs_cross_joins_or_html_column(spark, small):
    verdicts = queries.url_verdicts(spark, small)
    plan = verdicts._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|NestedLoop|Cartesian|html", plan)
    assert {row.verdict for row in verdicts.collect()} == {"allow", "block"}


def test_query_matches_reference_on_production_rules(spark, small, tmp_path):
    url_fragments = [
        pattern.strip("|^").replace("*", "x") for pattern in queries.URL_PATTERNS
    ]
    templates = [
        "http://{}test/",
        "http://a{}",
        "http://a.test{}",
        "http://a.test/x{}y",
    ]
    urls = [template.format(text) for template in templates for text in url_fragments]
    urls += [page.url for page in read_table(spark, small, "pages").collect()]
    pages = spark.createDataFrame(
        [(n, url, "") for n, url in enumerate(urls)], SCHEMAS["pages"]
    )
    pages.write.parquet(table_path(str(tmp_path), "pages"))
    actual = sorted(queries.url_verdicts(spark, str(tmp_path)).collect())
    expected = [
        reference_filter_decision(url, queries.SITE_RULES, queries.URL_PATTERNS)
        for url in urls
    ]
    assert [
        (row.host, row.path, row.rule, row.pattern, row.verdict) for row in actual
    ] == expected
    assert {row.pattern for row in actual} == {None, *queries.URL_PATTERNS}
