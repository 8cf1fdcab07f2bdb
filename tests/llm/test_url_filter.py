"""Tests for URL filtering. All URLs and pages are synthetic."""

import random
from collections import Counter
from urllib.parse import urljoin

from tests.llm.corpus import (
    create_dataframe,
    reference_connected_components,
    read_rows,
    with_conflicting_columns,
    write_tables,
)
from viewcast.llm import queries
from viewcast.llm.url_filter import (
    extract_declared_aliases,
    apply_url_rules,
    create_rule_table,
)

RULES = [
    ("block", "bad.example", "/"),
    ("allow", "bad.example", "/open/"),
    ("allow", "good.example", "/"),
]


def build_canonical_html(href):
    return f'<html><head><link rel="canonical" href="{href}"></head></html>'


def reference_verdict(url):
    host_and_path = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(suffix + prefix), suffix + prefix, verdict)
        for verdict, suffix, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_longest_matching_rule_takes_precedence(spark, sample_dir, tmp_path):
    urls = [url for _, url, _ in read_rows(sample_dir, "pages")] + [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "://net/",
            "HTTP://A.Example.NET/en/x",
            "http://example.net/EN/",
        ),
        *(
            "http://myexample.net/en/",
            "http://planet/",
            "http://x.net",
            "http://y.net?to=/en/",
            "http://É.org/fr/#a?b",
        ),
        *(
            "a://example.com/de/?u=http://org/fr/",
            "http://example.com/de",
            "http://a.net./",
            "http://a\n.net/b\nc",
        ),
        "http://" + "a." * 50_000 + "example.net/en/" + "b" * 100_000,
    ]
    input_dir = write_tables(tmp_path, pages=list(enumerate(urls)))
    result = sorted(row[:5] for row in queries.url_verdicts(spark, input_dir).collect())
    assert result == [
        (page_id, *reference_verdict(url)) for page_id, url in enumerate(urls)
    ]


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = {
        "http://mirror.example/a": (
            "block",
            build_canonical_html("https://bad.example/x"),
        ),
        "https://MIRROR.example:443/a?utm_source=feed#top": ("block", None),
        "http://mirror.example/a?page=2": ("allow", ""),
        "http://mirror.example/b": (
            "block",
            "<META HTTP-EQUIV=Refresh CONTENT='0; URL=a'>",
        ),
        "http://hop0.example/": ("block", None),
        "http://bad.example/y": ("block", build_canonical_html("//landing.example/")),
        "http://landing.example/": (
            "block",
            build_canonical_html("http://good.example/"),
        ),
        "http://good.example/": ("allow", None),
        "http://bad.example/open/z": ("allow", build_canonical_html("/x")),
        "http://loop.example/1": ("allow", build_canonical_html("2")),
        "http://loop.example/2": ("allow", build_canonical_html("1")),
        "http://quoted.example/": (
            "allow",
            f"<!-- {build_canonical_html('//bad.example/')} --><a href=//bad.example/>canonical",
        ),
        None: ("allow", build_canonical_html("http://bad.example/x")),
    }
    rows = [(0, url, html) for url, (_, html) in pages.items()] * 2
    pages_df = with_conflicting_columns(
        create_dataframe(spark, rows, "pages"), "verdict", "component", "row"
    )
    hops = [
        (f"http://hop{n}.example/", f"http://hop{n + 1}.example/") for n in range(3)
    ]
    hops += [(hops[-1][1], "http://bad.example/end"), (None, None)]
    redirects_df = spark.createDataFrame(hops, "a string, b string")
    result = apply_url_rules(
        pages_df,
        create_rule_table(spark, RULES),
        extract_declared_aliases(pages_df).union(redirects_df),
    ).collect()
    assert Counter((row.url, row.verdict) for row in result) == {
        (url, page[0]): 2 for url, page in pages.items()
    }
    reasons = {row.url: (row.rule, row.blocked_alias, row.component) for row in result}
    assert reasons["http://hop0.example/"] == (None, "http://bad.example/end", "extra")
    assert reasons["http://good.example/"] == ("good.example/", None, "extra")


def test_block_propagation_matches_reference_on_random_graph(spark):
    rng = random.Random(0)
    prefixes = ["bad.example/", "bad.example/open/", "good.example/", "other.example/"]
    urls = [
        f"http://{prefix}{n}"
        for n, prefix in enumerate(rng.choices(prefixes, [1, 1, 2, 30], k=1500))
    ]
    edges = [tuple(rng.choices(urls, k=2)) for _ in range(700)] + list(
        zip(urls[:40], urls[1:])
    )
    component_by_url = reference_connected_components(urls, edges)
    blocked_url_by_component = {}
    rule_verdicts = {
        url: "allow" if "open" in url or "good" in url else "block"
        for url in urls
        if "other" not in url
    }
    for url in sorted(
        url for url, verdict in rule_verdicts.items() if verdict == "block"
    ):
        blocked_url_by_component.setdefault(component_by_url[url], url)

    pages_df = create_dataframe(spark, list(enumerate(urls[::2])), "pages")
    result = apply_url_rules(
        pages_df,
        create_rule_table(spark, RULES),
        spark.createDataFrame(edges, "a string, b string"),
    ).collect()
    for row in result:
        alias = (
            None
            if row.url in rule_verdicts
            else blocked_url_by_component.get(component_by_url[row.url])
        )
        assert (row.verdict, row.blocked_alias) == (
            rule_verdicts.get(row.url, "block" if alias else "allow"),
            alias,
        )
    assert (
        len(result) == 750 and 50 < sum(bool(row.blocked_alias) for row in result) < 500
    )


def test_extracts_link_at_end_of_very_long_page(spark):
    filler = (
        "<p>text <meta name=a content=b> <!-- note --><script>if (a < b) go()</script>"
        * 30_000
    )
    pages_df = create_dataframe(
        spark,
        [(1, "http://site.example/", filler + build_canonical_html("/end"))],
        "pages",
    )
    assert extract_declared_aliases(pages_df).collect() == [
        ("http://site.example/", "http://site.example/end")
    ]


def test_allow_rule_takes_precedence_on_tie(spark):
    pages_df = create_dataframe(spark, [(1, "http://both.example/")], "pages")
    rules = create_rule_table(
        spark,
        [
            ("allow", "BOTH.example", "/"),
            ("block", "both.example", "/"),
            ("block", None, "/"),
        ],
    )
    result = apply_url_rules(pages_df, rules, extract_declared_aliases(pages_df))
    assert result.select("rule", "verdict").collect() == [("both.example/", "allow")]


def test_relative_links_are_resolved(spark):
    bases = ["http://site.example/a/b/c?q=1", "https://site.example"]
    hrefs = "d ./d/ ../d?x=../y ../../../d .. /d/./e/../f //other.example/d ?r=2&s=3 #top ftp://x/y".split()
    rows = [
        (0, base, build_canonical_html(href.replace("&", "&amp;")))
        for base in bases
        for href in hrefs
    ]
    actual = extract_declared_aliases(create_dataframe(spark, rows, "pages")).collect()
    assert actual == [(base, urljoin(base, href)) for base in bases for href in hrefs]
