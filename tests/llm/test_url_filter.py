import random

import pyarrow as pa

from tallyhouse.llm import side_tables
from tallyhouse.llm.queries import URL_RULES, page_verdicts
from tallyhouse.llm.url_filter import filter_urls
from tests.comparing import assert_rows, run_sql
from tests.llm.corpus import table


def run_url_filter(spark, pages, rules=URL_RULES, redirects=None):
    string_type = pa.string()
    return filter_urls(
        table(spark, pages, page_id=pa.int64(), url=string_type, html=string_type),
        spark.createDataFrame(list(rules), "host string, path string, verdict string"),
        redirects and table(spark, redirects, url=string_type, location=string_type),
    )


def build_canonical_html(href):
    return f'<head><LINK href="{href}" rel=canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/#/x", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?to=/en/", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("x://É.org/fr/a://b", "É.org", "/fr/a://b", "org/fr/", "allow"),
        ("http://tie.com/a", "tie.com", "/a", "tie.com/a", "allow"),
        ("http://any.info", "any.info", "", "info", "block"),
        ("//" + "a." * 50_000, "", "", None, "allow"),
        ("://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/", "block"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("tie.com", "/a", "block"),
        ("TIE.com", "/a", "allow"),
        ("info", None, "block"),
    ]
    rules = [
        *URL_RULES,
        *URL_RULES,
        *edge_case_rules,
        (None, "/", "block"),
        ("com", "/", None),
    ]
    pages = [(page_id, url, None) for page_id, (url, *_) in enumerate(cases)]
    expected = [(page_id, *fields, None) for page_id, (_, *fields) in enumerate(cases)]
    assert_rows(
        run_url_filter(spark, pages + pages[:1], rules), expected + expected[:1]
    )


def test_blocks_propagate_to_aliases_unless_one_is_allowed(spark, monkeypatch):
    monkeypatch.setattr(side_tables, "BROADCAST_BYTES", 0)
    bad_url = "http://bad.net/x?a=1&b=2"
    meta_refresh = "<meta content='0; URL=//a.com/d/1' http-equiv='Refresh'>"
    cases = [
        (
            "https://a.com/d/1#top",
            build_canonical_html(bad_url.replace("&", "&amp;")),
            "block",
        ),
        ("https://b.com/", meta_refresh, "block"),
        ("https://a.com/d/e/2", build_canonical_html("../1"), "block"),
        ("https://a.com/3", build_canonical_html("/d/e/./2"), "block"),
        ("https://short.com/r", "", "block"),
        ("https://a.com/d/1?other", "", "allow"),
        (
            "https://c.com/",
            f"<!-- {build_canonical_html(bad_url)} --><script>{build_canonical_html(bad_url)}</script>",
            "allow",
        ),
        (
            "https://c.com/mail",
            build_canonical_html("mailto:bad.net/x") + "<link " * 50_000,
            "allow",
        ),
        ("https://d.com/", build_canonical_html("http://other.net/"), "allow"),
        (
            "http://other.net/",
            build_canonical_html("http://example.net/en/ok"),
            "block",
        ),
        ("http://example.net/en/ok", build_canonical_html("https://d.com"), "allow"),
        (None, build_canonical_html(bad_url), "allow"),
    ]
    pages = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    redirects = [
        ("http://short.com/r", "https://b.com"),
        (None, bad_url),
        (bad_url, None),
    ]
    rows_by_id = {
        row.page_id: row
        for row in run_url_filter(spark, pages, redirects=redirects).collect()
    }
    assert [rows_by_id[page_id].verdict for page_id in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert (rows_by_id[4].rule, rows_by_id[4].blocked_alias) == (
        None,
        "bad.net/x?a=1&b=2",
    )


def test_block_propagation_matches_union_find_on_random_links(spark):
    rng = random.Random(2)
    urls = [f"http://site.com/{n}/" for n in range(300)]
    rule_verdicts = {
        url: rng.choice(["block"] * 3 + ["allow"]) for url in rng.sample(urls, 40)
    }
    canonical_urls = {url: rng.choice(urls) for url in rng.sample(urls[:250], 90)}
    redirects = [tuple(rng.choices(urls, k=2)) for _ in range(70)]
    parents = {}

    def find_root(url):
        return find_root(parents[url]) if url in parents else url

    for src, dst in [*canonical_urls.items(), *redirects]:
        if find_root(src) != find_root(dst):
            parents[find_root(src)] = find_root(dst)

    def expected_verdict(url):
        alias_verdicts = {
            verdict
            for alias, verdict in rule_verdicts.items()
            if find_root(alias) == find_root(url)
        }
        return rule_verdicts.get(
            url, "block" if alias_verdicts == {"block"} else "allow"
        )

    pages = [
        (n, url, build_canonical_html(canonical_urls.get(url, "")))
        for n, url in enumerate(urls[:250])
    ]
    rules = [
        ("site.com", url.removeprefix("http://site.com"), verdict)
        for url, verdict in rule_verdicts.items()
    ]
    result = run_url_filter(spark, pages, rules, redirects)
    assert_rows(
        result.select("page_id", "verdict"),
        [(n, expected_verdict(url)) for n, url, _ in pages],
    )
    assert any(
        expected_verdict(url) == "block" and url not in rule_verdicts
        for _, url, _ in pages
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, []).count() == 0
    assert (
        run_url_filter(spark, [(None, "http://a.net/", "")], rules=[]).first().verdict
        == "allow"
    )


def test_sample_page_verdicts_match_reference_implementation(spark, corpus_dir):
    def expected_row(page_id, url):
        host, _, path = (
            url.partition("://")[2].split("?")[0].split("#")[0].partition("/")
        )
        matching_rules = [
            (domain + prefix, verdict)
            for domain, prefix, verdict in URL_RULES
            if f".{host}".endswith(f".{domain}") and f"/{path}".startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        return page_id, host, f"/{path}", *longest_match, None

    pages = run_sql(corpus_dir, "SELECT page_id, url FROM pages").to_pylist()
    assert_rows(
        page_verdicts(spark, corpus_dir), [expected_row(**page) for page in pages]
    )
