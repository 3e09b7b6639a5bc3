"""All hosts and URLs in this module are synthetic test data."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import array, size

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, rows_of
from twoarm.frames import create_local_df
from twoarm.llm.bloom_cascade import BloomCascade
from twoarm.llm.queries import URL_RULES
from twoarm.llm.url_filter import (
    classify_urls,
    build_domain_blocklist,
    build_folder_blocklist,
)

BLOCKLIST = [
    ("Bad.example.org", None),
    ("example.net", "/de/1"),
    ("bad.example.com", ""),
]
IGNORED_RULES = [
    (None, "/", "block"),
    ("", "", "block"),
    ("org", "/", None),
    ("or", "g", "block"),
]


def judged(spark, urls, rules=URL_RULES, blocklist=BLOCKLIST, **options):
    pages = create_local_df(spark, urls, "page_id bigint, url string")
    return classify_urls(
        with_conflicting_columns(pages),
        create_local_df(spark, rules, "host string, path string, verdict string"),
        create_local_df(spark, blocklist, "host string, path string"),
        **options,
    )


def reference_url_decision(url):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )

    def matches(domain, path_prefix):
        return f".{host}".endswith(f".{domain.lower()}") and path.startswith(
            path_prefix or ""
        )

    matching_rules = [
        (len(h + p), h + p, verdict) for h, p, verdict in URL_RULES if matches(h, p)
    ]
    is_blocklisted = any(matches(*entry) for entry in BLOCKLIST)
    return (
        host,
        path,
        *max(matching_rules, default=(0, None, "block" if is_blocklisted else "allow"))[
            1:
        ],
    )


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(200_000).selectExpr("id", "string(id) AS key")
    blocklist_df = spark.range(0, 300_000, 50).selectExpr("string(id) AS key")
    cascade = BloomCascade.build(blocklist_df, universe_df)

    matched_df = universe_df.filter(size(cascade.listed_among(array("key"))) > 0)
    assert rows_of(matched_df, "id") == [(id_,) for id_ in range(0, 200_000, 50)]
    assert len(cascade.levels) > 2
    assert sum(level.bits.nbytes for level in cascade.levels) < 2 * blocklist_df.count()


@pytest.mark.parametrize("max_bytes", [10**6, 60])
def test_verdicts_match_reference_with_and_without_sharding(spark, max_bytes):
    hosts = """com example.com WWW.Example.com a.www.example.com notexample.com example.com:80 net
        x.bad.example.org bad.example.com notbad.example.org É.example.net .net example.net."""
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/1",
        "/es/1?x=/en/",
        "/de/12#top",
        "?/en/",
        "/fr/ a\nb",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts.split(), paths)]
    urls += [
        None,
        "",
        "example.com/en/",
        "://",
        "a://b://net/es/",
        "http://net/es/" + "x" * 10**6,
    ]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[3])]
    result = judged(
        spark, pages, [*URL_RULES, *URL_RULES, *IGNORED_RULES], max_bytes=max_bytes
    )

    expected = [(page_id, *reference_url_decision(url)) for page_id, url in pages]
    assert_same_rows(rows_of(result.drop("listed_as")), expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_expands_path_prefixes_only_for_blocklisted_hosts(spark, monkeypatch):
    blocklist = [
        ("x." * a + "org", "/" + "p" * b) for a, b in product(range(1, 21), repeat=2)
    ]
    pages = [(n, f"http://www.site{n}.org/{'p' * 30}") for n in range(1000)]
    universe_sizes = []
    original_build = BloomCascade.build

    def spy_build(blocklist_df, universe_df):
        universe_sizes.append(universe_df.dropna().count())
        return original_build(blocklist_df, universe_df)

    monkeypatch.setattr(BloomCascade, "build", spy_build)
    result = judged(spark, [*pages, (-1, "http://y.x.x.org/ppp")], [], blocklist)
    assert rows_of(result.filter("verdict = 'block'"), "listed_as") == [
        ("x.x.org/ppp",)
    ]
    assert universe_sizes == [2 * len(pages) + 3, 6]


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        ("a.b", "/", "allow"),
        ("b", "/cd", "block"),
        ("z", "", "allow"),
        ("z", "", "block"),
    ]
    result = judged(spark, [(1, "http://a.b/cd"), (2, "http://z")], rules, [])
    assert rows_of(result, "rule", "verdict") == [("a.b/", "allow"), ("z", "block")]


def test_handles_empty_tables(spark):
    assert judged(spark, []).isEmpty()
    no_rules_df = judged(spark, [(1, "http://a/")], [], [])
    assert rows_of(no_rules_df, "rule", "verdict") == [(None, "allow")]


def test_domain_blocklist_contains_distinct_domains_with_spam_keywords(spark):
    hosts = [
        "www.free-bets.example.org",
        "m.free-bets.example.org",
        "alphabets.example.org",
    ]
    pages = create_local_df(
        spark, [[f"http://{host}/"] for host in hosts] + [[None]], "url string"
    )
    assert rows_of(build_domain_blocklist(pages)) == [("free-bets.example.org", "")]


def test_folder_blocklist_contains_folders_with_spam_keywords(spark):
    paths = ["/en/best-casino/1", "/en/best-casino/2", "/uploads/1", "/en/casino"]
    pages = create_local_df(
        spark, [[f"http://example.org{path}"] for path in paths], "url string"
    )
    assert rows_of(build_folder_blocklist(pages)) == [
        ("example.org", "/en/best-casino/")
    ]
