"""Tests for URL filtering against a brute-force reference implementation. All URLs are synthetic."""

import random
import re

import pytest

from newsledger.llm import queries
from newsledger.llm.url_rules import lowered, pattern_rule, parse_site_rule
from newsledger.llm.urls import get_candidate_rules, filter_urls, index_rules
from tests.llm.corpora import read_sample_rows
from tests.support import assert_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "https://EXAMPLE.org/es/1?x=://com/de/",
    "https://example.org/ES/",
    "https://example.org",
    "https://example.org?/es/",
    "https://badexample.org/es/",
    "https://example.org:80/es/",
    "https://user@a.example.org/en/123#top",
    "https://ÉXAMPLE.com/de/\nx",
    "ftp://com/fr/",
    "https://a.org/" + "x/" * 50_000,
]


def by_sites(url):
    after_scheme = url.partition("://")[2] if url else ""
    host = re.split("[/?#]", after_scheme)[0]
    host, path = lowered(host), re.split("[?#]", after_scheme[len(host) :])[0]
    matching_rules = [
        (len(site), site, verdict)
        for verdict, site in queries.SITES
        if f".{host}".endswith(f".{site.partition('/')[0]}")
        and path.startswith(site[site.index("/") :])
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_longest_matching_site_rule_takes_precedence(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    expected = [
        (page_id, *by_sites(url))
        for page_id, url in read_sample_rows(data_dir, "pages", "page_id", "url")
    ]
    assert_rows(
        queries.url_filter(spark, data_dir), "page_id host path rule verdict", expected
    )
    pages_df = spark.createDataFrame(
        [(url,) for url in EDGE_CASE_URLS * 2], "url string"
    )
    verdicts_df = filter_urls(
        pages_df, [parse_site_rule(*site) for site in queries.SITES]
    )
    assert_rows(
        verdicts_df, "host path rule verdict", map(by_sites, EDGE_CASE_URLS * 2)
    )


@pytest.mark.parametrize(
    ("pattern", "matching", "other"),
    [
        (
            "||ads.test^",
            "https://me@eu.ads.test:8080/",
            "https://loads.test/?ads.test/",
        ),
        (
            "/banner/*/img^",
            "http://a.test/banner/1/imgs/img",
            "http://a.test/banner/img",
        ),
        (".exe|", "http://a.test/x.exe.exe", "http://a.test/x.exe?y"),
        ("|ftp:", "FTP://a.test", "http://a.test/ftp:"),
    ],
)
def test_pattern_syntax(pattern, matching, other):
    regex = pattern_rule(pattern).regex
    assert re.match(regex, lowered(matching)) and not re.match(regex, other)


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_url_part(separators, num_tokens):
        tokens = ["ad", "ads", "shop", "x1", "News", "img"]
        return "".join(
            rng.choice(tokens) + rng.choice(separators) for _ in range(num_tokens)
        )

    urls = [
        f"http://{generate_url_part('.', 2)}test/{generate_url_part(['/', '?', '-', ''], 4)}"
        for _ in range(1_000)
    ]
    prefixes = ["", "||", "/", "@@/"]
    separators = ["/", "^", "*", ".", "", "|"]
    rules = [
        pattern_rule(
            rng.choice(prefixes) + generate_url_part(separators, rng.randint(2, 3))
        )
        for _ in range(150)
    ]
    expected = []
    for url in urls:
        matching_rules = (rule for rule in rules if re.match(rule.regex, url.lower()))
        best_rule = max(matching_rules, key=lambda rule: rule.rank, default=None)
        expected.append(
            (url, best_rule.text, best_rule.verdict)
            if best_rule
            else (url, None, "allow")
        )
    assert len({row[1] for row in expected}) > 20
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    assert_rows(filter_urls(pages_df, rules), "url pattern verdict", expected)


def test_candidate_rules_are_looked_up_by_rare_tokens_only():
    index = index_rules(
        [parse_site_rule("block", f"site{i}.test/en/") for i in range(500)],
        {"test": 9, "en": 5},
    )
    assert [
        entry[1] for entry in get_candidate_rules(index, "https://site7.test/en/1")
    ] == ["site7.test/en/"]
