"""Test URL filtering by host and path rules. All URLs are synthetic."""

import random
from collections import Counter

from tidyward.llm.queries import URL_RULES
from tidyward.llm.url_filter import classify_urls

RULE_SCHEMA = "host string, path string, verdict string"


def test_parses_and_classifies_edge_case_urls(table):
    cases = [
        (
            "https://WWW.Example.org/es/1?x=/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?u=http://com/de/", "example.org", "", None, "allow"),
        ("x://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "http://" + "a." * 50_000 + "com/fr/",
            "a." * 50_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.com/de/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = table(
        "page_id bigint, url string, address int, host int",
        [(None, case[0], 1, 2) for case in cases],
    )
    classified = classify_urls(pages, table(RULE_SCHEMA, URL_RULES))
    assert classified.columns == [
        "page_id",
        "url",
        "address",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert Counter(map(tuple, classified.collect())) == Counter(
        (None, url, 1, *rest) for url, *rest in cases
    )


def test_matches_brute_force_with_nested_rules(table, all_keys_hot):
    rng = random.Random(3)

    def random_host_and_path(depth):
        host = ".".join(rng.choices(["a", "ab", "a-b", "ñ"], k=rng.randint(1, depth)))
        return (
            host,
            ("/" + "".join(rng.choices("x/é", k=4)))[: rng.randint(0, depth + 1)],
        )

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(70)
    ]
    pages = [random_host_and_path(4) if i % 3 else ("a.ab", "/x") for i in range(1_500)]
    expected = []
    for page_id, (host, path) in enumerate(pages):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[0]}")]
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in host_rules
            if path.startswith(p)
        ]
        expected.append((page_id, *max(matches, default=(0, 0, None, "block"))[2:]))
    df = table(
        "page_id bigint, url string",
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(pages)],
    )
    invalid_rules = [(None, "/", "allow"), ("a", "/", None), ("a", "/?a", "allow")]
    classified = classify_urls(
        df, table(RULE_SCHEMA, rules + invalid_rules), default="block"
    )
    assert sorted(classified.select("page_id", "rule", "verdict").collect()) == expected


def test_handles_empty_pages_or_rules(table):
    schema = "page_id bigint, url string"
    assert (
        classify_urls(table(schema, []), table(RULE_SCHEMA, URL_RULES)).collect() == []
    )
    assert classify_urls(table(schema, [(1, "a://b")]), table(RULE_SCHEMA, [])).first()[
        2:
    ] == ("b", "", None, "allow")
