"""Tests for URL rule matching, checked against a brute-force reference."""

from __future__ import annotations

import random

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, run_sql, collect_tuples
from tilltape.llm.queries import URL_RULES, page_verdicts
from tilltape.llm.urls import apply_url_rules, create_rule_table
from tilltape.statements import load_statement

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"
VERDICT_COLUMNS = "page_id", "host", "path", "rule", "verdict"

# All URLs are synthetic test data.
CASES = [
    (
        "https://Blog.EXAMPLE.net/en/A?x=/de/",
        "blog.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.network/", "example.network", "/", None, "allow"),
    ("http://example.com/de/#x", "example.com", "/de/", "example.com/de/", "block"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("http://example.com?to=http://a.net/", "example.com", "", None, "allow"),
    ("://ÉI.org/fr/é\n", "Éi.org", "/fr/é\n", "org/fr/", "allow"),
    ("http://net/" + "x" * 50_000, "net", "/" + "x" * 50_000, "net/", "block"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_known_urls_with_duplicates_and_conflicting_columns(spark):
    cases = [
        (None, *CASES[0]),
        *((i // 2, *CASES[i // 2]) for i in range(2 * len(CASES))),
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGES, cases), "address", "decision", "key", "host", "verdict"
    )
    verdicts_df = apply_url_rules(pages_df, create_rule_table(spark, URL_RULES))
    assert collect_tuples(verdicts_df, *VERDICT_COLUMNS, "address") == [
        (page_id, *rest, "address") for page_id, _, *rest in cases
    ]
    assert "Python" not in physical_plan(verdicts_df)


def test_deeply_nested_rules_match_brute_force(spark):
    rng = random.Random(5)

    def random_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        return ".".join(labels), "/" + "".join(
            rng.choices("/xy", k=rng.randint(0, 2 * max_labels))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3)) for _ in range(400)
    ]
    url_parts = [random_host_and_path(4) for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in [*rules, ("block", "ab.a", "")]
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("review", None))
        expected.append((page_id, host, path, rule, verdict))

    edge_case_rules = [
        ("block", "AB.a", None),
        (None, "a", "/"),
        ("block", None, "/"),
        ("block", "", "/"),
    ]
    pages_df = table(
        spark, PAGES, enumerate(f"http://{host}{path}" for host, path in url_parts)
    )
    assert (
        collect_tuples(
            apply_url_rules(
                pages_df, table(spark, RULES, rules + edge_case_rules), default="review"
            ),
            *VERDICT_COLUMNS,
        )
        == expected
    )


def test_longest_prefix_match_with_2000_nested_rules(spark):
    rules = [
        (("allow", "block")[depth % 2], "example.com", "/" + "x" * depth)
        for depth in range(2000)
    ]
    depths = [0, 1, 998, 1999, 2500]
    pages_df = table(
        spark,
        PAGES,
        [(depth, "http://www.example.com/" + "x" * depth + "y") for depth in depths],
    )
    expected_rules = [rules[min(depth, 1999)] for depth in depths]
    expected = [
        (depth, host + path, verdict)
        for depth, (verdict, host, path) in zip(depths, expected_rules)
    ]
    assert (
        collect_tuples(
            apply_url_rules(pages_df, table(spark, RULES, rules)),
            "page_id",
            "rule",
            "verdict",
        )
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    pages_df = table(spark, PAGES, [(1, "http://a.net/")])
    assert collect_tuples(
        apply_url_rules(pages_df, create_rule_table(spark, [])), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(
        pages_df.limit(0), create_rule_table(spark, URL_RULES)
    ).isEmpty()


def test_page_verdicts_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        page_verdicts(spark, medium_data),
        run_sql(load_statement("page_verdicts"), medium_data),
    )
