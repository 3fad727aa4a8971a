"""Tests for URL rules: known cases, rule precedence and hash prefix collisions."""

import random

from ordermart.llm import queries
from ordermart.llm.url_filter import evaluate_url_rules, url_rules
from ordermart.operators.frames import create_small_df
from tests.llm.support import assert_matches_sql, rows_by_id, with_clashing_columns
from tests.support import assert_same_rows, collect_tuples

LONG_HOST = "a." * 20_000 + "net"
LONG_PATH = "/x" * 200_000

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
    "https://M.Example.NET/en/1?x=/#y": (
        "m.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/DE/": ("example.com", "/DE/", None, "allow"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.com?to=http://a.net/": ("example.com", "", None, "allow"),
    "http://example.com/a://b.net/": ("example.com", "/a://b.net/", None, "allow"),
    "://org/fr/é": ("org", "/fr/é", "org/fr/", "allow"),
    "http://PLANET/": ("planet", "/", None, "allow"),
    "http://É.com/": ("É.com", "/", None, "allow"),
    "http://example.net": ("example.net", "", None, "block"),
    "http://me@example.com.:80/de/": ("me@example.com.:80", "/de/", None, "block"),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, list(rows), "page_id long, url string")
    )


def test_known_urls_with_duplicate_and_null_ids(spark):
    rows = [*enumerate(CASES), *enumerate(CASES), (None, "http://example.net/de/1")]
    result_df = evaluate_url_rules(
        pages(spark, rows), url_rules(spark, queries.URL_RULES)
    ).drop("basis")
    assert_same_rows(
        collect_tuples(result_df), [(page_id, *CASES[url]) for page_id, url in rows]
    )


def test_prefix_collisions_and_tied_rules_match_brute_force(spark):
    rng = random.Random(1)

    def random_address(num_labels: int, path_length: int) -> tuple[str, str]:
        return ".".join(rng.choices("abc", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    rules = [
        (
            rng.choice(["allow", "block"]),
            *random_address(rng.randint(2, 4), rng.randint(1, 4)),
        )
        for _ in range(300)
    ]
    addresses = [
        random_address(rng.randint(1, 5), rng.randint(0, 6)) for _ in range(500)
    ]
    pages_df = pages(
        spark, enumerate(f"http://{host}{path}" for host, path in addresses)
    )
    results = rows_by_id(
        evaluate_url_rules(pages_df, url_rules(spark, rules), prefix_bytes=1), "page_id"
    )
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        assert (results[page_id]["verdict"], results[page_id]["rule"]) == (
            verdict,
            rule,
        )


def test_malformed_rules_and_empty_inputs(spark):
    pages_df = pages(spark, [(1, "http://a.org/x"), (2, "http://b.org/x")])
    malformed_rules = [
        ("allow", "A.org", None),
        ("maybe", "b.org", "/"),
        (None, "org", "/"),
        ("allow", None, "/"),
    ]
    for rules, verdicts in (
        (malformed_rules, ["allow", "block"]),
        ([], ["block", "block"]),
    ):
        result_df = evaluate_url_rules(
            pages_df, url_rules(spark, rules), default="block"
        )
        assert collect_tuples(result_df, "page_id", "verdict") == list(
            enumerate(verdicts, start=1)
        )
    assert (
        evaluate_url_rules(pages(spark, []), url_rules(spark, malformed_rules)).count()
        == 0
    )


def test_query_matches_sql_definition(spark, data_dirs):
    data_dir = data_dirs["sf0.1"]
    assert_matches_sql(
        queries.page_verdicts(spark, data_dir), "page_verdicts", data_dir
    )
