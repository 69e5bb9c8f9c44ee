import random

from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import assert_matches_sql_statement, with_conflicting_columns
from tierbook.llm.queries import URL_RULES, url_verdicts
from tierbook.llm.sql import read_corpus_sql
from tierbook.llm.urls import drop_blocked_pages, classify_urls, create_rules_df


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string", rows).repartition(3)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.COM/en/x?q=/y": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://m.www.example.com/en/#top": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?x://y.net/es/": ("example.com", "", None, "allow"),
        "://É.net/fr/\n😀": ("É.net", "/fr/\n😀", "net/fr/", "block"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "http://net/es/"
        + "x" * 100_000: ("net", "/es/" + "x" * 100_000, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *enumerate(cases), *[(None, url) for url in cases]]
    pages_df = make_pages_df(spark, rows)
    rules_df = create_rules_df(spark, URL_RULES)
    assert_same_rows(
        classify_urls(pages_df, rules_df),
        [(page_id, url, *cases[url]) for page_id, url in rows],
    )
    assert_same_rows(
        drop_blocked_pages(pages_df, rules_df),
        [row for row in pages_df.collect() if cases[row.url][3] == "allow"],
    )


def test_nested_rules_with_skewed_urls_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/\U0010ffff", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(400)
    ] + [("block", "b.b", "")]
    host_paths = [generate_host_and_path() for _ in range(1000)] + [
        ("a.b", "/xx")
    ] * 500

    def find_longest_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        ranked = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in matching_rules
        ]
        return max(ranked, default=(0, 0, "block", None))[2:]

    invalid_rules = [
        ("allow", None, "/"),
        (None, "a", "/"),
        ("maybe", "a", "/x"),
        ("block", "B.b", None),
    ]
    pages_df = make_pages_df(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(host_paths)
        ],
    )
    result_df = classify_urls(
        pages_df,
        make_df(
            spark, "verdict string, host string, path string", rules + invalid_rules
        ),
        "block",
    )
    expected = [
        (page_id, *find_longest_match(*host_path))
        for page_id, host_path in enumerate(host_paths)
    ]
    assert_same_rows(result_df.select("page_id", "verdict", "rule"), expected)


def test_handles_empty_pages_or_rules(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), create_rules_df(spark, URL_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(
            make_pages_df(spark, [(1, "http://a/")]), create_rules_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    assert_matches_sql_statement(
        url_verdicts(spark, sample_dir),
        sample_dir,
        "pages",
        read_corpus_sql("url_verdicts"),
    )
