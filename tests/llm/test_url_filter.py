"""Check URL filtering against a brute-force match of every rule on every URL."""

from rollbook.llm.url_filter import filter_allowed_pages, apply_url_rules
from tests.llm.prose import sort_by_repr, documents
from tests.support import create_dataframe

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/en/1", "block"),
        ("example.org", "/en/1", "allow"),
        ("ads.test", None, "block"),
        (None, "/", "block"),
    ]
    expected = {
        "HTTP://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/en/1": ("notexample.org", "/en/1", "org/", "allow"),
        "http://example.org?to=http://ads.test/": ("example.org", "", None, "review"),
        "http://example.org:80/": ("example.org:80", "/", None, "review"),
        "://É.ads.test#/x": ("É.ads.test", "", "ads.test", "block"),
        "x://" + "a." * 500 + "org/\n": ("a." * 500 + "org", "/\n", "org/", "allow"),
        "file:///org/": ("", "/org/", None, "review"),
        "example.org/en/1": ("", "", None, "review"),
        None: ("", "", None, "review"),
    }
    rows = [(page_id, url) for url in expected for page_id in (None, 1, 1)]
    args = (
        documents(spark, rows, PAGES_SCHEMA),
        create_dataframe(spark, rules, RULES_SCHEMA),
        "review",
    )
    actual_df = apply_url_rules(*args)
    assert sort_by_repr(actual_df.collect()) == sort_by_repr(
        (i, *expected[url], url) for i, url in rows
    )
    allowed = [row for row in rows if expected[row[1]][-1] == "allow"]
    assert sort_by_repr(
        row[:2] for row in filter_allowed_pages(*args).collect()
    ) == sort_by_repr(allowed)


def test_matches_brute_force_with_prefix_collisions_and_shuffle_join(
    spark, chance, at_scale
):
    def generate_host_and_path(max_length: int) -> tuple[str, str]:
        labels = chance.choices(["a", "b", "ab", "c"], k=chance.randint(1, max_length))
        return ".".join(labels), "/" + "".join(
            chance.choices("xy/", k=chance.randint(1, max_length))
        )

    rules = [
        (*generate_host_and_path(3), chance.choice(["allow", "block"]))
        for _ in range(300)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(200)] + [
        ("a.b", f"/x{n}") for n in range(100)
    ]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(rule_host + rule_path), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((page_id, host, path, rule, verdict, f"https://{host}{path}"))

    pages = create_dataframe(
        spark, [(row[0], row[-1]) for row in expected], PAGES_SCHEMA
    )
    actual_df = apply_url_rules(
        pages,
        create_dataframe(spark, rules, RULES_SCHEMA),
        prefix_bytes=1,
        max_broadcast_rules=0,
    )
    assert sort_by_repr(actual_df.collect()) == sort_by_repr(expected)


def test_empty_rules_allow_all_and_empty_pages_return_no_rows(spark):
    pages = create_dataframe(spark, [(1, "http://a.test/")], PAGES_SCHEMA)
    empty_rules = create_dataframe(spark, [], RULES_SCHEMA)
    assert apply_url_rules(pages, empty_rules).first()[3:5] == (None, "allow")
    assert apply_url_rules(pages.limit(0), empty_rules).count() == 0
