import random
import re

from cohortloom.llm import queries, url_rules
from cohortloom.operators.frames import create_local_dataframe
from tests.support import assert_matches_sql, assert_rows, data_dir

SITE_RULES_SCHEMA = "host string, path string, verdict string"


def patterns(spark, lines):
    return url_rules.pattern_rules(
        create_local_dataframe(spark, zip(lines), "pattern string")
    )


def make_pages_df(spark, urls):
    rows = [(page_id, url, "extra", "extra") for page_id, url in enumerate(urls)]
    return create_local_dataframe(
        spark, rows, "page_id bigint, url string, host string, token string"
    )


def matches_pattern(pattern: str, target: str) -> bool:
    body = re.escape(pattern.removeprefix("@@").removeprefix("||").removesuffix("|"))
    body = body.replace(r"\*", ".*").replace(r"\^", r"([^\w.%-]|$)")
    domain_anchor = (
        r"^([^/?]*\.)?" if pattern.removeprefix("@@").startswith("||") else ""
    )
    return bool(
        re.search(
            domain_anchor + body + "$" * pattern.endswith("|"), target, re.I | re.A
        )
    )


def test_site_rules_handle_edge_case_urls(spark, either_size):
    cases = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:80/x": ("example.net:80", "/x", None, "allow"),
        "http://a.org?to=b.net/": ("a.org", "", None, "allow"),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"),
        "x://É\n.net/\n://y": ("É\n.net", "/\n://y", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "s://" + "a." * 50_000 + "net/": ("a." * 50_000 + "net", "/", "net/", "block"),
    }
    sites_df = create_local_dataframe(
        spark, [*queries.SITE_RULES * 2, (None, "/", "block")], SITE_RULES_SCHEMA
    )
    duplicated_pages_df = make_pages_df(spark, cases).union(make_pages_df(spark, cases))
    assert_rows(
        url_rules.apply_url_rules(
            duplicated_pages_df, url_rules.site_rules(sites_df)
        ).drop("rank"),
        [(page_id, *expected) for page_id, expected in enumerate(cases.values())] * 2,
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(3)
    fragments = ["ad", "ads", "x", "Img", "7", "/", "/", ".", "-", "?", "=", "(", "\\"]

    def make_random_string(extra_fragments, max_fragments):
        return "".join(
            rng.choices(fragments + extra_fragments, k=rng.randint(3, max_fragments))
        )

    prefixes = [*[""] * 12, "||", "||", "@@", "@@||"]
    suffixes = ["", "", "|"]
    rules = [
        rng.choice(prefixes) + make_random_string([*"*^"], 5) + rng.choice(suffixes)
        for _ in range(300)
    ]
    targets = [
        f"{rng.choice(['ads.x', 'x.ad', 'img'])}/{make_random_string([], 12)}"
        for _ in range(400)
    ]
    verdicts_df = url_rules.apply_url_rules(
        make_pages_df(spark, [f"http://{target}" for target in targets]),
        patterns(spark, [*rules, None, " ", "! a comment"]),
    )
    expected_rules = [
        max(
            (r for r in rules if matches_pattern(r, t)),
            key=lambda r: ("@" in r, len(r), r),
            default=None,
        )
        for t in targets
    ]
    assert 100 < sum(map(bool, expected_rules)) and len(set(expected_rules)) > 20
    assert_rows(verdicts_df.select("page_id", "rule"), enumerate(expected_rules))


def test_rule_is_indexed_by_rarest_required_token(spark):
    rules_df = patterns(spark, ["||www.rare.com^", "/www/rar*", "a*b"])
    tokens_df = create_local_dataframe(
        spark, zip(["www", "www", "com", "com", "rare"]), "token string"
    )
    assert_rows(
        url_rules.index_rules(rules_df, tokens_df).select("name", "token"),
        [("||www.rare.com^", "rare"), ("/www/rar*", "www"), ("a*b", "")],
    )


def test_ties_resolve_to_allow_and_unmatched_urls_use_default(spark):
    tied_rules_df = create_local_dataframe(
        spark, [("a.org", None, "block"), ("A.org", "", "allow")], SITE_RULES_SCHEMA
    )
    pages_df = make_pages_df(spark, ["http://a.org"])
    assert (
        url_rules.apply_url_rules(pages_df, url_rules.site_rules(tied_rules_df))
        .first()
        .verdict
        == "allow"
    )
    unmatched_df = url_rules.apply_url_rules(
        pages_df, patterns(spark, []), default="block"
    )
    assert unmatched_df.first().verdict == "block"
    assert (
        url_rules.apply_url_rules(
            make_pages_df(spark, []), url_rules.site_rules(tied_rules_df)
        ).count()
        == 0
    )


def test_verdicts_match_sql_on_synthetic_pages(spark):
    input_dir = data_dir("sf0.01")
    verdicts_df = (
        queries.url_verdicts(spark, input_dir).filter("pattern IS NULL").drop("pattern")
    )
    assert_matches_sql(verdicts_df, input_dir, "FROM $site_verdicts")
