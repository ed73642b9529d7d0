"""Test token-indexed URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re
from itertools import product

import duckdb

from earshot.llm import queries
from earshot.llm.url_filter import (
    find_candidate_rules,
    filter_urls,
    build_pattern_rule,
    create_rule_table,
    build_site_rule,
)
from earshot.sources.tables import create_small_df
from tests import brute_force
from tests.llm.support import write_corpus
from tests.support import NO_BROADCASTS, assert_rows

HOSTS = [
    "org",
    "Example.ORG",
    "a.example.org",
    "badexample.org",
    "example.org:80",
    "x.com",
    "",
]
HOSTS += [
    "m.Casino-win.example.com",
    "casinos.net",
    "É.ads.net",
    "free-bets.spam.example.net",
]
PATHS = [
    "",
    "/",
    "/es/",
    "/ES/",
    "/es",
    "/en/15?q#f",
    "/en/2",
    "/fr/",
    "/de/\n",
    "?a.org/",
]
PATHS += [
    "#/de/",
    "/casino/",
    "/WP-login.php?x",
    "/a.exe",
    "/a.exe.html",
    "/?to=x://x.com/de/",
]


def pages_table(spark, urls):
    return create_small_df(spark, list(enumerate(urls)), "page_id bigint, url string")


def test_url_verdicts_match_reference_sql(spark, medium_dir, tmp_path):
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [
        None,
        "",
        "example.org/es/",
        "://",
        "http://x.org/" + "a/" * 100_000,
        *urls[:20],
    ]
    urls += [page["url"] for page in brute_force.table(medium_dir, "pages")]
    corpus_dir = write_corpus(tmp_path, pages=list(enumerate(urls)))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(queries.load_reference_sql(queries.url_verdicts)).fetchall()
    assert_rows(queries.url_verdicts(spark, corpus_dir), expected)


def test_indexed_rule_lookup_matches_brute_force(spark, configure):
    configure(NO_BROADCASTS)
    rng = random.Random(0)
    patterns = {
        "".join(rng.choices("aab1/.^^*|", k=rng.randint(3, 7))) for _ in range(150)
    }
    rules = [
        build_pattern_rule(rng.choice(["allow", "block"]), pattern)
        for pattern in sorted(patterns)
    ]
    addresses = [
        "".join(rng.choices("aab1/.", k=rng.randint(1, 10))) for _ in range(300)
    ]
    expected = []
    for page_id, address in enumerate(addresses):
        matching_rules = [
            rule
            for rule in rules
            if re.search(rule.regex.replace(r"\z", r"\Z"), address)
        ]
        best_rule = max(
            matching_rules, key=lambda r: (len(r.name), r.verdict, r.name), default=None
        )
        expected.append(
            (page_id, best_rule.verdict, best_rule.name)
            if best_rule
            else (page_id, "allow", None)
        )
    pages_df = pages_table(spark, [f"http://{address}" for address in addresses])
    verdicts_df = filter_urls(pages_df, create_rule_table(spark, rules))
    assert_rows(verdicts_df.select("page_id", "verdict", "pattern"), expected)


def test_candidate_rules_are_selected_by_rare_tokens(spark):
    rules_df = create_rule_table(
        spark, [build_site_rule("block", f"www.s{n}.example.org/") for n in range(200)]
    )
    addresses_df = spark.range(1_000).selectExpr(
        "concat('www.s', id, '.example.org/') AS address"
    )
    assert find_candidate_rules(addresses_df, rules_df).count() == 200


def test_block_wins_ties_and_site_rules_take_precedence_over_patterns(spark):
    rules = [build_site_rule(verdict, "tie.net/") for verdict in ("block", "allow")]
    rules += [
        build_site_rule("allow", "b.net"),
        build_pattern_rule("block", "a-long-pattern"),
    ]
    pages_df = pages_table(
        spark, ["x://tie.net/", "x://b.net/a-long-pattern", "x://b.network"]
    )
    verdicts_df = filter_urls(pages_df, create_rule_table(spark, rules * 2)).select(
        "page_id", "rule", "verdict"
    )
    assert_rows(
        verdicts_df,
        [(0, "tie.net/", "block"), (1, "b.net", "allow"), (2, None, "allow")],
    )
