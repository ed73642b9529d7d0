"""Match URLs against allowlists and blocklists too large to evaluate rule by rule.

A token is a run of ASCII letters and digits. Each rule lists the tokens a matching URL must contain
and is indexed by the one that is rarest in the input URLs. Joining a URL's tokens to this index
yields a few candidate rules, and only their regular expressions are evaluated.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.columns import join_lookup
from earshot.operators.joins import broadcast_if_small, lookup, filter_by_keys
from earshot.scratch import materialize
from earshot.sources.tables import create_small_df

RULE_SCHEMA = (
    "name string, verdict string, is_site boolean, regex string, tokens array<string>"
)
# Added to every URL's tokens, and used as the index key for rules that have no tokens.
WILDCARD_TOKEN = ""
# Hostname words that indicate gambling, adult, pill, spam and tracking sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "viagra",
    "warez",
    "xxx",
)
# URLs with no prose content: logins, carts and executables.
BLOCKED_PATTERNS = (
    "/wp-login.php^",
    "/wp-admin/",
    "^add-to-cart=",
    "^phpsessid=",
    ".exe|",
)


class UrlRule(NamedTuple):
    """A row of ``RULE_SCHEMA``. ``regex`` is matched against a URL's host, path and query."""

    name: str
    verdict: str
    is_site: bool
    regex: str
    tokens: list[str]


def build_site_rule(verdict: str, site: str) -> UrlRule:
    """A rule such as ``example.org/es/``: that host and its subdomains, below that path prefix."""
    host, slash, path = site.partition("/")
    regex = rf"^([^/?]*\.)?{re.escape(host.lower())}"
    regex += re.escape(slash + path) if slash else r"([/?]|\z)"
    return UrlRule(
        site, verdict, True, regex, _extract_complete_tokens(f"^{host}/{path}")
    )


def build_pattern_rule(verdict: str, pattern: str, in_host: bool = False) -> UrlRule:
    """Build a case-insensitive rule that matches anywhere in the address, or only in its host.

    ``*`` matches any characters, ``^`` a token boundary, and ``|`` the end of the address.
    """
    symbol_to_regex = {
        "*": "[^/?]*" if in_host else ".*",
        "^": "(?:(?<![a-z0-9])|(?![a-z0-9]))",
        "|": r"\z",
    }
    body = "".join(
        symbol_to_regex.get(character) or re.escape(character) for character in pattern
    )
    regex = f"(?is)^[^/?]*{body}" if in_host else f"(?is){body}"
    return UrlRule(pattern, verdict, False, regex, _extract_complete_tokens(pattern))


def build_blocklist_rules() -> list[UrlRule]:
    """Build pattern rules that block ``BLOCKED_HOST_WORDS`` and ``BLOCKED_PATTERNS``."""
    host_rules = [
        build_pattern_rule("block", f"^{word}^", in_host=True)
        for word in BLOCKED_HOST_WORDS
    ]
    return host_rules + [
        build_pattern_rule("block", pattern) for pattern in BLOCKED_PATTERNS
    ]


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a rule DataFrame, which can be stored and combined with rule tables of any size."""
    rules = list(rules)
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a verdict is allow or block, not {sorted(unknown)}")
    return create_small_df(spark, rules, RULE_SCHEMA)


def filter_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` for each row's ``url``.

    Existing columns of those names are replaced. The longest matching site rule takes precedence
    and is reported in ``rule``. Otherwise the longest matching pattern rule applies and is reported
    in ``pattern``. Ties go to block rules, then to the name that sorts last. Unmatched URLs are
    allowed. URLs that are null or lack ``://`` are also allowed, with an empty host and path. Each
    distinct URL is evaluated once, without truncation. Duplicate rows are preserved, and empty
    input returns an empty result.
    """
    url = F.coalesce("url", F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1))
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    address = F.concat(host, F.regexp_extract(url, "://[^/?#]*([^#]*)", 1))
    addresses = (
        pages.select(address.alias("address")).filter("address != ''").distinct()
    )

    candidates = find_candidate_rules(materialize(addresses), rules)
    matches = candidates.filter(F.regexp_like("address", "regex"))
    precedence = F.struct(
        "is_site", F.length("name").alias("length"), "verdict", "name"
    )
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("best"))
    decisions = best_matches.select(
        "address",
        F.when(F.col("best.is_site"), F.col("best.name")).alias("rule"),
        "best.verdict",
        F.when(~F.col("best.is_site"), F.col("best.name")).alias("pattern"),
    )
    joined = join_lookup(
        pages.withColumns({"host": host, "path": path}), address, decisions
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` to the rules whose rarest token it contains."""
    words = F.split(_lower_ascii(F.col("address")), "[^a-z0-9]+")
    url_tokens = addresses.withColumn(
        "token", F.explode(F.array_union(words, F.lit([WILDCARD_TOKEN])))
    )
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": WILDCARD_TOKEN}
    )
    frequencies = (
        filter_by_keys(url_tokens, rule_tokens, "token").groupBy("token").count()
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    inverted_index = (
        lookup(rule_tokens, frequencies, "token", "left")
        .groupBy("name", "verdict", "is_site", "regex")
        .agg(F.min_by("token", sort_key).alias("token"))
    )
    return lookup(url_tokens, broadcast_if_small(inverted_index), "token")


def _extract_complete_tokens(pattern: str) -> list[str]:
    """Return the pattern's tokens that are not adjacent to a wildcard or an unanchored end."""
    tokens = re.findall(r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", pattern)
    return [token.lower() for token in tokens]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
