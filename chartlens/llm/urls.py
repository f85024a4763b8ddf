"""Judge URLs by pattern rules that are indexed by their rarest literal token.

Every match of a rule holds the rule's literal tokens. The rule is filed under the one that the fewest URLs
have; a URL's own tokens then fetch the few rules that could match, and only those run their regular
expressions. All work is done by DataFrame functions, in one pass without a shuffle once tokens are counted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host + path; ``tokens`` are whole tokens of every match; the largest ``weight`` wins."""

    name: str
    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    weight: int = 0


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains, and paths that start with ``path``; longer rules win."""
    whole = re.findall(TOKEN, host) + re.findall(f"{TOKEN}(?=[^A-Za-z0-9])", path)
    return Rule(host + path, rf"^(?:[^/]*\.)?{re.escape(host + path)}", verdict, tuple(whole), len(host + path))


def folder_rule(name: str) -> Rule:
    """Block paths with a folder of this name."""
    return Rule(f"/{name}/", f"/{re.escape(name)}/", "block", (name,))


#: Folders whose pages are advertising, tracking or forms, not text.
NO_TEXT = tuple(map(folder_rule, ("ads", "banners", "cart", "checkout", "login", "signup", "tracking")))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rarest_tokens(tokens: DataFrame, rules: tuple[Rule, ...]) -> dict[str, list[Rule]]:
    """The rules by the token of theirs that the fewest rows of ``tokens`` hold; '' for rules without one."""
    named = sorted({token for rule in rules for token in rule.tokens})
    held = F.array_intersect("tokens", F.array(*map(F.lit, named)).cast("array<string>"))
    counts = dict(tokens.select(F.explode(held).alias("token")).groupBy("token").count().collect())
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=""), []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages`` (page_id, url).

    ``rule`` is the name of the matching rule with the largest weight, null if none matches; then the
    verdict is ``default``. A null URL, or one without ``://``, has an empty host and path. The rules are
    a parameter and are sent with the plan.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    site = F.concat("host", "path")
    parts = parts.withColumn("tokens", F.concat(F.array(F.lit("")), F.array_distinct(F.regexp_extract_all(site, F.lit(TOKEN), F.lit(0)))))
    struct = lambda rule: F.struct(F.lit(rule.weight).alias("weight"), F.lit(rule.name).alias("name"),
                                   F.lit(rule.verdict).alias("verdict"), F.lit(rule.pattern).alias("pattern"))
    index = F.create_map(*[x for token, filed in rarest_tokens(parts, rules).items() for x in (F.lit(token), F.array(*map(struct, filed)))])
    fetched = F.flatten(F.filter(F.transform("tokens", lambda token: index[token]), lambda filed: filed.isNotNull()))
    best = F.array_max(F.filter(fetched, lambda rule: F.rlike(site, rule["pattern"])))
    return parts.withColumn("best", best).select(
        "page_id", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
