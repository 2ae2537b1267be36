"""Allow or block web addresses: listed rules first, then rules mined from labelled addresses.

A listed rule names a host, which stands for its subdomains too, and the start
of a path.  Addresses that no listed rule fits are judged by association rules:
frequent-pattern growth finds combinations of address tokens that mostly come
with one verdict, and an inverted index from a token to the rules it belongs to
finds the rules that hold for an address.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradshard.sources.tables import read_table

#: Verdict and rule; the longest rule that fits an address decides.
SITE_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
#: Share of the labelled addresses that must hold a combination, and share of those that must have its verdict.
LEAST_SUPPORT, LEAST_CONFIDENCE = 0.01, 0.9
#: Bounds of what rules are mined from: labelled addresses (chosen by hash), and tokens of each, from the host on.
MOST_LABELLED, MOST_TOKENS = 100_000, 12

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class MinedRule(NamedTuple):
    """All of `tokens` in an address speak for `verdict`."""

    confidence: float
    support: float
    tokens: tuple[str, ...]
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first `://`, up to a slash, question mark or hash; A-Z in lower case; empty without `://`."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def tokens_of(url: Column) -> Column:
    """Distinct tokens of an address: host labels from the last on, words of the path, names of parameters."""
    names = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([A-Za-z_]+)="), F.lit(1))
    words = F.regexp_extract_all(F.translate(path_of(url), UPPER, LOWER), F.lit(r"([a-z]+)"), F.lit(1))
    labels = F.filter(F.reverse(F.split(host_of(url), r"\.")), lambda x: x != "")
    marked = lambda mark, part: F.transform(part, lambda x: F.concat(F.lit(mark), x))
    return F.array_distinct(F.concat(marked("host:", labels), marked("path:", words), marked("name:", names)))


def listed_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule (struct of `rule` and `verdict`) that fits; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(labelled: DataFrame) -> list[MinedRule]:
    """Association rules from tokens to a verdict, the surest first.

    labelled: `url` and `verdict`; every distinct pair counts once, and rows
    with a null are left out.  A rule is dropped if leaving out one of its tokens
    makes it no less sure.
    """
    known = labelled.select("url", "verdict").dropna().distinct().orderBy(F.xxhash64("url", "verdict")).limit(MOST_LABELLED)
    baskets = known.select(F.array_append(F.slice(tokens_of(F.col("url")), 1, MOST_TOKENS), F.concat(F.lit("verdict:"), "verdict")).alias("items")).cache()
    try:
        if baskets.isEmpty():
            return []
        mined = FPGrowth(minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(baskets).associationRules
        rows = mined.where(F.col("consequent")[0].startswith("verdict:")).collect()
    finally:
        baskets.unpersist()
    rules = {(tuple(sorted(r["antecedent"])), r["consequent"][0].removeprefix("verdict:")): (r["confidence"], r["support"]) for r in rows}
    shorter = lambda tokens: (tokens[:i] + tokens[i + 1 :] for i in range(len(tokens)))
    needed = (
        MinedRule(*sure, tokens, verdict) for (tokens, verdict), sure in rules.items()
        if all(rules.get((fewer, verdict), (0, 0))[0] < sure[0] for fewer in shorter(tokens))
    )
    return sorted(needed, key=lambda r: (-r.confidence, -r.support, r.tokens, r.verdict))


def mined_verdict(tokens: Column, rules: list[MinedRule], otherwise: str) -> Column:
    """The verdict of the surest rule whose tokens all occur; `otherwise` if no rule holds."""
    index: dict[str, list[int]] = {}
    for i, rule in enumerate(rules):
        index.setdefault(rule.tokens[0], []).append(i)
    needs = [frozenset(r.tokens) for r in rules]

    @F.pandas_udf("string")
    def judge(column: pd.Series) -> pd.Series:
        def one(held: Iterable[str]) -> str:
            held = set(held)
            first = min((i for token in held for i in index.get(token, ()) if needs[i] <= held), default=None)
            return otherwise if first is None else rules[first].verdict

        return column.map(one)

    return judge(tokens)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], labelled: DataFrame | None = None, otherwise: str = "allow") -> DataFrame:
    """Return page_id, host, path, rule and verdict for every row.

    pages: `page_id`, `url`; other columns are ignored.  `rule` is the longest
    listed rule that fits, else null.  Mined rules judge the rest; they come from
    `labelled` (`url`, `verdict`), by default the pages that a listed rule fits.
    Addresses that no rule speaks for get `otherwise`; so do null ones and those
    without `://`, whose host and path are empty.  Repeated rows are judged alike.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    listed = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = listed.where("listed IS NOT NULL").select("url", "listed.verdict")
    mined = mined_verdict(tokens_of(F.col("url")), mine_rules(labelled), otherwise)
    return listed.select("page_id", "host", "path", "listed.rule", F.coalesce("listed.verdict", mined).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(read_table(spark, root, "pages"), SITE_RULES)
