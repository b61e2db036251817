"""Allows or blocks urls, by a list of rules and by token combinations mined from labels.

A listed rule names a host and the start of a path.  Where none fits, the url's tokens decide: FP-growth
finds the combinations that labelled urls often share, those that mostly stand for unwanted ones
become rules, and an inverted index finds the rules that a url may match.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, islice, product

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNWANTED = "unwanted"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to the path, in small ASCII letters; empty where there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct words of the host (``host:casino``) and of the path (``path:en``); numbers are left out."""
    def words(name: str, part: Column) -> Column:
        found = F.filter(F.split(F.lower(part), r"[^\p{L}\p{N}]+"), lambda word: word.rlike(r"[^\p{N}]"))
        return F.transform(found, lambda word: F.concat(F.lit(name), word))
    return F.array_distinct(F.concat(words("host:", host), words("path:", path)))


def listed_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    ``example.net/en/`` fits paths that start with ``/en/`` on that host and on its subdomains.  Of equally long
    rules the first by letter counts.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(fits(rule), rule) for rule in ordered], F.lit(None).cast("string"))


@dataclass(frozen=True)
class MinedRule:
    """Tokens that together mark a url as unwanted, and the share of labelled urls with them that are."""

    tokens: frozenset[str]
    confidence: float


def telling_tokens(known: DataFrame, least: int) -> dict[str, list[str]]:
    """The tokens of at least ``least`` unwanted urls; those that always occur together are listed under the first of them.

    Tokens of the same urls have the same sums of two hashes over their urls.
    """
    sums = [F.sum(F.xxhash64("tokens", F.lit(n)).cast("decimal(38,0)")).alias(f"sum{n}") for n in range(2)]
    tokens = known.select(F.explode("tokens").alias("token"), "tokens", UNWANTED).groupBy("token").agg(
        F.count_if(UNWANTED).alias("bad"), *sums).where(F.col("bad") >= least)
    together = tokens.groupBy("sum0", "sum1").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return {row["tokens"][0]: row["tokens"] for row in together.collect()}


def mine_rules(labelled: DataFrame, confidence: float = 0.6, support: float = 0.001, least_urls: int = 10,
               most_rules: int = 20_000) -> list[MinedRule]:
    """Token combinations that mostly stand for unwanted urls, learned from ``tokens`` and the boolean ``unwanted``.

    A combination must be unwanted in a share of ``support`` of the urls and in ``least_urls`` at least, and
    in a share of ``confidence`` of the urls that have it.  One that holds a shorter rule of no less confidence is
    dropped.  All tokens of a url are mined.  Of tokens that always occur together one stands for all, since a
    combination gains nothing by a second: copies of a long url do not multiply the combinations.  The
    ``most_rules`` surest rules are kept.  No labelled urls give no rules; urls with a null label teach nothing.
    """
    known = labelled.where(F.col(UNWANTED).isNotNull())
    urls = known.count()
    least = max(support * urls, least_urls)
    together = telling_tokens(known, math.ceil(least)) if urls else {}
    if not together:
        return []
    first = frozenset(together)

    @F.arrow_udf("array<string>")
    def telling(rows: pa.Array) -> pa.Array:
        return pa.array([[token for token in tokens or () if token in first] for tokens in rows.to_pylist()], pa.list_(pa.string()))

    mark = F.when(F.col(UNWANTED), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    items = known.select(F.concat(telling("tokens"), mark).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least / urls), minConfidence=confidence).fit(items)
    found = model.associationRules.where(F.col("consequent") == F.array(F.lit(UNWANTED)))
    found = found.orderBy(F.desc("confidence"), F.size("antecedent"), F.array_sort("antecedent")).limit(most_rules).collect()
    rules = chain.from_iterable((MinedRule(frozenset(tokens), row["confidence"]) for tokens in product(
        *[together[token] for token in sorted(row["antecedent"])])) for row in found)
    return without_longer(list(islice(rules, most_rules)))


def without_longer(rules: Sequence[MinedRule]) -> list[MinedRule]:
    """The rules that hold no other one of the same or a higher confidence."""
    kept: list[MinedRule] = []
    index = RuleIndex(kept)
    for rule in sorted(rules, key=lambda rule: (-rule.confidence, len(rule.tokens), sorted(rule.tokens))):
        if index.first_match(rule.tokens) is None:
            index.add(rule)
    return index.rules


class RuleIndex:
    """Rules by one of their tokens, so that a url meets few of them."""

    def __init__(self, rules: Sequence[MinedRule]):
        self.rules: list[MinedRule] = []
        self.by_token: defaultdict[str, list[int]] = defaultdict(list)
        self.uses = Counter(token for rule in rules for token in rule.tokens)
        for rule in rules:
            self.add(rule)

    def add(self, rule: MinedRule) -> None:
        """File a rule under its token that fewest rules use."""
        self.by_token[min(rule.tokens, key=lambda token: (self.uses[token], token))].append(len(self.rules))
        self.rules.append(rule)

    def first_match(self, tokens) -> int | None:
        """The number of the first rule whose tokens are all among ``tokens``."""
        tokens = frozenset(tokens or ())
        met = (i for token in tokens if token in self.by_token for i in self.by_token[token] if self.rules[i].tokens <= tokens)
        return min(met, default=None)


def mined_rule(tokens: Column, rules: Sequence[MinedRule]) -> Column:
    """The surest mined rule that a url matches, as its tokens in order, or null."""
    if not rules:
        return F.lit(None).cast("string")
    index = RuleIndex(rules)
    names = [" ".join(sorted(rule.tokens)) for rule in rules]

    @F.arrow_udf("string")
    def match(rows: pa.Array) -> pa.Array:
        found = map(index.first_match, rows.to_pylist())
        return pa.array([None if i is None else names[i] for i in found], pa.string())

    return match(tokens)


def judge_urls(pages: DataFrame, labelled: DataFrame, block: Sequence[str], allow: Sequence[str]) -> DataFrame:
    """``pages`` with ``host``, ``path``, the listed ``rule`` or else the ``mined`` one, and the ``verdict``.

    ``labelled`` has a ``url`` and whether it is ``unwanted``.  A url that nothing speaks against is allowed; so is
    one that is null or has no ``://``.
    Columns of ``pages`` with those names are replaced.
    """
    rules = mine_rules(labelled.select(url_tokens(url_host("url"), url_path("url")).alias("tokens"), UNWANTED))
    host, path = url_host("url"), url_path("url")
    rule = listed_rule(host, path, [*block, *allow])
    mined = F.when(rule.isNull(), mined_rule(url_tokens(host, path), rules))
    judged = pages.withColumns({"host": host, "path": path, "rule": rule, "mined": mined})
    blocked = F.col("rule").isin(list(block)) | F.col("mined").isNotNull()
    return judged.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
