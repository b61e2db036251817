"""Url rules on made-up urls, and mined rules next to a count of every token combination."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from admitrisk.llm import url_rules

BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:].split("?")[0].split("#")[0]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path


def expected_rule(host, path):
    fits = [r for r in BLOCK + ALLOW if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits, key=len, default=None)


def test_parts_and_listed_rules(spark):
    # Made-up urls, odd ones among them.
    urls = ["http://A.Example.NET/en/1?x=/de/", "https://example.net/fr/#top", "http://example.net", "http://net/", "http://xnet/",
            "http://example.com/de/a", "http://example.com/de", "http://b.org/fr/", "http://b.org?u=http://net/", "x://y://net/", "",
            None, "net/", "://net/a", "http://ÄB.net/ü\n/z#", "http://a.net/" + "long/" * 20_000, "http://u@h:80/p;q"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    labelled = spark.createDataFrame([], "url string, unwanted boolean")
    rows = url_rules.judge_urls(pages, labelled, BLOCK, ALLOW).collect()
    assert len(rows) == len(urls)
    for row in rows:
        host, path = parts(row["url"])
        rule = expected_rule(host, path)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == ("block" if rule in BLOCK else "allow")


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    # Made-up tokens: a and b together are unwanted, alone they are not.
    rows = [(["a", "b", "c"], True)] * 12 + [(["a", "c"], False)] * 30 + [(["b"], False)] * 30 + [(["d"], True)] * 9 + [([], True), (["a"], None)]
    got = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, unwanted boolean"), confidence=0.6)
    seen, bad = Counter(), Counter()
    for tokens, unwanted in rows:
        for size in range(1, len(tokens) + 1):
            for some in map(frozenset, combinations(tokens, size)):
                seen[some] += unwanted is not None
                bad[some] += bool(unwanted)
    sure = {some: bad[some] / seen[some] for some in seen if bad[some] >= 10 and bad[some] / seen[some] >= 0.6}
    shortest = {some for some in sure if not any(other < some and sure[other] >= sure[some] for other in sure)}
    assert {rule.tokens for rule in got} == shortest == {frozenset("ab"), frozenset("bc")}


def test_the_last_tokens_of_a_long_url_are_mined(spark):
    # Made-up tokens: 40 that all urls share, and behind them the one or two that tell.
    shared = [f"t{i:02}" for i in range(40)]
    rows = [([*shared, "y", "z"], True)] * 20 + [(shared, False)] * 60
    got = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, unwanted boolean"), confidence=0.6)
    assert {(rule.tokens, rule.confidence) for rule in got} == {(frozenset("y"), 1.0), (frozenset("z"), 1.0)}


def test_mined_rules_decide_where_no_listed_one_fits(spark):
    bad, good = "http://bad-{}.example.com/en/", "http://good{}.example.com/en/"
    rows = [(bad.format(f"w{i}"), True) for i in range(40)] + [(good.format(i), False) for i in range(80)]
    labelled = spark.createDataFrame(rows, "url string, unwanted boolean")
    pages = spark.createDataFrame([("http://www.bad.org/x",), ("http://www.bad.org/fr/",), ("http://fine.org/",)], "url string")
    got = [(r["verdict"], r["mined"]) for r in url_rules.judge_urls(pages, labelled, BLOCK, ALLOW).collect()]
    assert got == [("block", "host:bad"), ("allow", None), ("allow", None)]


@pytest.mark.parametrize("tokens, rule", [(["x", "y"], 0), (["y"], None), (["z", "x"], 1), ([], None), (None, None)])
def test_index_finds_the_first_rule(tokens, rule):
    rules = [url_rules.MinedRule(frozenset("xy"), 0.9), url_rules.MinedRule(frozenset("x"), 0.8)]
    assert url_rules.RuleIndex(rules).first_match(tokens) == rule
