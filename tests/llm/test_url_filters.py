import random
import re

import pytest

from carelake.llm.url_filters import SITE_RULES, Rule, candidates, filter_urls, read_rules, rule_index, token_counts, wildcard_rule

#: url -> (host, path, rule, verdict)
CASES = {
    "http://www.Example.ORG/es/1?x": ("www.example.org", "/es/1", "example.org/es/", "block"),
    "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "https://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://m.ads-track.example.com/fr/4": ("m.ads-track.example.com", "/fr/4", "com/fr/", "allow"),
    "http://m.ads-track.example.com/en/4": ("m.ads-track.example.com", "/en/4", None, "block"),
    "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
    "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
    "http://a.com?u=http://b.org/": ("a.com", "", None, "allow"),
    "no scheme.org/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_verdicts(spark):
    rows = [(i % 9, url, "clash") for i, url in enumerate(CASES)]
    urls = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    found = filter_urls(urls).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == CASES
    assert len(found) == len(CASES)
    assert filter_urls(urls.limit(0)).count() == 0


def test_rules_stand_under_their_rarest_token():
    index = rule_index([*SITE_RULES, Rule("any", "allow", ".*", ())], {"org": 9, "example": 50, "es": 3, "en": 70, "com": 8, "fr": 1})
    assert {token: sorted(r.name for r in rules) for token, rules in index.items()} == {
        "org": ["example.org/en/1", "org/"], "es": ["example.org/es/"], "fr": ["com/fr/"], "de": ["com/de/"], "": ["any"],
    }


def test_unwanted_hosts_are_blocked_by_whole_words(spark):
    # made-up hosts
    blocked = ["http://best-casino.net/en/1", "https://poker.example.net", "http://m.cheap-viagra.net:80/a", "http://www.XXX-films.net/", "http://buy-backlinks.net/?a"]
    allowed = ["http://essex.example.net/", "http://alphabet.net/bets/", "http://spamalot.net/", "http://news.net/casino-fire"]
    found = filter_urls(spark.createDataFrame([(u,) for u in blocked + allowed], "url string")).collect()
    assert sorted(r.url for r in found if r.verdict == "block") == sorted(blocked)


def test_thousands_of_rules_judge_like_all_of_them_but_few_run(spark):
    """Made-up hosts, folders and rules."""
    draw = random.Random(4)
    word = lambda: draw.choice("abcdefgh") + str(draw.randrange(300))
    shapes = ["||{}.net^", "||{}.org/{}/", "/{}/{}^", ".{}.", "{}*/{}/", "||{}*^{}^", "-{}-"]
    table = [(draw.choice(["allow", "block"]), draw.choice(shapes).format(word(), word())) for _ in range(4000)]
    rules = read_rules(spark.createDataFrame(table, "verdict string, pattern string"))
    urls = [f"http://{word()}.{word()}.{draw.choice(['net', 'org'])}/{word()}/{word()}-{word()}-{word()}" for _ in range(500)]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: (r.verdict, r.pattern) for r in filter_urls(rows, rules=rules).collect()}
    compiled = [(r, re.compile(r.pattern, re.DOTALL)) for r in rules]
    for url in urls:
        subject = url.removeprefix("http://")
        fitting = [r for r, pattern in compiled if pattern.match(subject)]
        best = min(fitting, key=lambda r: (-len(r.name), r.name, r.verdict), default=None)
        assert found[url] == ((best.verdict, best.name) if best else ("allow", None))
    assert 100 < sum(pattern is not None for _, pattern in found.values()) < 500
    index = rule_index(rules, token_counts(rows, "url", {t for r in rules for t in r.tokens}))
    open_ended = len(index.get("", []))
    assert sum(len(candidates(index, url)) - open_ended for url in urls) / len(urls) < 0.005 * len(rules)


def test_tokens_beside_wildcards_or_open_ends_are_no_keys():
    assert wildcard_rule("block", "||ads.example.net^").tokens == ("ads", "example", "net")
    assert wildcard_rule("block", "ads.example*/shop/now").tokens == ("shop",)


def test_unclear_rules_are_refused(spark):
    with pytest.raises(ValueError, match="verdict"):
        read_rules(spark.createDataFrame([("drop", "||a.net^")], "verdict string, pattern string"))
