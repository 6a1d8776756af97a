"""URL rules indexed by their rarest literal token.

Each rule is a regular expression with the literal tokens that any URL it fits
must hold.  The rule is filed under the token that the fewest URLs of the table
have.  A URL looks up its own tokens and runs only the expressions found there,
so the work per URL hardly grows with the number of rules.

Defined cases: a NULL URL, or one without ``://``, has an empty host and path, fits
no rule and is allowed.  Repeated rows are judged alike and all kept.  Of several
fitting rules the longest decides, then the smaller text.  An empty table gives
an empty result.  Rows of a rule table without a verdict or pattern are errors.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from carelake.llm.batches import add_columns, table
from carelake.llm.grams import ascii_lower

TOKEN = re.compile("[A-Za-z0-9]+")
PARTS = re.compile(r"[\s\S]*?://([^/?#]*)([^?#]*)")


@dataclass(frozen=True)
class Rule:
    """``pattern`` must match host and path from the start; ``tokens`` stand whole in every URL that it fits."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = False


def site_rule(verdict: str, site: str) -> Rule:
    """A rule like ``example.org/en/`` for a host, all its subdomains, and the paths that start so."""
    host, slash, path = site.partition("/")
    whole = TOKEN.findall(host) + [m[0] for m in TOKEN.finditer(path) if m.end() < len(path)]
    return Rule(site, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole), site=True)


#: A table of more rules is refused: every task holds all of them.
MAX_RULES = 500_000


def wildcard_rule(verdict: str, text: str) -> Rule:
    """A rule in the notation of common filter lists, for host and path.

    ``*`` stands for any text and ``^`` for a separator or the end.  ``||`` at the
    start ties the rule to the beginning of a host or subdomain; other rules fit
    anywhere.
    """
    at_host, body = text.startswith("||"), text.removeprefix("||")
    signs = {"*": ".*", "^": "(?:[^A-Za-z0-9]|$)"}
    pattern = (r"(?:[^/]*\.)?" if at_host else ".*") + "".join(signs.get(c) or re.escape(c) for c in body)
    # a token that touches a wildcard or an open end may be part of a longer one in the URL
    starts_whole = lambda m: at_host if m.start() == 0 else body[m.start() - 1] != "*"
    ends_whole = lambda m: m.end() < len(body) and body[m.end()] != "*"
    return Rule(text, verdict, pattern, tuple(m[0] for m in TOKEN.finditer(body) if starts_whole(m) and ends_whole(m)))


def read_rules(table: DataFrame) -> list[Rule]:
    """The rules of a table with the columns verdict (allow or block) and pattern (see ``wildcard_rule``)."""
    rows = table.select("verdict", "pattern").distinct().limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} URL rules")
    wrong = [r for r in rows if r.verdict not in ("allow", "block") or not r.pattern]
    if wrong:
        raise ValueError(f"URL rules need a verdict (allow or block) and a pattern: {wrong[:3]}")
    return [wildcard_rule(r.verdict, r.pattern) for r in rows]


#: Sites to keep or leave out.
SITE_RULES = [
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
]

#: Words that, standing alone between dots or hyphens of a host, tell what it offers.
HOST_WORDS = {
    "gambling": ["bet", "bets", "betting", "bingo", "casino", "casinos", "gambling", "jackpot", "lottery", "poker", "roulette", "slots"],
    "adult": ["adult", "camgirls", "escort", "escorts", "hentai", "porn", "porno", "sex", "xxx"],
    "pharmacy spam": ["cialis", "levitra", "pills", "tramadol", "viagra", "xanax"],
    "link spam": ["backlink", "backlinks", "linkfarm", "spam"],
}


def host_word_rule(category: str, word: str) -> Rule:
    return Rule(f"{category} host: {word}", "block", rf"(?:[^/]*[.-])?{word}(?:[.:/-]|$)", (word,))


#: Unwanted hosts and folders, for URLs that no site rule fits.
PATTERN_RULES = [
    Rule("ads host", "block", r"(?:[^/]*[.-])?ads[.-]", ("ads",)),
    Rule("tracking host", "block", r"(?:[^/]*[.-])?track[.-]", ("track",)),
    Rule("ads folder", "block", r"[^/]*/(?:.*/)?ads/", ("ads",)),
    *[host_word_rule(category, word) for category, words in HOST_WORDS.items() for word in words],
]
FIELDS = [StructField(name, StringType()) for name in ("host", "path", "rule", "verdict", "pattern")]


def token_counts(urls: DataFrame, url: str, tokens: set[str]) -> dict[str, int]:
    """How many URLs hold each of ``tokens``; as many rows reach the driver as the rules have tokens."""
    own = F.array_distinct(F.regexp_extract_all(F.concat_ws(" ", F.col(url), ascii_lower(F.col(url))), F.lit("[A-Za-z0-9]+"), F.lit(0)))
    wanted = urls.sparkSession.createDataFrame([(t,) for t in sorted(tokens)], "token string")
    rows = urls.select(F.explode(own).alias("token")).join(F.broadcast(wanted), "token", "left_semi").groupBy("token").count().collect()
    return {r["token"]: r["count"] for r in rows}


def rule_index(rules: list[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    """Rules by their rarest token; those without any token stand under the empty one, which every URL looks up."""
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")].append(rule)
    return dict(index)


def candidates(index: dict[str, list[Rule]], subject: str) -> list[Rule]:
    """The rules whose rarest token stands in ``subject``: the only ones that can fit."""
    return [rule for token in {"", *TOKEN.findall(subject)} for rule in index.get(token, ())]


def _judge(index: dict[str, list[Rule]]):
    compiled = cache(lambda pattern: re.compile(pattern, re.DOTALL))  # most rules of a long list never run
    longest = lambda rules: min(rules, key=lambda r: (-len(r.name), r.name, r.verdict), default=None)

    def judge(url: str) -> tuple:
        parts = PARTS.match(url)
        host, path = (re.sub("[A-Z]+", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        subject = host + path
        fitting = [rule for rule in candidates(index, subject) if parts and compiled(rule.pattern).match(subject)]
        site, other = longest([r for r in fitting if r.site]), longest([r for r in fitting if not r.site])
        decides = site or other
        return host, path, site and site.name, decides.verdict if decides else "allow", other and other.name

    def judge_all(urls: pa.Array) -> list[pa.Array]:
        return [pa.array(column, pa.string()) for column in zip(*map(judge, urls.to_pylist()))]

    return judge_all


def filter_urls(urls: DataFrame, url: str = "url", rules: list[Rule] | None = None, keep: list[str] | None = None) -> DataFrame:
    """``urls`` with host, path, rule (the deciding site rule), verdict (allow or block) and pattern (the fitting pattern rule)."""
    rules = SITE_RULES + PATTERN_RULES if rules is None else rules
    index = rule_index(rules, token_counts(urls, url, {t for r in rules for t in r.tokens}))
    return add_columns(urls, url, FIELDS, lambda: _judge(index), keep)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return filter_urls(table(spark, data_dir, "pages").select("page_id", "url"), keep=["page_id"])
