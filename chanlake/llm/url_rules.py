"""URL filters: pattern rules found through their rarest literal token.

Few rules can fit a given URL.  Each rule is filed under the rarest of the
words that every URL it fits must contain; the words of a URL fetch the rules
filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.texts import add_columns

MAX_RULES = 100_000  # every task holds all rules
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = re.compile(rb"[0-9a-z]+")
# A word of a pattern is whole in every URL the pattern fits only if neither side is open.
_WHOLE_WORD = re.compile(rb"(?<=[^*0-9a-z])[0-9a-z]+(?=[^*0-9a-z])")
_ADDRESS = re.compile(r"://([^/?#]*)(([^?#]*).*)", re.DOTALL)
_WILD = {"*": ".*", "^": r"(?:[^0-9A-Za-z_.%-]|\Z)"}


@dataclass(frozen=True)
class Rule:
    """A pattern over host, path and query, and the verdict on the URLs that it fits.

    ``*`` stands for any text and ``^`` for a separator or the end.  A pattern
    that starts with ``||`` is a site rule: it fits from the start of the host
    or of one of its parent domains, with the path in the given case.  Other
    patterns fit anywhere, in any case.
    """
    pattern: str
    verdict: str = "block"

    @property
    def is_site(self) -> bool:
        return self.pattern.startswith("||")

    def words(self) -> list[str]:
        """Lower-case words that every URL contains that the rule fits."""
        return [word.decode() for word in _WHOLE_WORD.findall(self.pattern.encode().lower())]

    def compile(self) -> re.Pattern:
        body = "".join(_WILD.get(char) or re.escape(char) for char in self.pattern.removeprefix("||"))
        if self.is_site:
            return re.compile(r"\A(?:[^/?#]*\.)?" + body, re.DOTALL)
        return re.compile(body, re.DOTALL | re.IGNORECASE | re.ASCII)


# Pages without prose of their own: sign-in and shop forms, lists of search results, feeds, files, advertisements.
COMMON_RULES = [Rule(pattern) for pattern in (
    "/login^", "/logout^", "/signin^", "/signup^", "/register^", "/password^reset^", "/account^settings^",
    "/cart^", "/checkout^", "/basket^", "/wishlist^", "/order^status^",
    "/search?", "/search/results^", "/calendar/*/day^", "^replytocom=", "^print=1^", "^sessionid=", "^phpsessid=",
    "/wp-admin/", "/wp-login.php^", "/wp-json/", "/cgi-bin/", "/xmlrpc.php^", "/feed^rss^", "/rss.xml^", "/sitemap.xml^",
    ".exe^", ".zip^", ".iso^", ".apk^", ".mp4^", ".mp3^", ".jpg^", ".png^", ".gif^", ".css^", ".js^",
    "||ads.*/", "||adserver.*/", "||doubleclick.net/", "/banner/ads/", "/popunder^", "/affiliate/click^",
)]


def _by_rarest_word(rules: list[Rule], times: dict[str, int]) -> dict[str | None, list[int]]:
    """Numbers of the rules by their rarest word; those without a word that must occur are under None."""
    filed: dict[str | None, list[int]] = {}
    for number, rule in enumerate(rules):
        word = min(rule.words(), key=lambda word: (times.get(word, 0), -len(word), word), default=None)
        filed.setdefault(word, []).append(number)
    return filed


def _count_words(pages: DataFrame, url: Column, words: list[str]) -> dict[str, int]:
    """In how many URLs each of some words occurs."""
    found = F.array_distinct(F.split(F.translate(url, _UPPER, _LOWER), "[^0-9a-z]+"))
    known = F.array_intersect(found, F.array(*map(F.lit, words)).cast("array<string>"))
    return {row.word: row.times for row in
            pages.select(F.explode(known).alias("word")).groupBy("word").agg(F.count("*").alias("times")).collect()}


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the pattern that decides, else null) and ``verdict``.

    Columns of these names are replaced, all others and repeated rows stay.
    The host is what follows the first ``://`` up to ``/``, ``?`` or ``#``,
    with A-Z in lower case; the path goes on up to ``?`` or ``#``.  Site rules
    come before others, longer patterns before shorter ones, and equally long
    ones as listed.  A null URL or one without ``://`` has an empty host and
    path and gets the ``default`` verdict.  Up to ``MAX_RULES`` rules.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit in every task")
    ranked = sorted(rules, key=lambda rule: (not rule.is_site, -len(rule.pattern)))
    words = sorted({word for rule in ranked for word in rule.words()})
    filed = _by_rarest_word(ranked, _count_words(pages, F.col(url), words) if words else {})

    def work():
        patterns: dict[int, re.Pattern] = {}

        def fits(number: int, address: str) -> bool:
            if number not in patterns:
                patterns[number] = ranked[number].compile()
            return patterns[number].search(address) is not None

        def judge(text: bytes) -> tuple[str, str, str | None, str]:
            found = _ADDRESS.search(text.decode())
            if not found:
                return "", "", None, default
            host = found[1].encode().lower().decode()
            address = host + found[2]
            fetched = list(filed.get(None, ()))
            for word in set(_WORD.findall(address.encode().lower())):
                fetched += filed.get(word.decode(), ())
            rule = next((ranked[number] for number in sorted(fetched) if fits(number, address)), None)
            return host, found[3], rule and rule.pattern, rule.verdict if rule else default

        def compute(urls: list[bytes]) -> list[list]:
            return [list(values) for values in zip(*map(judge, urls))] or [[], [], [], []]

        return compute

    return add_columns(pages, url, "host string, path string, rule string, verdict string", work)
