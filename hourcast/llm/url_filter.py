"""URL filters: path rules for known hosts, and a weighted vocabulary for all others.

The vocabulary is matched with one Aho-Corasick automaton.  A strict term
rejects a URL alone; soft terms, which also occur in harmless URLs, reject
it only when several different ones are found.  A term counts only where it
stands as a word of its own: no letter may adjoin it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that reject a URL alone, each followed by its inflected forms.
STRICT_TERMS = (
    "camgirl camgirls", "escort escorts", "hentai hentais", "hardcore", "milf milfs", "nudes", "porn porns", "porno pornos",
    "pornstar pornstars", "sexcam sexcams", "sexchat sexchats", "striptease stripteases", "warez", "xxx", "keygen keygens",
    "malware malwares", "phishing phishings", "viagra viagras",
)
#: Terms that reject a URL only together with other soft terms, each followed by its inflected forms.
SOFT_TERMS = (
    "ad ads", "adult adults", "affiliate affiliates affiliated affiliating", "banner banners", "bet bets betting", "bonus bonuses",
    "casino casinos", "cheap cheaper cheapest", "click clicks clicked clicking", "coupon coupons", "crack cracks cracked cracking",
    "dating", "deals deal", "download downloads downloaded downloading", "erotic", "farm farms farmed farming", "free freer freest",
    "gambling gamble gambles gambled", "jackpot jackpots", "loan loans loaned loaning", "lottery lotteries", "nude", "payday paydays",
    "pills pill", "poker pokers", "popup popups", "promo promos", "redirect redirects redirected redirecting", "sex sexes",
    "sexy sexier sexiest", "slots slot", "spam spams spammed spamming", "torrent torrents torrented torrenting",
    "track tracks tracked tracking", "tracker trackers", "traffic", "win wins won winning",
)
#: Different soft terms that reject a URL.
SOFT_LIMIT = 2

#: Rules as (host, path prefix) with their verdict; a rule holds for the host and its subdomains.
PATH_RULES = {
    ("net", "/"): "block",
    ("example.net", "/en/"): "allow",
    ("example.com", "/de/"): "block",
    ("org", "/fr/"): "allow",
}


@lru_cache(maxsize=8)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for forms in map(str.split, terms):
            for form in forms:
                machine.add_word(form, (form, forms[0], is_strict))
    machine.make_automaton()
    return machine


def term_hits(text: str, strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS) -> tuple[set[str], set[str]]:
    """The different strict and soft terms that stand in `text` without an adjoining letter.

    A term is given with its inflected forms after it; all forms count as that one term.
    """
    text = text.lower()
    found: tuple[set[str], set[str]] = (set(), set())
    machine = _automaton(tuple(strict), tuple(soft))
    if not len(machine):
        return found
    for end, (form, term, is_strict) in machine.iter(text):
        start = end - len(form) + 1
        if not (start and text[start - 1].isalpha()) and not text[end + 1 : end + 2].isalpha():
            found[0 if is_strict else 1].add(term)
    return found


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to a slash, question mark or hash, A to Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to a question mark or hash; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[tuple[str, str], str] = PATH_RULES) -> Column:
    """The longest rule (host then path) that fits, as a struct of rule text and verdict; null if none does."""
    ordered = sorted(rules.items(), key=lambda r: (-len(r[0][0] + r[0][1]), r[0]))
    fits = [
        F.when(((host == h) | F.endswith(host, F.lit(f".{h}"))) & F.startswith(path, F.lit(p)), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for (h, p), v in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def vocabulary_hits(texts: pd.Series, strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS) -> pd.DataFrame:
    """Strict and soft terms of each URL, sorted; escapes like ``%2F`` are read as the characters they stand for."""
    found = [term_hits(unquote(t), strict, soft) if t else (set(), set()) for t in texts]
    return pd.DataFrame({"strict": [sorted(a) for a, _ in found], "soft": [sorted(b) for _, b in found]})


def judge_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
    rules: dict[tuple[str, str], str] = PATH_RULES,
) -> DataFrame:
    """Host, path, rule and verdict of every URL: one row per row of `pages`.

    Rules decide where one fits, else the vocabulary does over the whole URL.
    A missing URL or one without ``://`` has an empty host and path; a missing
    one is allowed.  Other columns are ignored; repeated rows are judged each.
    """
    strict, soft = tuple(strict), tuple(soft)

    def find(texts: pd.Series) -> pd.DataFrame:
        return vocabulary_hits(texts, strict, soft)

    url = F.col(url_col).cast("string")
    rows = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), F.coalesce(url, F.lit("")).alias("url"))
    rows = rows.withColumn("by_rule", matching_rule(F.col("host"), F.col("path"), rules))
    hits = F.pandas_udf(find, "strict array<string>, soft array<string>")
    rows = rows.withColumn("terms", hits("url"))
    rejected = (F.size("terms.strict") > 0) | (F.size("terms.soft") >= soft_limit)
    verdict = F.coalesce(F.col("by_rule.verdict"), F.when(rejected, "block").otherwise("allow"))
    return rows.select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"), verdict.alias("verdict"),
        F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"),
    )
