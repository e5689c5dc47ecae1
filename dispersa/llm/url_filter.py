"""Rejecting web pages by the words in their addresses.

One pass of an Aho-Corasick automaton finds every listed term in an address.
A term counts only where no letter or digit touches it.  One strict term, or
several different soft ones that weigh enough together, reject the page.  Words
such as "spam" or "escort" name a site's business in its host, but a page about
them in its path, so they are strict in hosts only.  Rules for whole hosts and paths
come first: the longest one that fits decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa.llm.text import column

#: Terms that reject a page by themselves, each with its other forms.
STRICT_TERMS = (
    "bestiality", "blowjob blowjobs", "bukkake", "camgirl camgirls", "camsex", "casino casinos", "cialis",
    "creampie creampies", "cumshot cumshots", "dildo dildos", "fuck fucks fucked fucker fuckers fucking",
    "gangbang gangbangs", "hentai", "levitra", "milf milfs", "porn porno pornos porns", "pornstar pornstars",
    "sexcam sexcams", "sexchat", "sextoy sextoys", "slut sluts", "sportsbook sportsbooks", "viagra", "warez",
    "whore whores", "xrated x-rated", "xvideo xvideos", "xxx xxxx")
#: Terms that do so in a host; in a path they are weak.
HOST_TERMS = ("escort escorts", "keylogger keyloggers", "malware", "phishing", "ransomware", "spam spams spammer spammers spamming", "spyware")
#: Terms that reject a page when another soft or weak one joins them.
SOFT_TERMS = (
    "adserver adservers", "adult adults", "baccarat", "bet bets betting bettor bettors", "blackjack", "bondage", "boobs",
    "bookmaker bookmakers bookie bookies", "busty", "clickbait", "erotic erotica", "fetish fetishes",
    "gamble gambles gambler gamblers gambling", "hardcore", "hookup hookups", "horny", "jackpot jackpots", "keygen keygens",
    "kinky", "naked", "naughty", "nsfw", "nude nudes nudity", "orgasm orgasms", "payday", "pill pills", "poker",
    "pornographic pornography", "roulette", "sex sexual sexually", "sexy sexier sexiest", "striptease stripper strippers",
    "swinger swingers", "torrent torrents", "wager wagers wagering")
#: Everyday words that only count beside a soft one.
WEAK_TERMS = (
    "ad ads advert adverts advertising", "affiliate affiliates", "amateur amateurs", "anal", "babe babes", "banner banners",
    "bingo", "bitch bitches", "bonus bonuses", "cannabis", "cheap cheaper cheapest", "cocaine", "crack cracks cracked",
    "dating", "discount discounts discounted", "drug drugs", "free", "lingerie", "loan loans", "lottery lotteries lotto",
    "marijuana", "odds", "pharmacy pharmacies", "popup popups", "slot slots", "steroid steroids", "tracker trackers tracking",
    "webcam webcams")
#: What a term weighs in a host and elsewhere.  Pages are rejected from REJECTED on.
STRICT, HOST_ONLY, SOFT, WEAK = (2.0, 2.0), (2.0, 0.5), (1.0, 1.0), (0.5, 0.5)
REJECTED = 1.5
VOCABULARY = ((STRICT_TERMS, STRICT), (HOST_TERMS, HOST_ONLY), (SOFT_TERMS, SOFT), (WEAK_TERMS, WEAK))


def automaton(vocabulary: Sequence[tuple[Sequence[str], tuple[float, float]]]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, weights in vocabulary:
        for forms in map(str.split, map(str.lower, terms)):
            for form in forms:
                found.add_word(form, (len(form), forms[0], weights))
    found.make_automaton()
    return found


def weigh_terms(url: str, host: str, terms: ahocorasick.Automaton) -> dict[str, float]:
    """The different terms in an address and what each weighs there."""
    url, found = url.lower(), {}
    host_end = url.find("://") + 3 + len(host) if host else 0
    for end, (length, term, weights) in terms.iter(url):
        start = end - length + 1
        if not (url[start - 1:start].isalnum() or url[end + 1:end + 2].isalnum()):
            found[term] = max(found.get(term, 0.0), weights[end >= host_end])
    return found


def longest_rule(host: str, path: str, rules: dict[str, list[tuple[str, str]]]) -> tuple[str | None, str | None]:
    """The longest rule for the host or a domain above it whose path begins the page's."""
    best: tuple[str | None, str | None] = (None, None)
    while host:
        for start, verdict in rules.get(host, ()):
            if path.startswith(start) and len(host + start) > len(best[0] or ""):
                best = (host + start, verdict)
        host = host.partition(".")[2]
    return best


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (),
                vocabulary: Sequence[tuple[Sequence[str], tuple[float, float]]] = VOCABULARY, limit: float = REJECTED,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every page's address.

    ``rules`` are pairs of ``host/path`` and ``allow`` or ``block``.  The
    ``vocabulary`` pairs terms with their weights in a host and elsewhere.  A
    term may list several forms of a word, with spaces between; they count as
    one.  A page is blocked if its different terms weigh ``limit`` or more.

    Returns ``page_id``, ``host`` (lower case), ``path``, ``rule`` (null if none
    fits), ``verdict``, ``n_terms`` and ``weight``.  An address that is null
    or lacks ``://`` has an empty host and path, which no rule fits; a null
    address is allowed.
    """
    by_host = defaultdict(list)
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        by_host[host].append((slash + path, verdict))

    @F.pandas_udf("rule string, verdict string, n_terms long, weight double")
    def judged(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        terms = automaton(vocabulary)
        for part in parts:
            rows = []
            for url, host, path in zip(*part, strict=True):
                found = weigh_terms(url, host, terms)
                weight = sum(found.values())
                rule, verdict = longest_rule(host, path, by_host)
                rows.append((rule, verdict or ("block" if weight >= limit else "allow"), len(found), weight))
            yield pd.DataFrame(rows, columns=["rule", "verdict", "n_terms", "weight"])

    url = F.coalesce(column(url_col), F.lit(""))
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.select(
        column(id_col).alias("page_id"), url.alias("url"), F.translate(F.regexp_extract(url, address, 1), upper, lower).alias("host"),
        F.regexp_extract(url, address, 2).alias("path"),
    ).select("page_id", "host", "path", judged("url", "host", "path").alias("found")).select("page_id", "host", "path", "found.*")
