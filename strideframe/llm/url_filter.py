"""URL verdicts: explicit host-and-path rules first, then a weighted vocabulary of unwanted words.

One Aho-Corasick automaton finds all terms in a URL in a single scan. A term
counts only between characters that are neither letters nor digits, so that
``sussex`` does not hold ``sex``. One strict term is enough to block, soft terms
block together: the weights of the distinct terms found must reach ``LIMIT``.
"""

from __future__ import annotations

from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Terms that block on their own, and those of which two different ones do.
STRICT = ("casino", "escort", "hentai", "malware", "phishing", "porn", "porno", "sex", "spam", "viagra", "warez", "xxx")
SOFT = (
    *("ad", "ads", "adult", "banner", "bet", "bets", "betting", "bonus", "cam", "cams", "cash", "cheap", "clicks", "crack"),
    *("dating", "farm", "free", "gambling", "hot", "jackpot", "keygen", "loan", "loans", "nude", "pharma", "pills", "poker"),
    *("popup", "promo", "slots", "torrent", "track", "tracker", "tracking", "win", "winner", "x"),
)
LIMIT = 2

#: Host and path prefix with a verdict; a rule holds for the host and all its subdomains.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_VERDICT = T.StructType([T.StructField(c, T.StringType()) for c in ("host", "path", "rule", "verdict")])


def automaton(weights: dict[str, int]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in weights.items():
        found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def terms_weight(terms: ahocorasick.Automaton, text: str) -> int:
    """The summed weight of the distinct terms that stand free in the text."""
    found = {}
    for end, (term, weight) in terms.iter(text):
        start = end - len(term)
        if not (start >= 0 and text[start].isalnum()) and not (end + 1 < len(text) and text[end + 1].isalnum()):
            found[term] = weight
    return sum(found.values())


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z in lower case, and path; both empty without ``://``."""
    _, there, rest = (url or "").partition("://")
    if not there:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


def longest_rule(host: str, path: str, rules: dict[str, dict[str, str]]) -> tuple[str, str] | None:
    """The longest rule that fits, with its verdict; ``rules`` maps a host to its path prefixes."""
    fits = []
    parts = host.split(".")
    for k in range(len(parts)):
        name = ".".join(parts[k:])
        fits += [(name + prefix, verdict) for prefix, verdict in rules.get(name, {}).items() if path.startswith(prefix)]
    return max(fits, key=lambda r: (len(r[0]), r[0]), default=None)


def judge_urls(pages: DataFrame, rules=RULES, strict=STRICT, soft=SOFT) -> DataFrame:
    """Add ``judged``: a struct of ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (allow or block).

    The longest rule that fits decides, else the vocabulary, which is searched for in
    the whole URL with its query and fragment, percent codes decoded. A URL without ``://`` has an empty host
    and path, so only the vocabulary judges it; a null one is allowed. Every row is
    judged on its own, repeated rows alike; an input column ``judged`` is replaced.
    """
    by_host: dict[str, dict[str, str]] = {}
    for rule, verdict in rules:
        host, _, prefix = rule.partition("/")
        by_host.setdefault(host, {})["/" + prefix] = verdict
    weights = dict.fromkeys(soft, 1) | dict.fromkeys(strict, LIMIT)

    @F.pandas_udf(_VERDICT)
    def judge(urls: pd.Series) -> pd.DataFrame:
        terms = automaton(weights)
        rows = []
        for url in urls:
            host, path = split_url(url)
            rule, verdict = longest_rule(host, path, by_host) or (None, None)
            if verdict is None:
                verdict = "block" if terms_weight(terms, unquote(url or "").translate(_LOWER)) >= LIMIT else "allow"
            rows.append((host, path, rule, verdict))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.withColumn("judged", judge("url"))
