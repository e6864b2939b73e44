"""Judge URLs by pattern rules that are looked up by their rarest literal token.

A rule is written ``host/path``: it fits the host and all its subdomains if the
URL's path starts with the rule's path.  ``*`` stands for any characters of the
host or path.  Each rule is filed under the one of its literal tokens
that the fewest URLs hold, so a URL meets only the rules filed under its own
tokens, and only those run a regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """What to do with the URLs that ``text`` fits; ``named`` rules are reported."""

    verdict: str
    text: str
    named: bool = True

    @property
    def pattern(self) -> str:
        """A regular expression over the host and path."""
        host, _, path = self.text.partition("/")
        escaped = [re.sub(r"([^\w*])", r"\\\1", part, flags=re.ASCII) for part in (host, path)]
        return ("^(?:[^/]*[.])?" + escaped[0].replace("*", "[^/]*") + "/" + escaped[1].replace("*", ".*"))

    @property
    def tokens(self) -> list[str]:
        """Literal tokens that every fitting URL holds whole."""
        inner = re.finditer(r"(?<![a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", _lower(self.text), re.ASCII)
        return [match[0] for match in inner]


# Hosts and paths that are mostly gambling, adult or click-bait pages.
SPAM_RULES = [Rule(BLOCK, text, named=False) for text in (
    "casino-*/", "poker-*/", "betting-*/", "jackpot-*/", "porn-*/", "xxx-*/", "viagra-*/", "payday-*/",
    "doubleclick.net/", "googlesyndication.com/", "adservice.google.com/")]


def _lower(text: str) -> str:
    return text.translate(str.maketrans(_UPPER, _LOWER))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct runs of letters a-z and digits, in lower case."""
    return F.array_distinct(F.split(F.translate(F.concat(host, path), _UPPER, _LOWER), "[^a-z0-9]+"))


def rule_index(urls: DataFrame, url: str, rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    """File each rule under its rarest token, counted over all ``urls``.

    Rules without a literal token are filed under the empty token, which every
    URL is given.
    """
    rules = list(rules)
    wanted = sorted({token for rule in rules for token in rule.tokens})
    held = urls.select(F.explode(url_tokens(*url_parts(urls[url]))).alias("token")).where(F.col("token").isin(wanted))
    counts = dict(held.groupBy("token").count().collect()) if wanted else {}
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=""), []).append(rule)
    return index


def filter_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    The longest fitting named rule decides and is reported in ``rule``; if none
    fits, the longest unnamed rule decides, else ``default``, and ``rule`` is
    NULL.  Of equally long rules the first in alphabetical order wins.  A NULL
    URL, or one without ``://``, has an empty host and path and fits no rule.
    Rows are judged one by one, so repeated rows stay and nothing is shuffled.
    Existing columns with the added names are replaced.

    ``rules`` is a list kept by people; it travels with the query plan.
    """
    index = rule_index(pages, url, rules)
    ranked = {token: sorted(filed, key=lambda r: (not r.named, -len(r.text), r.text)) for token, filed in index.items()}
    entries = [x for token, filed in ranked.items() for x in (F.lit(token), F.array(*[F.struct(
        F.lit(r.pattern).alias("pattern"), F.lit(r.text if r.named else None).cast("string").alias("rule"),
        F.lit(r.verdict).alias("verdict"), F.lit(len(r.text)).alias("size"), F.lit(r.text).alias("text")) for r in filed]))]
    host, path = url_parts(pages[url])
    judged = pages.withColumns({"host": host, "path": path})
    if not entries:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    filed = F.create_map(*entries)
    keys = F.array_union(F.array(F.lit("")), url_tokens(F.col("host"), F.col("path")))
    candidates = F.flatten(F.filter(F.transform(keys, lambda token: F.element_at(filed, token)), F.isnotnull))
    where = F.concat("host", "path")
    fitting = F.filter(candidates, lambda r: F.rlike(where, r["pattern"]))
    # Smallest first: named before unnamed, then longest, then by text.
    best = F.array_min(F.transform(fitting, lambda r: F.struct(
        r["rule"].isNull().alias("unnamed"), (-r["size"]).alias("short"), r["text"].alias("text"),
        r["rule"].alias("rule"), r["verdict"].alias("verdict"))))
    return (judged.withColumn("verdict", best)
            .withColumns({"rule": F.col("verdict.rule"),
                          "verdict": F.coalesce(F.col("verdict.verdict"), F.lit(default))}))
