"""Allow and block rules for URLs, found through an index of their rarest tokens.

A rule is filed under one token that every URL it fits must contain: of the
whole tokens of its literal text, the one rarest among the URLs. The tokens of
a URL then fetch the few rules that may fit it, and only those run their
regular expressions. Index and URLs meet in a join, so the number of rules has
no bound.
"""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invkit.llm.shared import brought_back, set_aside

#: Characters of tokens; URLs are lower-cased before they are cut into tokens.
_TOKEN = re.compile("[a-z0-9]+")


@dataclasses.dataclass(frozen=True)
class Rule:
    """``allow`` or ``block`` the URLs that ``text`` fits.

    With ``site``, ``text`` is a host and a path (``example.com/de/``): it fits
    the host and all its subdomains where the URL's path starts with that path.
    Otherwise it fits wherever it occurs in host and path, in any letter case;
    ``*`` stands for any characters.
    """

    text: str
    verdict: str
    site: bool = True

    def regex(self) -> str:
        if self.site:
            return r"^(?:[^/]*\.)?" + re.escape(self.text)
        return "(?i)" + ".*".join(map(re.escape, self.text.split("*")))

    def tokens(self) -> list[str]:
        """Tokens that stand whole in every URL the rule fits; '' if there are none, which all URLs have."""
        parts = [self.text] if self.site else self.text.split("*")
        found = [m[0] for part in parts for m in _TOKEN.finditer(part.lower())
                 if (m.start() or self.site) and m.end() < len(part)]
        return found or [""]


#: Hosts and paths that rarely hold text worth keeping.
PATTERNS = [Rule(text, "block", site=False) for text in (
    "spam-farm.", "link-farm.", "adult-", "-porn.", ".porn.", "-casino.", ".casino.", "-bets.", ".bets.", "-poker.", "-pills.",
    "-replica.", "-torrent.", "doorway.", "ads.*/click", "/ads/", "/banner/", "/tracking/", "/wp-login.php", "/cgi-bin/",
)]


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; '' without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.array_append(F.split(F.lower(address), "[^a-z0-9]+"), ""))


def _index(spark: SparkSession, tokens: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rules, each with the token of its own that is rarest in ``tokens``."""
    listed = spark.createDataFrame(
        [(r.text, r.verdict, r.site, r.regex(), r.tokens()) for r in dict.fromkeys(rules)],
        "rule string, verdict string, site boolean, regex string, own array<string>")
    each = listed.withColumn("token", F.explode("own")).drop("own")
    frequency = tokens.join(each.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), F.col("token")))
    return each.join(frequency, "token", "left").groupBy("rule", "verdict", "site", "regex").agg(rarest.alias("token"))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``pattern`` to every row.

    Of the site rules that fit, the longest decides and is named in ``rule``.
    Else the longest other rule that fits decides and is named in ``pattern``.
    Between equally long ones, ``block`` wins. URLs that no rule fits are
    allowed, as are NULL, empty and malformed ones, whose host and path are ''.
    Repeated rows are judged each.
    """
    made = ["host", "path", "rule", "verdict", "pattern"]
    aside, names = set_aside(pages)
    given = F.col(next(new for new, c in names.items() if c == url))
    kept = [c for c, old in names.items() if old not in made]
    located = aside.select(*kept, host(given).alias("host"), path(given).alias("path"))
    address = F.concat("host", "path").alias("_address")
    tokens = located.select(address).distinct().select("_address", F.explode(_tokens(F.col("_address"))).alias("token"))
    fitting = (tokens.join(_index(pages.sparkSession, tokens, rules), "token")
               .filter(F.regexp_like("_address", F.col("regex")))
               .groupBy("_address").agg(F.max(F.struct(
                   "site", F.length("rule").alias("length"), (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"))
                   .alias("_best")))
    best = F.col("_best")
    return brought_back(located.withColumn("_address", address).join(fitting, "_address", "left").select(
        *kept, "host", "path", F.when(best["site"], best["rule"]).alias("rule"),
        F.coalesce(best["verdict"], F.lit("allow")).alias("verdict"), F.when(~best["site"], best["rule"]).alias("pattern")), names)
