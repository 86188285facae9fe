"""URL filters: host rules, and pattern rules indexed by their rarest literal token.

A pattern rule names the tokens that any URL it fits must hold. Each rule is filed under
the one of them that the fewest URLs have. A URL's own tokens then fetch the few rules
worth trying, and only those run their regular expression. So the cost follows the number
of hits in the index, not URLs times rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HostRule:
    """Fits ``host`` and its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PatternRule:
    """Blocks URLs that match ``pattern`` (on the lower-cased URL), all of which hold ``tokens``.

    A URL's tokens are its whole runs of a-z and 0-9, and its whole runs of a-z: ``ads1`` holds ``ads`` too.
    """

    pattern: str
    tokens: tuple[str, ...]


#: Pages that repeat others or hold no text of their own.
PATTERN_RULES = (
    PatternRule(r"[?&]page=[0-9]+(&|#|$)", ("page",)),
    PatternRule(r"[?&]sort=(price|date|name)", ("sort",)),
    PatternRule(r"[?&]sessionid=", ("sessionid",)),
    PatternRule(r"[?&]jsessionid=", ("jsessionid",)),
    PatternRule(r"[?&]phpsessid=", ("phpsessid",)),
    PatternRule(r"/(user/|account/)?login([/?#]|$)", ("login",)),
    PatternRule(r"/shop/cart([/?#]|$)", ("shop", "cart")),
    PatternRule(r"/wp-admin/", ("wp", "admin")),
    PatternRule(r"//ad[0-9]*\.", ("ad",)),
    PatternRule(r"//ads[0-9]*\.", ("ads",)),
    PatternRule(r"/search\?(.*&)?q=", ("search", "q")),
    PatternRule(r"\.zip([?#]|$)", ("zip",)),
    PatternRule(r"\.exe([?#]|$)", ("exe",)),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_rule(host: Column, path: Column, rules: list[HostRule], result) -> Column:
    """``result`` of the longest rule that fits, or null."""
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(result(r)))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _blocked_urls(urls: DataFrame, rules: tuple[PatternRule, ...]) -> DataFrame:
    """The distinct URLs that a pattern rule blocks."""
    spark = urls.sparkSession
    table = spark.createDataFrame(
        [(k, r.pattern, list(r.tokens)) for k, r in enumerate(rules)], "rule_id int, pattern string, tokens array<string>"
    )
    low = F.lower("url")
    tokens = urls.where("url is not null").select("url").distinct().select(
        "url", F.explode(F.array_union(F.split(low, "[^a-z0-9]+"), F.split(low, "[^a-z]+"))).alias("token")
    )
    wanted = table.select("rule_id", "pattern", F.explode("tokens").alias("token"))
    # As many rows as the rules have tokens.
    spread = tokens.join(F.broadcast(wanted.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = Window.partitionBy("rule_id").orderBy(F.coalesce("urls", F.lit(0)), "token")
    index = (
        wanted.join(spread, "token", "left").withColumn("place", F.row_number().over(rarest))
        .where("place = 1").select("token", "pattern")
    )
    return tokens.join(F.broadcast(index), "token").where(F.expr("lower(url) rlike pattern")).select("url").distinct()


def judge_urls(
    pages: DataFrame, host_rules: list[HostRule], pattern_rules: tuple[PatternRule, ...] = PATTERN_RULES,
    id_column: str = "page_id", url_column: str = "url",
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row.

    The longest host rule that fits decides; where none does, a URL is blocked if a pattern
    rule matches it and allowed otherwise. A null URL, or one without ``://``, has an empty
    host and path, fits no host rule, and is allowed unless a pattern matches. Equal rows
    get equal verdicts; an empty table gives an empty table; other columns are ignored.
    """
    urls = pages.select(F.col(id_column).cast("bigint").alias("page_id"), F.col(url_column).cast("string").alias("url"))
    parts = urls.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    blocked = _blocked_urls(urls, pattern_rules).withColumn("hit", F.lit(True))
    return parts.join(blocked, "url", "left").select(
        "page_id", "host", "path", _host_rule(host, path, host_rules, lambda r: r.host + r.path).alias("rule"),
        F.coalesce(
            _host_rule(host, path, host_rules, lambda r: r.verdict), F.when(F.col("hit"), "block").otherwise("allow")
        ).alias("verdict"),
    )
