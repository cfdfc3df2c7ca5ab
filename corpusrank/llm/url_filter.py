"""Filter web pages by their URLs with many pattern rules.

Each rule is indexed under the rarest of the literal tokens that any matching URL must contain. A URL's own tokens
fetch its candidate rules, and only those run their regular expressions. Everything runs as built-in Spark
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that mark a host as advertising, adult, gambling, counterfeit or spam when they stand as a name part.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "escort", "gambling", "payday", "pills", "poker", "porn", "sex", "spam",
                       "tracker", "viagra", "warez", "xxx")
#: So many rules at most are sent to every task; more are joined by token instead.
RULES_PER_BROADCAST = 100_000
TOKEN = r"[^./?#:&=_\-]+"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rules(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Rules ``(site, action)`` such as ``("example.org/en/", "block")``: a host with its subdomains, and the start
    of the path. The longest matching site decides."""
    given = spark.createDataFrame(list(rules), "rule string, action string")
    host, path = F.substring_index("rule", "/", 1), F.expr("substring(rule, instr(rule, '/'))")
    whole = F.regexp_extract_all("rule", F.lit(f"{TOKEN}(?=[./?#:&=_\\-])"), F.lit(0))
    return given.select("rule", "action", F.length("rule").alias("priority"), whole.alias("tokens"),
                        F.concat(F.lit(r"^(?:[^/]*\.)?\Q"), host, F.lit(r"\E\Q"), path, F.lit(r"\E")).alias("pattern"))


def host_word_rules(spark: SparkSession, words: Sequence[str] = UNWANTED_HOST_WORDS) -> DataFrame:
    """Rules that block hosts with one of ``words`` as a name part; any site rule goes before them."""
    return spark.createDataFrame([(None, "block", 0, [w], rf"^(?:[^/]*[.\-])?{w}[.\-]") for w in words],
                                 "rule string, action string, priority int, tokens array<string>, pattern string")


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``rule``, ``action``, ``priority`` (largest wins, then the smallest rule text), ``pattern`` (a
    regular expression over host and path) and ``tokens`` (at least one literal that every match contains as a
    whole token). URLs without a match get ``default`` and a null rule; so do null URLs. Columns of ``urls`` with
    one of the four names are replaced.
    """
    rows = urls.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    sites = rows.groupBy("host", "path").count()
    tokens = sites.select("host", "path", "count", F.explode(F.array_distinct(F.regexp_extract_all(
        F.concat("host", "path"), F.lit(TOKEN), F.lit(0)))).alias("token"))
    few = rules.count() <= RULES_PER_BROADCAST
    literals = rules.select(F.explode("tokens").alias("token")).distinct()
    literals = F.broadcast(literals) if few else literals
    seen = tokens.join(literals, "token", "left_semi").groupBy("token").agg(F.sum("count").alias("seen"))
    rarest = (rules.withColumn("token", F.explode("tokens")).join(seen, "token", "left")
              .groupBy("pattern", "rule", "action", "priority")
              .agg(F.min_by("token", F.struct(F.coalesce("seen", F.lit(0)), "token")).alias("token")))
    matched = tokens.join(F.broadcast(rarest) if few else rarest, "token").where(F.expr("concat(host, path) rlike pattern"))
    best = matched.groupBy("host", "path").agg(F.min(F.struct((-F.col("priority")).alias("order"), "rule", "action")).alias("best"))
    judged = rows.join(best, ["host", "path"], "left")
    return judged.select(*[c for c in rows.columns if c not in ("host", "path")], "host", "path",
                         F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))
