"""Judge URLs by lists of allowed and blocked hosts and paths.

A URL becomes expressions of a host suffix and a path prefix. These meet the
rules in an equi-join on a short prefix of their digests, as in lists that
share only such prefixes; a match counts after the full digest agrees. The
longest rule wins. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8  # hexadecimal digits: 32 bits
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for each row of ``pages``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains where the URL's path starts with the rule's. The longest fitting
    rule decides, then the one with the longer host, then "block" before
    "allow"; without one the verdict is ``default`` and the rule null. A null
    URL, or one without ``://``, has an empty host and path. Rules with a null
    are ignored. Repeated rows come back as often as they came in.
    """
    listed = (rules.where("host is not null and path is not null and verdict is not null")
              .select("host", "path", "verdict", _digest(F.col("host"), F.col("path")).alias("rule_digest")))
    # A path can only match at the lengths that rules have.
    lengths = listed.agg(F.collect_set(F.length("path"))).scalar()

    rows = (pages.groupBy(F.col(id_col).alias("id"), F.col(url_col).alias("url")).agg(F.count("*").alias("copies"))
            .select("id", "copies", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .fillna("", ["host", "path"]))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: _digest(h, p))))
    wanted = rows.withColumn("lengths", lengths).select("id", "copies", "host", "path", F.explode_outer(expressions).alias("digest"))

    short = f"left({{}}, {PREFIX_DIGITS})"
    hits = (wanted.withColumn("short", F.expr(short.format("digest"))).alias("w")
            .join(listed.select(F.expr(short.format("rule_digest")).alias("short"), "rule_digest",
                                F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                                         (F.col("verdict") == "block").alias("blocks"),
                                         F.concat("host", "path").alias("rule"), "verdict").alias("best")),
                  "short", "left")
            .withColumn("best", F.when(F.col("digest") == F.col("rule_digest"), F.col("best"))))
    judged = hits.groupBy("id", "host", "path", "copies").agg(F.max("best").alias("best"))
    return (judged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
