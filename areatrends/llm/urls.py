"""Block and allow lists for URLs, matched by hashed host and path expressions.

A rule names a host and the start of a path, such as ``example.com/en/``.  It
fits the URLs on that host and all its subdomains whose path starts like that.
Each URL is expanded into the expressions that a rule for it could have: every
suffix of its host at a dot, with every start of its path at a slash.  Rules
and expressions are joined on the first four bytes of their SHA-256; then the
whole digests are compared, and of the rules that fit, the longest wins.

Only expressions that some rule is long enough to equal are made, so a URL
with thousands of slashes costs no more than the longest rule.  Rules whose path
doesn't end at a slash are looked up at their own lengths.

Defined results: the host is what follows the first ``://`` up to a slash,
question mark or hash sign, in lower case (A-Z only), with its port if it has
one; the path goes on from there to a question mark or hash sign.  A null URL,
or one without ``://``, has an empty host and path.  Of rules of equal length,
the one with the longer host wins; if a rule is both allowed and blocked, it
blocks.  URLs that no rule fits get the ``default`` verdict.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areatrends.llm.frames import staged


def url_host(url: Column) -> Column:
    """The host of a URL; empty if there is none."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path of a URL, without query and fragment; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def _keyed(df: DataFrame, expression: Column) -> DataFrame:
    """``df`` with the digest of an expression and its short prefix."""
    digest = F.unhex(F.sha2(expression, 256))
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, 4))


def _limits(rules: DataFrame) -> DataFrame:
    """One row: the most labels of a rule's host, its longest path, and the lengths of paths without a last slash."""
    length = F.length("path")
    return rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(length).alias("longest"),
        F.collect_set(F.when(~F.endswith("path", F.lit("/")), length)).alias("lengths"),
    )


def _host_suffixes(host: Column, labels: Column) -> Column:
    """The host and its ends after a dot, of up to ``labels`` labels."""
    parts = F.split(host, r"\.")
    counts = F.sequence(F.lit(1), F.least(F.size(parts), labels))
    return F.transform(counts, lambda n: F.array_join(F.slice(parts, -n, n), "."))


def _path_starts(path: Column, longest: Column, lengths: Column) -> Column:
    """The starts of a path that end at a slash or have one of the given lengths."""
    path = F.substring(path, F.lit(1), longest)
    steps = F.regexp_extract_all(path, F.lit("[^/]*/"), F.lit(0))
    at_slashes = F.transform(steps, lambda _, i: F.array_join(F.slice(steps, F.lit(1), i + 1), ""))
    others = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.array_union(at_slashes, others)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of the URLs that a rule fits, each once."""
    limited = urls.select("host", "path").distinct().crossJoin(_limits(rules))
    expanded = limited.select("host", "path", F.explode(_host_suffixes(F.col("host"), F.col("labels"))).alias("end"), "longest", "lengths")
    expanded = expanded.select(
        "host", "path", "end", F.explode(_path_starts(F.col("path"), F.col("longest"), F.col("lengths"))).alias("start")
    )
    looked_up = _keyed(expanded, F.concat("end", "start")).drop("end", "start")
    listed = rules.select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict"
    )
    found = looked_up.join(_keyed(listed, F.col("rule")).withColumnRenamed("digest", "rule_digest"), "short")
    found = found.where("digest = rule_digest")
    rank = F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    best = found.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the ``host`` and ``path`` of each URL, the ``rule`` that decides, and the ``verdict``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` in lower case and a
    ``path``.  ``rule`` is null where none fits.  Input columns with one of the
    four names are replaced.  All other columns travel with the URL, so select
    the ones that are needed.
    """
    others = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    located = pages.select(*others, url_host(pages[url]).alias("host"), url_path(pages[url]).alias("path"))
    # Written first: read back, Spark knows its size and can split the join at a common URL.
    matched = staged(match_rules(located, rules), "url-matches")
    joined = located.join(matched, ["host", "path"], "left")
    return joined.select(*others, "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
