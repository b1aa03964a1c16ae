"""Allow and block rules for web addresses, matched by hashes of their parts.

A rule names a host and a path; it fits every address on that host or below it
whose path starts with the rule's path. Each address is expanded into the ends of
its host and the beginnings of its path. The expressions meet the rules on a short
hash prefix, an equality join whatever the number of rules; the few that meet are
confirmed by the full digest, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.tables import read_table

#: Rules for the shop's crawl: (verdict, host, path).
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
PREFIX_HEX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_ends(host: Column, most_labels: int) -> Column:
    """The host and its parent domains, up to the greatest number of labels that a rule has."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                       lambda n: F.array_join(F.slice(labels, -n, n), "."))


def path_beginnings(path: Column, most_slashes: int, other_lengths: list[int]) -> Column:
    """The path up to each slash, and its beginnings of the lengths of rules that do not end in one."""
    parts = F.slice(F.split(path, "/", most_slashes + 1), 1, most_slashes)
    slashes = F.least(F.length(path) - F.length(F.replace(path, F.lit("/"))), F.lit(most_slashes))
    to_slash = F.when(slashes > 0, F.transform(
        F.sequence(F.lit(1), slashes), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    beginnings = F.coalesce(to_slash, F.array().cast("array<string>"))
    if other_lengths:
        cut = F.transform(F.lit(other_lengths), lambda n: F.substring(path, F.lit(1), n))
        beginnings = F.array_union(beginnings, F.filter(cut, lambda c: F.array_contains(F.lit(other_lengths), F.length(c))))
    return beginnings


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", *, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has verdict, host and path. The rule of the longest host and path
    decides; between equally long ones that of the longer host, then ``block``. An
    address that no rule fits gets a null rule and the verdict ``default``. An
    address that is null or has no ``://`` has an empty host and path. Columns of
    ``pages`` with the names of results are replaced; equal rows stay separate rows.
    """
    shape = rules.agg(
        F.max(F.size(F.split("host", r"\.", -1))).alias("labels"),
        F.max(F.length("path") - F.length(F.replace("path", F.lit("/")))).alias("slashes"),
        F.collect_set(F.when(~F.col("path").endswith("/"), F.length("path"))).alias("lengths")).first()
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parted = pages.select(F.struct(*own).alias("row"), host_of(F.col(url_col)).alias("host"),
                          path_of(F.col(url_col)).alias("path"))

    digest = F.sha2(F.concat("host", F.lit("\n"), "path"), 256)
    known = rules.select(
        digest.alias("digest"), F.substring(digest, 1, PREFIX_HEX_DIGITS).alias("prefix"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.col("verdict"), F.concat("host", "path").alias("rule")).alias("found"))
    address = parted.select("host", "path").distinct()
    expressions = (
        address.select(F.struct("host", "path").alias("of"),
                       F.explode(host_ends(F.col("host"), shape["labels"] or 1)).alias("host"), "path")
        .select("of", "host", F.explode(path_beginnings(F.col("path"), shape["slashes"] or 1, sorted(shape["lengths"])))
                .alias("path"))
        .select("of", digest.alias("of_url"))
        .withColumn("prefix", F.substring("of_url", 1, PREFIX_HEX_DIGITS)))
    best = (expressions.join(known, "prefix").where(F.col("of_url") == F.col("digest"))
            .groupBy("of.host", "of.path").agg(F.max("found").alias("found")))
    return parted.join(best, ["host", "path"], "left").select(
        *[F.col("row").getField(c).alias(c) for c in own], "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page's address."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, sf_dir, "pages").select("page_id", "url"), rules).drop("url")
