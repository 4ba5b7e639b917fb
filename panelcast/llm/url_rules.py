"""Judge URLs by block and allow rules over hosts and path prefixes.

Every URL is expanded into its host suffixes and path folders; each pair is
looked up among the rules by a short hash prefix, and a hit counts only after
the full digest and the rule's text agree.  The longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SITE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def url_host(url):
    """Host of a URL, A-Z lower-cased; empty without ``://`` or for null."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url):
    """Path of a URL up to ``?`` or ``#``; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host, folder):
    return F.sha2(F.concat(host, folder), 256)


def rule_table(spark: SparkSession, rules) -> DataFrame:
    """Rules ``(host, path, verdict)`` with the digest of host and deepest folder they are looked up by."""
    table = spark.createDataFrame([(h.lower(), p, v) for h, p, v in rules], "rule_host string, rule_path string, rule_verdict string")
    return table.withColumn("digest", _digest(F.col("rule_host"), F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: ``key, host, path, rule, verdict``.

    ``rules`` comes from ``rule_table``; it is joined by its measured size, never forced into a
    broadcast.  A rule fits its host and all subdomains when the path starts with the rule's
    path.  The longest rule text wins, then the longer host.  Pages without a fitting rule, null
    and malformed URLs included, get ``default``.  Rows that repeat a key are judged one by one.
    """
    judged = pages.select(F.col(key).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    # Distinct places first: a host and path that many pages share is expanded and looked up once.
    places = judged.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.split("path", "/")
    folders = F.when(F.size(parts) > 1, F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")))
    ).otherwise(F.array().cast("array<string>"))
    expanded = (
        places.withColumn("suffix", F.explode(suffixes))
        .withColumn("folder", F.explode(F.concat(folders, F.array(F.lit("")))))
        .withColumn("digest", _digest(F.col("suffix"), F.col("folder")))
        .withColumn("short", F.substring("digest", 1, 8))
    )
    looked = rules.withColumn("short", F.substring("digest", 1, 8)).withColumnRenamed("digest", "rule_digest")
    hits = expanded.join(looked, "short").where(
        (F.col("digest") == F.col("rule_digest")) & (F.col("suffix") == F.col("rule_host")) & F.col("path").startswith(F.col("rule_path"))
    )
    rule = F.concat("rule_host", "rule_path")
    best = hits.groupBy("host", "path").agg(
        F.max(F.struct(F.length(rule).alias("n"), F.length("rule_host").alias("h"), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        F.col("page").alias(key), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site rules on every crawled page."""
    return judge_urls(read_table(spark, folder, "pages"), rule_table(spark, SITE_RULES))
