"""Allow and block rules on URLs, matched by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.sources.tables import read_table

RULE_SCHEMA = "host string, path string, verdict string"

# host, path prefix, verdict
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The text after the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The text after the host up to `?`, `#` or the end."""
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(path, F.lit(""))


def host_suffixes(host: Column, depth: int) -> Column:
    """The host itself and its parent domains, but for those of more than `depth` labels."""
    labels = F.split(host, r"\.", -1)
    return F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - depth + 1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def path_prefixes(path: Column, depth: int) -> Column:
    """The empty prefix and each prefix of the path that ends in one of its first `depth` slashes."""
    parts = F.split(path, "/", depth + 1)
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                       lambda i: F.when(i == 0, F.lit("")).otherwise(
                           F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def expression_digest(host: Column, prefix: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, prefix).cast("binary"), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id",
               url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """Give every URL the verdict of the longest rule that fits it.

    `rules` has host, path and verdict.  A rule fits its host and all subdomains if the
    URL's path starts with the rule's.  Each distinct host and path is expanded into its
    host suffixes times its path prefixes up to a slash, as deep as the deepest rule; each rule is filed under its host
    and its path's last slash.  The two meet on the first eight digits of their digests,
    then the whole digest and the rest of the rule's path are compared.  Of the rules that
    fit, the longest text wins, then the longer host, then `block`.

    Returns one row per page, repeated rows included: page_id, host, path, rule (host and
    path of the winning rule, else NULL) and verdict (`otherwise` where no rule fits).  A
    URL that is NULL or has no `://` has an empty host and path, which no rule fits.
    Rules with a NULL or empty host are ignored; a NULL rule path fits every path.
    Other columns of `pages` are not read.
    """
    places = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"))
    rule_path = F.coalesce(F.col("path"), F.lit(""))
    rule_host = F.translate(F.col("host"), UPPER, LOWER)
    filed = rules.where("host <> ''").select(
        F.concat(rule_host, rule_path).alias("rule"), F.length(rule_host).alias("host_length"),
        rule_path.alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        expression_digest(rule_host, F.regexp_extract(rule_path, r"(?s)\A(.*/)?", 0))
        .alias("rule_digest")).withColumn("short", F.substring("rule_digest", 1, 8))

    # no rule has more labels or slashes than these
    depth = rules.where("host <> ''").agg(F.max(F.size(F.split("host", r"\.", -1))), F.max(F.size(F.split(rule_path, "/", -1)) - 1)).first()
    labels, slashes = (number or 1 for number in depth)
    asked = places.select("host", "path").where("host <> ''").distinct() \
        .withColumn("suffix", F.explode(host_suffixes(F.col("host"), labels))) \
        .withColumn("prefix", F.explode(path_prefixes(F.col("path"), slashes))) \
        .withColumn("digest", expression_digest(F.col("suffix"), F.col("prefix"))) \
        .withColumn("short", F.substring("digest", 1, 8))
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    best = F.max(F.struct(F.length("rule"), "host_length", F.col("rule_verdict") == "block",
                          "rule", "rule_verdict"))
    judged = asked.join(filed, "short").where(fits).groupBy("host", "path").agg(best.alias("best"))
    return places.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the site rules on every crawled page."""
    return judge_urls(read_table(spark, data_dir, "pages"),
                      spark.createDataFrame(SITE_RULES, RULE_SCHEMA))
