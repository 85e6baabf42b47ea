"""Judges urls by listed rules, and by association rules mined from labels.

A listed rule names a host, which stands for its subdomains too, and the start
of a path. Where none fits, mined rules decide: Spark's FP-growth finds sets of
url tokens (parts of the host, segments of the path) that often come with bad
pages, and keeps those with enough support and confidence. An inverted index
from token to rules then finds the rules whose tokens a url has.

Everything here is DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from ..sources.tables import read_table
from .tables import join_checked

#: (host, path, verdict)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: So many bad pages make a rule, however many others there are.
MIN_PAGES = 20
MIN_CONFIDENCE = 0.6
BAD = "bad page"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits as ``(size, rule, verdict)``, or null."""
    fits = [F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                   F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in rules]
    return F.array_max(F.array(*fits))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct parts of the host and segments of the path, marked as such."""
    parts = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path "), x))
    return F.array_distinct(F.filter(F.concat(parts, segments), lambda x: F.length(x) > 5))


def tokens_alike(rows: DataFrame, min_bad: int) -> DataFrame:
    """``(token, alike)`` of the tokens on at least ``min_bad`` bad pages: ``alike``
    lists the tokens that are on just the same pages, itself included."""
    # Sums of hashes of token sets are equal only for tokens in the same sets.
    low, high = F.xxhash64("tokens").bitwiseAND(F.lit(0x7FFFFFFF)), F.shiftrightunsigned(F.xxhash64("tokens"), 33)
    return (rows.select("bad", low.alias("low"), high.alias("high"), F.explode("tokens").alias("token"))
            .groupBy("token").agg(F.count_if("bad").alias("n_bad"), F.count(F.lit(1)).alias("n"), F.sum("low").alias("low"), F.sum("high").alias("high"))
            .where(F.col("n_bad") >= min_bad)
            .groupBy("n_bad", "n", "low", "high").agg(F.array_sort(F.collect_list("token")).alias("alike"))
            .select(F.explode("alike").alias("token"), "alike"))


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(tokens, alike, confidence, support)`` of token sets that tell bad pages
    and stand on ``min_pages`` of them, or on all pages if there are fewer.

    Tokens that are always on the same pages count as one, or each of their subsets
    would be a rule: ``tokens`` names the first of them, ``alike`` lists all.
    ``labelled`` has ``tokens`` and the boolean ``bad``; null counts as good.
    """
    # Numbers of rows stay the same once they are stored.
    rows = checkpointed(labelled.select(F.monotonically_increasing_id().alias("row"), "tokens", F.coalesce("bad", F.lit(False)).alias("bad")))
    total = max(rows.count(), 1)
    groups = join_checked(rows.select("row", "bad", F.explode("tokens").alias("token")), tokens_alike(rows, min(min_pages, total)), "token", "inner")
    items = checkpointed(groups.groupBy("row", "bad").agg(F.collect_set("alike").alias("items"))
                         .select(F.when(F.col("bad"), F.array_append("items", F.array(F.lit(BAD)))).otherwise(F.col("items")).alias("items")))
    n = max(items.count(), 1)
    # FP-growth rounds the share up to whole pages.
    model = FPGrowth(itemsCol="items", minSupport=min((min(min_pages, total) - 0.5) / n, 1.0), minConfidence=min_confidence).fit(items)
    return (model.associationRules.where(F.col("consequent") == F.array(F.array(F.lit(BAD))))
            .select(F.transform("antecedent", lambda x: x[0]).alias("tokens"), F.col("antecedent").alias("alike"), "confidence",
                    (F.col("support") * n / total).alias("support")))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, confidence)`` of the urls that have a token of each group of a
    mined rule, with the greatest confidence of such a rule."""
    index = (rules.select(F.xxhash64("tokens").alias("rule_id"), "confidence", F.size("tokens").alias("n"), F.posexplode("alike").alias("part", "alike"))
             .select("rule_id", "confidence", "n", "part", F.explode("alike").alias("token")))
    tokens = urls.distinct().select("host", "path", F.explode(url_tokens(F.col("host"), F.col("path"))).alias("token"))
    return (join_checked(tokens, index, "token", "inner")
            .groupBy("host", "path", "rule_id", "n", "confidence").agg(F.size(F.collect_set("part")).alias("found"))
            .where("found = n").groupBy("host", "path").agg(F.max("confidence").alias("confidence")))


def document_number(url: Column) -> Column:
    """The number at the end of a url's path, which names the document shown; or null."""
    return F.regexp_extract(url_parts(url)[1], r"/([0-9]+)/?$", 1).try_cast("long")


def judge_urls(pages: DataFrame, labels: DataFrame, rules=RULES, shown: Column | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``confidence``.

    ``rule`` is the longest listed rule that fits, or null; then the verdict is
    block if a mined rule matches (``confidence`` says how surely) and allow
    otherwise. ``labels`` rate documents: one of low quality or toxic makes a bad
    page. ``shown`` is the id of the document that a page shows; without it,
    pages and documents have the same ids. A null url has an empty host
    and path. Columns of the added names are replaced.
    """
    host, path = url_parts(F.col("url"))
    shown = F.col("page_id") if shown is None else shown
    parts = pages.drop("host", "path", "rule", "verdict", "confidence", "_fit", "_shown").withColumn("host", host).withColumn("path", path)
    bad = labels.groupBy(F.col("doc_id").alias("_shown")).agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    # A document's own number tells nothing of other pages.
    number = F.concat(F.lit("path "), F.coalesce(shown.cast("string"), F.lit("")))
    tokens = F.array_remove(url_tokens(F.col("host"), F.col("path")), number)
    labelled = parts.select(shown.alias("_shown"), tokens.alias("tokens")).join(bad, "_shown")
    matched = matched_rules(parts.select("host", "path"), mine_rules(labelled))
    return (parts.join(matched, ["host", "path"], "left")
            .withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
            .withColumn("rule", F.col("_fit.rule"))
            .withColumn("verdict", F.coalesce("_fit.verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")))
            .drop("_fit"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return (judge_urls(pages, read_table(spark, tables_dir, "labels"), shown=document_number(F.col("url")))
            .select("page_id", "host", "path", "rule", "verdict", "confidence"))
