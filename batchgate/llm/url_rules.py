"""URL filtering by curated rules, and by association rules mined from what they decide.

Curated rules allow or block a host with its subdomains, below a path; the longest
one that fits decides.  Their verdicts are the labels from which FP-growth mines
combinations of URL tokens that mostly go with one verdict.  Confidence counts all
URLs that hold the tokens, with a verdict or without: one blocked folder doesn't
condemn its host.  Rules that are frequent and confident enough, and say more than
shorter ones, judge the other URLs: an inverted index from one token of each rule
finds the rules to check.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.llm.tables import saved

#: (verdict, host, path) in order of length, shortest first.
RULES = (("block", "net", "/"), ("allow", "org", "/fr/"), ("block", "example.com", "/de/"), ("allow", "example.net", "/en/"))
#: What is decided where neither a rule nor an association speaks.
OTHERWISE = "allow"
#: Tokens and rules of fewer URLs than this part of all, or than FEWEST, aren't used.
SUPPORT, FEWEST = 0.01, 3

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _curated(rules) -> Column:
    """The longest rule that fits host and path, as a struct; null if none does."""
    def fits(host: str, path: str) -> Column:
        return ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)

    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    return F.coalesce(*(F.when(fits(host, path), F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
                        for verdict, host, path in ordered))


def url_query(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^?#]*\?([^#]*)", 1), F.lit(""))


def _tokens() -> Column:
    """Distinct tokens of a URL: every domain suffix, all folders and all parts of the query; numbers count as 0."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(
        F.lit("host:"), F.array_join(F.slice(labels, -n, n), ".")))

    def parts(column: str, by: str) -> Column:
        return F.transform(F.filter(F.split(column, by), lambda p: p != ""), lambda p: F.concat(
            F.lit(f"{column}:"), F.regexp_replace(p, "[0-9]+", "0")))

    return F.array_distinct(F.concat(suffixes, parts("path", "/"), parts("query", "[&;]")))


def _telling_tokens(urls: DataFrame, least: int) -> DataFrame:
    """One row with the `telling` tokens: those of at least `least` URLs, and one only of tokens that always go together.

    There are at most as many as tokens in a URL, on average, divided by the support.
    """
    mark = F.xxhash64("host", "path", "query")
    low, high = (F.shiftright(mark, n).bitwiseAND((1 << 24) - 1) for n in (0, 24))
    return (urls.select(low.alias("low"), high.alias("high"), F.explode("tokens").alias("token"))
            .groupBy("token").agg(F.count("*").alias("n"), F.sum("low").alias("low"), F.sum("high").alias("high"))
            .where(F.col("n") >= least).groupBy("n", "low", "high").agg(F.min("token").alias("token"))
            .agg(F.array_sort(F.collect_list("token")).alias("telling")))


def mine_rules(urls: DataFrame, support: float = SUPPORT, confidence: float = 0.8) -> DataFrame:
    """Rules (tokens, verdict, confidence) from (tokens, verdict), where verdict may be null.

    FP-growth takes a verdict as a token like the others.  A rule stays if no part
    of its tokens leads to the same verdict as surely.
    """
    verdict = F.when(F.col("verdict").isNotNull(), F.array(F.concat(F.lit("verdict:"), "verdict")))
    baskets = urls.select(F.concat("tokens", F.coalesce(verdict, F.array().cast("array<string>"))).alias("items"))
    found = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets).associationRules
    rules = saved(found.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"),
        "confidence"), "url-rules")
    shorter = rules.select(F.col("tokens").alias("part"), F.col("verdict").alias("same"), F.col("confidence").alias("sure"))
    token = F.explode("tokens").alias("token")
    # A part of a rule shares its first token with it, so rules meet by token and not each with each.
    needless = (rules.select("*", token).join(shorter.withColumn("token", F.col("part")[0]), "token")
                .where((F.col("verdict") == F.col("same")) & (F.size("part") < F.size("tokens"))
                       & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("sure") >= F.col("confidence")))
                .select("tokens", "verdict").distinct())
    return rules.join(needless, ["tokens", "verdict"], "left_anti")


def judge_urls(pages: DataFrame, rules=RULES, otherwise: str = OTHERWISE) -> DataFrame:
    """The rows of (page_id, url) with host, path, rule and verdict (allow or block).

    Host and path are empty for a null url or one without "://".  Such pages, and
    those of which no rule knows anything, get the verdict `otherwise`.  Every row,
    repeated or not, gets one result.
    """
    url = F.col("url")
    parts = (pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), url_query(url).alias("query"))
             .withColumn("fits", _curated(rules)).select("page_id", "host", "path", "query", "fits.rule", "fits.verdict")
             .withColumn("tokens", _tokens()))
    total = pages.count()
    support = min(1.0, max(SUPPORT, FEWEST / max(1, total)))
    telling = saved(_telling_tokens(parts, math.ceil(support * total)), "url-tokens")
    parts = parts.join(F.broadcast(telling)).withColumn("tokens", F.array_sort(F.array_intersect("tokens", "telling"))).drop("telling", "query")
    mined = mine_rules(parts.select("tokens", "verdict"), support)
    # URLs with the same tokens are judged once.
    open_sets = parts.where("verdict is null").select("tokens").distinct()
    index = mined.select(F.col("tokens")[0].alias("token"), F.col("tokens").alias("wanted"), F.col("verdict").alias("mined"),
                         "confidence")
    judged = (open_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
              .where(F.size(F.array_except("wanted", "tokens")) == 0)
              .groupBy("tokens").agg(F.max(F.struct("confidence", F.size("wanted"), "mined")).alias("best")))
    by_rule, by_method = parts.where("verdict is not null").drop("tokens"), parts.where("verdict is null").join(judged, "tokens", "left")
    return by_rule.unionByName(by_method.select(
        "page_id", "host", "path", "rule", F.coalesce("best.mined", F.lit(otherwise)).alias("verdict")))
