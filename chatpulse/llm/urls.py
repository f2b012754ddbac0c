"""URL filter: curated host rules first, then association rules mined from labelled URLs.

Spark's FP-growth finds combinations of URL tokens that go with unwanted pages.
Combinations with enough support and confidence become block rules. Each rule
is filed under its rarest token; a URL looks up its own tokens in that index,
and the few rules found there are compared in full.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.sources.sinks import land

#: (verdict, host, path): a rule covers the host, its subdomains, and paths that start with its own.
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.7
#: Fewer labelled URLs than this never make a rule, however small the table.
MIN_URLS = 20

_UNWANTED = "="  # no token looks like this


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Different tokens of a URL: labels of its host from the right, then words of all that follows."""
    labels = F.reverse(F.split(url_host(url), r"\."))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1)
    words = F.regexp_extract_all(F.lower(F.coalesce(rest, F.lit(""))), F.lit(r"[\p{L}\p{N}_-]+"), 0)
    tokens = F.concat(F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
                      F.transform(words, lambda x: F.concat(F.lit("word:"), x)))
    return F.array_distinct(F.filter(tokens, lambda x: x != "host:"))


def curated_rule(host: Column, path: Column, rules=HOST_RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_block_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
                     min_confidence: float = MIN_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """Rules (anchor, items, confidence) from rows (url, unwanted boolean), and rows (token, item).

    An item stands for all tokens that occur in the same labelled URLs; any of
    them will do for a rule. Rows with a null url or label are left out.
    ``anchor`` is the rarest of the rule's items.

    Only what can't change a verdict stays out of the mining: tokens of too few
    unwanted URLs for any rule, and tokens that make a rule alone, since longer
    rules with them fit no further URL.
    """
    rows = labelled.where("url IS NOT NULL AND unwanted IS NOT NULL")
    urls = land(rows.select(F.monotonically_increasing_id().alias("row"), url_tokens(F.col("url")).alias("tokens"), "unwanted"),
                "url-tokens")
    least = max(MIN_URLS, math.ceil(min_support * urls.count()))
    words = urls.select("row", "unwanted", F.explode("tokens").alias("token"))
    counts = words.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.count_if("unwanted").alias("bad"),
                                        F.bit_xor(F.xxhash64("row")).alias("rows")).where(F.col("bad") >= least)
    same = Window.partitionBy("n", "bad", "rows")
    tokens = land(counts.select("token", F.min("token").over(same).alias("item"), "n", (F.col("bad") / F.col("n")).alias("confidence")),
                  "url-items")
    items = tokens.where("token = item")
    alone = F.col("confidence") >= min_confidence
    baskets = land(words.join(items.where(~alone), "token").groupBy("row", "unwanted").agg(F.collect_list("item").alias("items")),
                   "url-baskets")
    basket = F.when(F.col("unwanted"), F.array_append("items", F.lit(_UNWANTED))).otherwise(F.col("items"))
    support = (least - 0.5) / max(least, baskets.count())  # rounds up to ``least`` URLs
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets.select(basket.alias("items")))
    mined = model.associationRules.where(F.col("consequent") == F.array(F.lit(_UNWANTED)))
    rules = land(mined.select(F.sort_array("antecedent").alias("items"), "confidence")
                 .unionByName(items.where(alone).select(F.array("item").alias("items"), "confidence")), "url-rules")
    rarest = (rules.select("items", "confidence", F.explode("items").alias("item")).join(items.select("item", "n"), "item")
              .groupBy("items", "confidence").agg(F.min(F.struct("n", "item"))["item"].alias("anchor")))
    return land(rarest, "url-index"), tokens.select("token", "item")


def blocked_urls(urls: DataFrame, rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """The different values of ``url`` that some rule fits."""
    used = tokens.join(rules.select(F.explode("items").alias("item")), "item", "left_semi")
    asked = urls.select("url").distinct().select("url", F.explode(url_tokens(F.col("url"))).alias("token"))
    own = asked.join(F.broadcast(used), "token").groupBy("url").agg(F.collect_set("item").alias("own"))
    hits = own.withColumn("anchor", F.explode("own")).join(rules, "anchor")
    return hits.where(F.size(F.array_except("items", "own")) == 0).select("url").distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=HOST_RULES, key: str = "page_id", url: str = "url") -> DataFrame:
    """Rows (key, host, path, rule, verdict), one for each row of ``pages``.

    A curated rule decides where one fits; ``rule`` names it. Elsewhere
    ``rule`` is null and the mined rules decide. Null and malformed URLs have
    an empty host and path and are allowed, unless a mined rule fits them.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
    rows = rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    rows = rows.withColumn("curated", curated_rule(F.col("host"), F.col("path"), rules))
    blocked = blocked_urls(rows.where("curated IS NULL AND url IS NOT NULL"), *mine_block_rules(labelled))
    judged = rows.join(blocked.withColumn("mined", F.lit("block")), "url", "left")
    return judged.select(F.col("key").alias(key), "host", "path", F.col("curated.rule").alias("rule"),
                         F.coalesce("curated.verdict", "mined", F.lit("allow")).alias("verdict"))
