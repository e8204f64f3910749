"""URL filtering by a sorted sweep over nested rules.

Written with its host reversed, a rule for a host and a path is an interval of keys:
all keys that start with it.  Such intervals nest or are apart.  Urls, once for each of
their parent domains that a rule could name, and the ends of the intervals are sorted
together; running through them, the number of open intervals is the height of the stack
of active rules, and the last rule opened at that height is the one on top.  Ranges of
keys are swept in parallel, each with all rules that reach into it.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordercast.llm.common import count_below, read
from ordercast.session import materialize

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Keys per range, most ranges, and keys drawn for each bound between them.
RANGE_KEYS, MOST_RANGES, DRAWN = 20_000, 4000, 20
#: Parts host and path, so that one host's rules do not cover hosts that start alike.
HOST_END = "\x01"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the path; A-Z lower-cased, empty if absent."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host, up to the query or fragment; empty if absent."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def range_key(labels: Column, path: Column) -> Column:
    """Reversed host and path as bytes; ``labels`` are the host's parts from the top domain down."""
    return F.concat(F.array_join(labels, "."), F.lit(HOST_END), path).cast("binary")


def judge_urls(pages: DataFrame, id_col: str, url_col: str, rules: DataFrame, otherwise: str = "allow"
               ) -> DataFrame:
    """Apply the longest fitting rule to every url.

    ``rules`` has host, path and verdict; a rule fits its host and all hosts below it when
    the url's path starts with the rule's.  Of equally long rules, that with the longer
    host wins, and of verdicts for the same rule, the last in order.  Returns the id, host,
    path, ``rule`` and ``verdict``: where no rule fits, null and ``otherwise``.  Null urls
    and urls without ``://`` have an empty host and path.  Repeated rows give a row each.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    top_down = F.reverse(F.split("host", r"\."))
    rules = materialize(rules.select(
        range_key(top_down, F.col("path")).alias("key"), F.size(top_down).alias("depth"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                 F.concat("host", "path").alias("rule"), "verdict").alias("found")))
    depths = F.array(*[F.lit(r["depth"]) for r in rules.select("depth").distinct().collect()]).cast("array<int>")
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    urls = urls.groupBy("id", "host", "path").agg(F.count("*").alias("copies"))
    probes = materialize(
        urls.withColumn("depth", F.explode_outer(F.filter(depths, lambda d: d <= F.size(top_down))))
        .withColumn("key", range_key(F.slice(top_down, 1, F.coalesce("depth", F.lit(0))), F.col("path")))
        .drop("depth"))
    n = probes.count()
    ranges = min(MOST_RANGES, math.ceil(n / RANGE_KEYS))
    drawn = sorted(bytes(r[0]) for r in probes.select("key").sample(
        min(1.0, ranges * DRAWN / max(n, 1)), seed=1).toLocalIterator()) if ranges > 1 else []
    bounds = [drawn[len(drawn) * i // ranges] for i in range(1, ranges)] if drawn else []
    # A key that fills several ranges occurs as several bounds; its urls are dealt among them.
    low, high = count_below(bounds, F.col("key")), count_below(bounds, F.col("key"), inclusive=True)
    after = F.concat("key", F.lit(b"\xff"))
    inside = probes.select("*", (low + F.pmod(F.xxhash64("id"), high - low + 1)).cast("int").alias("range"),
                           F.lit(1).alias("turn"), F.lit(0).alias("opens"))
    reached = F.sequence(low, count_below(bounds, after, inclusive=True))
    reaching = rules.select("*", after.alias("after"), F.explode(reached).alias("range"))
    opened = reaching.select("key", "found", "range", F.lit(0).alias("turn"), F.lit(1).alias("opens"))
    closed = reaching.select(F.col("after").alias("key"), "range", F.lit(2).alias("turn"), F.lit(-1).alias("opens"))
    sweep = (inside.unionByName(opened, allowMissingColumns=True)
             .unionByName(closed, allowMissingColumns=True))
    so_far = lambda *by: (Window.partitionBy("range", *by).orderBy("key", "turn")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    swept = (sweep.withColumn("height", F.sum("opens").over(so_far()))
             .withColumn("top", F.last(F.when(F.col("turn") == 0, F.col("found")), ignorenulls=True)
                         .over(so_far("height"))).where("turn = 1"))
    best = swept.groupBy("id", "host", "path", "copies").agg(
        F.max(F.when(F.col("height") > 0, F.col("top"))).alias("top"))
    return best.select(
        F.col("id").alias(id_col), "host", "path", F.col("top.rule").alias("rule"),
        F.coalesce("top.verdict", F.lit(otherwise)).alias("verdict"),
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge all page urls by the default rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, root, "pages"), "page_id", "url", rules)
