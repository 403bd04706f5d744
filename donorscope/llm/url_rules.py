"""Allow and block rules for hosts and paths, joined to urls by one sorted sweep.

The labels of a host are reversed, each followed by a dot: ``www.example.net``
becomes ``net.example.www.``. A host and all its subdomains then share a prefix,
and a prefix is an interval of the sorted keys. Rules and urls are cut into the
same slices of the key order, sorted together, and read once: a stack holds the
hosts with rules whose interval is open, since such intervals only nest.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import table

#: Verdict, host and path of each rule of the page filter.
PAGE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
VERDICTS = "page_id long, host string, path string, rule string, verdict string"
#: Sampled urls a slice, to place the borders between slices.
SAMPLES_PER_SLICE = 50


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(frames: Iterable[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    """Judge urls in key order; rules come before the urls they may fit."""
    current, stack = None, []
    for frame in frames:
        found = []
        for part, key, is_url, page, host, path, verdict in frame[
                ["slice", "key", "is_url", "page_id", "host", "path", "verdict"]].itertuples(index=False):
            if part != current:
                current, stack = part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append((len(host) + len(path), len(host), host, path, verdict))
                continue
            fits = [rule for _, rules in stack for rule in rules if path.startswith(rule[3])]
            best = max(fits, default=None)
            found.append((page, host, path, best[2] + best[3] if best else None,
                          best[4] if best else default))
        judged = pd.DataFrame(found, columns=["page_id", "host", "path", "rule", "verdict"])
        yield judged.astype({"page_id": "Int64"})


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give each row of ``pages`` (page_id, url) the verdict of its longest fitting rule.

    ``rules`` has verdict, host and path. A rule fits its host and all
    subdomains when the url's path starts with the rule's path. The rule with
    the longest host and path together wins; of equally long ones that with the
    longer host, and of two verdicts for one rule ``block``. A url that no rule
    fits, that is null or has no ``://``, gets ``default``. Repeated rows are
    judged one by one.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host"))).withColumn(
        "tie", F.xxhash64("page_id", "path"))
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLES_PER_SLICE * slices / max(1, pages.count()))
    sample = sorted((r.key, r.tie) for r in urls.select("key", "tie").sample(share, seed=1).collect())
    borders = sample[::max(1, len(sample) // slices)][1:]

    @F.pandas_udf("int")
    def slice_of(key: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(borders, x) for x in zip(key, tie)], dtype="int32")

    @F.pandas_udf("array<int>")
    def slices_of(key: pd.Series) -> pd.Series:
        # "/" is the character after ".", so it ends the interval of a key.
        return pd.Series([list(range(bisect_left(borders, (k,)), bisect_left(borders, (k[:-1] + "/",)) + 1))
                          for k in key])

    hosts = rules.select("verdict", F.lower("host").alias("host"), "path").dropna()
    marks = hosts.withColumn("key", host_key(F.col("host"))).select(
        F.explode(slices_of("key")).alias("slice"), "key", F.lit(False).alias("is_url"),
        F.lit(None).cast("long").alias("page_id"), "host", "path", "verdict")
    items = urls.select(slice_of("key", "tie").alias("slice"), "key", F.lit(True).alias("is_url"),
                        "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    return (items.unionByName(marks).repartitionByRange(slices, "slice")
            .sortWithinPartitions("slice", "key", "is_url")
            .mapInPandas(lambda frames: sweep(frames, default), VERDICTS))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page of a folder by the rules of the page filter."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(table(spark, data_dir, "pages"), rules)
