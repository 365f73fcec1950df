"""Allow and block rules for urls, matched by a sort-merge range join.

A rule names a host and the beginning of a path, and fits the host with all its subdomains.
Written with its labels reversed, a host followed by a path is one canonical key. Every url
gives a key for each domain that it lies in, and the keys that a rule fits are exactly those
that begin with the rule's key: an interval of the sorted keys. Urls and rules are sorted
together, and a sweep keeps the rules whose intervals are open on a stack, innermost on top.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.staging import stage

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
DEFAULT_VERDICT = "allow"

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _reversed_host(labels: Column) -> Column:
    return F.array_join(F.reverse(labels), ".")


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (part, key, url, rule, verdict) sorted by part and key with rules first, the
    innermost rule of every url's key."""
    stack, part = [], None
    for batch in batches:
        urls, rules, verdicts = [], [], []
        for own, key, url, rule, verdict in zip(*(c.to_pylist() for c in batch.columns)):
            if own != part:
                stack, part = [], own
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                stack.append((key, rule, verdict))
            elif stack:
                urls.append(url)
                rules.append(stack[-1][1])
                verdicts.append(stack[-1][2])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in (urls, rules, verdicts)],
                                         ["url", "rule", "verdict"])


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of every distinct url that a rule fits; the longest rule wins.

    ``rules`` has (verdict, host, path). Of equally long rules the one with the longer host
    wins, then ``block`` over ``allow``. Rules with a null in them fit nothing.
    """
    labels = F.split(url_host(F.col("url")), r"\.")
    keys = (urls.select("url").where("url is not null").distinct()
            .select("url", labels.alias("labels"), url_path(F.col("url")).alias("path"))
            .select("url", "labels", "path", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("from"))
            .select(F.concat(_reversed_host(F.slice("labels", F.col("from"), F.size("labels"))), "path").alias("key"),
                    "url", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")))
    host = F.translate("host", _UPPER, _LOWER)
    ruled = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat(_reversed_host(F.split(host, r"\.")), "path").alias("key"), F.lit(None).cast("string").alias("url"),
        F.concat(host, "path").alias("rule"), "verdict").distinct()
    parted = stage(keys.unionByName(ruled).repartitionByRange("key", "url")
                   .select(F.spark_partition_id().alias("part"), "*"), "url_keys")

    # Rules that are open where a part begins are the prefixes of its first key.
    firsts = parted.groupBy("part").agg(F.min("key").alias("first"))
    prefixes = firsts.select("part", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("first")), lambda n: F.substring("first", F.lit(1), n))).alias("key"))
    opened = prefixes.join(ruled, "key").select("part", "key", "url", "rule", "verdict")
    found = (parted.unionByName(opened).repartition("part")
             .sortWithinPartitions("part", "key", F.col("url").isNotNull(), "verdict")
             .mapInArrow(_sweep, "url string, rule string, verdict string"))
    hosts = F.length(F.substring_index("rule", "/", 1))
    return (found.groupBy("url").agg(F.max(F.struct(F.length("rule").alias("size"), hosts.alias("host"),
                                                    "verdict", "rule")).alias("best"))
            .select("url", "best.rule", "best.verdict"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",),
               default: str = DEFAULT_VERDICT) -> DataFrame:
    """The ``keep`` columns of every row with ``host``, ``path``, ``rule`` and ``verdict``.

    A null url, or one without ``://``, has an empty host and path and fits no rule; then
    ``rule`` is null and the verdict is ``default``. Repeated urls are judged once and every
    row gets the verdict.
    """
    keep = tuple(c for c in keep if c not in ("host", "path", "rule", "verdict"))
    rows = pages.select(*keep, F.col(url).alias("_url"))
    found = match_rules(rows.select(F.col("_url").alias("url")), rules).select(
        F.col("url").alias("_found"), "rule", F.col("verdict").alias("_verdict"))
    return (rows.join(found, F.col("_url") == F.col("_found"), "left")
            .select(*keep, url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"), "rule",
                    F.coalesce("_verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    pages = spark.read.schema("page_id long, url string, html string").parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(RULES, "verdict string, host string, path string"))
