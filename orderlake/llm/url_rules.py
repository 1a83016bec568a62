"""Allow and block rules for web addresses, matched by a sort-merge range join."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import ascii_lower

#: Ends each host label in a key; sorts before any character of a host.
END = "\x01"
#: Sorts after any other character.
LAST = "\U0010ffff"
#: Keys looked at for each range border.
SAMPLES = 32
BORDER_CHARS = 200


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a url; both empty for null or a text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (ascii_lower(F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))),
            F.coalesce(F.regexp_extract(url, pattern, 2), F.lit("")))


def host_key(host: str) -> str:
    """Labels from the top-level domain down, so that a domain is a prefix of its subdomains."""
    return END.join(reversed(host.split("."))) + END


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """The longest rule that fits each page's url, and its verdict.

    ``pages`` needs ``page_id`` and ``url``. A rule is (host, path, verdict); it
    fits its host and all subdomains if the url's path starts with the rule's.
    Without a fitting rule the verdict is ``default``; of two equal rules that
    differ in verdict, ``block`` holds.

    Keys with reversed host labels turn each rule's host into an interval that
    holds the urls it can fit. Range borders are drawn from a sample of the
    keys, of SAMPLES per partition; keys end in a hash of the page's id, so one
    busy host or even one repeated url is divided like any other range. A rule
    goes to every range that its interval touches. Each range is then swept in key
    order with a stack of the rules whose intervals are open.

    Returns page_id, host, path, rule (host and path; null if none fits) and
    verdict, one row per input row.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    labels = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), END), F.lit(END))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "key", F.concat(labels, "path", F.lit(END), F.hex(F.xxhash64("page_id"))))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sample = sorted(r[0] for r in urls.select(F.substring("key", 1, BORDER_CHARS).alias("k"), F.xxhash64("key").alias("h"))
                    .orderBy("h").limit(ranges * SAMPLES).select("k").collect())
    borders = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: bisect_right(borders, k)).astype("int32")

    opened = []
    for rule_host, rule_path, verdict in rules:
        key = host_key(rule_host.lower())
        opened += [(part, key, rule_host.lower(), rule_path, verdict)
                   for part in range(bisect_right(borders, key), bisect_right(borders, key + LAST) + 1)]
    marks = spark.createDataFrame(opened, "part int, key string, host string, path string, verdict string")
    events = (urls.withColumn("part", range_of("key")).withColumn("verdict", F.lit(None).cast("string"))
              .unionByName(marks.withColumn("page_id", F.lit(None).cast("long"))))
    return (events.repartition(ranges, "part").sortWithinPartitions("part", "key", F.col("verdict").isNull())
            .mapInPandas(lambda frames: _sweep(frames, default), "page_id long, host string, path string, rule string, verdict string"))


def _sweep(frames: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    part, stack = None, []  # of (key, host, {path: verdict})
    for frame in frames:
        out = []
        for at, key, page, host, path, verdict in zip(*(frame[c] for c in ("part", "key", "page_id", "host", "path", "verdict")), strict=True):
            if at != part:
                part, stack = at, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is None:
                out.append((page, host, path, *_longest(stack, path, default)))
            elif stack and stack[-1][0] == key:
                if stack[-1][2].get(path) != "block":
                    stack[-1][2][path] = verdict
            else:
                stack.append((key, host, {path: verdict}))
        found = pd.DataFrame(out, columns=["page_id", "host", "path", "rule", "verdict"])
        yield found.astype({"page_id": "int64"})


def _longest(stack: list, path: str, default: str) -> tuple[str | None, str]:
    best, verdict, length = None, default, -1
    for _, host, paths in stack:
        for size in sorted({len(p) for p in paths}, reverse=True):
            if size <= len(path) and path[:size] in paths:
                if len(host) + size >= length:
                    best, verdict, length = host + path[:size], paths[path[:size]], len(host) + size
                break
    return best, verdict
