"""Allow and block rules for urls: a blocked Bloom filter in front of an exact join.

A rule is a host and the start of a path, and holds for the host's subdomains. So
each url could meet a rule under a few canonical keys: an end of its host with a
start of its path, of the lengths that occur among the rules. A Bloom filter of
all rule keys, in blocks of 512 bits, lets only possible hits into the exact join,
which removes the false ones. The filter has a fixed largest size, so with more
rules more false hits reach the join and the verdicts stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_RULE = 16
MAX_BLOCKS = 1 << 18
_WORDS = 8


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to /, ? or #, A-Z lower-cased; empty without ``://`` or for NULL."""
    return F.translate(
        F.regexp_extract(_after_scheme(url), "^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def url_path(url: str | Column) -> Column:
    """What follows the host up to ? or #; empty without ``://`` or for NULL."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key), F.xxhash64(key, F.lit(1))]


def _bloom_filter(rules: DataFrame):
    """The filter as an array of blocks, built where the rules are; at most 16 MB reach the driver."""
    import numpy as np

    blocks = min(MAX_BLOCKS, rules.count() * BITS_PER_RULE // (64 * _WORDS) + 1)
    place, bits = _hashes(F.concat("host", "path"))
    one = F.lit(1).cast("long")
    # Each of a block's eight words gets one bit per rule, chosen by six bits of the second hash.
    words = [
        F.bit_or(F.call_function("shiftleft", one, F.shiftrightunsigned(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")))
        for i in range(_WORDS)
    ]
    rows = rules.groupBy(F.pmod(place, F.lit(blocks)).alias("block")).agg(*words).toArrow()
    out = np.zeros((blocks, _WORDS), np.uint64)
    columns = [rows.column(i).to_numpy() for i in range(_WORDS + 1)]
    out[columns[0]] = np.stack([c.astype(np.uint64) for c in columns[1:]], 1)
    return out


def _probe(blocks):
    @F.pandas_udf("boolean")
    def may_be_listed(place, bits):
        import numpy as np
        import pandas as pd

        table = blocks.value
        at = table[place.to_numpy() % len(table)]
        bits = bits.to_numpy().astype(np.uint64)
        found = np.ones(len(at), bool)
        for i in range(at.shape[1]):
            found &= (at[:, i] >> ((bits >> np.uint64(6 * i)) & np.uint64(63)) & np.uint64(1)).astype(bool)
        return pd.Series(found)

    return may_be_listed


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """pages with host, path, rule (the longest that fits, as host and path) and verdict.

    rules needs host (lower case), path and verdict. Among the rules that fit a
    url, the longest decides, then the longer host; a url that no rule fits gets
    the default, as do a NULL url, an empty one and one without ``://``. A rule
    given with several verdicts counts as the alphabetically last ("block" before
    "allow"). Rows that repeat a url are judged once. Columns of pages named like
    the added ones are replaced.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    # The rules' shapes: how many labels their hosts have and how long their paths are.
    labels = F.size(F.split("host", r"\."))
    shapes = rules.select(labels.alias("labels"), F.length("path").alias("chars")).distinct().collect()
    blocks = pages.sparkSession.sparkContext.broadcast(_bloom_filter(rules))
    urls = pages.where("url is not null").select("url").distinct()
    urls = urls.select("url", url_host("url").alias("host"), url_path("url").alias("path"))
    keys = F.array(
        *[
            F.when(
                (F.size(F.split("host", r"\.")) >= s.labels) & (F.length("path") >= s.chars) & (F.col("host") != ""),
                F.struct(
                    F.substring_index("host", ".", -s.labels).alias("host"),
                    F.substring("path", 1, s.chars).alias("path"),
                ),
            )
            for s in shapes
        ]
    ) if shapes else F.array().cast("array<struct<host:string,path:string>>")
    possible = urls.select("url", F.explode(keys).alias("key")).where("key is not null").select("url", "key.*")
    possible = possible.where(_probe(blocks)(*_hashes(F.concat("host", "path"))))
    size = F.struct(F.length("host") + F.length("path"), F.length("host"))
    judged = (
        possible.join(rules, ["host", "path"])
        .groupBy("url")
        .agg(F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), size).alias("_by"))
    )
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return (
        pages.select(*[F.col(f"`{c}`") for c in own])
        .join(judged, "url", "left")
        .select(
            *[F.col(f"`{c}`") for c in own],
            url_host("url").alias("host"),
            url_path("url").alias("path"),
            F.col("_by.rule").alias("rule"),
            F.coalesce("_by.verdict", F.lit(default)).alias("verdict"),
        )
    )
