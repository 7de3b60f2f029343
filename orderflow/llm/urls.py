"""Judge URLs by host and path prefix rules with one sorted sweep.

A rule holds for its host, all subdomains, and paths that start with its own. With
the host's labels reversed, a rule is a key and everything it covers begins with
that key: an interval of the sorted keys. Intervals of prefixes nest, so a sweep
over rule starts and ends keeps a stack of open rules, the innermost on top. URLs
are merged into that order, once for each parent domain that has a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.ranking import fill_forward

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path; both are empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substr(url, at + 3)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _key(host: Column, path: Column) -> Column:
    """Sorts by the reversed host labels, then by the path."""
    return F.encode(F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit("\u0001"), path), "UTF-8")


def rule_segments(rules: DataFrame) -> DataFrame:
    """Cut the sorted keys at rule starts and ends: from each cut on, ``top`` is the
    innermost rule that holds, its ``rule`` null where none does.

    The number of open rules is a running sum; after a rule ends, the top of the stack
    is the last one that opened at the remaining depth. Rules are handled per
    top-level domain."""
    host = F.translate(F.col("host"), _UPPER, _LOWER)
    rule = F.struct(F.concat(host, "path").alias("rule"), F.col("verdict"))
    starts = (
        rules.where(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
        .groupBy(host.alias("host"), "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.substring_index("host", ".", -1).alias("top_domain"), _key(F.col("host"), F.col("path")).alias("key"), rule.alias("own"))
    )
    beyond = F.concat("key", F.lit(b"\xff"))  # no UTF-8 text has this byte
    events = starts.withColumn("step", F.lit(1)).unionByName(starts.withColumn("key", beyond).withColumn("step", F.lit(-1)))
    order = Window.partitionBy("top_domain").orderBy("key")
    opened = events.withColumn("depth", F.sum("step").over(order)).withColumn("own", F.when(F.col("step") == 1, F.col("own")))
    level = Window.partitionBy("top_domain", "depth").orderBy("key")
    none = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    top = F.when(F.col("depth") > 0, F.last("own", ignorenulls=True).over(level)).otherwise(none)
    return opened.select("key", top.alias("top"))


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict``; the longest rule that fits a URL
    decides, ``default`` where none does. Of equal rules the greatest verdict counts
    (``block`` over ``allow``); rules with a null are left out. Input columns with the
    new names are replaced.
    """
    host, path = split_url(F.col(url))
    pages = df.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url])
    pages = pages.withColumn("_host", host).withColumn("_path", path)
    labels = F.split("_host", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat_ws(".", F.slice(labels, -n, n))
    )
    with_rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("parent")).distinct()
    looked_up = (
        pages.select("_host", "_path").distinct()
        .select("*", F.explode(parents).alias("parent"))
        .join(with_rules, "parent", "left_semi")
        .select("_host", "_path", _key(F.col("parent"), F.col("_path")).alias("key"), F.lit(1).alias("is_url"))
    )
    swept = fill_forward(
        looked_up.unionByName(rule_segments(rules).withColumn("is_url", F.lit(0)), allowMissingColumns=True),
        [F.asc("key"), F.asc("is_url")], "top", "held",
    )
    longest = F.max(F.when(F.col("held.rule").isNotNull(), F.struct(F.length("held.rule").alias("length"), "held")))
    best = swept.where("is_url = 1").groupBy("_host", "_path").agg(longest.alias("best"))
    return pages.join(best, ["_host", "_path"], "left").select(
        *[c for c in pages.columns if c not in ("_host", "_path")],
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("best.held.rule").alias("rule"),
        F.coalesce("best.held.verdict", F.lit(default)).alias("verdict"),
    )
