"""Filter page captures by block lists as they stood when each page was fetched.

A list is kept as dated entries: from this day on, a rule is listed, or no longer listed.
Consecutive entries of a rule become intervals in which it was active. A capture is looked up
under its host, every parent domain and every leading part of its path, and an as-of join
keeps the rules that were active at the fetch time; the most specific one decides.

A rule is a host (``example.com``, which covers its subdomains) or a host and the beginning of a
path in whole segments (``example.com/forum``, for exactly that host).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host without user, port and final dot; null if the URL has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:@\s]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def path_segments(url: Column) -> Column:
    """Non-empty segments of the URL's path."""
    path = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//[^/?#]*(/[^?#]*)", 1)
    return F.filter(F.split(path, "/"), lambda part: part != "")


def active_intervals(entries: DataFrame) -> DataFrame:
    """``rule, category, listed_from, listed_until`` from dated entries ``rule, category, listed, changed_at``.

    The end is open (null) while a rule is still listed. Entries without a rule, a time or a
    state are void. Repeated entries change nothing; a removal wins over a listing of the same time.
    """
    rule = F.regexp_replace(F.trim("rule"), r"/+$", "")
    slash = F.locate("/", rule)
    rule = F.when(slash == 0, F.lower(rule)).otherwise(
        F.concat(F.lower(F.substring(rule, F.lit(1), slash - 1)), F.substring(rule, slash, F.length(rule)))
    )
    changes = (
        entries.select(rule.alias("rule"), "category", "listed", "changed_at")
        .where("rule != '' and listed is not null and changed_at is not null")
        .groupBy("rule", "category", "changed_at")
        .agg(F.bool_and("listed").alias("listed"))
    )
    history = Window.partitionBy("rule", "category").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("listed", 1, False).over(history)).where("listed != before")
    return turns.withColumn("listed_until", F.lead("changed_at").over(history)).where("listed").select(
        "rule", "category", F.col("changed_at").alias("listed_from"), "listed_until"
    )


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add ``blocked, rule, category, listed_from`` to every capture, as of its fetch time.

    ``rule`` and the others are those of the longest active rule, the first category of equals.
    Captures without a URL, host or time are not blocked. Each distinct capture is looked
    up once, so a page fetched over and over costs one row; repeated rows all get the result.
    """
    added = ["blocked", "rule", "category", "listed_from"]
    captures = captures.drop(*added)
    intervals = active_intervals(entries)
    deepest = intervals.agg(
        F.coalesce(F.max(F.size(F.split("rule", "/"))), F.lit(1)).alias("segments"),
        F.coalesce(F.max(F.size(F.split(F.split("rule", "/")[0], r"\."))), F.lit(1)).alias("labels"),
    ).first()
    # No key can match that is longer than the longest rule.
    labels = F.slice(F.reverse(F.split("host", r"\.")), 1, deepest["labels"])
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.reverse(F.slice(labels, F.lit(1), n)), "."))
    segments = F.slice(path_segments(F.col(url_col)), 1, deepest["segments"])
    paths = F.transform(segments, lambda _, i: F.concat_ws("/", F.col("host"), F.slice(segments, F.lit(1), i + 1)))
    looked_up = (
        captures.select(url_col, time_col)
        .where(F.col(url_col).isNotNull() & F.col(time_col).isNotNull())
        .distinct()
        .withColumn("host", host_of(F.col(url_col)))
        .where("host is not null")
        .select(url_col, time_col, F.explode(F.concat(domains, paths)).alias("rule"))
    )
    at = F.col(time_col)
    active = looked_up.join(intervals, "rule").where(
        (at >= F.col("listed_from")) & (F.col("listed_until").isNull() | (at < F.col("listed_until")))
    )
    order = F.struct(-F.length("rule"), F.coalesce("category", F.lit("")))
    verdicts = active.groupBy(url_col, time_col).agg(F.min_by(F.struct("rule", "category", "listed_from"), order).alias("_by"))
    return captures.join(verdicts, [url_col, time_col], "left").select(
        *[captures[c] if c not in (url_col, time_col) else F.col(c) for c in captures.columns],
        F.col("_by").isNotNull().alias("blocked"),
        *[F.col(f"_by.{c}").alias(c) for c in added[1:]],
    )
