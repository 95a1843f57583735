"""Judges captured URLs by the filter list entries that were active when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PARTS = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)(?::[0-9]*)?(/[^?#]*)?"

#: A final dot, and a leading ``www.`` unless only a top-level domain follows.
_TRIMMED = r"^www\.(?=[^.]+\.[^.])|\.$"


def url_host(url: Column) -> Column:
    """Lower-cased host of an absolute URL without user, port and leading ``www.``; null if none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _PARTS, 1)), _TRIMMED, "")
    return F.when(host != "", host)


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host, the domains above it, and the host with each
    leading part of the path, such as a.b.org, b.org, org, a.b.org/en and a.b.org/en/news."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(url, _PARTS, 2), "/"), lambda each: each != "")
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/"))))
    return F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def list_pattern(pattern: Column) -> Column:
    """A list pattern in the form of ``url_patterns``: the host as ``url_host`` gives it, and the
    path, whose case counts as in URLs. Null if there is no host."""
    host = url_host(F.concat(F.lit("http://"), pattern))
    steps = F.filter(F.split(F.regexp_extract(pattern, "^[^/]*/(.*)", 1), "/"), lambda each: each != "")
    return F.when(host.isNotNull(), F.concat_ws("/", host, steps))


def active_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals of dated list entries, as pattern, kind, since and until (exclusive,
    null while the entry is still active).

    An entry has a pattern, a kind (``block`` or ``allow``), an action (``add`` or ``remove``) and
    the time ``dated``. It holds from an addition to the next entry with the same pattern and
    kind; of entries with one date, a removal counts last. Entries without a pattern, kind, action
    or date are ignored.
    """
    order = Window.partitionBy("pattern", "kind").orderBy("dated", "action")
    known = entries.select(list_pattern(F.col("pattern")).alias("pattern"), "kind", "action",
                           "dated").dropna().distinct()
    spans = known.withColumn("until", F.lead("dated").over(order))
    return spans.where("action = 'add' and (until is null or until > dated)").select(
        "pattern", "kind", F.col("dated").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Adds to captures the list entry that decided on them at the time of fetching.

    ``captures`` has the columns capture_id, url and fetched_at. Of the entries whose pattern
    covers the URL and that were active at ``fetched_at``, the longest pattern decides; of equal
    ones, ``allow`` wins. Returns capture_id, url, fetched_at, host, blocked, pattern and
    listed_since, one row per input row. A capture without a URL, a host or a time matches nothing
    and is not blocked.

    Every capture joins the lists once per covering pattern. Intervals of one entry never overlap,
    so the as-of condition leaves one row of each at most, and a host with very many captures is
    spread by their URLs and times before matches are compared.
    """
    rows = captures.select("capture_id", "url", "fetched_at")
    keys = rows.select("url", "fetched_at").dropna().distinct().select(
        "url", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    matches = keys.join(active_intervals(entries), "pattern").where(
        "fetched_at >= since and (until is null or fetched_at < until)")
    decisions = matches.groupBy("url", "fetched_at").agg(F.max(F.struct(
        F.char_length("pattern").alias("length"), (F.col("kind") == "allow").alias("allowed"),
        "pattern", "since")).alias("entry"))
    return rows.join(decisions, ["url", "fetched_at"], "left").select(
        "capture_id", "url", "fetched_at", url_host(F.col("url")).alias("host"),
        F.coalesce(~F.col("entry.allowed"), F.lit(False)).alias("blocked"),
        "entry.pattern", F.col("entry.since").alias("listed_since"))
