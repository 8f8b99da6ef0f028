"""Judging each captured URL by a block list as that list stood when the URL was fetched.

A list is a log of dated entries. Each entry holds until the next one for the same pattern, which
makes it an interval of time. A capture is joined, by equality, to the patterns that could cover it,
and then to the one interval of each that holds its fetch time. Only built-in expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.llm.frames import salt, temp_column_name
from coverbook.operators.joins import broadcast_if_small
from coverbook.operators.reuse import write_and_reread
from coverbook.operators.timeline import as_of_join

ACTIONS = ("block", "allow", "remove")
"""What an entry can do to its pattern. Of entries at one instant, the first named here wins."""

# Scheme, user and port are optional. The groups are the host and the path.
_URL_REGEX = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_REGEX, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_REGEX, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn entries (``pattern``, ``action``, ``effective_at``) into the times at which they hold.

    A pattern is a domain, which covers its subdomains, and optionally a path, which covers the
    paths below it. The result has ``pattern`` in a normal form, its numbers of ``labels`` and
    ``segments``, ``action``, ``valid_from``, and ``valid_to``, which is left out and is null while
    the entry holds. A ``remove`` only ends an interval. Entries without a host, a time or a known
    action are ignored, and repeated ones count once.
    """
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    known = F.array(*map(F.lit, ACTIONS))
    parsed = entries.select(
        _build_pattern(labels, segments).alias("pattern"),
        F.size(labels).alias("labels"),
        F.size(segments).alias("segments"),
        F.array_position(known, F.lower(F.trim("action")))
        .cast("int")
        .alias("precedence"),
        F.col("effective_at").alias("valid_from"),
        F.to_date("effective_at").alias("day"),
    )
    changes = (
        parsed.where(
            (F.col("labels") > 0) & (F.col("precedence") > 0) & F.col("day").isNotNull()
        )
        .groupBy("pattern", "labels", "segments", "day", "valid_from")
        .agg(F.element_at(known, F.min("precedence")).alias("action"))
    )
    # The next change is sought within the day and then among days, so that no window spans all the
    # entries of a pattern that changes very often.
    openings = changes.groupBy("pattern", "day").agg(
        F.min("valid_from").alias("opening")
    )
    by_day = Window.partitionBy("pattern").orderBy("day")
    next_days = openings.select(
        "pattern", "day", F.lead("opening").over(by_day).alias("next_day")
    )
    in_day = Window.partitionBy("pattern", "day").orderBy("valid_from")
    return (
        changes.join(next_days, ["pattern", "day"])
        .withColumn(
            "valid_to", F.coalesce(F.lead("valid_from").over(in_day), "next_day")
        )
        .where(F.col("action") != "remove")
        .select("pattern", "labels", "segments", "action", "valid_from", "valid_to")
    )


def _match_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Give each ``fetch`` the listed patterns that cover its URL, at whatever time."""
    most_labels, most_segments = intervals.agg(
        F.max("labels"), F.max("segments")
    ).first()
    url = F.col("fetch.url")
    parts = fetches.select(
        "fetch", _host_labels(url).alias("host"), _path_segments(url).alias("path")
    )
    suffixes = F.sequence(F.lit(1), F.least(F.size("host"), F.lit(most_labels or 1)))
    prefixes = F.sequence(F.lit(0), F.least(F.size("path"), F.lit(most_segments or 0)))
    pattern = _build_pattern(
        F.slice("host", -F.col("suffix"), "suffix"), F.slice("path", 1, "prefix")
    )
    return (
        parts.where(F.size("host") > 0)
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(prefixes))
        .select("fetch", pattern.alias("pattern"))
        .join(
            broadcast_if_small(intervals.select("pattern").distinct()),
            "pattern",
            "left_semi",
        )
    )


def _join_active_intervals(covered: DataFrame, intervals: DataFrame) -> DataFrame:
    """Give each fetch, as ``entry``, the interval of each of its patterns that holds its time.

    One as-of join over days finds what was in force when a day began. Another, within the day and
    under a salt, takes it from there, so no fetch is ever paired with a pattern's whole history.
    """
    placed = covered.withColumns(
        {"day": F.to_date("fetch.at"), "salt": salt(covered, "fetch")}
    )
    cells = placed.select("pattern", "day", "salt").dropna().distinct()
    entry = F.struct(
        "labels", "segments", "pattern", "valid_from", "valid_to", "action"
    )
    starting = intervals.select(
        "pattern", F.to_date("valid_from").alias("day"), entry.alias("entry")
    )
    overnight = starting.groupBy("pattern", F.date_add("day", 1).alias("day")).agg(
        F.max("entry").alias("entry")
    )
    carried = as_of_join(
        cells.drop("salt").distinct(), overnight, key="pattern", period="day"
    )
    of_day = cells.join(starting.unionByName(carried.dropna()), ["pattern", "day"])

    cell = F.struct("pattern", "day", "salt").alias("cell")
    latest = as_of_join(
        placed.select(cell, "fetch.at", "fetch"),
        of_day.select(cell, F.col("entry.valid_from").alias("at"), "entry"),
        key="cell",
        period="at",
    )
    has_ended = (F.col("entry.valid_to") <= F.col("at")).eqNullSafe(True)
    return latest.where(F.col("entry").isNotNull() & ~has_ended)


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    fetched_at: str = "fetched_at",
) -> DataFrame:
    """Add ``blocked``, and the deciding entry's ``rule``, ``rule_action`` and ``rule_since``.

    Of the entries that cover a URL at its fetch time, the one with the longest domain decides, then
    the one with the longest path, so an ``allow`` can exempt part of a blocked site. Hosts match in
    any case and paths exactly; scheme, user, port, query and fragment play no part. Both tables
    must use the same kind of timestamp.

    A capture that no entry covers, or that lacks a host or a time, is not blocked and has no rule.
    All rows and other columns stay, and columns of these four names are replaced.
    """
    intervals = write_and_reread(build_validity_intervals(entries))
    fetch = F.struct(F.col(url).alias("url"), F.col(fetched_at).alias("at"))
    fetches = captures.select(fetch.alias("fetch")).distinct()
    covered = write_and_reread(_match_patterns(fetches, intervals))
    key, rule = temp_column_name(), temp_column_name()
    deciding = (
        _join_active_intervals(covered, intervals).groupBy("fetch").agg(F.max("entry"))
    )
    verdicts = broadcast_if_small(write_and_reread(deciding.toDF(key, rule)))
    judged = captures.withColumn(key, fetch).join(verdicts, key, "left")
    return judged.withColumns(
        {
            "blocked": F.col(rule)["action"].eqNullSafe("block"),
            "rule": F.col(rule)["pattern"],
            "rule_action": F.col(rule)["action"],
            "rule_since": F.col(rule)["valid_from"],
        }
    ).drop(key, rule)
