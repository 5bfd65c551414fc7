"""Point-in-time blocklist lookup for captured URLs, using only built-in Spark functions.

The blocklist is a changelog of ``pattern``, ``action``, ``listed_at`` entries. A pattern is a domain with an optional
path, and also matches subdomains and subpaths. An entry's action is ``block``, ``allow`` or ``remove``, and applies
until the next entry for the same pattern. Timestamps are UTC, stored as ``timestamp_ntz``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    to_date,
    transform,
    trim,
)

from feedtide.functions.columns import pushdown_barrier
from feedtide.llm.frames import temp_column_name
from feedtide.storage.scratch import Saved, materialize, save

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
# Matches an optional scheme and userinfo, the host (group 1), an optional port, and the path (group 2).
URL_PARTS = (
    r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^?#]*)"
)

_VERDICT_COLUMNS = ("pattern", "action", "valid_from", "valid_to")
_SCALE_STEP = 16


def validity_intervals(blocklist: DataFrame) -> DataFrame:
    """Return ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive) for each block or allow entry.

    A null ``listed_at`` means no lower bound, and a null ``valid_to`` means still active. Patterns are parsed as URLs.
    Entries with no host or an unknown action are ignored, duplicates are removed, and other columns are dropped.
    Each pattern's history is partitioned by day for sorting, so a very long history is spread over many tasks.
    """
    parsed_df = blocklist.select(
        pushdown_barrier(_parse_url("pattern")).alias("address"), "action", "listed_at"
    )
    host = col("address.host")
    path = col("address.path")
    changes_df = (
        parsed_df.filter((size(host) > 0) & col("action").isin(*ACTIONS))
        .groupBy(
            _format_pattern(host, path).alias("pattern"),
            col("listed_at").alias("valid_from"),
        )
        .agg(
            max_by("action", array_position(lit(list(ACTIONS)), col("action"))).alias(
                "action"
            )
        )
        .withColumn("day", to_date(_or_earliest("valid_from")))
    )
    daily_first_df = changes_df.groupBy("pattern", "day").agg(
        F.min("valid_from").alias("first")
    )
    next_change_df = daily_first_df.select(
        "pattern",
        "day",
        lead("first").over(Window.partitionBy("pattern").orderBy("day")),
    )
    next_same_day_change = lead("valid_from").over(
        Window.partitionBy("pattern", "day").orderBy("valid_from")
    )
    return (
        changes_df.join(
            next_change_df.toDF("pattern", "day", "on_a_later_day"), ["pattern", "day"]
        )
        .select(
            "pattern",
            "action",
            "valid_from",
            coalesce(next_same_day_change, "on_a_later_day").alias("valid_to"),
        )
        .filter(col("action") != "remove")
    )


def with_url_verdicts(captures: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best-matching entry's ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    Among the entries that match ``url`` and were active at ``fetched_at``, the longest domain takes precedence, then
    the longest path. Case, scheme, userinfo, port, query and fragment are ignored. If nothing matches, e.g. for a null
    URL or an empty blocklist, ``blocked`` is false and the other columns are null. A null ``fetched_at`` uses the
    latest blocklist state. All rows are preserved, including duplicates, and existing columns with these names are
    overwritten.
    """
    join_key = struct("url", "fetched_at")
    verdict_col = temp_column_name()
    intervals = materialize(validity_intervals(blocklist), "intervals")
    matches_df = _as_of_join(captures.select(join_key.alias("capture")), intervals)
    best_match_df = matches_df.groupBy("capture").agg(
        max_by(struct(*_VERDICT_COLUMNS), "specificity").alias("entry")
    )
    verdicts_df = materialize(best_match_df, "verdicts").select(
        struct("*").alias(verdict_col)
    )
    entry = col(verdict_col)["entry"]
    return (
        captures.join(verdicts_df, join_key == col(verdict_col)["capture"], "left")
        .withColumns(
            {"blocked": entry["action"].eqNullSafe("block")}
            | {name: entry[name] for name in _VERDICT_COLUMNS}
        )
        .drop(verdict_col)
    )


def _as_of_join(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Run the as-of join as an equi-join on time buckets, to avoid joining a capture to a pattern's full history.

    Each interval is assigned to the one or two buckets it overlaps, using the smallest width that is at least its
    duration. Widths are powers of 16 seconds, so a bucket holds few intervals and a capture probes one per width.
    The blocklist is read from materialized files, so Spark broadcasts it when it is small and otherwise splits
    partitions skewed by a hot host.
    """
    start = _or_earliest("valid_from")
    end = _or_latest("valid_to")
    duration = greatest(_seconds(end) - _seconds(start), lit(1))
    with_width_df = intervals.withColumn(
        "width",
        F.pow(_SCALE_STEP, ceil(log(float(_SCALE_STEP), duration))).cast("long"),
    )
    parsed_pattern = _parse_url("pattern")
    max_depths = {
        part: coalesce(F.max(size(parsed_pattern[part])), lit(0))
        for part in ("host", "path")
    }
    pattern_widths = save(
        with_width_df.select("pattern", "width").distinct(), "widths", **max_depths
    )
    bucketed_df = with_width_df.withColumn(
        "slot", explode(sequence(_time_bucket(start), _time_bucket(end)))
    )

    fetched_at = _or_latest("capture.fetched_at")
    return (
        captures.withColumn("address", pushdown_barrier(_parse_url("capture.url")))
        .select("capture", inline(_candidate_patterns(col("address"), pattern_widths)))
        .join(pattern_widths.rows, "pattern")
        .withColumn("slot", _time_bucket(fetched_at))
        .join(bucketed_df, ["pattern", "width", "slot"])
        .filter(
            (fetched_at >= start)
            & (col("valid_to").isNull() | (fetched_at < col("valid_to")))
        )
    )


def _candidate_patterns(parsed_url: Column, pattern_widths: Saved) -> Column:
    """Generate every pattern matching the URL, with its specificity, up to the blocklist's max host and path depth."""
    host = parsed_url["host"]
    path = parsed_url["path"]

    def depth_range(parts: Column, metric_name: str) -> Column:
        return sequence(
            lit(0), least(size(parts), lit(pattern_widths.figures[metric_name]))
        )

    def build_candidate(host_depth: Column, path_depth: Column) -> Column:
        pattern = _format_pattern(
            F.slice(host, -host_depth, host_depth), F.slice(path, 1, path_depth)
        )
        return struct(
            pattern.alias("pattern"), array(host_depth, path_depth).alias("specificity")
        )

    def expand_path_prefixes(host_depth: Column) -> Column:
        return transform(
            depth_range(path, "path"),
            lambda path_depth: build_candidate(host_depth, path_depth),
        )

    return flatten(
        transform(array_remove(depth_range(host, "host"), 0), expand_path_prefixes)
    )


def _parse_url(url_col: str) -> Column:
    """Parse a URL into lowercase ``host`` labels and ``path`` segments. Both arrays are empty for a null URL."""
    normalized_url = lower(trim(coalesce(url_col, lit(""))))
    host = array_remove(split(regexp_extract(normalized_url, URL_PARTS, 1), r"\."), "")
    path = array_remove(split(regexp_extract(normalized_url, URL_PARTS, 2), "/"), "")
    return struct(host.alias("host"), path.alias("path"))


def _format_pattern(host: Column, path: Column) -> Column:
    return concat_ws("/", array_join(host, "."), path)


def _or_earliest(timestamp_col: str) -> Column:
    return coalesce(timestamp_col, expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"))


def _or_latest(timestamp_col: str) -> Column:
    return coalesce(timestamp_col, expr("TIMESTAMP_NTZ '9999-12-31 23:59:59.999999'"))


def _seconds(timestamp: Column) -> Column:
    return (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("long")


def _time_bucket(timestamp: Column) -> Column:
    return floor(_seconds(timestamp) / col("width"))
