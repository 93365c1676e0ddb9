"""Classify web page captures against the blocklists and allowlists in effect at fetch time.

List entries are converted to validity intervals, and an as-of join finds the active interval for
each rule and fetch time. Days are used only for partitioning: a window partition holds either one
day of a rule or a few rows for each of its days. On days when a rule doesn't change, all its
captures share one lookup, however many a host has. Only native Spark expressions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampType

from tillbook.llm.frames import restore, stash_columns
from tillbook.operators.joins import lookup_join
from tillbook.scratch import checkpoint

# Valid entry actions, in increasing order of precedence when entries conflict.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#]*@)?+)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:@\[\]]++)(?::\d*+)?+(/[^?#\s]*+|(?=[?#]|\s*+$))"
)
_IP_ADDRESS_PATTERN = r"^(?:\[.*|[\d.]++)$"
_TIMEZONE_SUFFIX_PATTERN = r":[\d.]++\s*+[A-Za-z+-]"
_CAPTURE_KEY = ["host", "path", "time"]
_TIMELINE_KEY = ["rule", "list_name"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to the intervals during which each list blocked or allowed each `rule`.

    An entry has a `list_name`, a `pattern`, one of the `ACTIONS` and a `listed_on` time. It applies
    from that time until the list changes the action for the same rule. The rule is the pattern's
    host and path, normalized as in `filter_urls`. Intervals are half-open, [`valid_from`,
    `valid_to`), and `valid_to` is null while the interval is active. Both bounds have the type of
    `listed_on`, except that strings become TIMESTAMP_NTZ. Those timestamps are in UTC, and dates
    mean midnight UTC.

    Duplicates and entries with an invalid pattern, action or time are ignored. Null is a valid
    list name.
    """
    bounds = {
        name: _cast_to_listed_on_type(entries, name)
        for name in ("valid_from", "valid_to")
    }
    return _utc_intervals(entries).withColumns(bounds)


def filter_urls(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Add `verdict`, `keep`, and the deciding entry's `list_name`, `rule` and `valid_from`.

    A rule without a path matches its host and all subdomains. A rule with a path matches that path
    and its subpaths on that exact host. Hosts are case-insensitive and paths are case-sensitive;
    scheme, user, port, query and fragment are ignored. The longest rule active at fetch time takes
    precedence. Ties go to block over allow, then to the list name that sorts last. Times are parsed
    as in `validity_intervals`.

    The verdict is `blocked`, `allowed` or `unlisted`. It is `bad_url` if the URL is null or has no
    host, or otherwise `undated` if the time is null or unparseable. `keep` is true only for allowed
    and unlisted captures. Every input row is returned once, including duplicates. With no entries
    nothing is listed, and with no captures the result is empty.
    """
    intervals = checkpoint(_utc_intervals(entries))
    host, path = _parse_host_and_path(F.col(url_column))
    parsed_df = stash_columns(
        captures, host=host, path=path, time=_to_utc_time(captures, time_column)
    )

    # URL parts beyond the deepest rule can't affect a match, which bounds the work on very long URLs.
    label_count = F.size(F.split(F.substring_index("rule", "/", 1), r"\."))
    max_depths = intervals.agg(
        F.max(label_count), F.max(F.regexp_count("rule", F.lit("/")))
    ).first()
    max_labels = max_depths[0] or 1
    max_segments = max_depths[1] or 0
    parsed_df = parsed_df.withColumn(
        "path", F.substring_index("path", "/", max_segments + 1)
    )

    distinct_captures = checkpoint(parsed_df.select(*_CAPTURE_KEY).distinct()).dropna()
    candidates = distinct_captures.withColumn(
        "rule", F.explode(_candidate_rules(max_labels, max_segments))
    )
    candidates = _with_lookup_time(candidates, intervals)
    best_matches = (
        lookup_join(
            candidates,
            _resolve_active_entries(candidates, intervals),
            ["rule", "moment"],
        )
        .groupBy(*_CAPTURE_KEY)
        .agg(F.max(F.struct(F.length("rule"), "entry", "rule")).alias("decision"))
        .select(*_CAPTURE_KEY, "decision.rule", "decision.entry.*")
    )
    action = F.col("action")
    verdict = (
        F.when(F.isnull("host"), "bad_url")
        .when(F.isnull("time"), "undated")
        .when(action == "block", "blocked")
        .when(action == "allow", "allowed")
        .otherwise("unlisted")
    )
    output_columns = {
        "verdict": verdict,
        "keep": verdict.isin("allowed", "unlisted"),
        "list_name": F.col("list_name"),
        "rule": F.col("rule"),
        "valid_from": _cast_to_listed_on_type(entries, "valid_from"),
    }
    return restore(
        lookup_join(parsed_df, best_matches, _CAPTURE_KEY, "left"),
        captures,
        output_columns,
    )


def _utc_intervals(entries: DataFrame) -> DataFrame:
    """Build the validity intervals with TIMESTAMP_NTZ bounds in UTC."""
    host, path = _parse_host_and_path(F.col("pattern"))
    actions = (
        entries.select(
            F.col("list_name").cast("string"),
            F.concat(host, path).alias("rule"),
            _to_utc_time(entries, "listed_on").alias("valid_from"),
            F.array_position(F.lit(list(ACTIONS)), F.col("action"))
            .cast("int")
            .alias("rank"),
        )
        .filter("rule IS NOT NULL AND valid_from IS NOT NULL AND rank > 0")
        .groupBy(*_TIMELINE_KEY, "valid_from")
        .agg(F.element_at(F.lit(list(ACTIONS)), F.max("rank")).alias("action"))
    )
    changes = _with_previous(actions, "action", F.asc("valid_from")).filter(
        "NOT previous <=> action"
    )
    return (
        _with_previous(changes, "valid_from", F.desc("valid_from"))
        .filter("action != 'remove'")
        .selectExpr("list_name", "rule", "action", "valid_from", "previous AS valid_to")
    )


def _with_previous(df: DataFrame, column: str, order: Column) -> DataFrame:
    """Add `previous`, the lagged value of `column` within each timeline in the given order.

    Only the first and last row of each day share a window partition with other days.
    """
    day = F.col("valid_from").cast("date")
    day_window = Window.partitionBy(*_TIMELINE_KEY, day).orderBy(order)
    previous_value = F.lag(column).over(day_window)
    next_value = F.lead(column).over(day_window)
    inner_day = F.when(previous_value.isNotNull() & next_value.isNotNull(), day)
    df = df.withColumns({"previous": previous_value, "inner_day": inner_day})
    cross_day_window = Window.partitionBy(*_TIMELINE_KEY, "inner_day").orderBy(order)
    return df.withColumn(
        "previous", F.coalesce("previous", F.lag(column).over(cross_day_window))
    )


def _with_lookup_time(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add `day` and the lookup time `moment`, which is midnight if the rule is unchanged all day."""
    intraday_changes = (
        intervals.select(
            "rule", F.explode(F.array("valid_from", "valid_to")).alias("time")
        )
        .filter("time > CAST(date(time) AS TIMESTAMP_NTZ)")
        .selectExpr("rule", "date(time) AS day", "true AS changes")
        .distinct()
    )
    candidates = lookup_join(
        candidates.selectExpr("*", "date(time) AS day"),
        intraday_changes,
        ["rule", "day"],
        "left",
    )
    return candidates.withColumn(
        "moment", F.expr("if(changes, time, CAST(day AS TIMESTAMP_NTZ))")
    )


def _resolve_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Find the highest-precedence active `entry` for each rule and lookup time.

    For each list and rule, one as-of join carries the interval active at midnight into the day. A
    second matches the day's lookup times against that interval and those starting on the same day.
    """
    lookups = checkpoint(candidates.select("rule", "day", "moment").distinct())
    timelines = intervals.select(*_TIMELINE_KEY).distinct()
    days = lookups.select("rule", "day").distinct().join(timelines, "rule")
    entry_expr = "struct(action, list_name, valid_from, valid_to) AS entry"
    starts = intervals.selectExpr(*_TIMELINE_KEY, "date(valid_from) AS day", entry_expr)
    latest_per_day = starts.groupBy(*_TIMELINE_KEY, "day").agg(
        F.expr("max_by(entry, entry.valid_from) entry")
    )
    midnights = days.withColumn("moment", F.col("day").cast("timestamp_ntz"))
    daily_intervals = starts.unionByName(
        _as_of_join(midnights, latest_per_day, _TIMELINE_KEY).drop("moment")
    )
    return (
        _as_of_join(
            lookups.join(days, ["rule", "day"]),
            daily_intervals,
            [*_TIMELINE_KEY, "day"],
        )
        .groupBy("rule", "moment")
        .agg(F.max("entry").alias("entry"))
    )


def _as_of_join(lookups: DataFrame, intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Join each lookup on `keys` to the `entry` active at its `moment`, dropping unmatched rows."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("moment", "is_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        intervals.withColumn("moment", F.col("entry.valid_from"))
        .unionByName(lookups, allowMissingColumns=True)
        .withColumn("is_asked", F.isnull("entry"))
        .withColumn("entry", F.last("entry", ignorenulls=True).over(running_window))
        .filter(
            "is_asked AND entry IS NOT NULL AND (moment < entry.valid_to) IS NOT FALSE"
        )
        .drop("is_asked")
    )


def _candidate_rules(max_labels: int, max_segments: int) -> Column:
    """List the rules that could match `host` and `path`: domain suffixes and host + path prefixes."""
    domain_suffixes = F.expr(
        f"transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n))"
    )
    path_prefixes = F.expr(
        f"transform(sequence(1, {max_segments + 1}), n -> host || substring_index(path, '/', n))"
    )
    return F.array_union(
        path_prefixes,
        F.when(F.col("host").rlike(_IP_ADDRESS_PATTERN), F.array()).otherwise(
            domain_suffixes
        ),
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (null if missing) and the path without repeated or trailing slashes."""
    host, path = (
        F.regexp_extract(url.cast("string"), _URL_PATTERN, group) for group in (1, 2)
    )
    host = F.nullif(F.btrim(F.lower(host), F.lit(".")), F.lit(""))
    return host, F.regexp_replace(path, "/(?=/|$)", "")


def _to_utc_time(df: DataFrame, column: str) -> Column:
    """Convert a date, timestamp or string to UTC TIMESTAMP_NTZ, regardless of session time zone.

    If only the date part of a string can be parsed, that date is used.
    """

    def to_utc_ntz(timestamp: Column) -> Column:
        since_epoch = F.unix_micros(timestamp) * F.expr("INTERVAL '0.000001' SECOND")
        return F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch

    value = F.col(column)
    data_type = df.select(column).schema[0].dataType
    if isinstance(data_type, TimestampType):
        return to_utc_ntz(value)
    naive_time = value.try_cast("timestamp_ntz")
    if not isinstance(data_type, StringType):
        return naive_time
    has_timezone = naive_time.isNotNull() & value.rlike(_TIMEZONE_SUFFIX_PATTERN)
    utc_time = F.when(has_timezone, to_utc_ntz(value.try_cast(TimestampType())))
    return F.coalesce(
        utc_time, naive_time, value.try_cast("date").try_cast("timestamp_ntz")
    )


def _cast_to_listed_on_type(entries: DataFrame, column: str) -> Column:
    """Cast a UTC time column to the type of `listed_on`, if that is a date or zoned timestamp."""
    data_type = entries.select("listed_on").schema[0].dataType
    if isinstance(data_type, TimestampType):
        return F.concat(F.col(column).cast("string"), F.lit("Z")).cast(data_type)
    return (
        F.col(column).cast(data_type)
        if isinstance(data_type, DateType)
        else F.col(column)
    )
