"""Sessionization, state periods, as-of joins and consecutive-day ranges on per-key timelines.

A window partitioned only by key would send all of a hot key's rows to one task. These operators partition by
key and day instead, then merge across days with a window that sees only a row or two per key and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from panelmill.operators.sizing import bounded_task_count
from panelmill.sources.scratch import materialize

SECONDS_PER_DAY = 86_400

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Leave two bits of each 64-bit mask unused so that adding one can't overflow.
_DAYS_PER_BITMASK = 62


def sessionize(
    df: DataFrame,
    key: str,
    epoch_col: str,
    item_col: str,
    gap_seconds: int,
    tasks: int | None = None,
) -> DataFrame:
    """Split each key's rows into sessions wherever consecutive rows are more than ``gap_seconds`` apart.

    ``epoch_col`` holds non-null integer Unix seconds. Returns the key, ``first_second``, ``last_second``,
    ``row_count`` and ``item_count``, the exact number of distinct non-null items. A session may span any
    number of days. ``tasks`` sets the partition count and defaults to ``bounded_task_count(df)``.
    """
    tasks = tasks or bounded_task_count(df)

    # Rows in a time bucket are at most gap_seconds apart, so pre-aggregate per bucket and item before sorting a day.
    # Until then, the input partition ID acts as a salt that spreads a hot key's day across tasks.
    day_expr = f"floor({epoch_col} / {SECONDS_PER_DAY}) AS day"
    with_day = df.selectExpr(
        key, item_col, epoch_col, day_expr, "spark_partition_id() AS input_part"
    )
    salted = with_day.repartition(tasks, key, "day", "input_part")
    buckets = salted.groupBy(
        key,
        item_col,
        "day",
        "input_part",
        expr(f"floor({epoch_col} / {gap_seconds + 1}) AS slot"),
    ).agg(
        expr(f"min({epoch_col}) AS first_second"),
        expr(f"max({epoch_col}) AS last_second"),
        expr("count(*) AS row_count"),
    )
    daily_intervals = _with_merged_intervals(
        buckets.drop("input_part").repartition(tasks, key, "day"),
        f"{key}, day",
        gap_seconds,
    )
    at_day_boundary = f"""run_start - day * {SECONDS_PER_DAY} < {gap_seconds}
        OR (run_start = last_run_start AND (day + 1) * {SECONDS_PER_DAY} - last_run_end <= {gap_seconds})"""

    # Segments away from midnight are complete sessions. The rest keep one row per item, to be counted after merging.
    end_agg = expr("max(last_second) AS last_second")
    row_count_agg = expr("sum(row_count) AS row_count")
    segment_keys = [key, "day", "run_start", "at_midnight"]
    segment_items = (
        daily_intervals.withColumn("at_midnight", expr(at_day_boundary))
        .groupBy(*segment_keys, item_col)
        .agg(end_agg, row_count_agg)
    )
    segments = segment_items.groupBy(
        *segment_keys, expr(f"if(at_midnight, {item_col}, NULL) AS open_item")
    ).agg(end_agg, row_count_agg, expr(f"count({item_col}) AS item_count"))
    segments = materialize(
        segments.drop("day").withColumnRenamed("run_start", "first_second"),
        "session-pieces",
    )

    boundary_segments = segments.filter("at_midnight")
    intervals = boundary_segments.groupBy(key, "first_second").agg(end_agg)
    session_starts = _with_merged_intervals(intervals, key, gap_seconds).select(
        key, "first_second", "run_start"
    )
    by_session = boundary_segments.join(session_starts, [key, "first_second"]).groupBy(
        key, expr("run_start AS first_second")
    )
    merged_sessions = by_session.agg(
        end_agg, row_count_agg, expr("count(DISTINCT open_item) AS item_count")
    )
    return (
        segments.filter("NOT at_midnight")
        .select(merged_sessions.columns)
        .unionByName(merged_sessions)
    )


def build_state_periods(
    changes: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Merge each key's consecutive rows of equal state into periods: key, ``valid_from``, ``valid_to``, state.

    ``changes`` has one row per key and non-null timestamp. Null counts as a state. ``valid_to`` is the start of
    the next period, or null for the key's last period.
    """
    day_window = f"OVER (PARTITION BY {key}, day ORDER BY valid_from)"
    with_day = changes.selectExpr(
        key, state_col, f"{time_col} AS valid_from", f"CAST({time_col} AS date) AS day"
    )
    flagged = with_day.selectExpr(
        "*",
        f"row_number() {day_window} = 1 AS opens_day",
        f"{state_col} <=> lag({state_col}) {day_window} AS unchanged",
    )
    segments = flagged.filter("opens_day OR NOT unchanged").selectExpr(
        "*", f"lead(valid_from) {day_window} AS valid_to"
    )

    # Only a day's first segment can continue a period, and only its last segment has no end time.
    at_day_boundary = expr("opens_day OR valid_to IS NULL")
    key_window = f"PARTITION BY {key} ORDER BY valid_from"
    boundary_segments = segments.filter(at_day_boundary).selectExpr(
        key,
        state_col,
        "valid_from",
        f"coalesce(valid_to, lead(valid_from) OVER ({key_window})) AS valid_to",
        f"opens_day AND row_number() OVER ({key_window}) > 1 AND {state_col} <=> lag({state_col}) OVER ({key_window}) AS continues",
    )
    with_period_id = boundary_segments.selectExpr(
        "*",
        f"count_if(NOT continues) OVER ({key_window} {_CUMULATIVE_FRAME}) AS period",
    )
    merged_periods = with_period_id.groupBy(key, "period", state_col).agg(
        expr("min(valid_from) AS valid_from"),
        expr("max_by(valid_to, valid_from) AS valid_to"),
    )
    columns = [key, "valid_from", "valid_to", state_col]
    return (
        segments.filter(~at_day_boundary)
        .select(columns)
        .unionByName(merged_periods.select(columns))
    )


def asof_join_next_event(
    starts: DataFrame, events: DataFrame, keys: Sequence[str], start: str, event: str
) -> DataFrame:
    """Forward as-of join each distinct key and ``start`` time to the key's earliest ``event`` time at or after it.

    The event is null if there is no match. Null keys and times are ignored. Starts and events are sorted into one
    timeline, so the cost scales with the sum of their row counts rather than the product.
    """
    timeline = (
        starts.selectExpr(*keys, f"{start} AS instant", "true AS is_start")
        .unionByName(
            events.selectExpr(*keys, f"{event} AS instant", "false AS is_start")
        )
        .filter("instant IS NOT NULL")
        .selectExpr("*", "CAST(instant AS date) AS day")
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    first_event_agg = expr("min(instant) FILTER (WHERE NOT is_start) AS first_event")
    daily_first_events = timeline.groupBy(*keys, "day").agg(first_event_agg)
    later_day_events = daily_first_events.selectExpr(
        *keys,
        "day",
        f"min(first_event) OVER ({partition_clause} ORDER BY day DESC {_PRECEDING_ROWS_FRAME}) AS on_later_day",
    )
    timestamps = timeline.groupBy(*keys, "day", "instant").agg(
        first_event_agg, expr("any(is_start) AS is_start")
    )
    same_day_events = timestamps.selectExpr(
        "*",
        f"min(first_event) OVER ({partition_clause}, day ORDER BY instant DESC {_CUMULATIVE_FRAME}) AS on_same_day",
    )
    joined = same_day_events.filter("is_start").join(later_day_events, [*keys, "day"])
    return joined.selectExpr(
        *keys, f"instant AS {start}", f"coalesce(on_same_day, on_later_day) AS {event}"
    )


def find_consecutive_day_ranges(df: DataFrame, key: str, day: str) -> DataFrame:
    """Group each key's distinct non-null dates into ranges of consecutive days: key, ``first_day``, ``days``.

    Dates are packed into bitmasks, which deduplicates them and reduces the rows of a regularly active key about
    fifty-fold. Ranges are split at bitmask boundaries, so two ranges may be adjacent.
    """
    epoch_day = f"unix_date({day})"
    mask_origin = expr(
        f"{epoch_day} - pmod({epoch_day}, {_DAYS_PER_BITMASK}) AS origin"
    )
    by_mask = df.filter(isnotnull(day)).groupBy(key, mask_origin)
    bitmasks = by_mask.agg(
        expr(f"bit_or(shiftleft(1L, pmod({epoch_day}, {_DAYS_PER_BITMASK}))) AS bits")
    )
    bit_positions = bitmasks.selectExpr(
        "*", f"explode(sequence(0, {_DAYS_PER_BITMASK - 1})) AS place"
    )
    shifted_bits = "shiftright(bits, place)"
    return bit_positions.filter(
        "getbit(bits & ~shiftleft(bits, 1), place) = 1"
    ).selectExpr(
        key,
        "date_from_unix_date(origin + place) AS first_day",
        f"bit_count({shifted_bits} & ~({shifted_bits} + 1)) AS days",
    )


def _with_merged_intervals(
    intervals: DataFrame, partition_by: str, gap_seconds: int
) -> DataFrame:
    """Add each interval's ``run_start``, plus the start and end of the last run in its window partition.

    A run is a sequence of intervals that overlap or are at most ``gap_seconds`` apart. All windows share the
    same ordering, so only one sort is needed.
    """
    window_spec = f"PARTITION BY {partition_by} ORDER BY first_second"
    gap_expr = (
        f"first_second - max(last_second) OVER ({window_spec} {_PRECEDING_ROWS_FRAME})"
    )
    return intervals.selectExpr(
        "*", f"if({gap_expr} <= {gap_seconds}, NULL, first_second) AS new_start"
    ).selectExpr(
        *intervals.columns,
        f"max(new_start) OVER ({window_spec}) AS run_start",
        f"max(new_start) OVER ({window_spec} {_FULL_PARTITION_FRAME}) AS last_run_start",
        f"max(last_second) OVER ({window_spec} {_FULL_PARTITION_FRAME}) AS last_run_end",
    )
