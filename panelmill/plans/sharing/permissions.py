"""App location permissions: current state, history and data sharing by permission state."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelmill.operators.groups import top_one_per_group
from panelmill.operators.sets import union_all
from panelmill.operators.timelines import (
    find_consecutive_day_ranges,
    build_state_periods,
)
from panelmill.sources.scratch import materialize, scratch_scope
from panelmill.sources.stored_table import StoredTable
from panelmill.sources.tables import PanelTables

_SCHEMA = (
    "panelist_code string, geo_id bigint, geo_state string, geo_date timestamp_ntz"
)
_WATERMARK_PREFIX = "ids_up_to_"
_IS_NEWER = "(new.geo_date, new.geo_id) > (old.geo_date, old.geo_id)"
_KEEP_LATEST_EXPRS = {
    name: f"if({_IS_NEWER}, new.{name}, old.{name})"
    for name in ("geo_id", "geo_state", "geo_date")
}


def get_latest_permissions(changes: DataFrame) -> DataFrame:
    """Return the latest change per member code. Null dates sort as oldest, and the highest ``geo_id`` breaks ties."""
    return top_one_per_group(
        changes, ["panelist_code"], ["geo_date", "geo_id"], last=True
    )


class CurrentPermissions:
    """Incremental table of ``get_latest_permissions`` results. Late-arriving changes never overwrite newer ones."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(spark, folder, _SCHEMA, ["panelist_code"])

    def read(self) -> DataFrame:
        """Return one row per member code as of the last committed batch."""
        return self.table.read()

    def merge_batch(self, batch_name: str, changes: DataFrame) -> None:
        """Upsert the latest change per member code, skipping the batch if its name is already committed."""
        if batch_name not in self.table.batches():
            with scratch_scope(self.table.spark):
                self.table.merge(
                    batch_name,
                    materialize(get_latest_permissions(changes), "permissions"),
                    _KEEP_LATEST_EXPRS,
                )

    def catch_up(self, change_log: DataFrame, batches: int = 3) -> None:
        """Merge changes above the last committed watermark, batched into equal-width ``geo_id`` ranges.

        IDs increase in arrival order, so both restarts and subsequent daily runs resume from the watermark.
        """
        watermarks = [
            int(name.removeprefix(_WATERMARK_PREFIX))
            for name in self.table.batches()
            if name.startswith(_WATERMARK_PREFIX)
        ]
        backlog = (
            change_log.filter(f"geo_id > {max(watermarks)}")
            if watermarks
            else change_log
        )
        min_id, max_id = backlog.selectExpr("min(geo_id)", "max(geo_id)").first()
        if min_id is None:
            return
        boundaries = sorted(
            {min_id + (max_id - min_id + 1) * i // batches for i in range(batches + 1)}
        )
        for start, end in pairwise(boundaries):
            self.merge_batch(
                f"{_WATERMARK_PREFIX}{end - 1}",
                change_log.filter(f"geo_id BETWEEN {start} AND {end - 1}"),
            )


def build_permission_periods(tables: PanelTables) -> DataFrame:
    """Build chronological validity periods per member code. The highest ``geo_id`` breaks timestamp ties."""
    dated_changes = tables.geoloc.filter("geo_date IS NOT NULL")
    deduped_changes = top_one_per_group(
        dated_changes, ["panelist_code", "geo_date"], ["geo_id"], last=True
    )
    return build_state_periods(
        deduped_changes, "panelist_code", "geo_date", "geo_state"
    )


def count_sharing_by_permission(tables: PanelTables) -> DataFrame:
    """Count daily sharing members by end-of-day permission state, to detect data sent after a revocation.

    Each day's last change and the ranges of consecutive sharing days are sorted into one timeline per member to avoid
    a range join. Ranges are exploded just before the final aggregation, so the exploded rows are never shuffled.
    """
    day_keys = ["panelist_code", "record_date"]
    changes = tables.geoloc.filter("geo_date IS NOT NULL").selectExpr(
        "*", "date(geo_date) AS record_date"
    )
    last_daily_changes = top_one_per_group(
        changes, day_keys, ["geo_date", "geo_id"], last=True
    )
    sharing_ranges = find_consecutive_day_ranges(
        tables.daily_records.filter("record_date IS NOT NULL").select(day_keys),
        *day_keys,
    )
    range_events = sharing_ranges.selectExpr(
        "panelist_code", "first_day AS record_date", "first_day + days AS stretch_end"
    )
    timeline = union_all(
        [
            last_daily_changes.selectExpr(*day_keys, "struct(geo_state) AS change"),
            range_events,
        ]
    )

    # Each row covers the sharing days from its date to the earlier of the next row and the range end (exclusive).
    window_spec = "PARTITION BY panelist_code ORDER BY record_date, change IS NULL"
    intervals = timeline.selectExpr(
        "record_date AS first_day",
        f"last(change, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS in_force",
        f"max(stretch_end) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS stretch_end",
        f"lead(record_date) OVER ({window_spec}) AS next_date",
    ).withColumn("days", expr("datediff(least(stretch_end, next_date), first_day)"))
    exploded_df = intervals.filter("stretch_end IS NOT NULL AND days > 0").selectExpr(
        "*", "explode(sequence(0, days - 1)) AS n"
    )
    daily_states = exploded_df.selectExpr(
        "first_day + n AS record_date",
        "in_force IS NOT NULL AS has_state",
        "in_force.geo_state",
    )
    return daily_states.groupBy("record_date", "has_state", "geo_state").agg(
        expr("count(*) AS members")
    )
