"""Streaming email open metrics from the mail log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelmill.functions.dates import hour_start
from panelmill.sources.scratch import materialize
from panelmill.sources.stored_table import build_sum_merge_exprs
from panelmill.sources.tables import PanelTables
from panelmill.streaming.live_table import LiveTable, deduplicate_stream


class HourlyOpens(LiveTable):
    """Count distinct opens and openers per project and hour. A late-arriving open updates its event-time hour."""

    source = "mail_log"
    schema = "mail_tags_project string, hour_start timestamp_ntz, opens bigint, openers bigint"
    keys = ("mail_tags_project", "hour_start")

    def transform(self, stream_tables: PanelTables) -> DataFrame:
        """Deduplicate opens and hourly openers together: each open emits an extra opener row with null timestamps."""
        opens = stream_tables.mail_log.filter(
            "event_type = 'Open' AND open_timestamp IS NOT NULL"
        )
        stack_expr = "stack(2, mail_timestamp, open_timestamp, NULL, NULL) AS (sent_at, opened_at)"
        hourly_opens = opens.withColumn("hour_start", hour_start("open_timestamp"))
        return deduplicate_stream(
            hourly_opens.selectExpr(*self.keys, "mail_tags_panelist", stack_expr)
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_counts = batch_df.groupBy(*self.keys).agg(
            expr("count(opened_at) AS opens"),
            expr(
                "count(mail_tags_panelist) FILTER (WHERE opened_at IS NULL) AS openers"
            ),
        )
        self.result.merge(
            batch_id,
            materialize(batch_counts, "new-opens"),
            build_sum_merge_exprs("opens", "openers"),
        )
