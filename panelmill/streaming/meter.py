"""Streaming primary device updates from metered activity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelmill.operators.skew import skew_join
from panelmill.plans.meter.devices import (
    find_most_active_devices,
    get_cohort_keys,
    get_cohort_usage,
    compute_smartphone_usage,
    get_study_activity,
)
from panelmill.settings import StudySettings
from panelmill.sources.scratch import materialize
from panelmill.sources.stored_table import build_sum_merge_exprs
from panelmill.sources.tables import PanelTables
from panelmill.streaming.live_table import LiveTable


class PrimaryDevices(LiveTable):
    """Track each invited member's most active smartphone; the incremental equivalent of ``primary_device``.

    New activity on a shared device increases its count for all its users, so each batch re-ranks all users of the
    devices in that batch, and no others. One state table indexes users and activity counts by device, and another
    indexes devices by user, so that every lookup reads only the buckets for its keys.
    """

    source = "behav_activity_ft"
    schema = "p_codigo string, device_key bigint, N bigint"
    keys = ("p_codigo",)

    def __init__(self, tables: PanelTables, study: StudySettings, folder: str):
        super().__init__(tables, folder)
        self.study = study
        schema = "panelist_key bigint, device_key bigint, activity_rows bigint"
        self.usage = self.stored("usage", schema, ["device_key", "panelist_key"])
        self.devices = self.stored(
            "devices",
            "panelist_key bigint, device_key bigint",
            ["panelist_key", "device_key"],
        )

    def prepare(self) -> None:
        self.cohort = get_cohort_keys(self.tables, self.study)

    def transform(self, stream_tables: PanelTables) -> DataFrame:
        return get_study_activity(stream_tables, self.study).drop(
            "activity_time_key", "load_date"
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_usage = compute_smartphone_usage(
            self.tables.replacing(behav_activity_ft=batch_df), self.study
        )
        cohort_usage = materialize(get_cohort_usage(self.cohort, batch_usage), "usage")
        self.usage.merge(batch_id, cohort_usage, build_sum_merge_exprs("activity_rows"))
        self.devices.upsert(batch_id, cohort_usage)
        primary_devices = (
            self._reranked(cohort_usage.select("device_key"))
            if self.result.batches()
            else find_most_active_devices(cohort_usage)
        )
        self.result.upsert(
            batch_id, skew_join(self.cohort, primary_devices, "panelist_key")
        )

    def _reranked(self, affected_devices: DataFrame) -> DataFrame:
        """For each user of an affected device, return the most active of all that user's devices."""
        users = materialize(
            self.usage.read(affected_devices.distinct())
            .select("panelist_key")
            .distinct(),
            "users",
        )
        user_devices = materialize(
            self.devices.read(users).select("device_key").distinct(), "devices"
        )
        return find_most_active_devices(self.usage.read(user_devices)).join(
            users, "panelist_key", "left_semi"
        )
