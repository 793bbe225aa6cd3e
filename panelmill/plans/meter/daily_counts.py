"""Daily activity counts per device, updated incrementally from warehouse loads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, trunc

from panelmill.functions.dates import date_from_key, day_literal, is_date_key
from panelmill.session import run_concurrently
from panelmill.sources.files import create_marker, exists, join_path, list_names
from panelmill.sources.schemas import SCHEMAS
from panelmill.sources.scratch import materialize, scratch_scope
from panelmill.sources.sinks import replace_folder
from panelmill.sources.stored_table import StoredTable, build_sum_merge_exprs, highest
from panelmill.sources.tables import PanelTables

UNDATED_LOAD = "undated"

# Separates the load month from the delivery number (the micro-batch ID) in a load name.
_DELIVERY_MARKER = "_delivery_"

_SCHEMA = """
    device_key bigint, activity_date date, activity_rows bigint, all_rows bigint, last_load_date date,
    activity_month date"""
_LOAD_MERGE_EXPRS = build_sum_merge_exprs("activity_rows", "all_rows") | highest(
    "last_load_date"
)


class DailyActivityCounts:
    """A daily counts table and a quarantine for rejected rows, stored under one folder.

    Counts are partitioned by activity month and sorted by date, so merges and date range queries read only the
    partitions they need. Merges are idempotent by load name.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.quarantine_path = join_path(folder, "quarantine")
        self.checkpoint = join_path(folder, "checkpoint")
        self.witnesses = join_path(folder, "source-files")
        keys = ["activity_date", "device_key", "activity_month"]
        self.table = StoredTable(
            spark,
            join_path(folder, "counts"),
            _SCHEMA,
            keys,
            partition_by="activity_month",
        )

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Return one row per device and date from ``first`` to ``last``, inclusive."""
        partition_filter = col("activity_month").between(
            day_literal(first.replace(day=1)), day_literal(last)
        )
        date_filter = col("activity_date").between(
            day_literal(first), day_literal(last)
        )
        return (
            self.table.read()
            .filter(partition_filter & date_filter)
            .drop("activity_month")
        )

    def rejected(self) -> DataFrame:
        """Return rows quarantined for a null device key or an invalid date, with their ``load_name``."""
        reader = self.spark.read.schema(
            f"{SCHEMAS['behav_activity_ft']}, load_name string"
        )
        return reader.parquet(self.quarantine_path, recursiveFileLookup=True)

    def merge_load(self, load_name: str, activity: DataFrame) -> None:
        """Merge one load unless already committed. Late-arriving rows count toward their activity date."""
        if load_name not in self.table.batches():
            self._merge_loads(
                activity.withColumn("load_name", lit(load_name)), f"load_{load_name}"
            )

    def catch_up(self, tables: PanelTables, input_path: str | None = None) -> list[str]:
        """Merge the activity files that arrived since the last run and return the new load names.

        Files are tracked by name and never reread once processed, so new rows must arrive in new files. Each
        micro-batch produces one load per ``load_date`` month, plus a final load for rows with a null ``load_date``.
        New rows for a previously loaded month become an additional load.
        """
        committed_loads = self.table.batches()
        if any(_DELIVERY_MARKER in name for name in committed_loads) and not exists(
            self.spark, self.checkpoint
        ):
            raise RuntimeError(
                f"{self.checkpoint} is gone, so it is unknown which files were counted."
            )
        if input_path is None:
            self._refuse_rewritten(tables.path("behav_activity_ft"))
        writer = tables.arriving("behav_activity_ft", input_path).writeStream.trigger(
            availableNow=True
        )
        writer.foreachBatch(self._merge_delivery).start(
            checkpointLocation=self.checkpoint
        ).awaitTermination()
        return self.table.batches()[len(committed_loads) :]

    def _refuse_rewritten(self, source_path: str) -> None:
        """Raise if the source was rewritten, since its rows would be double-counted.

        Each run records one source file name. The source is considered rewritten if no recorded file remains.
        """
        source_files = [
            name
            for name in list_names(self.spark, source_path)
            if not name.startswith(("_", "."))
        ]
        recorded_files = list_names(self.spark, self.witnesses)
        if recorded_files and set(recorded_files).isdisjoint(source_files):
            raise RuntimeError(
                f"{source_path} was rewritten since it was counted. Use a new folder."
            )
        if source_files and source_files[-1] not in recorded_files:
            create_marker(self.spark, join_path(self.witnesses, source_files[-1]))

    def _merge_delivery(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch.

        After a restart, Spark replays the same files with the same batch ID, so load names are stable across retries.
        """
        load_name_expr = f"coalesce(left(string(load_date), 7), '{UNDATED_LOAD}') || '{_DELIVERY_MARKER}{batch_id}'"
        self._merge_loads(
            batch_df.withColumn("load_name", expr(load_name_expr)),
            f"delivery_{batch_id}",
        )

    def _merge_loads(self, activity: DataFrame, delivery_name: str) -> None:
        """Aggregate all loads in one scan, then commit each in turn once the rejected rows are quarantined."""
        is_valid = coalesce(
            isnotnull("device_key") & is_date_key("activity_date_key"), lit(False)
        )
        per_day = activity.filter(is_valid).groupBy(
            "load_name", "device_key", "activity_date_key"
        )
        counts = per_day.agg(
            expr("count(*) AS activity_rows"),
            expr("count_if(activity_type = 'all') AS all_rows"),
            expr("max(load_date) AS last_load_date"),
        )
        dated_counts = counts.withColumn(
            "activity_date", date_from_key("activity_date_key")
        ).drop("activity_date_key")
        increments = dated_counts.withColumn(
            "activity_month", trunc("activity_date", "month")
        )
        write_tasks = [
            lambda: materialize(
                increments.sortWithinPartitions("load_name"), "load-counts"
            ),
            lambda: replace_folder(
                activity.filter(~is_valid),
                join_path(self.quarantine_path, delivery_name),
                "parquet",
            ),
        ]
        with scratch_scope(self.spark):
            staged, _ = run_concurrently(self.spark, write_tasks)
            for name in sorted(
                name for (name,) in staged.select("load_name").distinct().collect()
            ):
                self.table.merge(
                    name, staged.filter(col("load_name") == name), _LOAD_MERGE_EXPRS
                )
