"""Shared streaming infrastructure: the file source, exactly-once micro-batches and deduplication.

Panel data can arrive weeks late and must still be counted, so there are no watermarks. State is therefore retained
for the whole study; use the RocksDB state store, as ``build_session`` does, so that it need not fit in memory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from panelmill.sources.files import exists, join_path
from panelmill.sources.scratch import scratch_scope
from panelmill.sources.stored_table import StoredTable
from panelmill.sources.tables import PanelTables


class LiveTable(ABC):
    """Base class for a table updated incrementally from one streaming source. All other sources are static.

    ``folder`` holds the checkpoint, the result and any state tables. Spark replays an uncommitted batch with the
    same rows and batch ID, and every table skips batches it has already committed, so a restart neither loses
    nor duplicates data. The final table is independent of arrival order and batch boundaries.
    """

    source: str
    schema: str
    keys: Sequence[str]

    def __init__(self, tables: PanelTables, folder: str):
        self.tables = tables
        self.folder = folder
        self.result = self.stored("result", self.schema, self.keys)

    def prepare(self) -> None:
        """Precompute the static data shared by all batches. Runs on every start, so a restart refreshes it."""

    @abstractmethod
    def transform(self, stream_tables: PanelTables) -> DataFrame:
        """Build the streaming transformation from ``stream_tables``, in which ``source`` is a stream."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply one micro-batch of ``transform``'s output to the stored tables, writing the result table last.

        The output of a stateful operator must be evaluated exactly once, so materialize its aggregate before
        joining it: Spark skips one side of a join if the other turns out to be empty.
        """

    def read(self) -> DataFrame:
        """Return the result table as of the last committed batch."""
        return self.result.read()

    def start(
        self,
        input_path: str | None = None,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query on the Parquet files in ``input_path`` (default: the source table's path).

        If ``every`` sets a trigger interval, such as ``"10 minutes"``, the query keeps running. Otherwise it
        processes the available files and stops.
        """
        checkpoint_path = join_path(self.folder, "checkpoint")
        if self.result.batches() and not exists(self.tables.spark, checkpoint_path):
            raise RuntimeError(
                f"{checkpoint_path} is gone, so it is unknown which files were counted. Use a new folder."
            )
        self.prepare()
        stream_df = self.tables.arriving(self.source, input_path, files_per_batch)
        writer = self.transform(
            self.tables.replacing(**{self.source: stream_df})
        ).writeStream.outputMode("update")
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _local_state_partitions(self.tables.spark):
            return writer.foreachBatch(self._on_batch).start(
                checkpointLocation=checkpoint_path
            )

    def catch_up(
        self, input_path: str | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process the files that arrived since the last run and return the result table."""
        self.start(input_path, files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def stored(self, table_name: str, schema: str, keys: Sequence[str]) -> StoredTable:
        """Return a ``StoredTable`` located in the job's folder."""
        return StoredTable(
            self.tables.spark, join_path(self.folder, table_name), schema, keys
        )

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        batch_id = f"batch_{batch_number}"
        if batch_id in self.result.batches():
            # The job stopped between the table's commit and Spark's. Evaluate the batch to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession):
            self.update(batch_df, batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the update output mode.

    This is ``dropDuplicates`` written as an aggregation, so that duplicates are combined before the shuffle
    and a heavily duplicated row doesn't overload one task. In a stream, ``current_timestamp`` is the batch
    timestamp, which is preserved on replay.
    """
    timestamped = stream_df.withColumn("batch_time", current_timestamp())
    flagged = timestamped.groupBy(stream_df.columns).agg(
        expr("min(batch_time) = max(batch_time) AS is_new")
    )
    return flagged.filter("is_new").drop("is_new")


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, use one state partition per core instead of Spark's default 200, unless explicitly configured."""
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) or not spark.sparkContext.master.startswith(
        "local"
    ):
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
