"""A keyed Parquet table with exactly-once batch commits for incremental jobs."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit
from pyspark.sql.types import StructType

from panelmill.operators.skew import equi_join, skew_join
from panelmill.sources.files import create_marker, join_path, list_names, get_size_bytes
from panelmill.sources.literals import create_literal_table

# Unpartitioned tables are clustered into this many buckets by the hash of the first key column.
NUM_BUCKETS = 4096

# Compaction rewrites an unpartitioned table only once its deltas reach this fraction of the base size.
REWRITE_THRESHOLD = 0.1

_BATCH_NAME_PATTERN = re.compile(r"[\w-]+", re.ASCII)


class Commit(NamedTuple):
    """A committed batch. Its dot-separated fields name both its data folder and its commit marker."""

    version: str
    kind: str
    batch: str
    attempt: str

    @property
    def name(self) -> str:
        return ".".join(self)


class StoredTable:
    """Merge-on-read upserts on plain Parquet, for clusters without a table format that supports MERGE.

    Each batch writes a new folder under ``data/``, then an empty commit marker under ``commits/``. Readers only see
    committed data, so an interrupted batch leaves the previous version readable. Batches whose name is already
    committed are skipped. A batch normally writes only a delta of changed rows; after ``max_changes`` deltas, the
    next batch compacts them to keep reads fast. Compaction rewrites the affected partitions. For unpartitioned
    tables, it merges the deltas into one until they are large enough to justify a full rewrite.

    A batch reads only the affected partitions or, for unpartitioned tables, the affected hash buckets of the first
    key column. Key comparisons are null-safe.

    Only one writer at a time is supported. Files are never deleted; see ``superseded_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        max_changes: int = 12,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.keys = list(keys)
        self.partition_by = partition_by
        self.max_changes = max_changes
        self.columns = StructType.fromDDL(schema).names
        self._zone = partition_by or "row_bucket"
        self.values = [name for name in self.columns if name not in self.keys]
        if partition_by and partition_by not in self.keys:
            raise ValueError("The partition column must be part of the key.")

    def batches(self) -> list[str]:
        """Return the names of committed batches, oldest first."""
        return [commit.batch for commit in self._commits()]

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally semi-joined to ``scope``, which holds a subset of the key columns."""
        base_folders, delta_folders = self._live_folders(self._commits())
        if not delta_folders:
            return self._present(self._versions(base_folders, scope))
        if scope is not None:
            return self._present(
                self._newest(self._versions(base_folders + delta_folders, scope))
            )
        # Anti-join the base instead of aggregating it, to avoid shuffling it when the deltas can be broadcast.
        delta_df = self._versions(delta_folders)
        unchanged_df = equi_join(
            self._versions(base_folders),
            delta_df.select(self.keys),
            self.keys,
            "left_anti",
            True,
        )
        return self._present(unchanged_df).unionByName(
            self._present(self._newest(delta_df))
        )

    def superseded_folders(self) -> list[str]:
        """List superseded and uncommitted data folders, for a retention policy to expire while no job is writing."""
        data_path = join_path(self.path, "data")
        superseded = []
        live_folders = set().union(*self._live_folders(self._commits()))
        for folder in {
            join_path(data_path, name) for name in list_names(self.spark, data_path)
        } - live_folders:
            partitions = {join_path(folder, name) for name in self._partitions(folder)}
            superseded += (
                partitions - live_folders if partitions & live_folders else [folder]
            )
        return sorted(superseded)

    def replace(self, batch_name: str, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        commits = self._commits()
        if _is_uncommitted_batch(batch_name, commits):
            self._write(batch_name, commits, "full", df.select(self.columns))

    def upsert(self, batch_name: str, df: DataFrame) -> None:
        """Insert rows with new keys and overwrite rows with existing keys. Keys must be unique within ``df``."""
        commits = self._commits()
        if _is_uncommitted_batch(batch_name, commits):
            self._apply(batch_name, commits, df.select(self.columns))

    def merge(
        self, batch_name: str, df: DataFrame, when_matched: Mapping[str, str]
    ) -> None:
        """Upsert ``df``, updating matched rows with the ``when_matched`` SQL expressions, e.g. ``old.n + new.n``.

        ``df`` is evaluated three times, so it should be materialized or cheap to recompute.
        """
        commits = self._commits()
        if not _is_uncommitted_batch(batch_name, commits):
            return
        changes = df.select(self.columns)
        if commits:
            merge_exprs = [
                f"if(old IS NULL, new.{name}, {when_matched[name]}) AS {name}"
                for name in self.values
            ]
            changes = self._paired(commits, changes, df.select(self.keys)).selectExpr(
                *self.keys, *merge_exprs
            )
        self._apply(batch_name, commits, changes)

    def sync(
        self, batch_name: str, df: DataFrame, scope: DataFrame | None = None
    ) -> None:
        """Sync the stored rows within ``scope`` to match ``df``, writing only inserts, updates and deletes."""
        commits = self._commits()
        if not _is_uncommitted_batch(batch_name, commits):
            return
        changes = df.select(self.columns)
        if commits:
            diff_df = self._paired(commits, changes, scope).filter("NOT old <=> new")
            changes = diff_df.selectExpr(
                *self.keys, "new.*", "new IS NULL AS row_deleted"
            )
        self._apply(batch_name, commits, changes)

    def _commits(self) -> list[Commit]:
        return [
            Commit(*name.split("."))
            for name in list_names(self.spark, join_path(self.path, "commits"))
        ]

    def _folder(self, commit: Commit) -> str:
        return join_path(self.path, "data", f"commit={commit.name}")

    def _partitions(self, folder: str) -> set[str]:
        return {
            name
            for name in list_names(self.spark, folder)
            if name.startswith(f"{self.partition_by}=")
        }

    def _live_folders(self, commits: list[Commit]) -> tuple[list[str], list[str]]:
        """Return the base folders (one row per key as of the last compaction) and the subsequent delta folders."""
        base_by_partition = {}
        delta_folders = []
        is_compacted = False
        for commit in reversed(commits):
            folder = self._folder(commit)
            if commit.kind in ("changes", "merged"):
                delta_folders += [] if is_compacted else [folder]
            elif self.partition_by:
                base_by_partition = {
                    name: join_path(folder, name) for name in self._partitions(folder)
                } | base_by_partition
            else:
                base_by_partition = {"": folder}
            is_compacted |= commit.kind != "changes"
            if commit.kind == "full":
                break
        return list(base_by_partition.values()), delta_folders

    def _versions(
        self, folders: list[str], scope: DataFrame | None = None
    ) -> DataFrame:
        """Read all row versions matching ``scope`` from ``folders``, including ``row_version`` and ``row_deleted``."""
        schema = f"{self.schema}, row_bucket int, row_version int, row_deleted boolean"
        if not folders:
            return create_literal_table(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", join_path(self.path, "data"))
            .parquet(*folders)
        )
        if scope is None:
            return df
        if (self.partition_by or self.keys[0]) in scope.columns:
            pruning_values = (
                self._with_bucket(scope)
                .select(self._zone)
                .dropna()
                .distinct()
                .collect()
            )
            df = df.filter(
                _is_in_values(self._zone, [value for (value,) in pruning_values])
                | isnull(self._zone)
            )
        join_fn = equi_join if set(scope.columns) == set(self.keys) else skew_join
        return join_fn(df, scope, scope.columns, "left_semi", null_safe=True)

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if self.partition_by:
            return df
        return df.withColumn(
            "row_bucket", expr(f"pmod(hash(string({self.keys[0]})), {NUM_BUCKETS})")
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_df = versions.groupBy(self.keys).agg(
            expr(f"{_latest_values_sql([*self.values, 'row_deleted'])} AS newest")
        )
        return latest_df.select(*self.keys, "newest.*")

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("row_deleted IS NOT TRUE").select(self.columns)

    def _paired(
        self, commits: list[Commit], df: DataFrame, scope: DataFrame | None
    ) -> DataFrame:
        """Return each key's stored values as ``old`` and incoming values as ``new``. A missing side is null."""
        base_folders, delta_folders = self._live_folders(commits)
        combined_df = self._versions(base_folders + delta_folders, scope).unionByName(
            df.selectExpr("*", "1 AS row_given"), True
        )
        is_stored = "max(row_version) IS NOT NULL AND max_by(row_deleted, row_version) IS NOT TRUE"
        return combined_df.groupBy(self.keys).agg(
            expr(f"if({is_stored}, {_latest_values_sql(self.values)}, NULL) AS old"),
            expr(
                f"if(max(row_given) = 1, {_latest_values_sql(self.values, by='row_given')}, NULL) AS new"
            ),
        )

    def _apply(
        self, batch_name: str, commits: list[Commit], changes: DataFrame
    ) -> None:
        base_folders, delta_folders = self._live_folders(commits)
        if len(delta_folders) < self.max_changes:
            self._write(batch_name, commits, "changes" if commits else "full", changes)
            return
        delta_df = self._versions(delta_folders).unionByName(
            changes.withColumn("row_version", lit(len(commits))), True
        )
        affected_partitions = (
            delta_df.select(self.partition_by).distinct() if self.partition_by else None
        )
        compacted_df = self._newest(
            self._versions(base_folders, affected_partitions).unionByName(
                delta_df, True
            )
        )
        if self.partition_by:
            # Keep tombstones; otherwise a fully deleted partition would not supersede its previous version.
            self._write(batch_name, commits, "partitions", compacted_df)
        elif self._size(delta_folders) < REWRITE_THRESHOLD * self._size(base_folders):
            self._write(batch_name, commits, "merged", self._newest(delta_df))
        else:
            self._write(batch_name, commits, "full", self._present(compacted_df))

    def _size(self, folders: list[str]) -> int:
        return sum(get_size_bytes(self.spark, folder) for folder in folders)

    def _write(
        self, batch_name: str, commits: list[Commit], kind: str, df: DataFrame
    ) -> None:
        commit = Commit(f"{len(commits):09d}", kind, batch_name, uuid.uuid4().hex)
        df = df.withColumn("row_version", lit(len(commits)))
        if self.keys:
            df = (
                self._with_bucket(df)
                .hint("rebalance", self._zone)
                .sortWithinPartitions(self._zone, *self.keys)
            )
        df.write.parquet(self._folder(commit), partitionBy=self.partition_by)
        create_marker(self.spark, join_path(self.path, "commits", commit.name))


def build_sum_merge_exprs(*columns: str) -> dict[str, str]:
    """Build ``when_matched`` expressions that sum the stored and incoming values."""
    return {name: f"old.{name} + new.{name}" for name in columns}


def lowest(*columns: str) -> dict[str, str]:
    """Build ``when_matched`` expressions that keep the minimum non-null value."""
    return {name: f"least(old.{name}, new.{name})" for name in columns}


def highest(*columns: str) -> dict[str, str]:
    """Build ``when_matched`` expressions that keep the maximum non-null value."""
    return {name: f"greatest(old.{name}, new.{name})" for name in columns}


def _is_uncommitted_batch(batch_name: str, commits: list[Commit]) -> bool:
    if not _BATCH_NAME_PATTERN.fullmatch(batch_name):
        raise ValueError(
            f"A batch name may hold only letters, digits, hyphens and underscores: {batch_name!r}"
        )
    return all(commit.batch != batch_name for commit in commits)


def _is_in_values(column: str, values: list) -> Column:
    """Build an IN predicate. Integers are inlined as SQL because ``isin`` makes one Py4J call per value."""
    if values and isinstance(values[0], int):
        return expr(f"{column} IN ({', '.join(map(str, values))})")
    return col(column).isin(values)


def _latest_values_sql(columns: Sequence[str], by: str = "row_version") -> str:
    """Build SQL for a struct containing the latest value of each column.

    Using ``max_by`` per column, rather than on one struct, avoids a sort aggregate for numeric and datetime types.
    """
    return f"struct({', '.join(f'max_by({name}, {by}) AS {name}' for name in columns)})"
