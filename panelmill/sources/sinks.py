"""Publish results as a full overwrite using a staged write and swap.

Each run writes to a unique staging location, which replaces the target only after the write succeeds. A failed
or killed run therefore leaves the previous output readable and doesn't block the next run.
Superseded versions are kept for a retention policy to expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from panelmill.sources.files import (
    exists,
    join_path,
    list_names,
    resolve_hadoop_path,
    rename,
)

TABLE_PREFIX = "table:"


def publish(
    rows: DataFrame,
    target: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the target with ``rows`` and return a DataFrame that reads the published data.

    The target is a folder or a catalog table specified as ``table:<name>``. Prefer a table on object stores, where
    renaming a folder copies it. Empty results keep their schema.
    """
    spark, target = rows.sparkSession, str(target)
    if target.startswith(TABLE_PREFIX):
        name = target.removeprefix(TABLE_PREFIX)
        _replace_table(rows, name, file_format, partition_by)
        return spark.table(name)
    replace_folder(rows, target, file_format, partition_by)
    return spark.read.load(target, file_format, rows.schema)


def replace_folder(
    rows: DataFrame,
    folder: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options,
) -> None:
    """Write ``rows`` to ``folder``, archiving any previous output in a sibling ``_versions`` folder.

    Raise ``FileExistsError`` if the folder contains unrelated files, to guard against a mistyped target.
    """
    spark = rows.sparkSession
    allowed_prefixes = ("part-", "_", ".", *(f"{column}=" for column in partition_by))
    unexpected_files = [
        name
        for name in list_names(spark, folder)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{folder} holds {unexpected_files[0]}, which is not part of an earlier result."
        )
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    parent, _, name = fs.makeQualified(hadoop_path).toString().rpartition("/")
    with _create_version_folder(spark, parent, name) as version_path:
        rows.write.save(
            version_path, file_format, partitionBy=list(partition_by) or None, **options
        )
    if exists(spark, folder):
        rename(spark, folder, f"{version_path}-replaced")
    rename(spark, version_path, folder)


def _replace_table(
    rows: DataFrame, name: str, file_format: str, partition_by: Sequence[str]
) -> None:
    """Write an external staging table and swap it in by renaming, which moves no files and allows schema changes."""
    spark = rows.sparkSession
    database, _, table = name.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    staging_name, backup_name = (
        f"{name}_{suffix}_{uuid.uuid4().hex}" for suffix in ("draft", "replaced")
    )
    with _create_version_folder(spark, database_uri, table) as version_path:
        rows.write.saveAsTable(
            staging_name,
            file_format,
            partitionBy=list(partition_by) or None,
            path=version_path,
        )
    existing_table = (
        spark.catalog.getTable(name) if spark.catalog.tableExists(name) else None
    )
    if existing_table:
        spark.sql(f"ALTER TABLE {name} RENAME TO {backup_name}")
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
    # Dropping an external table preserves its files. Other table types are kept under the backup name.
    if existing_table and existing_table.tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {backup_name}")


@contextmanager
def _create_version_folder(
    spark: SparkSession, parent: str, name: str
) -> Iterator[str]:
    """Yield a unique version folder path, deleting any partial output if the block raises an exception."""
    version_path = join_path(parent, "_versions", name, uuid.uuid4().hex)
    try:
        yield version_path
    except Exception:
        fs, hadoop_path = resolve_hadoop_path(spark, version_path)
        fs.delete(hadoop_path, True)
        raise
