"""Scratch space for intermediate results, kept on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from panelmill.sources.files import join_path, resolve_hadoop_path

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="panelmill-")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under the shared root that is deleted when its ``scratch_scope`` or the application exits."""
    folder = join_path(get_shared_root(spark), f"panelmill-{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    scoped_folders = _scoped_scratch_folders.get()
    if scoped_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they don't accumulate in long-running jobs."""
    scoped_folders: list[str] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


@contextmanager
def scratch_relay(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Yield a cleanup callback for iterative jobs that deletes all but this context's latest scratch folder.

    Folders remaining on exit are cleaned up by the enclosing scope, or at application exit if there is none.
    """
    scoped_folders: list[str] = []

    def delete_older_folders() -> None:
        while len(scoped_folders) > 1:
            fs, hadoop_path = resolve_hadoop_path(spark, scoped_folders.pop(0))
            fs.delete(hadoop_path, True)

    outer_scope_folders = _scoped_scratch_folders.get()
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield delete_older_folders
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            if outer_scope_folders is None:
                fs, hadoop_path = resolve_hadoop_path(spark, folder)
                fs.deleteOnExit(hadoop_path)
            else:
                outer_scope_folders.append(folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates the lineage, gives every consumer the same rows, and replaces Spark's size estimate with the
    actual file size, which determines whether the table can be broadcast. Dictionary encoding is disabled because
    it can make a table appear a hundred times smaller than it is in memory.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, label)
    options = {
        "parquet.enable.dictionary": False,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    rows.write.options(**options).parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)
