"""Helpers for comparing results and for building small source tables."""

from __future__ import annotations

import csv
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from panelmill import PanelTables
from panelmill.sources.schemas import SCHEMAS

at = datetime.fromisoformat

# Disable automatic broadcast joins so small inputs use the same join strategies as large ones. The time zone has a
# DST gap at 02:00 on 27 March 2022, which must not shift any timestamp_ntz value.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.session.timeZone": "Europe/Madrid",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1.",
            4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@cache
def arrow_schema(table: str) -> pa.Schema:
    columns = (column.split() for column in SCHEMAS[table].split(","))
    return pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])


def to_arrow_table(table: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow source table from dicts or tuples of the leading columns. Omitted columns are null."""
    schema = arrow_schema(table)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(
    folder: Path, rows_by_table: Mapping[str, Iterable[tuple | dict]]
) -> str:
    """Write all source tables to a folder as Parquet. Tables are empty unless rows are provided."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, rows_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def create_panel_tables(
    spark: SparkSession, **rows_by_table: Iterable[tuple | dict]
) -> PanelTables:
    """Create all source tables in memory. Tables are empty unless rows are provided."""
    dfs = {
        name: spark.createDataFrame(
            to_arrow_table(name, rows_by_table.pop(name, [])), SCHEMAS[name]
        )
        for name in SCHEMAS
    }
    return PanelTables(spark, **dfs, **rows_by_table)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in a folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_csv_export(folder: Path, separator: str = ",") -> tuple[list[str], Counter]:
    """Read a CSV export's header and records without Spark. All part files must have the same header."""
    headers, records = set(), Counter()
    for part_file in folder.glob("part-*"):
        with open(part_file, newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, delimiter=separator)
        headers.add(tuple(header))
        records += to_multiset(rows)
    (header,) = headers
    return list(header), records


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    with duckdb.connect() as connection:
        left = connection.from_arrow(actual)
        right = connection.from_arrow(expected)
        assert list(zip(left.columns, left.types)) == list(
            zip(right.columns, right.types)
        )
        actual_sorted, expected_sorted = (
            relation.order("ALL").to_arrow_table() for relation in (left, right)
        )
    if actual_sorted.num_rows != expected_sorted.num_rows or not all(
        map(_values_match, actual_sorted.columns, expected_sorted.columns)
    ):
        actual_rows, expected_rows = (
            to_multiset(tuple(row.values()) for row in table.to_pylist())
            for table in (actual_sorted, expected_sorted)
        )
        raise AssertionError(
            f"Extra: {(actual_rows - expected_rows).most_common(3)}; missing: {(expected_rows - actual_rows).most_common(3)}"
        )


def _values_match(ours: pa.ChunkedArray, theirs: pa.ChunkedArray) -> bool:
    if pa.types.is_floating(ours.type):
        return np.allclose(
            ours.to_numpy(), theirs.to_numpy(), rtol=1e-9, atol=1e-12, equal_nan=True
        )
    return ours.equals(theirs)


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as text. If the DataFrame has been executed, this is the final AQE plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def record_plans(
    monkeypatch,
    spark: SparkSession,
    get_session_plans: Callable[[SparkSession], list[str] | None],
) -> None:
    """Patch DataFrame writes, collects and counts to append their physical plan to the session's list, if any."""
    dataframe_cls = type(spark.range(0))

    def wrap_action(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            if (plans := get_session_plans(df.sparkSession)) is not None:
                plans.append(executed_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(wrap_action(dataframe_cls.write.fget))
    )
    for name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, wrap_action(getattr(dataframe_cls, name))
        )


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes this process has read through Hadoop file systems."""
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def write_inbox_file(inbox: Path, table: pa.Table) -> str:
    """Write a Parquet file to an inbox atomically so a running stream never reads a partial file."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(table, inbox / "_draft")
    (inbox / "_draft").rename(inbox / f"delivery-{len(list(inbox.iterdir()))}.parquet")
    return str(inbox)


def rows_per_task(df: DataFrame) -> list[int]:
    return [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


class Stopped(Exception):
    """Raised to simulate a killed job."""


def inject_failure(monkeypatch, target, function_name: str, should_fail) -> None:
    """Patch a function to raise ``Stopped`` instead of running when ``should_fail`` is true for its arguments."""
    original = getattr(target, function_name)

    def wrapper(*args):
        if should_fail(*args):
            raise Stopped
        return original(*args)

    monkeypatch.setattr(target, function_name, wrapper)
