"""Tests for readers, writers and scratch storage."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelmill import PanelTables
from panelmill.session import run_concurrently
from panelmill.sources.csv_files import (
    DEFAULT_DIALECT,
    SEMICOLON_NA,
    write_dated_export,
    read_csv,
    write_csv,
)
from panelmill.sources.literals import create_literal_table
from panelmill.sources.scratch import (
    materialize,
    scratch_relay,
    scratch_scope,
    get_shared_root,
)
from panelmill.sources.sinks import publish
from panelmill.sources.tables import SchemaError
from tests.awkward_rows import TEXTS
from tests.support import at, to_multiset, read_csv_export, rows_per_task, write_tables

EDGE_CASE_TEXTS = [*TEXTS, '"', '""', '\\"', "#comment", "\r", "\t", "x" * 7000]


@pytest.mark.parametrize("dialect", [DEFAULT_DIALECT, SEMICOLON_NA])
def test_csv_round_trip_preserves_values(large_scale, tmp_path, dialect):
    schema = "first string, n bigint, time timestamp_ntz, day date, last string"
    rows = [
        (text, 2**62, at("2022-03-27 02:30:00.000001"), date(1900, 1, 1), text)
        for text in EDGE_CASE_TEXTS
    ]
    rows.append((None,) * 5)
    write_csv(create_literal_table(large_scale, rows, schema), tmp_path, dialect)
    null_marker = dialect.null_text or object()
    expected = [
        [None if value == null_marker else value for value in row] for row in rows
    ]
    assert to_multiset(read_csv(large_scale, tmp_path, schema, dialect)) == to_multiset(
        expected
    )


def test_csv_export_is_compatible_with_other_readers(spark, tmp_path):
    write_csv(
        create_literal_table(spark, enumerate(EDGE_CASE_TEXTS), "n int, text string"),
        tmp_path,
        SEMICOLON_NA,
    )
    expected = [
        (str(n), "NA" if text is None else text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert read_csv_export(tmp_path, ";") == (["n", "text"], to_multiset(expected))


def test_read_csv_parses_external_files_and_rejects_mismatched_header(spark, tmp_path):
    with open(tmp_path / "list.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows([("code", "n"), ("a\nb", 1), ('say "hi"', 2)])
    assert to_multiset(read_csv(spark, tmp_path, "code string, n int")) == to_multiset(
        [("a\nb", 1), ('say "hi"', 2)]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, tmp_path, "n string, code string").collect()


def test_large_csv_without_multiline_values_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10k")
    (tmp_path / "codes.csv").write_text("code\n" + "abcdefghi\n" * 5000)
    task_sizes = rows_per_task(
        read_csv(session, tmp_path, "code string", line_breaks=False)
    )
    assert sum(task_sizes) == 5000 and len(task_sizes) > 1


def test_dated_export_overwrites_only_same_date_and_keeps_header_when_empty(
    spark, tmp_path
):
    write_dated_export(spark.range(2), tmp_path, "ids", date(2022, 6, 30))
    write_dated_export(spark.range(3), tmp_path, "ids", date(2022, 7, 1))
    assert write_dated_export(
        spark.range(3).filter("id < 0"), tmp_path, "ids", date(2022, 7, 1)
    ).isEmpty()
    assert read_csv_export(tmp_path / "ids_2022_07_01.csv") == (["id"], {})
    assert read_csv_export(tmp_path / "ids_2022_06_30.csv") == (
        ["id"],
        to_multiset(["0", "1"]),
    )


@pytest.mark.parametrize("as_table", [False, True])
def test_publish_overwrites_data_and_schema(spark, tmp_path, as_table):
    target = "table:published_ids" if as_table else tmp_path
    publish(spark.range(5), target)
    assert publish(spark.range(1).toDF("other"), target).toArrow().to_pylist() == [
        {"other": 0}
    ]


@pytest.mark.parametrize("as_table", [False, True])
def test_failed_publish_leaves_previous_version_readable(spark, tmp_path, as_table):
    target = "table:kept_ids" if as_table else str(tmp_path / "ids")
    publish(spark.range(2), target)
    with pytest.raises(Exception, match="made-up failure"):
        publish(
            spark.range(0, 9, 1, 3).selectExpr(
                "if(id < 8, id, raise_error('made-up failure')) AS id"
            ),
            target,
        )
    assert to_multiset(
        spark.table("kept_ids") if as_table else spark.read.parquet(target)
    ) == to_multiset([(0,), (1,)])
    assert not any(tmp_path.glob("_versions/*/*"))
    assert publish(spark.range(3), target).count() == 3


def test_publish_recovers_from_interrupted_write_and_leaves_no_staging_tables(spark):
    warehouse = Path(urlparse(spark.conf.get("spark.sql.warehouse.dir")).path)
    for stale_dir in ("killed/_temporary", "_versions/killed/0123/_temporary"):
        (warehouse / stale_dir).mkdir(parents=True)
    for num_rows in (4, 6):
        published_df = publish(
            spark.range(num_rows).selectExpr("id", "id % 2 AS odd"),
            "table:killed",
            partition_by=["odd"],
        )
        assert published_df.count() == num_rows
    assert [table.name for table in spark.catalog.listTables(pattern="killed*")] == [
        "killed"
    ]


def test_publish_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish(spark.range(1), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_schema_validation_reports_all_errors(spark, tmp_path):
    tables = PanelTables(spark, write_tables(tmp_path, {}))
    pq.write_table(
        pa.table({"pv_p_id": ["1"], "pv_vd_id": [1]}),
        tmp_path / "panelistas_variables_select.parquet",
    )
    with pytest.raises(
        SchemaError,
        match=r"pv_p_id is string, not bigint.*lacks column pv_valor \(int\)",
    ):
        tables.check_schemas(["panelistas", "panelistas_variables_select"])
    with pytest.raises(SchemaError, match="panelistas is not at"):
        PanelTables(spark, tmp_path / "nowhere").check_schemas(["panelistas"])
    with pytest.raises(ValueError, match="Unknown source tables: members"):
        PanelTables(spark, members=spark.range(1))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_file_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_file_path(materialize(spark.range(3), "outside"))
    with scratch_scope(spark):
        (inner_path,) = run_concurrently(
            spark, [lambda: get_file_path(materialize(spark.range(3), "inside"))]
        )
        assert inner_path.is_relative_to(urlparse(get_shared_root(spark)).path)
    assert outer_path.exists()
    assert not inner_path.exists()


def test_scratch_relay_retains_latest_table_until_enclosing_scope_exits(spark):
    def write_scratch_table() -> Path:
        return Path(urlparse(materialize(spark.range(3), "step").inputFiles()[0]).path)

    with scratch_scope(spark):
        outer_path = write_scratch_table()
        with scratch_relay(spark) as drop_older:
            older_path = write_scratch_table()
            latest_path = write_scratch_table()
            drop_older()
        assert [path.exists() for path in (outer_path, older_path, latest_path)] == [
            True,
            False,
            True,
        ]
    assert not latest_path.exists()


def test_get_shared_root_raises_on_cluster_without_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


MEMBERS = [
    (-(2**62), "lowest", "ES", 1, "0000-00-00", at("2022-03-27 02:30:00.000001"), 70),
    (2**62 + 1, "highest", "MX", None, None, None, None),
    (3, "padded", "MX ", 1, "", at("2010-01-01"), 70),
    (4, "lower case", "es", 1, "", at("2010-01-01"), 70),
    (5, "nowhere", None, 1, "", at("2010-01-01"), 70),
    (None, "it's 📱", "ES", 2, " ", at("1969-12-31 23:59:59"), 81),
]
