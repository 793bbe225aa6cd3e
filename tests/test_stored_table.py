"""Tests that StoredTable applies batches exactly once and stays consistent after a failure."""

from __future__ import annotations

from pathlib import Path

import pytest

from panelmill.sources import stored_table
from panelmill.sources.literals import create_literal_table
from panelmill.sources.stored_table import StoredTable, build_sum_merge_exprs
from tests.support import Stopped, to_multiset, bytes_read, inject_failure

SCHEMA = "team string, player string, points bigint"
SUM_POINTS = build_sum_merge_exprs("points")


@pytest.fixture
def table(large_scale, tmp_path) -> StoredTable:
    return StoredTable(large_scale, tmp_path, SCHEMA, ["team", "player"], max_changes=2)


@pytest.fixture
def rows(large_scale):
    return lambda *records: create_literal_table(large_scale, records, SCHEMA)


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().isEmpty()
    assert table.read().dtypes == [
        ("team", "string"),
        ("player", "string"),
        ("points", "bigint"),
    ]


def test_merge_is_idempotent_and_matches_null_keys(table, rows):
    for batch_name in ("first", "second", "first", "second"):
        table.merge(batch_name, rows(("a", None, 1), (batch_name, "x", 5)), SUM_POINTS)
    assert table.batches() == ["first", "second"]
    assert to_multiset(table.read()) == to_multiset(
        [("a", None, 2), ("first", "x", 5), ("second", "x", 5)]
    )


def test_upsert_can_overwrite_a_value_with_null(table, rows):
    table.upsert("first", rows(("a", "x", 1), ("a", "y", 2)))
    table.upsert("second", rows(("a", "x", None)))
    assert to_multiset(table.read()) == to_multiset([("a", "x", None), ("a", "y", 2)])


def test_sync_changes_only_its_scope_and_writes_only_differences(
    spark, table, rows, tmp_path
):
    table.sync(
        "first",
        rows(
            ("a", "same", 1), ("a", "changed", 1), ("a", "gone", 1), ("b", "outside", 1)
        ),
    )
    source_df = rows(("a", "same", 1), ("a", "changed", None), ("a", "new", 1))
    table.sync("second", source_df, scope=source_df.select("team").distinct())
    assert to_multiset(table.read()) == to_multiset(source_df) + to_multiset(
        [("b", "outside", 1)]
    )
    (batch_dir,) = tmp_path.glob("data/*.second.*")
    assert {row.player for row in spark.read.parquet(str(batch_dir)).collect()} == {
        "changed",
        "gone",
        "new",
    }


def test_failure_before_commit_preserves_previous_version(table, rows, monkeypatch):
    table.merge("first", rows(("a", "x", 1)), SUM_POINTS)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure(patch, stored_table, "create_marker", lambda *_: True)
        table.merge("second", rows(("a", "x", 10)), SUM_POINTS)
    assert table.read().collect() == [("a", "x", 1)]

    table.merge("second", rows(("a", "x", 10)), SUM_POINTS)
    assert table.read().collect() == [("a", "x", 11)]
    assert len(table.superseded_folders()) == 1


def test_changes_are_compacted_into_snapshot_to_limit_files_read(table, rows):
    table.upsert("b0", rows(("a", "x", 0), ("deleted", "x", 0)))
    table.sync("b1", rows(("a", "x", 0)))
    for batch_name in ("b2", "b3", "b4"):
        table.merge(batch_name, rows(("a", "x", 1)), SUM_POINTS)
    assert table.read().collect() == [("a", "x", 3)]
    assert {
        Path(file).parent.name.split(".")[2] for file in table.read().inputFiles()
    } == {"b3", "b4"}
    assert len(table.superseded_folders()) == 3


def test_scope_on_partition_column_prunes_partitions(large_scale, tmp_path):
    table = StoredTable(
        large_scale, tmp_path, SCHEMA, ["player", "team"], partition_by="team"
    )
    table.upsert(
        "first",
        create_literal_table(large_scale, [("a", "x", 1), ("b", "x", 2)], SCHEMA),
    )
    # Corrupt the other partition so the read fails unless it is pruned.
    for file in tmp_path.glob("data/*/team=b/part-*"):
        file.write_text("not parquet")
    assert table.read(
        create_literal_table(large_scale, [("a",)], "team string")
    ).collect() == [("a", "x", 1)]


def test_partitioned_table_supports_empty_batches_and_compaction(
    large_scale, rows, tmp_path
):
    table = StoredTable(
        large_scale,
        tmp_path,
        SCHEMA,
        ["player", "team"],
        partition_by="team",
        max_changes=2,
    )
    for batch_id, batch in enumerate(
        [[], [("a", "x", 1), (None, "x", 1)], [], [("a", "x", 1)], [(None, "x", 5)]]
    ):
        table.merge(f"b{batch_id}", rows(*batch), SUM_POINTS)
    assert to_multiset(table.read()) == to_multiset([("a", "x", 2), (None, "x", 6)])


def test_compaction_rewrites_only_changed_partitions_into_one_file_each(
    large_scale, rows, tmp_path
):
    table = StoredTable(
        large_scale,
        tmp_path,
        SCHEMA,
        ["player", "team"],
        partition_by="team",
        max_changes=1,
    )
    table.upsert(
        "b0",
        rows(
            ("quiet", "x", 1),
            ("emptied", "x", 1),
            *(("busy", player, 1) for player in "xyz"),
        ),
    )
    table.sync("b1", rows(), scope=rows(("emptied", "x", 1)).select("team"))
    table.merge("b2", rows(("busy", "x", 1)), SUM_POINTS)
    assert to_multiset(table.read()) == to_multiset(
        [("quiet", "x", 1), ("busy", "x", 2), ("busy", "y", 1), ("busy", "z", 1)]
    )
    assert sorted(
        file.parent.name for file in tmp_path.glob("data/*.b2.*/*/part-*")
    ) == ["team=busy", "team=emptied"]
    assert [Path(folder).name for folder in table.superseded_folders()[:2]] == [
        "team=busy",
        "team=emptied",
    ]


def test_single_row_merge_scans_small_fraction_of_large_table(spark, tmp_path):
    session = spark.newSession()
    # Disable vectored reads because the bytes-read metric does not count them.
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    table = StoredTable(session, tmp_path, SCHEMA, ["team", "player"])
    table.upsert(
        "first",
        session.range(10**6).selectExpr(
            "string(id) AS team", "'x' AS player", "id AS points"
        ),
    )
    bytes_before_merge = bytes_read(spark)
    table.merge(
        "second", create_literal_table(session, [("77", "x", 1)], SCHEMA), SUM_POINTS
    )
    bytes_after_merge = bytes_read(spark)
    assert table.read().filter("points != bigint(team)").collect() == [("77", "x", 78)]
    assert (
        bytes_after_merge - bytes_before_merge
        < (bytes_read(spark) - bytes_after_merge) / 5
    )


def test_small_changes_are_compacted_without_rewriting_large_table(
    large_scale, table, rows
):
    table.upsert(
        "b0",
        large_scale.range(50_000).selectExpr(
            "string(id) AS team", "'x' AS player", "0L AS points"
        ),
    )
    table.sync("b1", rows(), scope=rows(("1", "x", 0)).select("team"))
    for batch_name in ("b2", "b3", "b4"):
        table.merge(batch_name, rows(("2", "x", 1)), SUM_POINTS)
    assert table.read().filter("team IN ('1', '2')").collect() == [("2", "x", 3)]
    assert {
        Path(file).parent.name.split(".")[2] for file in table.read().inputFiles()
    } == {"b0", "b3", "b4"}


def test_batch_names_must_be_valid_file_names(table, rows):
    with pytest.raises(ValueError, match="batch name"):
        table.upsert("../elsewhere", rows())
