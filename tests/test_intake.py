"""Tests for ingestion, validation and incremental loads: quarantining, idempotency and failure recovery."""

from __future__ import annotations

import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelmill import PanelTables
from panelmill.plans.intake.mail_files import Delivery, ingest_mail_lists
from panelmill.plans.intake.validation import VALIDATION_RULES, validate_sources
from panelmill.plans.meter.daily_counts import DailyActivityCounts
from panelmill.plans.recruitment.profile import member_region
from panelmill.plans.sharing.permissions import CurrentPermissions
from panelmill.plans.statements import load_sql
from panelmill.sources import stored_table
from panelmill.sources.csv_files import COMMA_NA, SEMICOLON_NA
from panelmill.sources.tables import SchemaError
from tests.support import (
    Stopped,
    to_arrow_table,
    assert_same_table,
    at,
    to_multiset,
    write_inbox_file,
    executed_plan,
    create_panel_tables,
    run_sql,
    inject_failure,
)

HEADER = "p_codigo,mail_tags_project,mail_timestamp,click_link,click_link_tags\n"


def test_malformed_mail_records_are_quarantined_with_raw_text(spark, tmp_path):
    # The malformed records are synthetic.
    opens_csv = "a,p,2022-03-02 10:00:00,NA,NA\nNA,p,2022-03-02 10:00:00,NA,NA\nNA,p,never,NA,NA\ncut,short\n"
    (tmp_path / "opens.csv").write_text(HEADER + opens_csv)
    (tmp_path / "clicks.csv").write_text(
        HEADER.replace(",", ";") + 'b;p;2022-03-02 10:00:00;"x;\ny";""\n'
    )
    deliveries = [
        Delivery("opens", tmp_path / "opens.csv", COMMA_NA),
        Delivery("clicks", tmp_path / "clicks.csv", SEMICOLON_NA),
    ]
    for _ in range(2):
        result = ingest_mail_lists(
            spark, deliveries, tmp_path / "accepted", tmp_path / "quarantine"
        )

    sent_at = at("2022-03-02 10:00")
    accepted = [
        ("opens", "a", "p", sent_at, None, None, "ok"),
        ("clicks", "b", "p", sent_at, "x;\ny", "", "ok"),
    ]
    assert to_multiset(result.accepted) == to_multiset(accepted)
    assert to_multiset(
        result.quarantined.select("verdict", "raw_time", "raw_record")
    ) == to_multiset(
        [
            ("no_code", "2022-03-02 10:00:00", None),
            ("bad_time", "never", None),
            ("bad_record", None, "cut,short"),
        ]
    )


def test_validation_quarantines_full_rows_and_overwrites_on_rerun(spark, tmp_path):
    rules = [
        rule
        for rule in VALIDATION_RULES
        if rule.column in ("pv_p_id", "p_fecha_nacimiento")
    ]
    members = [{"p_id": 1, "p_codigo": "a", "p_fecha_nacimiento": "1987-02-30"}]
    tables = create_panel_tables(
        spark,
        panelistas=members,
        panelistas_variables_select=[(1, 5), (2, 5), (2, 5), (None, 5)],
    )
    counts_df = validate_sources(tables, tmp_path, rules)
    assert to_multiset(counts_df) == to_multiset(
        [("pv_p_id", 4, 1, 2), ("p_fecha_nacimiento", 1, 0, 1)]
    )
    quarantined = {
        row[:2]: json.loads(row.record)
        for row in spark.read.parquet(str(tmp_path)).collect()
    }
    assert quarantined == {
        ("panelistas_variables_select", "pv_p_id"): {"pv_p_id": 2, "pv_vd_id": 5},
        ("panelistas", "p_fecha_nacimiento"): members[0],
    }

    validate_sources(create_panel_tables(spark), tmp_path, rules)
    assert spark.read.parquet(str(tmp_path)).isEmpty()
    with pytest.raises(SchemaError, match="panelistas lacks column p_pais"):
        validate_sources(
            tables.replacing(panelistas=tables.members.drop("p_pais")), tmp_path, rules
        )


def test_current_permissions_resume_after_failure_regardless_of_batch_boundaries(
    spark, awkward, tmp_path, monkeypatch
):
    changelog_df = PanelTables(spark, awkward).geoloc
    permissions = CurrentPermissions(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        inject_failure(
            patch,
            stored_table,
            "create_marker",
            lambda *_: len(permissions.table.batches()) == 1,
        )
        permissions.catch_up(changelog_df, batches=3)
    assert not permissions.read().isEmpty()

    for _ in range(2):
        permissions.catch_up(changelog_df, batches=2)
    assert permissions.table.batches() == [
        "ids_up_to_7399",
        "ids_up_to_14884",
        "ids_up_to_22201",
    ]
    permissions.merge_batch("oldest_again", changelog_df.filter("geo_id < 2000"))
    assert_same_table(
        permissions.read(), run_sql(awkward, load_sql("geoloc_current_upsert"))
    )


def test_late_activity_is_counted_by_event_date_and_loads_are_idempotent(
    spark, tmp_path, monkeypatch
):
    march, april = date(2022, 3, 3), date(2022, 4, 20)
    rows = [
        (1, 7, 20220302, 0, "all", march),
        (1, 7, 20220302, 0, "web", april),
        (1, 7, 20220302, 0, "all", None),
    ]
    rows += [
        (1, 7, 20220419, 0, "all", april),
        (1, None, 20220302, 0, "all", march),
        (1, 7, 20220431, 0, "all", april),
    ]
    inbox = write_inbox_file(
        tmp_path / "inbox", to_arrow_table("behav_activity_ft", rows)
    )
    tables = create_panel_tables(spark, behav_activity_ft=rows)
    counts = DailyActivityCounts(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_failure(
            patch, stored_table, "create_marker", lambda _, path: ".2022-04_" in path
        )
        counts.catch_up(tables, inbox)
    assert counts.read().collect() == [(7, date(2022, 3, 2), 1, 1, march)]

    assert counts.catch_up(tables, inbox) == [
        "2022-04_delivery_0",
        "undated_delivery_0",
    ]
    assert counts.catch_up(tables, inbox) == []
    counts.merge_load("2022-03_delivery_0", tables.activity)
    assert counts.read(last=date(2022, 3, 31)).collect() == [
        (7, date(2022, 3, 2), 3, 2, april)
    ]
    april_df = counts.read(first=date(2022, 4, 19))
    assert april_df.collect() == [(7, date(2022, 4, 19), 1, 1, april)]
    assert re.search(
        r"PartitionFilters: [^]]*activity_month#\d+ >= 2022-04-01",
        executed_plan(april_df),
    )
    rejected = [("2022-03_delivery_0", None), ("2022-04_delivery_0", 7)]
    assert to_multiset(
        counts.rejected().select("load_name", "device_key")
    ) == to_multiset(rejected)


def test_new_rows_for_loaded_months_and_undated_rows_load_without_rereading_files(
    spark, awkward, tmp_path
):
    activity = pq.read_table(f"{awkward}/behav_activity_ft.parquet").sort_by(
        "load_date"
    )
    first, second = (
        activity.take(list(range(offset, len(activity), 2))) for offset in range(2)
    )
    counts = DailyActivityCounts(spark, tmp_path)
    inbox = tmp_path / "inbox"
    loads = counts.catch_up(PanelTables(spark), write_inbox_file(inbox, first))
    # Deliberately corrupt the processed file so that rereading it would fail.
    (inbox / "delivery-1.parquet").write_text("not parquet")
    assert counts.catch_up(PanelTables(spark), write_inbox_file(inbox, second)) == [
        name[:-1] + "1" for name in loads
    ]
    assert loads[-1] == "undated_delivery_0"
    assert_same_table(
        counts.read(), run_sql(awkward, load_sql("activity_incremental_load"))
    )
