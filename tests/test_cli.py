"""Tests for the CLI and settings files."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelmill import PanelTables, Wave, cli
from panelmill.catalog import QUERIES
from panelmill.cli import main
from panelmill.plans.statements import load_sql
from panelmill.session import run_concurrently
from panelmill.settings import load_settings
from tests.support import (
    to_arrow_table,
    assert_same_table,
    to_multiset,
    read_csv_export,
    run_sql,
    fetch_sql_rows,
)


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_publishes_its_result(spark, sample, tmp_path):
    main(["query", "member_region", "--tables", sample, "--target", str(tmp_path)])
    assert_same_table(
        spark.read.parquet(str(tmp_path)), run_sql(sample, load_sql("member_region"))
    )


def test_query_accepts_date_and_settings_and_writes_side_outputs(
    spark, sample, tmp_path
):
    (tmp_path / "spain.toml").write_text('[study]\nsurveys = ["app_ES"]\n')
    options = ["--tables", sample, "--settings", f"{tmp_path}/spain.toml"]
    main(
        [
            "query",
            "activity_matrix_for_dates",
            *options,
            "--as-of",
            "2022-04-10",
            "--target",
            f"{tmp_path}/week",
        ]
    )
    main(["query", "activity_matrix", *options, "--outputs", str(tmp_path)])
    week_df, matrix_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("week", "matrix")
    )
    assert week_df.columns[-2] == "d_2022_04_10" and len(matrix_df.columns) > 50
    assert (
        0
        < week_df.count()
        == matrix_df.count()
        < len(fetch_sql_rows(sample, load_sql("activity_matrix")))
    )


def test_report_reads_exported_mail_lists_and_lists_with_extra_columns(
    spark, sample, tmp_path
):
    main(["export-mail", "--tables", sample, "--folder", str(tmp_path)])
    (member_code,) = fetch_sql_rows(
        sample, f"SELECT min(p_codigo) FROM ({load_sql('invited_cohort')})"
    )[0]
    (tmp_path / "own.csv").write_text(
        f'p_codigo,link name\n{member_code},"top, left"\n'
    )
    mail_list_args = ["--mail-lists", f"{tmp_path}/open.csv", f"{tmp_path}/own.csv"]
    main(
        [
            "report",
            "--tables",
            sample,
            "--as-of",
            "2022-07-01",
            "--target",
            f"{tmp_path}/report",
            *mail_list_args,
        ]
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert report_df.filter("clicked = 1").select(
        "p_codigo", "link name"
    ).distinct().collect() == [(member_code, "top, left")]
    assert (
        report_df.filter("opened = 1").count()
        == report_df.filter("mail_tags_project IS NOT NULL").count()
        > 0
    )


def test_normalised_tables_are_staged_and_assembled(spark, tmp_path, monkeypatch):
    members = to_arrow_table(
        "panelistas", [{"p_id": 1, "p_codigo": "a", "p_pais": "MX", "p_ub_id": 5}]
    )
    normalised_tables = {
        "members": members.drop_columns(
            ["pa_nombres", "panelist_key", "panelist_state", "meter_status"]
        ),
        "memberships": {"ppa_p_id": [1], "ppa_pa_id": [7]},
        "member_dimension": {
            "panelist_code": ["a"],
            "panelist_key": [70],
            "panelist_state": ["active"],
        },
        "meter_accounts": {"public_id": ["a"], "status": ["running"]},
        "surveys": {"enc_id": [1], "enc_nombre": ["app_MX"]},
        "variables": {"vd_id": [1], "vd_nombre": ["age"]},
        "locations": {"ub_id": [5], "ub_nivel_1": [1]},
        **{
            f"regions_{code}": {"id": [1], "nombre": [f"north {code}"]}
            for code in ("CL", "AR", "BR", "MX", "ES")
        },
    }
    for name, data in normalised_tables.items():
        pq.write_table(pa.table(data), tmp_path / f"{name}.parquet")
    read_calls = []

    def fake_read_database(*args):
        read_calls.append(args[-2:])
        return spark.sql("SELECT 7 AS pa_id, 'panel_MX' AS pa_nombre")

    monkeypatch.setattr(cli, "read_database", fake_read_database)
    for partition_args in ([], ["--split-by", "pa_id"]):
        main(
            [
                "stage",
                "panels",
                "jdbc:made-up",
                "panels",
                "--tables",
                str(tmp_path),
                *partition_args,
            ]
        )
    assert read_calls == [(None, 1), ("pa_id", 8)]

    main(["assemble", str(tmp_path), "--tables", f"{tmp_path}/tables"])
    assert to_multiset(
        QUERIES["member_region"](spark, f"{tmp_path}/tables")
    ) == to_multiset([("a", "MX", "north MX")])
    assert PanelTables(spark, f"{tmp_path}/tables").members.first().pa_nombres == [
        "panel_MX"
    ]


def test_audit_reads_country_from_settings_file(spark, awkward, tmp_path):
    (tmp_path / "mexico.toml").write_text('[audit]\ncountry = "MX"\n')
    options = [
        "--as-of",
        "2022-07-01",
        "--folder",
        str(tmp_path),
        "--settings",
        str(tmp_path / "mexico.toml"),
    ]
    main(["audit", "--tables", awkward, *options])
    findings = fetch_sql_rows(
        awkward, f"FROM ({load_sql('deviations_all_countries')}) WHERE p_pais = 'MX'"
    )
    assert (
        read_csv_export(tmp_path / "output_df1_2022_07_01.csv")[1].total()
        == len(findings)
        > 0
    )


def test_each_job_command_writes_output(spark, sample, tmp_path):
    commands = {
        "report --as-of 2022-07-01 --target": "part-*",
        "matrix --target": "part-*",
        "query usage_time_segments --outputs": "segment-profiles/part-*",
        "validate --quarantine": "part-*",
        "export-mail --folder": "open.csv/part-*",
        "backfill --first 2022-06-30 --last 2022-07-01 --folder": "output_df2_2022_06_30.csv/part-*",
        "register --as-of 2022-07-01T06:00 --folder": "commits/*.2022-07-01.*",
        "repair --as-of 2022-07-01 --folder": "commits/*.repair_2022_07_01.*",
        "load-activity --folder": "counts/commits/*.2022-06_delivery_0.*",
        "load-permissions --folder": "commits/*",
        "stream sharing-lapses --as-of 2022-07-01 --folder": "result/commits/*",
    }
    output_dirs = {command: tmp_path / command.split()[0] for command in commands}
    jobs = [
        partial(main, [*command.split(), str(output_dirs[command]), "--tables", sample])
        for command in commands
    ]
    run_concurrently(spark, jobs)
    assert [
        command
        for command, pattern in commands.items()
        if not any(output_dirs[command].glob(pattern))
    ] == []


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "study.toml"
    path.write_text(
        '[study]\nsurveys = ["app_PT"]\nwaves = [{start = 2023-01-09T08:00:00, countries = ["PT"]}]\n'
    )
    study, audit = load_settings(path)
    assert (study.surveys, study.frozen_status, audit.country) == (
        ("app_PT",),
        81,
        "ES",
    )
    assert study.waves == (Wave(datetime(2023, 1, 9, 8), countries=("PT",)),)

    for invalid_toml in ('[audit]\ncontry = "MX"\n', '[audits]\ncountry = "MX"\n'):
        path.write_text(invalid_toml)
        with pytest.raises(TypeError, match="contry|audits"):
            load_settings(path)
