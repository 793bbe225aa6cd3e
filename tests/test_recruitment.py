"""Tests for the recruitment report job and for recruitment queries against hand-computed results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from panelmill import PanelTables
from panelmill.plans.audit.runs import run_mapping_audit
from panelmill.plans.mail.lists import MailLists, export_mail_lists, read_code_lists
from panelmill.plans.meter.devices import primary_device
from panelmill.plans.recruitment.cohort import get_invitations
from panelmill.plans.recruitment.outcomes import evaluate_activation_ab_test
from panelmill.plans.recruitment.report import (
    REPORT_COLUMNS,
    build_report,
    run_recruitment_report,
)
from panelmill.plans.recruitment.targeting import compute_raking_weights
from panelmill.plans.statements import load_sql
from panelmill.settings import AS_OF, AUDIT, STUDY
from panelmill.sources.tables import SchemaError
from tests.support import (
    at,
    to_multiset,
    read_csv_export,
    create_panel_tables,
    run_sql,
    fetch_sql_rows,
)

SURVEYS = [(1, "encuesta", "app_MX"), (2, "encuesta", "app_MX_AB")]
INVITED_AT = at("2022-03-02 10:00")


def make_member(p_id: int, code: str, **columns) -> dict:
    return {"p_id": p_id, "p_codigo": code, "panelist_key": p_id, **columns}


def make_invitation(p_id: int, survey: int = 1, when=INVITED_AT) -> tuple:
    return p_id, survey, 20, None, when


def make_activation(p_id: int, when=INVITED_AT) -> tuple:
    return p_id, 1, 21, "CO_0", when


@pytest.fixture
def small_study(spark) -> PanelTables:
    return create_panel_tables(
        spark,
        catalogos=SURVEYS,
        panelistas=[
            make_member(1, "a"),
            make_member(2, "b"),
            make_member(3, "c"),
            make_member(4, "uninvited"),
        ],
        eventos_panelista=[
            make_invitation(1),
            make_invitation(2),
            make_invitation(3),
            make_activation(1),
            make_activation(1),
        ],
        geoloc_state=[(1, "a", "ALWAYS"), (2, "a", "OFF")],
        daily_records=[("a", date(2022, 3, 2))] * 2
        + [("b", date(2022, 3, 4)), ("uninvited", date(2022, 3, 3))],
    )


def test_report_fans_out_joins_adds_date_columns_and_overwrites_on_rerun(
    spark, small_study, tmp_path
):
    output_path = str(tmp_path / "report")
    csv_path = tmp_path / "copy"
    run_recruitment_report(small_study, STUDY, AS_OF, output_path, csv_copy=csv_path)
    report_df = spark.read.parquet(output_path)
    assert report_df.columns == [
        *REPORT_COLUMNS,
        "d_2022_03_02",
        "d_2022_03_04",
        "Days",
    ]
    assert to_multiset(
        report_df.select(
            "p_codigo", "activated", "geoloc_state", "opened", *report_df.columns[-3:]
        )
    ) == {
        ("a", 1, "ALWAYS", None, 2, 0, 2): 2,
        ("a", 1, "OFF", None, 2, 0, 2): 2,
        ("b", 0, None, None, 0, 1, 1): 1,
        ("c", 0, None, None, None, None, None): 1,
    }
    header, records = read_csv_export(csv_path, ";")
    assert header == report_df.columns
    assert [record[-3:] for record in records if record[0] == "c"] == [
        ("NA", "NA", "NA")
    ]

    (tmp_path / "report" / "_temporary").mkdir()
    run_recruitment_report(
        small_study, replace(STUDY, surveys=("nobody's",)), AS_OF, output_path
    )
    assert spark.read.parquet(output_path).columns == [*REPORT_COLUMNS, "Days"]
    assert spark.read.parquet(output_path).isEmpty()


def test_report_and_audit_raise_schema_error_on_renamed_column(small_study, tmp_path):
    tables = small_study.replacing(
        panelistas=small_study.members.withColumnRenamed("p_pais", "country")
    )
    for run_job, settings in (
        (run_recruitment_report, STUDY),
        (run_mapping_audit, AUDIT),
    ):
        with pytest.raises(SchemaError, match="panelistas lacks column p_pais"):
            run_job(tables, settings, AS_OF, str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_extra_mail_list_columns_pass_through_to_report(spark, small_study, tmp_path):
    (tmp_path / "opens.csv").write_text("p_codigo,wave\nb,1\nb,1\nb,2\nunknown,1\n")
    (tmp_path / "clicks.csv").write_text("p_codigo,wave,link name\nb,2,button\n")
    opens_schema = "p_codigo string, wave int"
    schemas = {
        "opens_schema": opens_schema,
        "clicks_schema": f"{opens_schema}, `link name` string",
    }
    mail_lists = read_code_lists(
        spark, tmp_path / "opens.csv", tmp_path / "clicks.csv", **schemas
    )
    report_df = build_report(small_study, STUDY, AS_OF, mail_lists).where(
        "p_codigo != 'a'"
    )
    assert to_multiset(
        report_df.select(
            "p_codigo", "opened", "clicked", "wave_x", "wave_y", "link name"
        )
    ) == {
        ("b", 1, 1, 1, 2, "button"): 2,
        ("b", 1, 1, 2, 2, "button"): 1,
        ("c", None, None, None, None, None): 1,
    }
    with pytest.raises(ValueError, match="report columns: region"):
        build_report(
            small_study,
            STUDY,
            AS_OF,
            MailLists(mail_lists.opens.toDF("p_codigo", "region"), mail_lists.clicks),
        )


def test_primary_device_counts_activity_of_all_cohort_users_and_breaks_ties_by_lowest_key(
    spark,
):
    activity = [(1, 1), (1, 1), (1, 2), (1, 2), (2, 2), (3, 4), (3, 3), (4, 1), (4, 1)]
    tables = create_panel_tables(
        spark,
        catalogos=SURVEYS,
        panelistas=[
            make_member(1, "a"),
            make_member(2, "b"),
            make_member(3, "c"),
            make_member(4, "uninvited"),
        ],
        eventos_panelista=[
            make_invitation(1),
            make_invitation(1),
            make_invitation(2),
            make_invitation(3),
        ],
        device_dm=[(device, "smartphone") for device in range(1, 5)],
        behav_activity_ft=[
            (key, device, 20220302, 0, "all") for key, device in activity
        ],
    )
    assert to_multiset(primary_device(tables, STUDY)) == to_multiset(
        [("a", 2, 3), ("b", 2, 3), ("c", 3, 1)]
    )


@pytest.mark.parametrize("ids", [200, 201])
def test_invitations_include_all_ids_for_survey_name_regardless_of_count(spark, ids):
    surveys = [(2**40 + n, "encuesta", "app_MX") for n in range(ids)]
    tables = create_panel_tables(
        spark,
        catalogos=surveys,
        eventos_panelista=[make_invitation(1, 2**40 + n) for n in range(ids + 5)],
    )
    assert to_multiset(get_invitations(tables, STUDY).select("p_id", "enc_nombre")) == {
        (1, "app_MX"): ids
    }


def test_ab_test_matches_hand_computed_result(spark):
    events = [
        make_invitation(1),
        make_invitation(1, survey=2),
        make_invitation(2),
        make_invitation(3, survey=2),
        make_invitation(4, survey=2),
    ]
    events += [
        make_activation(1, at("2022-03-16 10:00:01")),
        make_activation(3, at("2022-03-16 10:00")),
        make_activation(4),
    ]
    events += [make_invitation(5, when=at("2022-06-17")), make_invitation(99)]
    members = [make_member(n, f"m{n}") for n in range(1, 6)]
    tables = create_panel_tables(
        spark, catalogos=SURVEYS, panelistas=members, eventos_panelista=events
    )
    assert evaluate_activation_ab_test(tables, STUDY, AS_OF).collect() == [
        (2, 0, 2, 2, 1.0, 2.0)
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_raking_matches_row_level_iterative_proportional_fitting(
    request, large_scale, tables
):
    folder = request.getfixturevalue(tables)
    population = run_sql(
        folder,
        f"""SELECT *, p_id IN (SELECT p_id FROM ({load_sql("activations")})) AS sampled
            FROM ({load_sql("aged_members")})
            WHERE p_estado = 70 AND p_pais IN {STUDY.countries} AND p_sexo IN (1, 2) AND age_range IS NOT NULL""",
    ).to_pandas()
    sample = population[population.sampled].assign(weight=1.0)
    for margin in ["p_pais", "p_sexo", "age_range"] * 20:
        target_totals = sample[margin].map(population[margin].value_counts())
        sample.weight *= target_totals / sample.groupby(margin).weight.transform("sum")

    actual = dict(
        compute_raking_weights(PanelTables(large_scale, folder), STUDY, AS_OF)
        .select("p_codigo", "weight")
        .collect()
    )
    assert len(actual) > 3
    assert actual == pytest.approx(dict(zip(sample.p_codigo, sample.weight)))


def test_mail_exports_match_sql_and_are_idempotent(spark, awkward, tmp_path):
    study_with_duplicates = replace(STUDY, mail_projects=STUDY.mail_projects * 2)
    for _ in range(2):
        export_mail_lists(PanelTables(spark, awkward), study_with_duplicates, tmp_path)

    def format_value(value) -> str:
        return (
            "NA"
            if value is None
            else (
                value
                if isinstance(value, str)
                else value.isoformat(" ", "microseconds")
            )
        )

    for filename, query_name in {
        "open.csv": "study_opens",
        "click.csv": "study_clicks",
    }.items():
        header, records = read_csv_export(tmp_path / filename, ";")
        assert header[:3] == ["panelist_code", "mail_tags_project", "mail_timestamp"]
        assert records == to_multiset(
            map(format_value, row)
            for row in fetch_sql_rows(awkward, load_sql(query_name))
        )
