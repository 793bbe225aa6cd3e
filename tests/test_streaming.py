"""Tests that each streaming job matches its reference SQL after multiple micro-batches and restarts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelmill import PanelTables
from panelmill.plans.statements import load_sql
from panelmill.settings import AS_OF, AUDIT, STUDY
from panelmill.streaming.audit import SignupAuditMonitor
from panelmill.streaming.live_table import LiveTable
from panelmill.streaming.mail import HourlyOpens
from panelmill.streaming.meter import PrimaryDevices
from panelmill.streaming.recruitment import InvitationMatches, RecruitmentStatus
from panelmill.streaming.sharing import (
    DailySharing,
    SharingLapses,
    _aggregate_records_by_code,
)
from tests.support import (
    Stopped,
    to_arrow_table,
    assert_same_table,
    at,
    to_multiset,
    write_inbox_file,
    create_panel_tables,
    record_plans,
    run_sql,
)

STREAMS = {
    "stream_recruitment_status": lambda tables, job_dir: RecruitmentStatus(
        tables, STUDY, job_dir
    ),
    "stream_invitation_matches": lambda tables, job_dir: InvitationMatches(
        tables, STUDY, job_dir
    ),
    "stream_daily_sharing": lambda tables, job_dir: DailySharing(
        tables, STUDY, job_dir
    ),
    "stream_sharing_lapses": lambda tables, job_dir: SharingLapses(
        tables, AS_OF, job_dir
    ),
    "stream_primary_device": lambda tables, job_dir: PrimaryDevices(
        tables, STUDY, job_dir
    ),
    "stream_mail_opens_hourly": HourlyOpens,
    "stream_signup_alarm": lambda tables, job_dir: SignupAuditMonitor(
        tables, AUDIT, AS_OF, job_dir
    ),
}


def fail_next_batch(job: LiveTable, after_result: bool) -> LiveTable:
    """Make the job's next batch fail once its state tables commit, either before or after the result commit."""
    original_write = job.result._write

    def failing_write(*args):
        if after_result:
            original_write(*args)
        raise Stopped

    job.result._write = failing_write
    return job


@pytest.fixture(scope="module")
def final_tables(request, spark, awkward, tmp_path_factory):
    """Return result futures for the selected streams, run with injected failures and concurrently to save time."""

    def run_with_failures(name: str, base_dir: Path) -> pa.Table:
        def create_job() -> LiveTable:
            return STREAMS[name](PanelTables(spark, awkward), str(base_dir / "job"))

        source = pq.read_table(f"{awkward}/{create_job().source}.parquet")
        shuffled_indices = random.Random(3).sample(range(len(source)), len(source))
        first_batch, second_batch, third_batch = (
            source.take(shuffled_indices[offset::3]) for offset in range(3)
        )

        create_job().catch_up(write_inbox_file(base_dir / "inbox", first_batch))
        inbox = write_inbox_file(base_dir / "inbox", second_batch)
        for after_result in (False, True):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                fail_next_batch(create_job(), after_result).catch_up(inbox)
        result_df = create_job().catch_up(
            write_inbox_file(base_dir / "inbox", third_batch)
        )
        assert create_job().result.batches() == ["batch_0", "batch_1", "batch_2"]
        return result_df.toArrow()

    tests = [
        item for item in request.session.items if "final_tables" in item.fixturenames
    ]
    stream_names = [item.callspec.params["name"] for item in tests]
    with ThreadPoolExecutor(len(stream_names)) as pool:
        return {
            name: pool.submit(run_with_failures, name, tmp_path_factory.mktemp(name))
            for name in stream_names
        }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_out_of_order_batches_and_restarts(
    final_tables, awkward, name
):
    expected = run_sql(awkward, load_sql(name))
    assert expected.num_rows > 0
    assert_same_table(final_tables[name].result(), expected)


def test_late_records_close_split_and_retract_lapses(spark, tmp_path):
    job = SharingLapses(PanelTables(spark), date(2022, 6, 30), str(tmp_path / "job"))

    def process_batch(*days: int) -> set[tuple]:
        records = to_arrow_table(
            "daily_records", [("a", date(2022, 6, day)) for day in days]
        )
        lapses = job.catch_up(write_inbox_file(tmp_path / "inbox", records)).collect()
        return {
            (
                row.last_shared.day,
                row.resumed_on and row.resumed_on.day,
                row.silent_days,
            )
            for row in lapses
        }

    assert process_batch(1) == {(1, None, 28)}
    assert process_batch(25, 9) == {(1, 9, 7), (9, 25, 15)}
    assert process_batch(2, 9) == {(9, 25, 15)}

    later_lapses_df = SharingLapses(
        PanelTables(spark), date(2022, 7, 3), job.folder
    ).read()
    assert later_lapses_df.filter("resumed_on IS NULL").collect() == [
        ("a", date(2022, 6, 25), None, 7)
    ]


def test_member_activity_can_change_another_members_primary_device(
    large_scale, tmp_path
):
    tables = create_panel_tables(
        large_scale,
        catalogos=[(1, "encuesta", "app_ES")],
        panelistas=[
            {"p_id": n, "p_codigo": code, "panelist_key": n}
            for n, code in enumerate("abc")
        ],
        eventos_panelista=[(n, 1, 20) for n in range(3)],
        device_dm=[(device, "smartphone") for device in (1, 2, 3)],
    )
    job = PrimaryDevices(tables, STUDY, str(tmp_path / "job"))

    def process_batch(*member_device_pairs: tuple[int, int]):
        activity = to_arrow_table(
            "behav_activity_ft",
            [(*pair, 20220302, 0, "all") for pair in member_device_pairs],
        )
        return to_multiset(job.catch_up(write_inbox_file(tmp_path / "inbox", activity)))

    assert process_batch((0, 1), (0, 2), (2, 1), *[(2, 3)] * 3) == to_multiset(
        [("a", 1, 2), ("c", 3, 3)]
    )
    assert process_batch((1, 2), (1, 2)) == to_multiset(
        [("a", 2, 3), ("b", 2, 3), ("c", 3, 3)]
    )


def test_finding_is_retracted_when_its_target_becomes_the_majority(spark, tmp_path):
    tables = create_panel_tables(
        spark,
        catalogos=[(1, "variable", "kids"), (2, "variable", "kids2")],
        campanyas=[(n, name, n, "FIRST_ACTIVITY") for n, name in enumerate("ABC")],
        connector_mappings=[(0, "kids", 1), (1, "kids", 2), (2, "kids", 2)],
    )
    job = SignupAuditMonitor(tables, AUDIT, AS_OF, str(tmp_path / "job"))

    def process_batch(*campaign_ids: int):
        recent_signup = {
            "p_pais": "ES",
            "p_estado": 70,
            "p_fecha_registro": at("2022-06-10"),
        }
        signups = to_arrow_table(
            "panelistas",
            [
                {"p_cam_id": campaign_id, **recent_signup}
                for campaign_id in campaign_ids
            ],
        )
        findings_df = job.catch_up(write_inbox_file(tmp_path / "inbox", signups))
        return findings_df.select("wrong_target", "cam_nombre", "signups").collect()

    assert process_batch(0, 1) == [("kids2", "B", 1)]
    assert process_batch(0, 2) == [("kids", "A", 2)]


@pytest.mark.parametrize("name", ["stream_recruitment_status", "stream_daily_sharing"])
def test_stateful_stream_continues_when_no_rows_match_a_member(
    spark, awkward, tmp_path, name
):
    job = STREAMS[name](
        PanelTables(spark, awkward, panelistas=create_panel_tables(spark).members),
        str(tmp_path / "job"),
    )
    for _ in range(2):
        inbox = write_inbox_file(
            tmp_path / "inbox", pq.read_table(f"{awkward}/{job.source}.parquet")
        )
    assert job.catch_up(inbox, files_per_batch=1).isEmpty()
    assert len(job.result.batches()) == 2


def test_daily_sharing_stores_no_state_for_codes_outside_cohort(spark, tmp_path):
    tables = create_panel_tables(
        spark,
        catalogos=[(1, "encuesta", "app_ES")],
        panelistas=[(1, "a")],
        eventos_panelista=[(1, 1, 20)],
    )
    job = DailySharing(tables, STUDY, str(tmp_path / "job"))
    day = date(2022, 6, 1)
    job.catch_up(
        write_inbox_file(
            tmp_path / "inbox",
            to_arrow_table("daily_records", [("a", day), ("a", day), ("other", day)]),
        )
    )
    assert job.member_days.read().collect() == [("a", day, "batch_0")]


def create_daily_sharing_job(spark, base_dir: Path, *members: tuple) -> DailySharing:
    """Create a DailySharing job for a cohort of members given as (code, country) tuples."""
    tables = create_panel_tables(
        spark,
        catalogos=[(1, "encuesta", "app_ES")],
        panelistas=[(member_id, *member) for member_id, member in enumerate(members)],
        eventos_panelista=[(member_id, 1, 20) for member_id in range(len(members))],
    )
    return DailySharing(tables, STUDY, str(base_dir / "job"))


def test_daily_sharing_does_not_reread_newly_written_state(
    large_scale, tmp_path, monkeypatch
):
    job = create_daily_sharing_job(large_scale, tmp_path, ("a", "ES"))
    day = date(2022, 6, 1)
    plans = []
    record_plans(monkeypatch, large_scale, lambda session: plans)
    totals_df = job.catch_up(
        write_inbox_file(
            tmp_path / "inbox", to_arrow_table("daily_records", [("a", day)] * 2)
        )
    )
    assert totals_df.collect() == [(day, "ES", 2, 1, 0)]
    assert not any("member-days" in plan for plan in plans)


def test_daily_sharing_shuffles_records_once_for_cohort_join(
    large_scale, tmp_path, monkeypatch
):
    codes = [str(i) for i in range(100)]
    day = date(2022, 6, 1)
    plans = []
    job = create_daily_sharing_job(
        large_scale, tmp_path, *((code, "ES") for code in codes)
    )
    record_plans(monkeypatch, large_scale, lambda session: plans)
    records = to_arrow_table(
        "daily_records",
        [
            (code, day, load_date)
            for load_date in (None, date(2022, 6, 3))
            for code in codes
        ],
    )
    assert job.catch_up(write_inbox_file(tmp_path / "inbox", records)).collect() == [
        (day, "ES", 200, 100, 100)
    ]
    (join_plan,) = (plan for plan in plans if "load_date" in plan and "p_pais" in plan)
    assert join_plan.count("Exchange") == 2


def test_hot_key_records_are_aggregated_by_day_before_join(large_scale):
    first_day = date(2022, 6, 1)
    second_day = date(2022, 6, 2)
    load_date = date(2022, 6, 3)
    other_records = [(str(i), first_day) for i in range(100)]
    tables = create_panel_tables(
        large_scale,
        daily_records=[("hot", first_day, load_date), ("hot", second_day, load_date)]
        * 500
        + other_records,
    )
    counts_df = _aggregate_records_by_code(
        tables.daily_records.withColumnRenamed("panelist_code", "p_codigo")
    )
    expected_hot_rows = [
        ("hot", first_day, 500, 500, True),
        ("hot", second_day, 500, 0, True),
    ]
    assert to_multiset(counts_df) == to_multiset(
        [*expected_hot_rows, *((*record, 1, 0, True) for record in other_records)]
    )


def test_daily_sharing_counts_edge_case_rows_once_when_every_batch_is_replayed(
    large_scale, tmp_path
):
    members = [("a", "ES"), ("b", None), ("", "es"), (None, "ES")]
    day = date(2022, 6, 1)
    late_load_date = date(2022, 6, 3)

    def fail_and_replay_batch(*records: tuple):
        inbox = write_inbox_file(
            tmp_path / "inbox", to_arrow_table("daily_records", records)
        )
        with pytest.raises(StreamingQueryException, match="Stopped"):
            fail_next_batch(
                create_daily_sharing_job(large_scale, tmp_path, *members),
                after_result=False,
            ).catch_up(inbox)
        return to_multiset(
            create_daily_sharing_job(large_scale, tmp_path, *members).catch_up(inbox)
        )

    assert fail_and_replay_batch(
        ("a", day), ("a", day, late_load_date), ("a", None), (None, day), ("x", day)
    ) == to_multiset([(day, "ES", 2, 1, 1)])
    expected = to_multiset(
        [(day, "ES", 3, 1, 1), (day, None, 2, 1, 0), (day, "es", 1, 1, 1)]
    )
    assert (
        fail_and_replay_batch(
            ("a", day), ("b", day), ("b", day), ("", day, late_load_date)
        )
        == expected
    )
    assert fail_and_replay_batch() == expected


@pytest.mark.parametrize("earlier_batches", [0, 1])
def test_daily_sharing_counts_each_member_with_duplicate_code_in_any_batch(
    large_scale, tmp_path, earlier_batches
):
    job = create_daily_sharing_job(
        large_scale, tmp_path, ("a", "ES"), ("a", "ES"), ("a", "MX")
    )
    day = date(2022, 6, 1)
    for records in [[]] * earlier_batches + [[("a", day)]]:
        totals_df = job.catch_up(
            write_inbox_file(
                tmp_path / "inbox", to_arrow_table("daily_records", records)
            )
        )
    assert to_multiset(totals_df) == to_multiset(
        [(day, "ES", 2, 2, 0), (day, "MX", 1, 1, 0)]
    )


def test_resume_raises_when_checkpoint_is_missing(spark, awkward, tmp_path):
    job = HourlyOpens(PanelTables(spark, awkward), str(tmp_path))
    job.result.upsert("batch_0", job.read())
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        job.catch_up()


def test_running_stream_processes_new_files(spark, tmp_path):
    open_event = (
        "a",
        "study_1",
        "Open",
        at("2022-03-02 09:00"),
        at("2022-03-02 10:15"),
    )
    job = HourlyOpens(PanelTables(spark), str(tmp_path / "job"))
    (tmp_path / "inbox").mkdir()
    query = job.start(str(tmp_path / "inbox"), every="100 milliseconds")
    try:
        for rows in (
            [open_event],
            [open_event, (*open_event[:4], at("2022-03-02 10:45"))],
        ):
            write_inbox_file(tmp_path / "inbox", to_arrow_table("mail_log", rows))
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.result.batches()
    assert job.catch_up(str(tmp_path / "inbox")).collect() == [
        ("study_1", at("2022-03-02 10:00"), 2, 1)
    ]
