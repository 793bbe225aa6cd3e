"""Entry points for running recruitment jobs on a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans.recruitment import cohort, outcomes, profile, report, targeting
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.sinks import publish
from panelmill.sources.tables import PanelTables


def recruitment_report(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Publish the full recruitment report and return its rows without the per-date columns."""
    output_path = run.output(spark, "report")
    published = report.run_recruitment_report(
        PanelTables(spark, folder), run.study, run.as_of, output_path
    )
    return published.selectExpr(*report.REPORT_COLUMNS, "Days")


def recruitment_report_by_member(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Publish the report with one row per invited member."""
    return publish(
        report.build_member_report(PanelTables(spark, folder), run.study),
        run.output(spark, "member-report"),
    )


def report_fanout(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Compute each member's report row count and join fan-out factors."""
    return report.compute_report_fanout(PanelTables(spark, folder), run.study)


def study_activations(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the study's app activation events."""
    return cohort.get_study_activations(PanelTables(spark, folder), run.study)


def invited_cohort(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return invitations with each member's demographics, two profile answers and latest app device."""
    return profile.invited_cohort(PanelTables(spark, folder), run.study)


def install_cutoff_flags(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Flag whether the app was installed before, and used after, the start of each invitation's wave."""
    return profile.build_install_cutoff_flags(PanelTables(spark, folder), run.study)


def invitation_demographics(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return age, seniority, launch phase and flags for each invitation."""
    return profile.build_invitation_demographics(
        PanelTables(spark, folder), run.study, run.as_of
    )


def latest_app_device(spark: SparkSession, folder: str) -> DataFrame:
    """Return each member's most recently created app devices."""
    return profile.get_latest_app_device_details(PanelTables(spark, folder))


def member_region(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each member's region in their country's region list."""
    return profile.member_region(PanelTables(spark, folder))


def recruitment_funnel(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Count the invited members who opened, clicked, activated and shared data."""
    return outcomes.build_recruitment_funnel(PanelTables(spark, folder), run.study)


def activation_by_segment(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Compute activation rates by country, sex and age band, including all subtotals."""
    return outcomes.compute_activation_by_segment(
        PanelTables(spark, folder), run.study, run.as_of
    )


def ab_test_activation(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Compare the two-week activation rates of the test and control invitations."""
    return outcomes.evaluate_activation_ab_test(
        PanelTables(spark, folder), run.study, run.as_of
    )


def time_to_activation(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Summarize the time from invitation to activation."""
    return outcomes.compute_time_to_activation(PanelTables(spark, folder), run.study)


def activation_mail_attribution(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return the study mail that each member last opened before activating (last-touch attribution)."""
    return outcomes.attribute_activations_to_mail(PanelTables(spark, folder), run.study)


def app_readiness(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Compute activation rates by prior app installation and Android version."""
    return outcomes.compute_activation_by_app_readiness(
        PanelTables(spark, folder), run.study
    )


def campaign_yield(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Count the still active, activated and sharing members per sign-up campaign."""
    return outcomes.compute_campaign_yield(PanelTables(spark, folder), run.study)


def reminder_list(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Return invited members who haven't activated and are eligible for a reminder."""
    return targeting.build_reminder_list(
        PanelTables(spark, folder), run.study, run.as_of
    )


def next_wave_sample(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Draw a deterministic 10% sample of uninvited active members, stratified by quota cell."""
    return targeting.sample_next_wave(PanelTables(spark, folder), run.study, run.as_of)


def raking_weights(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Compute raking weights that calibrate the activated members to the active panel."""
    return targeting.compute_raking_weights(
        PanelTables(spark, folder), run.study, run.as_of
    )
