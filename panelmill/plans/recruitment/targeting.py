"""Recruitment targeting: reminder lists, next-wave sampling and raking weights."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, concat, expr, lit, row_number, sha2, substring

from panelmill.functions.dates import timestamp_ntz_literal
from panelmill.functions.members import AGE_BANDS
from panelmill.operators.ordering import bucket_offsets
from panelmill.operators.skew import equi_join, skew_join
from panelmill.plans.mail.lists import count_mail_events
from panelmill.plans.recruitment.cohort import (
    get_activated_ids,
    get_cohort_history,
    get_invited_ids,
)
from panelmill.plans.recruitment.profile import with_age
from panelmill.settings import StudySettings
from panelmill.sources.literals import create_literal_table
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables

QUOTA_CELL_COLUMNS = ["p_pais", "p_sexo", "age_range"]
STATED_SEXES = (1, 2)

# Length of the hex hash prefix used to split each quota cell into 16^3 buckets for ranking.
_BUCKET_DIGITS = 3


def build_reminder_list(
    tables: PanelTables, study: StudySettings, as_of: date, wait_days: int = 7
) -> DataFrame:
    """Return active members with no activation ``wait_days`` after their last invitation, with their mail engagement.

    Members with a bounce or complaint in any project are excluded.
    """
    not_activated = get_cohort_history(tables, study).filter(
        f"p_estado = {study.active_status} AND activations = 0"
    )
    due_members = not_activated.filter(
        col("last_invited") <= timestamp_ntz_literal(as_of - timedelta(wait_days))
    )
    suppressions = tables.mail_log.filter("event_type IN ('Bounce', 'Complaint')")
    recipients = due_members.join(
        suppressions.selectExpr("mail_tags_panelist AS p_codigo").distinct(),
        "p_codigo",
        "left_anti",
    )
    engagement_sql = "CASE WHEN click_rows > 0 THEN 'clicked' WHEN open_rows > 0 THEN 'opened' ELSE 'silent' END AS reached"
    joined = recipients.join(count_mail_events(tables, study), "p_codigo", "left")
    return joined.selectExpr("p_codigo", "p_pais", "last_invited", engagement_sql)


def get_target_population(
    tables: PanelTables, study: StudySettings, as_of: date
) -> DataFrame:
    """Return the active members in the study's countries who fall in an age band, with their quota cell."""
    active_members = tables.members.filter(f"p_estado = {study.active_status}").filter(
        col("p_pais").isin(*study.countries)
    )
    return (
        with_age(active_members, as_of)
        .filter(f"age >= {min(AGE_BANDS)}")
        .select("p_id", "p_codigo", *QUOTA_CELL_COLUMNS)
    )


def sample_next_wave(
    tables: PanelTables,
    study: StudySettings,
    as_of: date,
    wave: str = "wave1",
    sampling_divisor: int = 10,
) -> DataFrame:
    """Draw a stratified sample of exactly ``1 / sampling_divisor`` of each quota cell's uninvited members, rounded up.

    Members are ordered by the SHA-256 of the wave name and member code, so the sample is deterministic and differs
    per wave. Hashes are uniformly distributed, so even a heavily skewed cell is ranked in small buckets,
    and buckets beyond the quota are pruned before sorting.
    """
    uninvited = get_target_population(tables, study, as_of).join(
        get_invited_ids(tables, study), "p_id", "left_anti"
    )
    hashed = uninvited.withColumn(
        "digest", sha2(concat(lit(f"{wave}:"), "p_codigo"), 256)
    )
    eligible = materialize(
        hashed.withColumn("bucket", substring("digest", 1, _BUCKET_DIGITS)), "eligible"
    )

    quota = f"(group_rows + {sampling_divisor - 1}) DIV {sampling_divisor}"
    buckets = bucket_offsets(eligible, QUOTA_CELL_COLUMNS, "bucket").filter(
        f"rows_before < {quota}"
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*QUOTA_CELL_COLUMNS, "bucket").orderBy("digest")
    )
    ranked = equi_join(
        eligible, buckets, [*QUOTA_CELL_COLUMNS, "bucket"], null_safe=True
    ).withColumn("place", rank_in_bucket)
    sampled = ranked.filter(f"rows_before + place <= {quota}")
    return sampled.selectExpr(
        "p_codigo",
        *QUOTA_CELL_COLUMNS,
        "group_rows AS eligible",
        "rows_before + place AS draw_rank",
    )


def compute_raking_weights(
    tables: PanelTables, study: StudySettings, as_of: date, iterations: int = 20
) -> DataFrame:
    """Weight the activated members to match the population's marginal totals by country, sex and age band.

    Members of a cell share a weight, so Spark aggregates the panel to cell counts and the fit runs on the driver.
    The number of collected rows is bounded by the settings: countries times two sexes times six age bands.
    """
    population = get_target_population(tables, study, as_of).filter(
        col("p_sexo").isin(*STATED_SEXES)
    )
    activated = get_activated_ids(tables, study).withColumn("in_sample", lit(True))
    members = materialize(population.join(activated, "p_id", "left"), "population")
    cell_counts = members.groupBy(QUOTA_CELL_COLUMNS).agg(
        expr("count(*) AS population"), expr("count(in_sample) AS sample")
    )

    weight_rows = [
        (*cell, weight)
        for cell, weight in _fit_cell_weights(
            sorted(cell_counts.collect()), iterations
        ).items()
    ]
    weights = create_literal_table(
        tables.spark,
        weight_rows,
        "p_pais string, p_sexo int, age_range string, weight double",
    )
    return skew_join(members.filter("in_sample"), weights, QUOTA_CELL_COLUMNS).select(
        "p_codigo", *QUOTA_CELL_COLUMNS, "weight"
    )


def _fit_cell_weights(cells: Sequence[Row], iterations: int) -> dict[tuple, float]:
    """Run iterative proportional fitting, scaling the sampled cells' weights to each margin in turn."""
    sample_sizes = {
        cell[: len(QUOTA_CELL_COLUMNS)]: cell["sample"]
        for cell in cells
        if cell["sample"]
    }
    weights = dict.fromkeys(sample_sizes, 1.0)
    for margin in list(range(len(QUOTA_CELL_COLUMNS))) * iterations:
        target_totals, weighted_totals = Counter(), Counter()
        for cell in cells:
            target_totals[cell[margin]] += cell["population"]
        for cell, size in sample_sizes.items():
            weighted_totals[cell[margin]] += size * weights[cell]
        weights = {
            cell: weight * target_totals[cell[margin]] / weighted_totals[cell[margin]]
            for cell, weight in weights.items()
        }
    return weights
