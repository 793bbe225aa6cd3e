"""Naive Bayes imputation of a member's socio-economic level (SEL) from their other answers.

Profile answers are already in long format (one row per member and feature), so training is a count per feature and
prediction is a sum per member. No feature vector is built, and new variables or options need no code changes.
"""

from __future__ import annotations

from datetime import date
from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from panelmill.operators.skew import skew_join
from panelmill.plans.models.logistic import ScoringResult
from panelmill.plans.models.propensity import HOLDOUT_CONDITION
from panelmill.plans.recruitment.profile import get_profile_answers, with_age
from panelmill.settings import StudySettings
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables

SEL_LEVELS = range(1, 6)
DEMOGRAPHIC_FEATURES = ("p_pais", "p_sexo", "age_range")

# Pseudocount added to each feature in proportion to the class priors, to limit the influence of rare features.
SMOOTHING_PSEUDOCOUNT = 20


def impute_sel(tables: PanelTables, study: StudySettings, as_of: date) -> ScoringResult:
    """Compute ``predicted_sel`` for every member. ``known_sel`` is set if they reported exactly one valid level.

    The model is trained on labelled members who aren't ``held_out``. The metrics compare its holdout accuracy
    with a majority-class baseline.
    """
    members = materialize(
        _get_members_with_sel_label(tables, study, as_of), "known-levels"
    )
    training = members.filter("known_sel IS NOT NULL AND NOT held_out").select(
        "p_id", "known_sel"
    )
    class_counts = dict(training.groupBy("known_sel").count().collect())
    priors = {
        level: (class_counts.get(level, 0) + 1)
        / (sum(class_counts.values()) + len(SEL_LEVELS))
        for level in SEL_LEVELS
    }

    features = materialize(_build_hashed_features(tables, study, members), "traits")
    log_ratios = materialize(
        _compute_log_likelihood_ratios(skew_join(features, training, "p_id"), priors),
        "evidence",
    )
    scores_sql = ", ".join(
        f"{log(prior)}D + coalesce(sum(for_{level}), 0)"
        for level, prior in priors.items()
    )
    member_scores = (
        skew_join(features, log_ratios, "trait", "left")
        .groupBy("p_id")
        .agg(expr(f"array({scores_sql}) AS scores"))
    )
    predictions = members.join(member_scores, "p_id").selectExpr(
        "p_codigo",
        "known_sel",
        "held_out",
        "int(array_position(scores, array_max(scores))) AS predicted_sel",
    )
    predictions = materialize(predictions, "predicted-levels")

    metrics = predictions.filter("held_out AND known_sel IS NOT NULL").selectExpr(
        "count(*) AS examples",
        "avg(int(known_sel = predicted_sel)) AS accuracy",
        f"avg(int(known_sel = {max(priors, key=priors.get)})) AS accuracy_of_commonest_level",
    )
    return ScoringResult(predictions, metrics.first().asDict())


def _get_members_with_sel_label(
    tables: PanelTables, study: StudySettings, as_of: date
) -> DataFrame:
    valid_answers = get_profile_answers(tables, study.sel_variables, "SEL").filter(
        f"SEL BETWEEN {SEL_LEVELS[0]} AND {SEL_LEVELS[-1]}"
    )
    labels = valid_answers.groupBy("p_id").agg(
        expr("if(min(SEL) = max(SEL), min(SEL), NULL) AS known_sel")
    )
    members = with_age(tables.members, as_of).join(labels, "p_id", "left")
    return members.selectExpr(
        "p_id",
        "p_codigo",
        *DEMOGRAPHIC_FEATURES,
        "known_sel",
        f"{HOLDOUT_CONDITION} AS held_out",
    )


def _build_hashed_features(
    tables: PanelTables, study: StudySettings, members: DataFrame
) -> DataFrame:
    """Hash each member's distinct features: country, sex and age band (always included), plus non-SEL answers."""
    non_sel_answers = tables.answers.dropna().filter(
        ~col("pv_vd_id").isin(*study.sel_variables)
    )
    answer_features = non_sel_answers.selectExpr(
        "pv_p_id AS p_id", "xxhash64(pv_vd_id, pv_valor) AS trait"
    ).distinct()
    demographics_sql = ", ".join(
        f"xxhash64('{name}', {name})" for name in DEMOGRAPHIC_FEATURES
    )
    return answer_features.unionByName(
        members.selectExpr("p_id", f"explode(array({demographics_sql})) AS trait")
    )


def _compute_log_likelihood_ratios(
    labelled_features: DataFrame, priors: dict[int, float]
) -> DataFrame:
    """Compute the smoothed ``ln(P(level | feature) / P(level))`` for each feature and level."""
    posterior_template = f"(count_if(known_sel = {{0}}) + {SMOOTHING_PSEUDOCOUNT} * {{1}}D) / (count(*) + {SMOOTHING_PSEUDOCOUNT})"
    return labelled_features.groupBy("trait").agg(
        *(
            expr(
                f"ln({posterior_template.format(level, prior)} / {prior}D) AS for_{level}"
            )
            for level, prior in priors.items()
        )
    )
