"""Churn prediction for members who share data, trained on historical sharing activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr

from panelmill.functions.dates import day_literal
from panelmill.plans.models.logistic import (
    ScoringResult,
    fit_logistic,
    compute_auc_metrics,
)
from panelmill.sources.scratch import materialize
from panelmill.sources.tables import PanelTables

# A member is active if they have a record in this many days before a cutoff date, and churns if they have none
# in this many days starting on it.
CHURN_WINDOW_DAYS = 14

# Training cutoffs, in days before the prediction date. All label windows end before that date to avoid leakage.
TRAINING_OFFSET_DAYS = (14, 21, 28, 35)

FEATURES = {
    "shared_yesterday": "silent_days = 0",
    "silence": "log1p(silent_days)",
    "last_three_days": "bit_count(history & 7)",
    "last_week": "bit_count(history & 127)",
    "recent_days": "recent_days",
    "usual_rate": "usual_rate",
    "surprise_of_silence": "least(-silent_days * ln(1 - usual_rate), 8)",
    "known_for": "ln(known_days)",
}


def predict_sharing_churn(
    tables: PanelTables, prediction_date: date, history_days: int = 56
) -> ScoringResult:
    """Predict each active panelist code's probability of having no records in the two weeks from ``prediction_date``.

    Records on or after that date are used only for ``label``, which is final once the two weeks have elapsed. The
    metrics compare the model with a baseline that ranks by fewest ``recent_days``. Features are derived from the
    preceding ``history_days``, encoded as a bitmask.
    """
    if not CHURN_WINDOW_DAYS <= history_days < 64:
        raise ValueError(f"history_days must be from {CHURN_WINDOW_DAYS} to 63.")
    examples = materialize(
        _build_sharing_histories(tables, prediction_date, history_days),
        "churn-features",
    )
    model = fit_logistic(examples.filter("days_earlier > 0"), FEATURES)
    current_snapshot = examples.filter("days_earlier = 0")
    scored = current_snapshot.select(
        "panelist_code", "recent_days", "label", model.probability().alias("score")
    )
    score_exprs = {
        "roc_area": "score",
        "roc_area_by_recent_days": f"1 - recent_days / {CHURN_WINDOW_DAYS}",
    }
    return ScoringResult(
        scored,
        compute_auc_metrics(scored, score_exprs) | {"iterations": model.iterations},
    )


def _build_sharing_histories(
    tables: PanelTables, prediction_date: date, history_days: int
) -> DataFrame:
    """Build one row per panelist code and cutoff date on which it was active.

    Bit n of ``history`` is set if there is a record n + 1 days before the cutoff.
    """
    offsets = (0, *TRAINING_OFFSET_DAYS)
    start_date = prediction_date - timedelta(max(offsets) + history_days)
    end_date = prediction_date + timedelta(CHURN_WINDOW_DAYS - 1)
    records = tables.daily_records.filter(
        col("record_date").between(day_literal(start_date), day_literal(end_date))
    )
    records_with_age = records.withColumn(
        "age", datediff(day_literal(prediction_date), "record_date") - 1
    )

    snapshot_exprs = [
        f"""struct({offset} AS days_earlier,
            bit_or(if(age - {offset} BETWEEN 0 AND {history_days - 1}, shiftleft(1L, age - {offset}), 0L)) AS history,
            int(NOT any({offset} - age BETWEEN 1 AND {CHURN_WINDOW_DAYS})) AS label)"""
        for offset in offsets
    ]
    per_code = records_with_age.groupBy("panelist_code").agg(
        expr(f"array({', '.join(snapshot_exprs)}) AS views")
    )
    features = per_code.selectExpr("panelist_code", "inline(views)").selectExpr(
        "*",
        f"bigint(bit_count(history & {2**CHURN_WINDOW_DAYS - 1})) AS recent_days",
        "bit_count((history & -history) - 1) AS silent_days",
        "length(bin(history)) AS known_days",
    )
    smoothed_rate_expr = (
        "(bit_count(history) + 0.5D) / (known_days - silent_days + 2) AS usual_rate"
    )
    return features.filter("recent_days > 0").selectExpr("*", smoothed_rate_expr)
