"""Entry points for running the models on a folder of Parquet tables. Predictive models log their metrics."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from panelmill.plans.models import churn, propensity, social_level, time_segments
from panelmill.plans.models.logistic import ScoringResult
from panelmill.plans.run import DEFAULT_RUN_CONTEXT, Run
from panelmill.sources.literals import create_literal_table
from panelmill.sources.sinks import publish
from panelmill.sources.tables import PanelTables

logger = logging.getLogger(__name__)


def activation_propensity(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Predict each member's probability of activating when invited."""
    result = propensity.predict_activation_propensity(
        PanelTables(spark, folder), run.study, run.as_of
    )
    return _report_model_metrics(result, "propensity", run.output(spark, "propensity"))


def sharing_churn_risk(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Predict each sharing member's churn probability for the two weeks before the as-of date."""
    prediction_date = run.as_of - timedelta(churn.CHURN_WINDOW_DAYS)
    result = churn.predict_sharing_churn(PanelTables(spark, folder), prediction_date)
    return _report_model_metrics(result, "churn-risk", run.output(spark, "churn-risk"))


def sel_imputation(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Predict each member's socio-economic level."""
    result = social_level.impute_sel(PanelTables(spark, folder), run.study, run.as_of)
    return _report_model_metrics(
        result, "sel-imputation", run.output(spark, "sel-imputation")
    )


def usage_time_segments(
    spark: SparkSession, folder: str, run: Run = DEFAULT_RUN_CONTEXT
) -> DataFrame:
    """Cluster metered members into four segments by hourly usage."""
    return time_segments.cluster_hourly_profiles(
        PanelTables(spark, folder), run.output(spark, "segment-profiles")
    )


def _report_model_metrics(
    result: ScoringResult, model_name: str, output: str
) -> DataFrame:
    schema = ", ".join(f"{name} double" for name in result.quality)
    publish(
        create_literal_table(
            result.rows.sparkSession, [list(result.quality.values())], schema
        ),
        output,
        "json",
    )
    logger.info(
        "Quality of %s on unseen data, also in %s: %s",
        model_name,
        output,
        result.quality,
    )
    return result.rows
