"""Tests for model quality on held-out data and for data leakage into training."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from panelmill import PanelTables
from panelmill.functions.dates import timestamp_ntz_literal
from panelmill.plans.models.churn import predict_sharing_churn
from panelmill.plans.models.logistic import MAX_ITERATIONS
from panelmill.plans.models.propensity import predict_activation_propensity
from panelmill.plans.models.social_level import impute_sel
from panelmill.plans.models.time_segments import cluster_hourly_profiles
from panelmill.plans.statements import load_sql
from panelmill.settings import AS_OF, STUDY
from tests.brute_force import roc_area
from tests.support import to_multiset, data_folder, run_sql, fetch_sql_rows

PREDICTION_DATE = date(2022, 6, 17)


@pytest.fixture
def full(spark) -> PanelTables:
    return PanelTables(spark, data_folder("sf0.1"))


@pytest.fixture
def small(spark, awkward) -> PanelTables:
    return PanelTables(spark, awkward)


def test_propensity_holdout_auc_exceeds_threshold(full):
    scores_df, metrics = predict_activation_propensity(full, STUDY, AS_OF)
    held_out = (
        scores_df.where("held_out AND label IS NOT NULL")
        .select("label", "score")
        .collect()
    )
    assert 1 < metrics.pop("iterations") < MAX_ITERATIONS
    assert metrics == {
        "examples": len(held_out),
        "roc_area": pytest.approx(roc_area(held_out), abs=1e-3),
    }
    assert metrics["roc_area"] > 0.68


def test_propensity_labels_match_sql_and_scores_ignore_holdout_labels_and_future_events(
    small,
):
    scores_df = predict_activation_propensity(small, STUDY, AS_OF).rows
    labels_sql = f"""SELECT m.p_codigo, has_activated::INT, m.p_id % 5 = 0
                 FROM panelistas m LEFT JOIN ({load_sql("cohort")}) USING (p_id)"""
    assert to_multiset(scores_df.drop("score")) == to_multiset(
        fetch_sql_rows(small.folder, labels_sql)
    )
    assert all(0 < row.score < 1 for row in scores_df.collect())

    future_df = small.events.withColumns(
        {
            "evt_enc_id": lit(77),
            "evt_fecha_creacion": timestamp_ntz_literal(date(2023, 1, 1)),
        }
    )
    filtered_df = small.events.where(
        "(evt_p_id % 5 = 0 AND evt_tipo = 21 AND evt_enc_id < 5) IS NOT TRUE"
    )
    rescored_df = predict_activation_propensity(
        small.replacing(eventos_panelista=filtered_df.union(future_df)), STUDY, AS_OF
    ).rows
    assert to_multiset(rescored_df.select("p_codigo", "label")) != to_multiset(
        scores_df.select("p_codigo", "label")
    )
    assert to_multiset(rescored_df.select("p_codigo", "score")) == to_multiset(
        scores_df.select("p_codigo", "score")
    )


def test_churn_model_outperforms_recent_days_baseline(full):
    rows, metrics = predict_sharing_churn(full, PREDICTION_DATE)
    rows = rows.collect()
    assert metrics["roc_area"] == pytest.approx(
        roc_area((row.label, row.score) for row in rows), abs=1e-3
    )
    assert metrics["roc_area_by_recent_days"] == pytest.approx(
        roc_area((row.label, -row.recent_days) for row in rows)
    )
    assert metrics["roc_area"] > max(0.9, metrics["roc_area_by_recent_days"] + 0.03)


def test_churn_labels_match_sql_and_scores_ignore_future_records(small):
    scores_df = predict_sharing_churn(small, PREDICTION_DATE).rows
    labels_sql = """
        SELECT panelist_code,
               count(DISTINCT record_date) FILTER (record_date BETWEEN '2022-06-03' AND '2022-06-16') AS n,
               (count(*) FILTER (record_date BETWEEN '2022-06-17' AND '2022-06-30') = 0)::INT
        FROM daily_records GROUP BY 1 HAVING n > 0"""
    assert to_multiset(scores_df.drop("score")) == to_multiset(
        fetch_sql_rows(small.folder, labels_sql)
    )

    past_tables = small.replacing(
        daily_records=small.daily_records.where("record_date < '2022-06-17'")
    )
    assert to_multiset(
        predict_sharing_churn(past_tables, PREDICTION_DATE).rows.drop("label")
    ) == to_multiset(scores_df.drop("label"))


def test_sel_model_outperforms_majority_class_baseline(full):
    predictions_df, metrics = impute_sel(full, STUDY, AS_OF)
    held_out = predictions_df.where("held_out AND known_sel IS NOT NULL").collect()
    assert metrics["accuracy"] == pytest.approx(
        np.mean([row.known_sel == row.predicted_sel for row in held_out])
    )
    assert metrics["accuracy"] > metrics["accuracy_of_commonest_level"] + 0.25


def test_sel_labels_require_consistent_answers_and_predictions_ignore_holdout_labels(
    small,
):
    predictions_df = impute_sel(small, STUDY, AS_OF).rows
    labels_sql = """
        SELECT p_codigo, (SELECT CASE WHEN count(DISTINCT pv_valor) = 1 THEN min(pv_valor) END
                          FROM panelistas_variables_select
                          WHERE pv_p_id = p_id AND pv_vd_id BETWEEN 201 AND 205 AND pv_valor BETWEEN 1 AND 5),
               p_id % 5 = 0
        FROM panelistas"""
    assert to_multiset(predictions_df.drop("predicted_sel")) == to_multiset(
        fetch_sql_rows(small.folder, labels_sql)
    )
    assert {row.predicted_sel for row in predictions_df.collect()} <= {1, 2, 3, 4, 5}

    altered_df = small.answers.withColumn(
        "pv_valor", expr("if(pv_p_id % 5 = 0 AND pv_vd_id > 200, 3, pv_valor)")
    )
    new_predictions_df = impute_sel(
        small.replacing(panelistas_variables_select=altered_df), STUDY, AS_OF
    ).rows
    assert to_multiset(new_predictions_df) != to_multiset(predictions_df)
    assert to_multiset(new_predictions_df.drop("known_sel")) == to_multiset(
        predictions_df.drop("known_sel")
    )


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_hourly_profile_clusters_are_compact_and_centroids_are_written(
    spark, awkward, tmp_path, tables
):
    folder = awkward if tables == "awkward" else data_folder(tables)
    hours_sql = """
        SELECT panelist_key, activity_time_key // 10000 AS hour FROM behav_activity_ft
        WHERE panelist_key IS NOT NULL AND activity_time_key BETWEEN 0 AND 235959
          AND activity_time_key % 100 < 60 AND activity_time_key // 100 % 100 < 60"""
    counts = (
        run_sql(folder, hours_sql)
        .to_pandas()
        .value_counts()
        .unstack()
        .reindex(columns=range(24))
        .fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    actual = (
        cluster_hourly_profiles(PanelTables(spark, folder), tmp_path)
        .toPandas()
        .set_index("panelist_key")
        .sort_index()
    )
    assert actual.activity_rows.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(actual.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = np.linalg.norm(
        profiles - centroids.loc[actual.segment].to_numpy(), axis=1
    )
    assert np.allclose(actual.distance, assigned_distances, rtol=0, atol=1e-9)
    assert np.allclose(
        [row[2:] for row in sorted(spark.read.parquet(str(tmp_path)).collect())],
        centroids,
    )
    if len(actual) >= 200:
        assert list(centroids.index) == [0, 1, 2, 3]
        assert np.mean(distances.argmin(axis=1) == actual.segment) >= 0.98
        assert (actual.distance**2).sum() <= 0.3 * (
            (profiles - profiles.mean()) ** 2
        ).to_numpy().sum()
