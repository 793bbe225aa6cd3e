from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from panelmill.llm.ordinal import SparseRows, fit_ordinal, sample_labelled_documents
from panelmill.llm.quality import (
    CLEAN,
    OFFENSIVE,
    grade_documents,
    labels_to_grades,
    filter_by_quality,
    train_quality_model,
)
from panelmill.llm.queries import quality_grades
from panelmill.llm.tables import read_table
from panelmill.sources.literals import create_literal_table
from tests.llm.corpora import (
    VOCABULARY,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, data_folder

RATING_SCHEMA = "doc_id bigint, grade int"


def test_fit_recovers_true_weights_and_thresholds():
    rng, num_rows = np.random.default_rng(0), 20_000
    values = rng.normal(size=(num_rows, 3))
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    grades = np.array([1.0, 2.0, 4.0, 5.0])[
        np.searchsorted(thresholds, values @ weights + rng.logistic(size=num_rows))
    ]
    features = SparseRows(
        np.arange(num_rows + 1) * 3, np.tile(np.arange(3), num_rows), values.ravel()
    )
    model = fit_ordinal(features, grades, width=3, penalty=0.01)
    assert model.converged
    assert model.weights == pytest.approx(
        weights, abs=0.06
    ) and model.thresholds == pytest.approx(thresholds, abs=0.06)
    tail_probs = model.tails(features)
    assert model.expected_grade(tail_probs).mean() == pytest.approx(
        grades.mean(), abs=0.02
    )
    mean_tail_probs = [model.at_least(tail_probs, grade).mean() for grade in range(7)]
    assert mean_tail_probs == pytest.approx(
        [(grades >= grade).mean() for grade in range(7)], abs=0.01
    )


def test_predicts_five_ordinal_grades_on_held_out_documents(spark):
    grades = [random.Random(doc_id).randrange(5) for doc_id in range(600)]
    rows = [
        (n, generate_text(n, 150, VOCABULARY + ["SPAM!!"] * 20 * (4 - grade)))
        for n, grade in enumerate(grades)
    ]
    model = train_quality_model(
        create_documents_df(spark, rows),
        create_literal_table(spark, enumerate(grades[:400]), RATING_SCHEMA),
    )
    predictions = grade_documents(
        create_documents_df(spark, rows[400:]), model, min_grade=3
    ).collect()
    assert (
        np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in predictions])
        < 0.4
    )
    assert (
        np.mean(
            [
                (row.tail_probability >= 0.5) == (grades[row.doc_id] >= 3)
                for row in predictions
            ]
        )
        > 0.9
    )


def test_sample_respects_size_limit_and_ignores_invalid_ratings(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")]
    )
    ratings_df = create_literal_table(
        spark, [(1, 2), (1, 0), (2, 1), (3, None), (None, 1), (4, 1)], RATING_SCHEMA
    )
    assert to_multiset(
        sample_labelled_documents(docs_df, ratings_df, 10)
    ) == to_multiset([(1, 0, "b"), (2, 1, None)])
    assert sample_labelled_documents(docs_df, ratings_df, 1).count() == 1


@pytest.mark.parametrize("rated", [[], [(9003, 2)], [(9000, 0), (9003, 1), (9006, 2)]])
def test_grades_edge_case_rows_with_few_or_no_ratings(spark, rated):
    docs_df = create_documents_df(spark, edge_case_rows()).withColumns(
        {"tail_probability": lit("mine"), "grade": lit("mine")}
    )
    model = train_quality_model(
        docs_df, create_literal_table(spark, rated, RATING_SCHEMA)
    )
    predictions = grade_documents(docs_df, model, CLEAN).collect()
    assert len(predictions) == len(edge_case_rows()) and all(
        0 <= row.tail_probability <= 1 for row in predictions
    )
    passing_rows = [
        (row.doc_id, row.text, "mine", "mine")
        for row in predictions
        if row.tail_probability >= 0.5
    ]
    assert to_multiset(filter_by_quality(docs_df, model, CLEAN)) == to_multiset(
        passing_rows
    )
    assert (len(passing_rows) == len(predictions)) == (len(rated) < 2)
    assert grade_documents(docs_df.limit(0), model, CLEAN).collect() == []


def test_classifies_text_quality_on_held_out_labels(spark):
    docs_df, labels_df = (
        read_table(spark, data_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs_df, labels_to_grades(labels_df.filter("doc_id % 2 = 0"))
    )
    predictions = (
        grade_documents(docs_df, model, OFFENSIVE)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert (
        np.mean([(row.tail_probability >= 0.5) == row.quality for row in predictions])
        >= 0.98
    )


def test_query_grades_every_document(spark):
    keep_flags = dict(
        quality_grades(spark, data_folder("sf0.001")).select("doc_id", "keep").collect()
    )
    assert len(keep_flags) == len(read_sample_rows("sf0.001", "documents", "doc_id"))
    assert all(
        keep_flags[doc_id] == quality
        for doc_id, quality in read_sample_rows(
            "sf0.001", "labels", "doc_id", "quality"
        )
    )
