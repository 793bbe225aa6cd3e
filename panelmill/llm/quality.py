"""Grade document quality using ordinal regression on hashed text features.

A single weight vector maps each text to a latent score, and ordered thresholds divide the score range into the rating
grades. This gives an expected grade for ranking and the probability of reaching any grade for filtering.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from panelmill.llm.arrays import hash_rows, concat_ranges
from panelmill.llm.ordinal import (
    OrdinalModel,
    SparseRows,
    fit_on_sample,
    sample_labelled_documents,
)
from panelmill.llm.texts import TokenizedTexts, append_text_columns, hash_strings

NUM_FEATURES = 1 << 18

GRADE_SCHEMA = "expected_grade double, tail_probability double"

# Grades assigned by ``labels_to_grades``.
JUNK, OFFENSIVE, CLEAN = 0, 1, 2

_MAX_WORD_LENGTH_CLASS = 16

# Word shapes are hashed into the columns below this index, and words into the remaining columns.
_FIRST_WORD_COLUMN = 1 << 15

# Pseudocounts added to a text's word count when computing feature frequencies. As a result, short texts are scored
# by their word shapes, which every word has, rather than by one or two individual words.
_PRIOR_FOR_SHAPES, _PRIOR_FOR_WORDS = 5, 100

# Repetition is a single feature among thousands of word features. Scale it up to reduce the effect of the L2 penalty.
_REPEAT_COLUMN, _REPEAT_SCALE = 0, 3.0


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the binary ``quality`` and ``toxic`` labels to an ordinal grade: junk, well written but offensive, or clean.

    Rows with a null ``quality`` are dropped. Good-quality text with a null ``toxic`` label is treated as clean.
    """
    grade = (
        when(col("quality") == 0, JUNK)
        .when(col("toxic") == 1, OFFENSIVE)
        .otherwise(CLEAN)
    )
    return labels.filter(isnotnull("quality")).select("doc_id", grade.alias("grade"))


def train_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = 10_000,
    penalty: float = 0.1,
    default_grade: float = CLEAN,
) -> OrdinalModel:
    """Fit a quality model to ``ratings`` (``doc_id`` and a numeric ``grade`` with any number of levels).

    At most ``max_rows`` rated documents are used; see ``sample_labelled_documents`` for null and duplicate handling.
    If they all have the same grade, the model always predicts it. If there are none, it predicts ``default_grade``.
    """
    return fit_on_sample(
        sample_labelled_documents(documents, ratings, max_rows),
        text_features,
        NUM_FEATURES,
        penalty,
        default_grade,
    )


def grade_documents(
    documents: DataFrame, model: OrdinalModel, min_grade: float
) -> DataFrame:
    """Append ``expected_grade`` and ``tail_probability``, the probability of ``min_grade`` or higher.

    Each row is graded independently on its full text. A null or empty text has no features, so its grade depends
    only on the thresholds.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def grade_texts(texts: pa.Array) -> list[np.ndarray]:
        local_model = OrdinalModel(**broadcast_model.value)
        tail_probs = local_model.tails(text_features(texts))
        return [
            local_model.expected_grade(tail_probs),
            local_model.at_least(tail_probs, min_grade),
        ]

    return append_text_columns(documents, grade_texts, GRADE_SCHEMA)


def filter_by_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows whose probability of ``min_grade`` or higher is at least ``min_probability``."""
    graded = grade_documents(
        documents.selectExpr("struct(*) AS document", "text"), model, min_grade
    )
    return graded.filter(col("tail_probability") >= min_probability).select(
        "document.*"
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Return the square root of each hashed feature's smoothed relative frequency in each text.

    A word's features are the word itself, its fine and coarse shapes, and whether it repeats the previous word. All
    but the first generalise to words and languages absent from the training data.
    """
    words = TokenizedTexts.of(texts)
    feature_indices = [
        _hash_to_feature_index(shape, _REPEAT_COLUMN + 1, _FIRST_WORD_COLUMN)
        for shape in _hash_word_shapes(words.vocabulary)
    ]
    feature_indices.append(
        _hash_to_feature_index(
            hash_strings(pc.utf8_lower(words.vocabulary)),
            _FIRST_WORD_COLUMN,
            NUM_FEATURES,
        )
    )
    text_indices = words.text_numbers()
    repeat_positions = np.flatnonzero(
        (words.ids == np.roll(words.ids, 1)) & (concat_ranges(0, words.lengths) > 0)
    )
    rows = [text_indices] * len(feature_indices) + [text_indices[repeat_positions]]
    columns = [indices[words.ids] for indices in feature_indices] + [
        np.full(len(repeat_positions), _REPEAT_COLUMN, np.int32)
    ]
    counts = SparseRows.counting(
        np.concatenate(rows), np.concatenate(columns), len(texts)
    )
    prior = np.where(
        counts.columns < _FIRST_WORD_COLUMN, _PRIOR_FOR_SHAPES, _PRIOR_FOR_WORDS
    )
    frequencies = counts.values / (words.lengths[counts.row_numbers()] + prior)
    scale = np.where(counts.columns == _REPEAT_COLUMN, _REPEAT_SCALE, 1.0)
    return SparseRows(counts.offsets, counts.columns, scale * np.sqrt(frequencies))


def _hash_word_shapes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's fine shape (case, length bucket, non-letters) and coarse shape (case, non-letter count)."""
    non_letters = pc.replace_substring_regex(vocabulary, r"\pL+", "")
    lengths, non_letter_counts = (
        np.minimum(pc.utf8_length(strings).to_numpy(), _MAX_WORD_LENGTH_CLASS)
        for strings in (vocabulary, non_letters)
    )
    is_upper = pc.utf8_is_upper(vocabulary).to_numpy(zero_copy_only=False)
    return hash_rows([hash_strings(non_letters), is_upper, lengths // 4]), hash_rows(
        [non_letter_counts, is_upper]
    )


def _hash_to_feature_index(hashes: np.ndarray, low: int, high: int) -> np.ndarray:
    return (hashes % np.uint64(high - low)).astype(np.int32) + low
