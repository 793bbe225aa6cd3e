"""Toxicity scoring for documents, after reversing common obfuscations of offensive words.

Texts go through ``deobfuscation`` for both training and scoring. A few words can make a long text toxic, so the
classifier learns cues: words and stems that are far more frequent in texts labelled toxic than in clean ones. There is
no built-in word list. A logistic regression then weights the cue counts per strength tier, for the whole text and for
its most cue-dense passage. It is fitted on out-of-fold features, so target leakage doesn't inflate the cue weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, sqrt, when

from panelmill.llm.arrays import (
    mix_hash64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from panelmill.llm.blocks import materialize_and_clean_shuffle
from panelmill.llm.deobfuscation import deobfuscate, train_character_model
from panelmill.llm.ordinal import (
    OrdinalModel,
    SparseRows,
    fit_on_sample,
    sample_labelled_documents,
)
from panelmill.llm.texts import (
    TokenizedTexts,
    append_text_columns,
    split_batches,
    hash_strings,
    get_texts,
)

# Stem lengths in characters. A stem is a proper prefix of a word.
STEM_LENGTHS = range(3, 10)

# Lower bound of each cue tier, as the cue's log odds ratio of toxic to clean.
TIER_THRESHOLDS = (2.0, 2.75, 3.5, 4.25, 5.0)

_NUM_FOLDS = 8
_NUM_FEATURES = 1 << 31

# Size in words of the sliding window used to find the passage with the most cues.
_PASSAGE_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: the character model for deobfuscation, the cue hashes and tiers, and the regression."""

    characters: np.ndarray
    cues: np.ndarray
    tiers: np.ndarray
    regression: OrdinalModel


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_cues: int = 50_000,
    min_evidence: float = 7.0,
    penalty: float = 0.3,
) -> ToxicityModel:
    """Train the character model on all documents, and the classifier on up to ``max_rows`` with a 0/1 ``toxic`` label.

    The top ``max_cues`` candidates are considered. To become a cue, a candidate needs a log-likelihood ratio of at
    least ``min_evidence`` for its labels under its own toxic rate versus the base rate. Null labels and labels with
    no matching document are ignored, and conflicting labels resolve to toxic. Without labels, every text scores 0.
    """
    char_model = train_character_model(documents)
    char_model_broadcast = documents.sparkSession.sparkContext.broadcast(char_model)
    sample_df = sample_labelled_documents(
        documents, labels.groupBy("doc_id").agg(F.max("toxic").alias("grade")), max_rows
    )
    deobfuscated_df = append_text_columns(
        sample_df,
        lambda texts: [deobfuscate(texts, char_model_broadcast.value)],
        "restored string",
    )
    sample_df = materialize_and_clean_shuffle(
        deobfuscated_df.selectExpr("doc_id", "grade", "restored AS text"),
        "toxicity-sample",
    )

    base_rate = sample_df.agg(
        expr("(count_if(grade = 1) + 1) / (count(*) + 2)")
    ).first()[0]
    cues, fold_counts = _select_candidate_cues(sample_df, base_rate, max_cues)
    total_counts = fold_counts.sum(axis=1, keepdims=True)
    out_of_fold_tiers = _assign_tiers(
        *(total_counts - fold_counts), base_rate, min_evidence
    )

    def featurize(texts: pa.Array) -> SparseRows:
        return _cue_features(texts, cues, out_of_fold_tiers)

    regression = fit_on_sample(
        sample_df, featurize, 2 * len(TIER_THRESHOLDS), penalty, default_grade=0
    )
    return ToxicityModel(
        char_model,
        cues,
        _assign_tiers(*total_counts, base_rate, min_evidence),
        regression,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Append the deobfuscated ``restored_text`` and its ``score``, the probability that it is toxic.

    Each row is scored independently on its full text. Null text becomes an empty string and, like any text without
    cues, gets the model's baseline score.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.characters, model.cues, model.tiers)
    )
    regression = model.regression

    def score_texts(texts: pa.Array) -> list:
        char_model, cues, tiers = model_broadcast.value
        deobfuscated = deobfuscate(texts, char_model)
        return [
            deobfuscated,
            regression.at_least(
                regression.tails(_cue_features(deobfuscated, cues, tiers)), 1
            ),
        ]

    return append_text_columns(
        documents, score_texts, "restored_text string, score double"
    )


def _select_candidate_cues(
    sample_df: DataFrame, base_rate: float, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hashes most significantly associated with toxicity, and their counts by label and fold.

    Within a text, a word is counted once, and a stem once per distinct word that starts with it.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = TokenizedTexts.of(get_texts(chunk))
            term_counts = SparseRows.counting(
                words.text_numbers(), words.ids, len(chunk)
            )
            features = _word_features(words.vocabulary)[term_counts.columns]
            label_fold = (chunk["grade"].to_numpy() == 1) * _NUM_FOLDS + _assign_folds(
                get_texts(chunk), _NUM_FOLDS
            )
            keys = (
                features * 2 * _NUM_FOLDS + label_fold[term_counts.row_numbers(), None]
            )
            keys, key_counts = np.unique(keys[features >= 0], return_counts=True)
            yield pa.record_batch(
                [*np.divmod(keys, 2 * _NUM_FOLDS), key_counts],
                names=["feature", "cell", "uses"],
            )

    count_exprs = [
        F.sum(when(col("cell") == label_fold, col("uses")).otherwise(0))
        for label_fold in range(2 * _NUM_FOLDS)
    ]
    toxic_count = sum(count_exprs[_NUM_FOLDS:])
    total_count = F.sum("uses")
    by_feature = sample_df.mapInArrow(
        count_features, "feature bigint, cell bigint, uses bigint"
    ).groupBy("feature")
    stats_df = by_feature.agg(
        array(*count_exprs).alias("cells"),
        ((toxic_count - base_rate * total_count) / sqrt(total_count)).alias("lean"),
    )
    top_features = (
        stats_df.filter("lean > 0")
        .orderBy(desc("lean"), "feature")
        .limit(max_cues)
        .toArrow()
    )
    counts = pc.list_flatten(top_features["cells"]).to_numpy()
    return top_features["feature"].to_numpy(), counts.reshape(
        -1, 2, _NUM_FOLDS
    ).transpose(1, 2, 0)


def _assign_tiers(
    clean_counts: np.ndarray,
    toxic_counts: np.ndarray,
    base_rate: float,
    min_evidence: float,
) -> np.ndarray:
    """Return each candidate's one-based tier from its clean and toxic counts, or 0 if it doesn't qualify as a cue."""
    smoothed_rate = (toxic_counts + base_rate) / (toxic_counts + clean_counts + 1)
    toxic_log_ratio = np.log(smoothed_rate / base_rate)
    clean_log_ratio = np.log((1 - smoothed_rate) / (1 - base_rate))
    is_cue = (
        toxic_counts * toxic_log_ratio + clean_counts * clean_log_ratio >= min_evidence
    )
    return (
        np.searchsorted(TIER_THRESHOLDS, toxic_log_ratio - clean_log_ratio) * is_cue
    ).astype(np.int8)


def _cue_features(texts: pa.Array, cues: np.ndarray, tiers: np.ndarray) -> SparseRows:
    """Compute log-scaled counts of words at or above each tier, for each text and for its most cue-dense passage.

    ``tiers`` has one row per fold. Consecutive repeats of a word count at most twice.
    """
    words = TokenizedTexts.of(texts)
    features = _word_features(words.vocabulary)
    cue_idx = (
        pc.index_in(features.ravel(), pa.array(cues))
        .fill_null(-1)
        .to_numpy()
        .reshape(features.shape)
    )
    vocab_tiers = np.pad(tiers, ((0, 0), (0, 1)))[:, cue_idx].max(axis=2)
    text_idx = words.text_numbers()
    word_tiers = vocab_tiers[_assign_folds(texts, len(tiers))[text_idx], words.ids]
    word_tiers[concat_ranges(0, find_runs(text_idx, words.ids)[1]) >= 2] = 0
    counts = np.zeros((2, len(TIER_THRESHOLDS), len(texts)), np.int64)
    for tier_idx, (text_counts, max_passage_counts) in enumerate(zip(*counts)):
        positions = np.flatnonzero(word_tiers > tier_idx)
        ends = np.minimum(
            positions + _PASSAGE_WORDS, words.offsets[text_idx[positions] + 1]
        )
        np.add.at(text_counts, text_idx[positions], 1)
        np.maximum.at(
            max_passage_counts,
            text_idx[positions],
            np.searchsorted(positions, ends) - np.arange(len(positions)),
        )
    return SparseRows.from_dense(np.log1p(counts.reshape(-1, len(texts)).T))


def _word_features(vocabulary: pa.Array) -> np.ndarray:
    """Return one row per word with the hashes of its normalized form and stems, or -1 where the word is too short."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), punctuation)
    lengths = pc.utf8_length(normalized).to_numpy()
    code_points = np.frombuffer(
        ("".join(normalized.to_numpy(zero_copy_only=False)) + " ").encode("utf-32-le"),
        "<u4",
    )
    starts = lengths_to_offsets(lengths)[:-1]
    prefix_hashes = [np.zeros(len(lengths), np.uint64)]
    for offset in range(max(STEM_LENGTHS)):
        prefix_hashes.append(
            mix_hash64(
                prefix_hashes[-1] ^ code_points.take(starts + offset, mode="clip")
            )
        )
    hashes = np.stack(
        [hash_strings(normalized), *(prefix_hashes[length] for length in STEM_LENGTHS)],
        axis=1,
    )
    return np.where(
        lengths[:, None] > [0, *STEM_LENGTHS],
        hashes.view(np.int64) & _NUM_FEATURES - 1,
        -1,
    )


def _assign_folds(texts: pa.Array, num_folds: int) -> np.ndarray:
    """Assign folds by text hash, so that duplicate texts share a fold and can't leak labels across folds."""
    return (hash_strings(texts) % np.uint64(num_folds)).astype(np.int64)
