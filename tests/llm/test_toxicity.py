from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from panelmill.llm import deobfuscation
from panelmill.llm.deobfuscation import (
    LOOKALIKES,
    LOOKALIKE_COST,
    SYMBOL_COST,
    deobfuscate,
)
from panelmill.llm.queries import toxicity_scores
from panelmill.llm.tables import read_table
from panelmill.llm.toxicity import score_toxicity, train_toxicity_model
from panelmill.sources.literals import create_literal_table
from tests.llm.corpora import create_documents_df, edge_case_rows, read_sample_rows
from tests.support import data_folder

# Synthetic obfuscated insults mapped to their expected deobfuscated forms.
OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "id!ot": "idiot",
    "m o r o n": "moron",
    "s.t.u.p.i.d": "stupid",
    "stuuuupid": "stupid",
    "w0rth-l3$$": "worthless",
    "P 4 T H 3 T I C": "PaTHeTIC",
    "cl0000wn": "clown",
}

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(
        *(
            read_table(spark, data_folder("sf0.01"), name)
            for name in ("documents", "labels")
        )
    )


def brute_force_path_costs(text: str, char_ngram_costs: np.ndarray) -> dict[str, float]:
    """Return the minimum cost of each candidate decoding by enumerating all lattice paths."""
    code_points, _ = deobfuscation._to_code_points(pa.array([text]))
    deletion_costs = deobfuscation._deletion_costs(
        code_points, deobfuscation._to_symbol_ids(code_points)
    )[3:]
    lattice = [
        [
            (char, 0.0),
            *(
                (replacement, LOOKALIKE_COST)
                for replacement in LOOKALIKES.get(char, "")
            ),
        ]
        for char in text
    ]
    lattice = [
        arcs + [("", cost)] * (cost < np.inf)
        for arcs, cost in zip(lattice, deletion_costs.tolist())
    ]
    costs: dict[str, float] = {}
    for path in itertools.product(*lattice):
        candidate = "".join(char for char, _ in path)
        symbols = deobfuscation._to_symbol_ids(
            deobfuscation._to_code_points(pa.array([candidate]))[0]
        )
        model_cost = char_ngram_costs.reshape([32] * 4)[
            symbols[:-3], symbols[1:-2], symbols[2:-1], symbols[3:]
        ].sum()
        model_cost += SYMBOL_COST * candidate.count("$")
        costs[candidate] = min(
            costs.get(candidate, np.inf), model_cost + sum(cost for _, cost in path)
        )
    return costs


def test_viterbi_finds_the_cheapest_of_all_paths(model):
    texts = [
        "".join(random.Random(seed).choices("1d0ttooh e.$", k=seed % 13))
        for seed in range(150)
    ]
    for text, restored in zip(
        texts, deobfuscate(pa.array(texts), model.characters).to_pylist()
    ):
        costs = brute_force_path_costs(text, model.characters)
        assert costs[restored] == pytest.approx(min(costs.values()), abs=1e-3)


def test_repeated_obfuscated_phrase_decodes_consistently(model):
    # Synthetic insults with a space between each pair of characters.
    phrase = " ".join("stup1d1d10tw0rthl3$$m0r0n") + " "
    counts = [2, 3, 7, 60, 400]
    once, twice, *restored = deobfuscate(
        pa.array([phrase * count for count in [1, *counts]]), model.characters
    ).to_pylist()
    midpoint = len(once) // 2
    repeated_segment = twice[midpoint : midpoint + len(twice) - len(once)]
    assert restored == [
        once[:midpoint] + repeated_segment * (count - 1) + once[midpoint:]
        for count in counts[1:]
    ]


@pytest.mark.parametrize("steps", [1, 2, 5])
def test_viterbi_finds_the_cheapest_path_across_chunks(model, monkeypatch, steps):
    monkeypatch.setattr(deobfuscation, "_STEPS_AT_ONCE", steps)
    test_viterbi_finds_the_cheapest_of_all_paths(model)


def test_obfuscated_insults_are_restored_and_flagged(spark, model):
    rows = [
        (doc_id, f"The {word} of that {word} is {word} and")
        for doc_id, word in enumerate(OBFUSCATED_WORDS)
    ]
    scored_rows = score_toxicity(create_documents_df(spark, rows), model).collect()
    assert [row.restored_text for row in scored_rows] == [
        f"The {word} of that {word} is {word} and" for word in OBFUSCATED_WORDS.values()
    ]
    assert all(row.score >= 0.5 for row in scored_rows)


def test_deobfuscation_rarely_changes_clean_text(model):
    labels = read_sample_rows("sf0.01", "labels", "doc_id", "quality", "toxic")
    clean_ids = {doc_id for doc_id, *label_values in labels if label_values == [1, 0]}
    texts = [
        text
        for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text")
        if doc_id in clean_ids
    ]
    restored = deobfuscate(pa.array(texts), model.characters).to_pylist()
    changed_word_count = sum(
        len(set(before.split()) - set(after.split()))
        for before, after in zip(texts, restored)
    )
    assert changed_word_count < 0.005 * sum(len(text.split()) for text in texts)


def test_scores_edge_cases_and_flags_insults_at_end_of_long_text(spark, model):
    rows = [
        (1, "the and of " * 20_000 + "1d10t l0ser scum"),
        (2, "1!" * 5000),
        (3, "\U0010ffff"),
        *edge_case_rows(),
    ]
    scored_rows = score_toxicity(
        create_documents_df(spark, rows).withColumn("score", lit("mine")), model
    ).collect()
    assert [(row.doc_id, row.text) for row in scored_rows] == rows
    assert [row.score >= 0.5 for row in scored_rows] == [True] + [False] * (
        len(rows) - 1
    )
    assert {row.restored_text for row in scored_rows if not row.text} == {""}


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0),
        ([(9000, None), (None, 1), (5, 1)], 0),
        ([(9003, 0), (9003, 1), (9000, 0)], 0.5),
    ],
)
def test_score_falls_back_to_base_rate_with_too_few_labels(spark, labels, score):
    documents_df = create_documents_df(spark, edge_case_rows() if labels else [])
    model = train_toxicity_model(
        documents_df, create_literal_table(spark, labels, LABEL_SCHEMA)
    )
    assert score_toxicity(
        create_documents_df(spark, [(1, "one")]), model
    ).first().score == pytest.approx(score)
    assert score_toxicity(documents_df.limit(0), model).collect() == []


def test_query_is_accurate_on_held_out_labels(spark):
    scored_by_id = {
        row.doc_id: row
        for row in toxicity_scores(spark, data_folder("sf0.1")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored_by_id.items()
    )
    labels = read_sample_rows("sf0.1", "labels", "doc_id", "toxic")
    held_out = [
        (toxic, scored_by_id[doc_id].predicted)
        for doc_id, toxic in labels
        if scored_by_id[doc_id].held_out
    ]
    y_true, y_pred = np.array(held_out).T
    # Six of these 97 toxic texts contain no offensive words, so the best possible recall is 0.938.
    assert y_pred[y_true == 1].mean() >= 0.93 and y_pred[y_true == 0].mean() <= 0.005
