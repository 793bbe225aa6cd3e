from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from panelmill.llm import tokenization
from panelmill.llm.packing import assemble_sequences, best_fit_decreasing, pack_pieces
from panelmill.llm.queries import TOKENIZER_FILE, packed_sequences
from panelmill.llm.tokenization import tokenize_into_pieces
from panelmill.sources.literals import create_literal_table
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, data_folder


def tokenizer_path(filename: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_chunks(rows: list[tuple], path: str, chunk_size: int) -> list[tuple]:
    tokenizer, chunks = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        slices = [
            (start, token_ids[start : start + chunk_size])
            for start in range(0, len(token_ids), chunk_size)
        ]
        chunks += [
            (doc_id, start // chunk_size, start, len(chunk), chunk.tobytes())
            for start, chunk in slices
        ]
    return chunks


def validate_and_count_sequences(packed_chunks: list, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 7, 4, 5]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([3, 1, 3, 3], [9, 0, 5, 0])


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_full_text_tokenization(spark, name):
    edge_case_texts = [
        "It'S 'll  ΟΔΟΣ e ́x\x0b\x85\x1cq",
        "a<|endoftext|>b <|startoftext|>",
        "  \xa0",
        "x" * 3000,
    ]
    edge_case_texts += [
        f"{generate_text(1, 9)} {control_char}" for control_char in ("\x7f", "\x00")
    ]
    rows = [*enumerate(edge_case_texts), *edge_case_rows()]
    chunks_df = tokenize_into_pieces(
        create_documents_df(spark, rows).withColumn("ids", lit(1)),
        tokenizer_path(name),
        64,
    )
    assert to_multiset(chunks_df) == to_multiset(
        reference_chunks(rows, tokenizer_path(name), 64)
    )


@pytest.fixture(scope="module")
def encoder():
    return tokenization._Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.text(
            st.characters(codec="utf-8") | st.sampled_from("aSé's.,!<|> \n\x7f\u0301")
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder._by_word
    assert encoder.encode(pa.array(texts)) == encoder._encode_whole(texts)


def test_merging_underfilled_sequences_beats_per_group_packing(large_scale):
    rng = random.Random(1)
    rows = [(rng.randint(1, 70), "mine", 1) for _ in range(2000)]
    chunks_df = create_literal_table(
        large_scale, rows, "length bigint, group string, offset int"
    )
    merged = pack_pieces(chunks_df, 100, group_pieces=40, fan_in=4).collect()
    unmerged = pack_pieces(
        chunks_df, 100, full_share=0, group_pieces=40, fan_in=64
    ).collect()
    assert to_multiset(
        (chunk.length, chunk.group, 1) for chunk in merged
    ) == to_multiset(rows)
    lower_bound = sum(length for length, _, _ in rows) / 100
    assert validate_and_count_sequences(merged, 100) < min(
        validate_and_count_sequences(unmerged, 100), 1.03 * lower_bound
    )


def test_chunks_over_half_capacity_are_packed_into_separate_sequences(spark):
    packed_chunks = pack_pieces(
        spark.range(500).selectExpr("51 AS length"), 100, group_pieces=50
    ).collect()
    assert validate_and_count_sequences(packed_chunks, 100) == 500


@pytest.mark.parametrize("length", ["0", "101", "int(NULL)"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(Exception, match="1 to 100 tokens"):
        pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 100)


def test_chunks_round_trip_through_assembled_sequences(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(50)]
    packed_df = pack_pieces(
        tokenize_into_pieces(create_documents_df(spark, rows), tokenizer_path(), 32), 32
    )
    unpacked_chunks = [
        (
            doc_id,
            chunk_index,
            32 * chunk_index,
            length,
            sequence.ids[4 * offset : 4 * (offset + length)],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for doc_id, chunk_index, offset, length in sequence.pieces
    ]
    assert to_multiset(unpacked_chunks) == to_multiset(
        reference_chunks(rows, tokenizer_path(), 32)
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_documents_df(spark, []), tokenizer_path())
        ).collect()
        == []
    )


def test_query_packs_all_chunks_with_near_optimal_sequence_count(spark):
    expected = reference_chunks(
        read_sample_rows("sf0.01", "documents", "doc_id", "text"),
        tokenizer_path(),
        2048,
    )
    packed_chunks = packed_sequences(spark, data_folder("sf0.01")).collect()
    assert to_multiset(chunk[:5] for chunk in packed_chunks) == to_multiset(
        (*chunk, zlib.crc32(ids)) for *chunk, ids in expected
    )
    assert (
        validate_and_count_sequences(packed_chunks, 2048)
        <= 1.005 * sum(chunk.length for chunk in packed_chunks) / 2048 + 1
    )
