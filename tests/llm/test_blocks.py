"""Tests for tokenization, packed blocks and memory-mapped hash arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmill.llm import texts
from panelmill.llm.arrays import hash_windows, mix_hash64
from panelmill.llm.blocks import partition_records, unpack_blocks
from panelmill.llm.hash_arrays import MappedTable, write_shard
from tests.llm.corpora import words_of

INT64 = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.text("ab \t\n\x0b\x1c\x85\xa0é")))
def test_tokenizer_splits_on_ascii_whitespace_only(strings):
    tokenized = texts.TokenizedTexts.of(pa.array(strings, pa.string()))
    tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    assert [
        tokens[start:end]
        for start, end in zip(tokenized.offsets, tokenized.offsets[1:])
    ] == list(map(words_of, strings))


def test_split_batches_limits_chunk_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 100)
    values = ["x" * 30] * 10 + [None, "y" * 1000, "", "z"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in texts.split_batches([pa.record_batch({"text": values})])
    ]
    assert sum(chunks, []) == values
    assert all(sum(len(text or "") for text in chunk[:-1]) < 100 for chunk in chunks)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_window_hashes_match_iff_windows_are_equal(values, window_size):
    hashes = hash_windows(mix_hash64(np.array(values, np.int64)), window_size).tolist()
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


@settings(deadline=None)
@given(st.lists(st.tuples(INT64, INT64, st.integers(0, 300))), st.integers(1, 300))
def test_partition_and_unpack_round_trip(records, num_shards):
    columns = np.array(records, np.int64).reshape(-1, 3).T
    blocks = pa.table(partition_records(mix_hash64(columns[1]), num_shards, columns))
    assert sorted(map(tuple, unpack_blocks(blocks, 3).T.tolist())) == sorted(records)


@pytest.mark.parametrize("stored_bits", [32, 64])
@pytest.mark.parametrize("entries", [1, 5000])
def test_mapped_table_returns_stored_counts_and_zero_for_missing_keys(
    tmp_path, stored_bits, entries
):
    hashes = np.sort(mix_hash64(np.arange(entries)))
    counts = np.stack([np.arange(entries) % 700, np.full(entries, 2**40)])
    shard_masks = [hashes % 3 == shard for shard in range(3)]
    shard_files = [
        (
            write_shard(f"file:{tmp_path}", hashes[mask], counts[:, mask], stored_bits)
            if mask.any()
            else None
        )
        for mask in shard_masks
    ]
    table = MappedTable(shard_files, 2)
    assert (table.find(hashes) == counts).all()
    assert not table.find(mix_hash64(np.arange(entries, entries + 5000))).any()
