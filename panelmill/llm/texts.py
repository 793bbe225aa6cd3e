"""Utilities for processing documents in size-bounded chunks and tokenizing them into words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from panelmill.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

# Bytes of text a task processes at a time. This is a soft limit: a chunk's last document may run past it.
CHUNK_BYTES = 4 << 20


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, plus one separator byte per row. Used to choose a job's shard count."""
    return documents.agg(
        expr("coalesce(sum(octet_length(text)), 0) + count(*)")
    ).first()[0]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Spark's row-limited batches into chunks by the byte size of ``text``. Documents are never split."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        for start, num_rows in zip(*find_runs(offsets[:-1] // CHUNK_BYTES)):
            yield batch.slice(start, num_rows)
            # Arrow and NumPy use separate allocators, so memory left in Arrow's pool would raise peak worker memory.
            pa.default_memory_pool().release_unused()


def get_texts(batch: pa.RecordBatch) -> pa.Array:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return batch["text"].fill_null("")


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of UTF-8 encoded ``bytes`` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def prepare_output_schema(
    documents: DataFrame, added_schema: str
) -> tuple[DataFrame, StructType]:
    """Drop any columns named in ``added_schema``; return the result and its schema with those fields appended."""
    added_fields = StructType.fromDDL(added_schema)
    base_df = documents.drop(*added_fields.names)
    return base_df, StructType([*base_df.schema, *added_fields])


def append_text_columns(
    documents: DataFrame, compute: Callable[[pa.Array], Sequence], added_schema: str
) -> DataFrame:
    """Apply ``compute`` to each chunk's texts and append the results as the columns in ``added_schema``."""
    documents, schema = prepare_output_schema(documents, added_schema)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield pa.record_batch(
                [*chunk.columns, *compute(get_texts(chunk))], names=schema.names
            )

    return documents.mapInArrow(append_columns, schema)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into dictionary-encoded words, so that per-word operations run once per distinct word.

    The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace (space, and tab through carriage return)."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return words.respelled(words.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Replace the vocabulary entry for entry, dropping words that map to an empty string."""
        empty_idx = np.flatnonzero(
            (pc.binary_length(vocabulary).to_numpy() == 0)[self.ids]
        )
        return TokenizedTexts(
            vocabulary,
            np.delete(self.ids, empty_idx),
            self.offsets - np.searchsorted(empty_idx, self.offsets),
        )

    def folded(self) -> TokenizedTexts:
        """Normalize the words by lowercasing them and removing non-alphanumeric characters."""
        return self.respelled(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), r"[^\pL\pN]+", ""
            )
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        return hash_strings(self.vocabulary)[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all windows of ``width`` words that don't cross a text boundary."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - width + 1, 0))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )
