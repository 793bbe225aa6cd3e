"""Tokenization of documents into pieces of token ids that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelmill.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from panelmill.llm.texts import TokenizedTexts, split_batches, get_texts

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 1000
_SEPARATOR = "\x7f"
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-zß-öø-ÿ])([.,;:!?#$%&*]+)$"
_PROBE_TEXT = " It's  4 2,\tnaïve.\n\n(words) ,\x0b\x0c\r\n'll so, end?! a;: b#$%&* "


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, piece_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split every ``piece_tokens`` tokens into ``PIECE_SCHEMA`` rows.

    ``piece`` is a zero-based index, ``start`` is the piece's token offset in the document, and ``ids`` holds
    little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on
    the driver. The tokenizer adds no special tokens, and padding and truncation are disabled.

    Null or empty text produces one piece containing only ``end_id``. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    if piece_tokens < 1:
        raise ValueError("piece_tokens must be at least 1.")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in split_batches(batches):
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            encoded = encoder.encode(get_texts(chunk))
            eos_bytes = np.array([end_id], ID_DTYPE).tobytes()
            token_counts = (
                np.fromiter(map(len, encoded), np.int64) // ID_DTYPE.itemsize + 1
            )
            piece_counts = -(-token_counts // piece_tokens)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[doc_idx] - piece_idx * piece_tokens, piece_tokens
            )
            token_bytes = eos_bytes.join([*encoded, b""])
            ids = [
                token_bytes[start:end]
                for start, end in pairwise(
                    lengths_to_offsets(lengths) * ID_DTYPE.itemsize
                )
            ]
            columns = [
                chunk["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                piece_idx * piece_tokens,
                lengths,
                ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


class _Encoder:
    """Per-task tokenizer wrapper with a word-level cache.

    A tokenizer that ignores case and whitespace and splits letters from punctuation encodes words independently of
    context. If the probe texts confirm this, each distinct word is encoded once and cached. Otherwise the encoder
    falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known: dict[str, bytes] = {}
        self._separator = self._ids(_SEPARATOR)
        probes = [
            _PROBE_TEXT,
            *(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        self._by_word = self._encode_by_word(pa.array(probes)) == self._encode_whole(
            probes
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_whole(texts.to_pylist())
        )

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [self._ids(text).tobytes() for text in texts]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        word_parts = TokenizedTexts.of(
            pc.replace_substring_regex(
                words.vocabulary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        encoded = self._remembered(word_parts.vocabulary)
        for level in (word_parts, words):
            encoded = pc.binary_join(
                to_list_array(encoded.take(level.ids), level.offsets),
                pa.scalar(b"", encoded.type),
            )
        return encoded.to_pylist()

    def _remembered(self, vocabulary: pa.Array) -> pa.Array:
        """Return each word's token ids from the cache, encoding and caching any misses.

        Words containing only a-z need no normalization or pre-tokenization and are passed directly to the model.
        """
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words, is_alpha = (
            array.to_numpy(zero_copy_only=False)
            for array in (vocabulary, pc.ascii_is_alpha(vocabulary))
        )
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        is_uncached = np.equal(encoded, None)
        for mask, encode in (
            (is_uncached & is_alpha, self._encode_plain),
            (is_uncached & ~is_alpha, self._encode_words),
        ):
            uncached_idx = np.flatnonzero(mask)
            for start in range(0, len(uncached_idx), _WORDS_PER_CALL):
                batch_idx = uncached_idx[start : start + _WORDS_PER_CALL]
                encoded[batch_idx] = encode(words[batch_idx].tolist())
        self._known.update(zip(words[is_uncached], encoded[is_uncached]))
        return pa.array(encoded, pa.large_binary())

    def _encode_plain(self, words: list[str]) -> list[bytes]:
        tokenized = map(self._tokenizer.model.tokenize, words)
        return [
            b"".join(
                [token.id.to_bytes(ID_DTYPE.itemsize, "little") for token in tokens]
            )
            for tokens in tokenized
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_DTYPE,
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode the words as one separator-delimited string, which is much cheaper than one call per word.

        The output is split on the separator's token id. If a word also produces that id, fall back to encoding each
        word separately.
        """
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        end_offsets = (
            np.flatnonzero(np.isin(ids, self._separator[-1:])) + 1
        ) * ID_DTYPE.itemsize
        if len(end_offsets) != len(words):
            return self._encode_whole(words)
        token_bytes = ids.tobytes()
        separator_size = self._separator.nbytes
        return [
            token_bytes[start : end - separator_size]
            for start, end in pairwise([0, *end_offsets.tolist()])
        ]
