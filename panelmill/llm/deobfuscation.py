"""Restore text obfuscated by leetspeak, spacing or repetition, using a noisy-channel model.

Each input character is a step in a lattice, where it is kept, replaced by a lookalike letter, or deleted. The Viterbi
algorithm finds the path that minimizes the channel cost plus the cost under a character 4-gram model. All paths
converge to the same state after three consecutive unambiguous characters, so the segments around ambiguous characters
are independent and all segments in a batch are decoded together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelmill.llm.arrays import lengths_to_offsets, find_runs
from panelmill.llm.texts import split_batches, get_texts

# Maps each lookalike character to the letters it may represent.
LOOKALIKES = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"},
}
SEPARATORS = ".-_*"

# Channel costs in nats. Deleting a character also avoids its model cost, so the cost for double letters must be high.
LOOKALIKE_COST = 0.5
SPACING_COST = 0.5
SEPARATOR_COST = 3.0
DOUBLING_COST = 9.0
STRETCHING_COST = 1.0

# The model puts all symbol characters in one class, so keeping one adds an emission cost for the specific character.
SYMBOL_COST = 1.0

# Model alphabet: a-z (case-insensitive) map to 0-25, and all other characters fall into these classes.
_OTHER_LETTER, _DIGIT, _SYMBOL, _PUNCTUATION, _SPACE = range(26, 31)
_SYMBOL_BITS, _CONTEXT = 5, 3
_NUM_STATES = 1 << _SYMBOL_BITS * _CONTEXT
_NUM_NGRAMS = _NUM_STATES << _SYMBOL_BITS

# Longer ambiguous segments are decoded in chunks of this length, each resuming from the previous chunk's paths.
_STEPS_AT_ONCE = 128
_BATCH_CHARACTERS = 1 << 17


class _ActivePaths(NamedTuple):
    """Unfinished Viterbi paths: each one's next position, segment end, state (last three symbols) and cost."""

    place: np.ndarray
    stop: np.ndarray
    state: np.ndarray
    cost: np.ndarray


def train_character_model(documents: DataFrame) -> np.ndarray:
    """Train a character 4-gram model with Witten-Bell interpolation and return its conditional costs in nats.

    The result has 2 ** 20 entries regardless of corpus size. Null texts are treated as empty.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (_count_char_ngrams(get_texts(batch)) for batch in split_batches(batches)),
            np.zeros(_NUM_NGRAMS, np.int64),
        )
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    totals = (
        documents.select("text")
        .mapInArrow(count_ngrams, "gram bigint, seen bigint")
        .groupBy("gram")
        .sum("seen")
    )
    ngrams, ngram_counts = (column.to_numpy() for column in totals.toArrow().columns)
    return _smoothed_costs(np.bincount(ngrams, ngram_counts, _NUM_NGRAMS))


def deobfuscate(texts: pa.Array, model: np.ndarray) -> pa.Array:
    """Return the most likely original of each text. Characters kept by the best path are preserved exactly."""
    code_points, starts = _to_code_points(texts)
    symbols = _to_symbol_ids(code_points)
    lookalikes = _build_lookalike_table(code_points.max())
    deletion_costs = _deletion_costs(code_points, symbols)
    deletion_costs[starts[:, None] - 1 - np.arange(_CONTEXT)] = np.inf

    ambiguous = np.flatnonzero(
        (lookalikes[0] > 0)[code_points] | np.isfinite(deletion_costs)
    )
    run_starts, run_lengths = find_runs(
        np.cumsum(np.diff(ambiguous, prepend=0) > _CONTEXT)
    )
    first = ambiguous[run_starts]
    end = ambiguous[run_starts + run_lengths - 1] + _CONTEXT + 1
    # A batch takes as many steps as its longest segment, so group long segments together.
    order = np.argsort((end - first) // _STEPS_AT_ONCE, kind="stable")
    first, end = first[order], end[order]

    decoded = code_points.astype(np.int32)
    for start, length in zip(
        *find_runs(lengths_to_offsets(end - first)[:-1] // _BATCH_CHARACTERS)
    ):
        batch = slice(start, start + length)
        for positions, outputs in _viterbi(
            first[batch],
            end[batch],
            code_points,
            symbols,
            lookalikes,
            deletion_costs,
            model,
        ):
            decoded[positions] = outputs
    deleted = np.flatnonzero(decoded < 0)
    restored = np.delete(decoded, deleted).astype("<u4").tobytes().decode("utf-32-le")
    bounds = (starts - np.searchsorted(deleted, starts)).tolist()
    return pa.array(
        [restored[low : high - _CONTEXT] for low, high in pairwise(bounds)], pa.string()
    )


def _count_char_ngrams(texts: pa.Array) -> np.ndarray:
    symbols = _to_symbol_ids(_to_code_points(texts)[0])
    ngrams = np.zeros(len(symbols) - _CONTEXT, np.int32)
    for offset in range(_CONTEXT + 1):
        ngrams = ngrams << _SYMBOL_BITS | symbols[offset : offset + len(ngrams)]
    return np.bincount(ngrams, minlength=_NUM_NGRAMS)


def _smoothed_costs(counts: np.ndarray) -> np.ndarray:
    alphabet_size = 1 << _SYMBOL_BITS
    counts = counts.reshape([alphabet_size] * (_CONTEXT + 1))
    probability = np.full(alphabet_size, 1 / alphabet_size)
    for backoff in range(_CONTEXT, -1, -1):
        order_counts = counts.sum(axis=tuple(range(backoff)))
        num_types = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probability = (order_counts + num_types * probability) / (
            order_counts.sum(axis=-1, keepdims=True) + num_types
        )
    return -np.log(probability).astype(np.float32).ravel()


def _viterbi(
    first: np.ndarray,
    end: np.ndarray,
    code_points: np.ndarray,
    symbols: np.ndarray,
    lookalikes: np.ndarray,
    deletion_costs: np.ndarray,
    model: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each segment's best path in reverse, as positions and their decoded code points (-1 for a deletion).

    To save memory, chunks after the first checkpoint only their incoming paths and are recomputed during backtracking.
    """
    lattice = (code_points, symbols, lookalikes, deletion_costs, model)
    state = np.zeros(len(first), np.int64)
    for lag in range(_CONTEXT, 0, -1):
        state = state << _SYMBOL_BITS | symbols[first - lag]
    initial_steps, active = _viterbi_forward(
        _ActivePaths(first, end, state, np.zeros(len(first), np.float32)), *lattice
    )
    checkpoints = []
    while len(active.place):
        checkpoints.append(active)
        _, active = _viterbi_forward(active, *lattice)

    paths = np.empty(0, np.int64)
    for steps in chain(
        (
            _viterbi_forward(checkpoint, *lattice)[0]
            for checkpoint in reversed(checkpoints)
        ),
        [initial_steps],
    ):
        for position, output, parent, num_active in reversed(steps):
            paths = np.append(paths, np.arange(num_active, len(position)))
            yield position[paths], output[paths]
            paths = parent[paths]


def _viterbi_forward(
    initial_paths: _ActivePaths,
    code_points: np.ndarray,
    symbols: np.ndarray,
    lookalikes: np.ndarray,
    deletion_costs: np.ndarray,
    model: np.ndarray,
) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray, int]], _ActivePaths]:
    """Run the forward pass over one chunk.

    Returns each step's positions, output code points, backpointers and active path count, plus the remaining paths.
    A path's state is its last three symbols. Only the lowest-cost path per segment and state is kept.
    """
    position, stop, state, cost = initial_paths
    # Normalize costs per segment: only their differences matter, and growing sums would lose precision.
    run_starts, run_lengths = find_runs(position)
    cost = cost - np.repeat(np.minimum.reduceat(cost, run_starts), run_lengths)
    steps = []
    while len(position) and len(steps) < _STEPS_AT_ONCE:
        observed = code_points[position]
        literal_cost = np.float32(SYMBOL_COST) * (symbols[position] == _SYMBOL)
        arcs = [
            (
                np.arange(len(position)),
                observed.astype(np.int32),
                symbols[position],
                literal_cost,
            )
        ]
        for letter in lookalikes[:, observed]:
            paths = np.flatnonzero(letter)
            arcs.append(
                (paths, letter[paths], letter[paths] - ord("a"), LOOKALIKE_COST)
            )
        paths = np.flatnonzero(np.isfinite(deletion_costs[position]))
        candidates = [
            (
                paths,
                np.full(len(paths), -1, np.int32),
                state[paths],
                cost[paths] + deletion_costs[position[paths]],
            )
        ]
        for paths, output, symbol, channel_cost in arcs:
            ngram = state[paths] << _SYMBOL_BITS | symbol
            candidates.append(
                (
                    paths,
                    output,
                    ngram & _NUM_STATES - 1,
                    cost[paths] + model[ngram] + channel_cost,
                )
            )
        parent, output, state, cost = map(np.concatenate, zip(*candidates))

        position, stop = position[parent], stop[parent]
        best = _argmin_by_key(
            position * _NUM_STATES + np.where(position + 1 == stop, 0, state), cost
        )
        is_active = position[best] + 1 < stop[best]
        best = np.concatenate([best[is_active], best[~is_active]])
        active = best[: np.count_nonzero(is_active)]
        steps.append((position[best], output[best], parent[best], len(active)))
        position = position[active] + 1
        stop = stop[active]
        state = state[active]
        cost = cost[active]
    return steps, _ActivePaths(position, stop, state, cost)


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each distinct key, breaking ties by lowest index."""
    order = np.argsort(keys, kind="stable")
    # Positive floats sort like their bit patterns, so one integer minimum finds both the cost and its index.
    packed = costs.view(np.int32)[order].astype(np.int64) << 32 | order
    return np.minimum.reduceat(packed, find_runs(keys[order])[0]) & 2**32 - 1


def _deletion_costs(code_points: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the cost of deleting each character as noise.

    The cost is infinite except for repeated characters, separators within a word and spaces between single letters.
    """
    costs = np.full(len(code_points), np.inf, np.float32)
    lowercased = np.where(symbols < _OTHER_LETTER, code_points | 0x20, code_points)
    repeats = (
        np.flatnonzero((lowercased[1:] == lowercased[:-1]) & (symbols[1:] <= _SYMBOL))
        + 1
    )
    in_long_run = (lowercased[repeats] == lowercased[repeats - 2]) | (
        lowercased[repeats] == lowercased[repeats + 1]
    )
    costs[repeats] = np.where(in_long_run, STRETCHING_COST, DOUBLING_COST)

    is_word_char = symbols <= _SYMBOL
    gaps = (
        np.flatnonzero(is_word_char[:-2] & ~is_word_char[1:-1] & is_word_char[2:]) + 1
    )
    is_separator = np.isin(code_points[gaps], [ord(char) for char in SEPARATORS])
    costs[gaps[is_separator]] = SEPARATOR_COST
    costs[
        gaps[
            (is_separator | (code_points[gaps] == ord(" ")))
            & ~is_word_char[gaps - 2]
            & ~is_word_char[gaps + 2]
        ]
    ] = SPACING_COST
    return costs


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts into one code point array, with three spaces of padding around each.

    Also returns each text's start offset, followed by the array length.
    """
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        (" " * _CONTEXT).join(["", *strings, ""]).encode("utf-32-le"), "<u4"
    )
    return (
        code_points,
        lengths_to_offsets(np.fromiter(map(len, strings), np.int64) + _CONTEXT)
        + _CONTEXT,
    )


def _to_symbol_ids(code_points: np.ndarray) -> np.ndarray:
    characters = np.arange(max(code_points.max(), ord("z")) + 1, dtype="<u4").view(
        "<U1"
    )
    class_masks = [
        np.char.isalpha(characters),
        np.char.isdigit(characters),
        np.char.isspace(characters),
    ]
    table = np.select(class_masks, [_OTHER_LETTER, _DIGIT, _SPACE], _SYMBOL).astype(
        np.uint8
    )
    table[[ord(char) for char in SEPARATORS + ",;:?'\")"]] = _PUNCTUATION
    for symbol, letter in enumerate(ascii_lowercase):
        table[[ord(letter), ord(letter.upper())]] = symbol
    return table[code_points]


def _build_lookalike_table(max_code_point: int) -> np.ndarray:
    """Build a two-row lookup table from each code point to its ``LOOKALIKES`` letters, with 0 for none."""
    table = np.zeros((2, max(max_code_point, *map(ord, LOOKALIKES)) + 1), np.int32)
    for char, letters in LOOKALIKES.items():
        table[: len(letters), ord(char)] = [ord(letter) for letter in letters]
    return table
