"""Locality-sensitive hashing (LSH) and exact edit distance for approximate matching of word sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence. Each step emits
the current word and advances only if a random bit, determined by the step and that word, is set. Two walks misaligned
by an edit soon realign, so a small edit distance becomes a small Hamming distance. Sampling bits of the output then
gives LSH keys (Zhang and Zhang, "EmbedJoin", KDD 2017).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from panelmill.llm.arrays import mix_hash64

KEYS_PER_WALK = 8

# Each key packs 16 bits of the embedding from each of 4 sampled steps.
_SAMPLED_STEPS = 4

_CALIBRATION_TRIALS = 2000
_MAX_WALKS = 1024


def lsh_keys(windows: np.ndarray, walk: int) -> np.ndarray:
    """Compute ``KEYS_PER_WALK`` LSH keys for each row of word hashes, using the random walk seeded by ``walk``."""
    num_windows, size = windows.shape
    num_steps = 2 * size
    seeds = mix_hash64(
        np.arange(KEYS_PER_WALK * (_SAMPLED_STEPS + 1) + 1) + (size << 40 | walk << 20)
    )
    walk_seed = seeds[0]
    salts = seeds[1 : KEYS_PER_WALK + 1]
    sampled_steps = seeds[KEYS_PER_WALK + 1 :] % np.uint64(num_steps)

    # A walk that runs past its window stays on a padding word whose advance bits are all zero.
    advance_bits = (
        np.pad(mix_hash64(windows ^ walk_seed), ((0, 0), (0, 1))).view(np.int64).ravel()
    )
    position = np.arange(num_windows) * (size + 1)
    positions_by_step = np.empty((int(sampled_steps.max()) + 1, num_windows), np.int64)
    for step in range(len(positions_by_step)):
        positions_by_step[step] = position
        position += advance_bits[position] >> step % 64 & 1
    bits = np.pad(windows.astype(np.uint16), ((0, 0), (0, 1))).ravel()[
        positions_by_step[sampled_steps]
    ]
    return np.ascontiguousarray(bits.T).view(np.uint64) ^ salts


def walks_for_recall(size: int, edits: int, recall: float) -> int:
    """Estimate by simulation the number of walks needed to reach ``recall`` on windows with ``edits`` random edits."""
    rng = np.random.default_rng([size, edits])
    random_words = iter(
        rng.integers(
            2**64, size=(edits + 1, _CALIBRATION_TRIALS, size + edits), dtype=np.uint64
        )
    )
    original = edited = next(random_words)
    positions = np.arange(size + edits)
    for words in random_words:
        edit_pos = rng.integers(size, size=(_CALIBRATION_TRIALS, 1))
        # An insertion shifts the suffix right, a deletion shifts it left, and a substitution leaves it in place.
        shift = rng.integers(-1, 2, size=(_CALIBRATION_TRIALS, 1))
        shifted = np.take_along_axis(
            edited,
            np.clip(positions + shift * (positions >= edit_pos), 0, positions[-1]),
            axis=1,
        )
        edited = np.where((positions == edit_pos) & (shift < 1), words, shifted)
    missed = np.arange(_CALIBRATION_TRIALS)
    for walk in range(_MAX_WALKS):
        missed = missed[
            (
                lsh_keys(original[missed, :size], walk)
                != lsh_keys(edited[missed, :size], walk)
            ).all(axis=1)
        ]
        if len(missed) <= (1 - recall) * _CALIBRATION_TRIALS:
            return walk + 1
    raise ValueError(
        f"{_MAX_WALKS} walks don't reach a recall of {recall} for {edits} edits in {size} words."
    )


def infix_distance(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from a pattern to any substring of a text, and where the first best match ends.

    Implements the algorithm of Myers, "A fast bit-vector algorithm for approximate string matching", 1999.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    row_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vert_pos = row_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, start=1):
        match_or_neg = match_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_bit) - bool(horiz_neg & last_row_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & row_mask
        vert_neg = horiz_pos << 1 & diag_zero & row_mask
        if distance < best[0]:
            best = (distance, end)
    return best
