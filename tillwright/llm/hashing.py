"""Vectorized 64-bit hashing of words and sliding windows."""

from __future__ import annotations

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on all input bits."""
    values = values + GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


# Lookup table of fixed pseudorandom odd numbers, indexed by byte value or small position.
RANDOM_ODD_TABLE = mix64(np.arange(256, dtype=np.uint64)) | np.uint64(1)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) <= 4)


def hash_words(
    data: np.ndarray, text_offsets: np.ndarray, separators: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each word in `data` and the text offsets measured in words."""
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = separators[1:] | separators[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~separators)
    lengths = np.flatnonzero(is_boundary[1:] & ~separators) + 1 - starts

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
        return mix64(
            (blocks[offsets] << excess_bits) + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    if len(long_words := np.flatnonzero(lengths > 8)):
        tail_counts = (lengths[long_words] - 1) // 8
        tail_starts = np.cumsum(tail_counts) - tail_counts
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = (
            np.arange(len(word_idx)) - np.repeat(tail_starts, tail_counts) + 1
        ) * 8
        tail_hashes = hash_blocks(
            starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_words] += np.add.reduceat(tail_hashes, tail_starts)
    return hashes, np.searchsorted(starts, text_offsets)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = (
            values[:-step] * RANDOM_ODD_TABLE[current_width.bit_length()]
            + values[step:]
        )
        current_width += step
    return values


def position_text_indices(text_offsets: np.ndarray) -> np.ndarray:
    """Map each position to the index of the text that contains it."""
    return np.repeat(np.arange(len(text_offsets) - 1), np.diff(text_offsets))
