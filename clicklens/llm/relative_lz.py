"""Greedy relative Lempel-Ziv parsing of a block of texts, using all preceding text in the block as the reference."""

from itertools import count

import numpy as np

from clicklens.llm.arrays import Ragged, combine, reduce_windows, factorize

# Positions parsed per cursor. Cursors advance in lockstep, and a factor only covers windows that start in its lane.
LANE_SIZE = 256
SYMBOLS_PER_COMPARISON = 32


def valid_window_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``length`` symbols fits within its row."""
    return np.arange(offsets[-1]) + length <= np.repeat(offsets[1:], np.diff(offsets))


def find_long_factors(texts: Ragged, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of factors: spans of ``min_length`` or more symbols that also start earlier in the block.

    Neither a factor nor its source crosses a text boundary. A window of ``min_length`` symbols is fully contained in
    some factor if and only if it has an earlier occurrence.
    """
    for salt in count(1):
        starts, lengths = _parse_factors(
            texts, _index(texts, min_length, salt), min_length
        )
        # A shorter factor indicates a hash collision that may have hidden a real match, so retry with a new salt.
        if (lengths >= min_length).all():
            return starts, starts + lengths


def _index(texts: Ragged, min_length: int, salt: int) -> np.ndarray:
    """Map each position to the earliest one with the same ``min_length`` window hash, or to itself if there is none."""
    sources = np.arange(len(texts.values))
    starts = np.flatnonzero(valid_window_mask(texts.offsets, min_length))
    codes, first_indices = factorize(
        reduce_windows(combine(texts.values.astype(np.uint64), salt), min_length)[
            starts
        ]
    )
    sources[starts] = starts[first_indices][codes]
    return sources


def _parse_factors(
    texts: Ragged, sources: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Parse greedily by skipping literals to the next position with a source and extending the match from there."""
    size = len(sources)
    text_ends = np.repeat(texts.offsets[1:], texts.lengths)
    candidates = np.append(np.flatnonzero(sources != np.arange(size)), size)
    cursors = np.arange(0, size, LANE_SIZE)
    lane_ends = np.minimum(cursors + LANE_SIZE, size)
    factors = [np.empty((2, 0), np.int64)]
    while len(cursors):
        cursors = candidates[np.searchsorted(candidates, cursors)]
        cursors, lane_ends = (
            cursors[cursors < lane_ends],
            lane_ends[cursors < lane_ends],
        )
        source = sources[cursors]
        max_lengths = np.minimum(
            np.minimum(text_ends[cursors], lane_ends + min_length - 1) - cursors,
            text_ends[source] - source,
        )
        lengths = _compute_match_lengths(texts.values, cursors, source, max_lengths)
        factors.append(np.stack([cursors, lengths]))
        # Standard parsing would resume after the factor and miss a repeat that straddles its boundary. Resume at the
        # first window that starts inside the factor and ends outside it instead.
        cursors = cursors + np.maximum(lengths - min_length + 1, 1)
    return tuple(np.concatenate(factors, axis=1))


def _compute_match_lengths(
    symbols: np.ndarray,
    starts: np.ndarray,
    sources: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the longest common prefix length of each start and its source, capped at ``max_lengths``."""
    lengths, active = np.zeros(len(starts), np.int64), np.arange(len(starts))
    while len(active):
        offsets = lengths[active, None] + np.arange(SYMBOLS_PER_COMPARISON)
        target, reference = (
            symbols.take(base[active, None] + offsets, mode="clip")
            for base in (starts, sources)
        )
        is_match = (target == reference) & (offsets < max_lengths[active, None])
        all_match = is_match.all(axis=1)
        lengths[active] += np.where(
            all_match, SYMBOLS_PER_COMPARISON, is_match.argmin(axis=1)
        )
        active = active[all_match]
    return lengths
