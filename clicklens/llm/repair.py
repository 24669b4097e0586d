"""Re-Pair grammar compression of token ids, with random-access decoding that expands only the requested range."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from clicklens.llm.arrays import combine, lengths_to_offsets, positions_to_rows

# A rule costs about four symbols to store, so replacing a less frequent pair would not save space.
MIN_PAIR_COUNT = 5
RULES_PER_PASS = 5_120
# With fewer unused symbols than this, the gain from another pass over a long sequence is negligible.
MIN_RULE_CAPACITY = 1_024

_SLOT_BITS = 18
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``terminals`` are token ids. Nonterminal ``terminals + i`` represents the two
    lower-numbered symbols in ``rules[i]`` and expands to ``rule_lengths[i]`` token ids.
    """

    terminals: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.rule_lengths])

    @cached_property
    def _halves(self) -> np.ndarray:
        """The left and right child of each symbol. A terminal is its own left child, and its right child is unused."""
        return np.concatenate(
            [
                np.arange(self.terminals, dtype=self.rules.dtype)
                .repeat(2)
                .reshape(-1, 2),
                self.rules,
            ]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths[self.sequence])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, clamping the range to the available tokens."""
        start, stop = max(start, 0), min(stop, len(self))
        if start >= stop:
            return self.sequence[:0]
        first, last = positions_to_rows(self._offsets, [start, stop - 1])
        symbols = self.sequence[first : last + 1]
        trim_left = start - self._offsets[first]
        trim_right = self._offsets[last + 1] - stop
        while (is_rule := symbols >= self.terminals).any():
            child_mask = np.stack([np.ones_like(is_rule), is_rule], axis=1)
            symbols = self._halves.take(symbols, axis=0).compress(child_mask.ravel())
            # Prune the child at either end if it lies entirely outside the range, so it is not expanded further.
            if (length := self._lengths[symbols[0]]) <= trim_left:
                symbols = symbols[1:]
                trim_left = trim_left - length
            if (length := self._lengths[symbols[-1]]) <= trim_right:
                symbols = symbols[:-1]
                trim_right = trim_right - length
        return symbols


def choose_symbol_dtype(terminal_count: int) -> np.dtype:
    """Return little-endian uint16 if it leaves enough unused symbols for rules, otherwise uint32."""
    return np.dtype("<u2" if terminal_count + RULES_PER_PASS <= 1 << 16 else "<u4")


def compress(ids: np.ndarray, terminal_count: int) -> Grammar:
    """Repeatedly replace the most frequent pairs with new symbols until no rule saves space or symbols run out.

    Each pass replaces many pairs. Where they overlap, the more frequent pair takes priority, as in sequential Re-Pair.
    """
    dtype = choose_symbol_dtype(terminal_count)
    sequence = ids.astype(dtype)
    rules = [np.empty((0, 2), dtype)]
    lengths = np.ones(terminal_count, np.int64)
    while (
        rule_capacity := np.iinfo(dtype).max + 1 - len(lengths)
    ) >= MIN_RULE_CAPACITY:
        pairs = (
            sequence[:-1]
            | sequence[1:].astype(f"<u{2 * dtype.itemsize}") << 8 * dtype.itemsize
        )
        top_pairs = _find_frequent_pairs(pairs, min(rule_capacity, RULES_PER_PASS))
        if not len(top_pairs):
            break
        ranks = _ranks(pairs, top_pairs)
        positions = _select_non_overlapping_pairs(ranks, len(top_pairs))
        # Skip pairs with too few occurrences left after resolving overlaps.
        is_used = (
            np.bincount(ranks[positions], minlength=len(top_pairs))
            > MIN_PAIR_COUNT // 2
        )
        positions = positions[is_used.take(ranks[positions])]
        sequence[positions] = (
            (len(lengths) + np.cumsum(is_used) - 1).astype(dtype).take(ranks[positions])
        )
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        rules.append(top_pairs[is_used].view(dtype).reshape(-1, 2))
        lengths = np.concatenate([lengths, lengths[rules[-1]].sum(axis=1)])
    return Grammar(
        terminal_count, np.concatenate(rules), lengths[terminal_count:], sequence
    )


def _find_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return the top pairs by descending count. Ties are broken by hash so long repeats shrink evenly in each pass."""
    distinct, counts = np.unique(pairs, return_counts=True)
    distinct = distinct[counts >= MIN_PAIR_COUNT]
    counts = counts[counts >= MIN_PAIR_COUNT]
    return distinct[
        np.lexsort((combine(distinct.astype(np.uint64), 0), -counts))[:limit]
    ]


def _ranks(pairs: np.ndarray, top_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``top_pairs``, or ``len(top_pairs)`` if it is absent.

    When top pairs collide in the hash table, the less frequent one is treated as absent and deferred to a later pass.
    """

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return keys * keys.dtype.type(_GOLDEN_RATIO >> (64 - 8 * keys.itemsize)) >> (
            8 * keys.itemsize - _SLOT_BITS
        )

    table = np.full(1 << _SLOT_BITS, len(top_pairs), np.int16)
    np.minimum.at(
        table, hash_to_slots(top_pairs), np.arange(len(top_pairs), dtype=np.int16)
    )
    ranks = table.take(hash_to_slots(pairs))
    return np.maximum(
        ranks, (top_pairs.take(ranks, mode="clip") != pairs) * np.int16(len(top_pairs))
    )


def _select_non_overlapping_pairs(ranks: np.ndarray, sentinel_rank: int) -> np.ndarray:
    """Return positions whose pair outranks both overlapping pairs. In a run of one symbol, alternate pairs qualify."""
    repeats = (
        np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] != sentinel_rank)) + 1
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    ranks = np.pad(ranks, 1, constant_values=sentinel_rank)
    ranks[repeats[(repeats - run_starts) % 2 == 0] + 1] = sentinel_rank
    return np.flatnonzero(ranks[1:-1] < np.minimum(ranks[:-2], ranks[2:]))
