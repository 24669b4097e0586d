"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of integer symbols."""

import numpy as np

from clicklens.llm.arrays import hash_rows, concat_ranges

# Number of positions each cursor scans; all cursors advance in one vectorized step.
LANE = 256
MAX_SLOTS = 1 << 24


class PatternSet:
    """The shift table and the suffix buckets for the distinct rows of a matrix."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        # If a block occurs in no pattern, the window can shift just past the block's first symbol.
        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            min(MAX_SLOTS, 64 << len(patterns).bit_length()),
            min(max_shift, 255),
            np.uint8,
        )
        for shift in reversed(range(min(max_shift, 255))):
            self.shifts[self._slots(patterns[:, : self.length - shift])] = shift
        keys = self._bucket_keys(patterns)
        self.in_bucket_order = np.argsort(keys).astype(np.int32)
        self.bucket_keys = keys[self.in_bucket_order]

    def _slots(self, windows: np.ndarray) -> np.ndarray:
        """Hash each window's last block to a shift table slot."""
        return hash_rows(windows[:, -self.block :]) & np.uint64(len(self.shifts) - 1)

    def _bucket_keys(self, windows: np.ndarray) -> np.ndarray:
        """Pack the suffix slot (bucket id) into the high 32 bits and the prefix hash (sort key) into the low 32."""
        return self._slots(windows) << np.uint64(32) | hash_rows(
            windows[:, : -self.block]
        ) >> np.uint64(32)

    def search(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        stops = self._possible_stops(symbols)
        windows = symbols[stops[:, None] + np.arange(-self.length, 0)]
        keys = self._bucket_keys(windows)
        low, high = (
            np.searchsorted(self.bucket_keys, keys, side) for side in ("left", "right")
        )
        window_ids = np.repeat(np.arange(len(stops)), high - low)
        pattern_ids = self.in_bucket_order[concat_ranges(low, high)]
        is_match = (windows[window_ids] == self.patterns[pattern_ids]).all(axis=1)
        return stops[window_ids[is_match]] - self.length, pattern_ids[is_match]

    def _possible_stops(self, symbols: np.ndarray) -> np.ndarray:
        """Scan with the shift table and return the ends of windows whose last block hashes to a pattern suffix's slot."""
        cursors = np.arange(self.length, len(symbols) + 1, LANE)
        limits = np.minimum(cursors + LANE, len(symbols) + 1)
        stops = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[
                self._slots(symbols[cursors[:, None] + np.arange(-self.block, 0)])
            ]
            stops.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(stops)
