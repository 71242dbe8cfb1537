"""A compressed full-text index (FM-index) over token IDs, with vectorised multi-pattern search.

The index follows Ferragina & Manzini (2000) and stores the Burrows-Wheeler transform in a wavelet tree with the
level-wise layout of Claude & Navarro (2012). Matching statistics follow Ohlebusch, Gog & Kügel (2010).
"""

import numpy as np

from starloom.llm.batches import lengths_to_offsets

END = 0
"""The sentinel that terminates each sequence. It sorts first and never matches."""


class WaveletTree:
    """An integer sequence stored as one bit vector per symbol bit, with cumulative popcounts every 32 bits."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max()).bit_length()))):
            is_set = (values >> bit & 1).astype(bool)
            blocks = np.packbits(
                np.pad(is_set, (0, 32 - len(is_set) % 32)), bitorder="little"
            ).view("<u4")
            block_ranks = lengths_to_offsets(np.bitwise_count(blocks)).astype(np.uint32)
            self.levels.append(
                (bit, blocks, block_ranks, np.uint32(len(is_set) - block_ranks[-1]))
            )
            values = np.concatenate([values[~is_set], values[is_set]])

    def follow(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its symbol's leaf, returning the leaf offset plus the symbol's rank at that position."""
        for bit, blocks, block_ranks, n_zeros in self.levels:
            block_indices = (positions >> 5).astype(np.intp)
            n_ones = block_ranks[1:].take(block_indices) - np.bitwise_count(
                blocks.take(block_indices) >> (positions & 31)
            )
            left_positions = positions - n_ones
            positions = left_positions + (symbols >> bit & 1) * (
                n_zeros + n_ones - left_positions
            )
        return positions


class FmIndex:
    """An FM-index over sequences of fewer than 65,536 symbols, each terminated by `END`.

    Each sequence has an *age*, an ordering key for which lower means older.

    Neither the text nor its suffix array is stored. A *row* is a suffix in sorted order. Rows that share a prefix
    form an interval, and the index stores each interval's parent interval and minimum age.
    """

    def __init__(self, symbols: np.ndarray, ages: np.ndarray):
        """Index the concatenated sequences; `ages[i]` is the age of the sequence containing `symbols[i]`."""
        suffix_array, self.shared = _build_suffix_array(symbols)
        self.transform = WaveletTree(symbols[suffix_array - 1])
        self.first_rows = lengths_to_offsets(np.bincount(symbols)).astype(np.uint32)
        alphabet = np.arange(len(self.first_rows) - 1, dtype=np.uint32)
        self.leaf_to_row = self.first_rows[:-1] - self.transform.follow(
            alphabet, np.zeros_like(alphabet)
        )
        self.enclosing = _find_lcp_intervals(self.shared)
        self.row_ages = ages[suffix_array].astype(np.min_scalar_type(ages.max()))
        self.interval_ages = np.zeros_like(self.row_ages)
        intervals = self.enclosing.compress(self.shared > 0, axis=1)
        self.interval_ages[self._home(intervals)] = _range_minima(
            self.row_ages, *intervals
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, ages: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in an older sequence starting at each pattern position.

        Pattern `p` is `symbols[offsets[p]:offsets[p + 1]]`, has age `ages[p]` and must contain only indexed symbols.
        Backward search tracks the interval of matching suffixes. If prepending the next symbol leaves no older
        suffix, the match is truncated on the right by moving to the parent interval, and the symbol is retried.
        """
        statistics = np.zeros(len(symbols), np.int32)
        positions, starts = offsets[1:] - 1, offsets[:-1]
        root_interval = np.array([[0], [len(self.row_ages)]], np.uint32)
        intervals, lengths = np.repeat(root_interval, len(ages), axis=1), np.zeros(
            len(ages), np.int32
        )
        while (active := np.flatnonzero(positions >= starts)).size:
            positions, starts, ages, lengths = (
                state[active] for state in (positions, starts, ages, lengths)
            )
            intervals = intervals.take(active, axis=1)
            next_symbols = symbols[positions]
            extended = (
                self.transform.follow(next_symbols, intervals)
                + self.leaf_to_row[next_symbols]
            )
            found = self._has_older(extended, ages)
            boundaries = np.where(
                self.shared.take(intervals[0]) >= self.shared.take(intervals[1]),
                intervals[0],
                intervals[1],
            )
            lengths = np.where(found, lengths + 1, self.shared.take(boundaries))
            intervals = np.where(
                found, extended, self.enclosing.take(boundaries, axis=1)
            )

            # Restart matches truncated to length zero. A single symbol's interval can be looked up directly.
            restarted = np.flatnonzero(lengths == 0)
            symbol_intervals = self.first_rows.take(
                [next_symbols[restarted], next_symbols[restarted] + 1]
            )
            lengths[restarted], found[restarted] = (
                self._has_older(symbol_intervals, ages[restarted]),
                True,
            )
            intervals[:, restarted] = np.where(
                lengths[restarted], symbol_intervals, root_interval
            )
            statistics[positions] = lengths
            positions = positions - found
        return statistics

    def _home(self, intervals: np.ndarray) -> np.ndarray:
        """Return each interval's storage slot: its endpoint next to a sibling, unique among multi-row intervals."""
        return np.where(
            self.shared.take(intervals[0]) >= self.shared.take(intervals[1]),
            intervals[0],
            intervals[1] - 1,
        )

    def _has_older(self, intervals: np.ndarray, ages: np.ndarray) -> np.ndarray:
        slots = self._home(intervals)
        n_rows = intervals[1] - intervals[0]
        min_ages = np.where(
            n_rows > 1,
            self.interval_ages.take(slots, mode="clip"),
            self.row_ages.take(slots, mode="clip"),
        )
        return (n_rows > 0) & (min_ages < ages)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range [start, end) from two overlapping power-of-two windows (a sparse table)."""
    minima = np.zeros(len(starts), values.dtype)
    powers = np.frexp(ends - starts)[1] - 1
    for power in range(powers.max(initial=0) + 1):
        window_size = 1 << power
        query_indices = np.flatnonzero(powers == power)
        minima[query_indices] = np.minimum(
            values[starts[query_indices]], values[ends[query_indices] - window_size]
        )
        values = np.minimum(values[:-window_size], values[window_size:])
    return minima


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its longest common prefix (LCP) array."""
    size, is_end = len(symbols), symbols == END
    ranks = np.where(is_end, np.cumsum(is_end) - 1, symbols + is_end.sum() - 1).astype(
        np.int32
    )
    ranks_by_round, n_classes = [], 0
    while n_classes < size:
        keys = ranks.astype(np.int64) << 32 | np.roll(
            ranks, -(1 << len(ranks_by_round))
        )
        ranks_by_round.append(ranks)
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        ranks = np.empty_like(ranks)
        ranks[suffix_array] = lengths_to_offsets(keys[1:] != keys[:-1])
        n_classes = ranks[suffix_array[-1]] + 1
    lcp = np.zeros(size - 1, np.int64)
    for power, ranks in reversed(list(enumerate(ranks_by_round))):
        lcp += (
            ranks.take(suffix_array[:-1] + lcp) == ranks.take(suffix_array[1:] + lcp)
        ) * (1 << power)
    return suffix_array, np.pad(lcp, 1).astype(np.uint16)


def _find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the indices of the previous and next smaller LCP values for each row boundary."""
    last_index = len(lcp) - 1
    intervals = np.repeat(np.array([[0], [last_index]], np.uint32), len(lcp), axis=1)
    for depth in range(1, int(lcp.max()) + 1):
        boundaries = np.flatnonzero(lcp == depth)
        smaller_boundaries = np.flatnonzero(lcp < depth)
        next_smaller = np.searchsorted(smaller_boundaries, boundaries)
        intervals[:, boundaries] = (
            smaller_boundaries[next_smaller - 1],
            smaller_boundaries[next_smaller],
        )
    return intervals
