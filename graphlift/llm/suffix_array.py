"""Suffix array over one shard's token IDs, with vectorized multi-pattern search."""

import numpy as np

from graphlift.llm.arrays import sizes_to_offsets, offsets_to_row_indices, batch_slices

_OCCURRENCE_BATCH_SIZE = 1 << 19


class SuffixArray:
    """Suffixes of ``tokens``, sorted by their first ``depth`` tokens.

    Token IDs are positive integers. Each document ends with a zero, so no match spans documents.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens, self.depth = tokens, depth
        self.order = _sort_suffixes(tokens, depth)

    def longest_matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the shard positions, query positions and lengths of all maximal exact matches.

        The query suffix at ``starts[i]`` matches wherever its first ``min_lengths[i]`` tokens
        occur. Those tokens must be in the shard's vocabulary. Negative tokens never match, and the
        query must end with one as a sentinel.
        """
        low, high = self._ranges(query, starts, min_lengths)
        matched = np.flatnonzero(low < high)
        match_starts = [np.empty((2, 0), np.int64)]
        match_ends = [np.empty((2, 0), np.int64)]
        for batch in batch_slices((high - low)[matched], _OCCURRENCE_BATCH_SIZE):
            offsets = sizes_to_offsets((high - low)[matched[batch]])
            row_indices = offsets_to_row_indices(offsets)
            pattern_ids = matched[batch][row_indices]
            positions = self.order[
                low[pattern_ids] + np.arange(len(row_indices)) - offsets[row_indices]
            ]
            begin = np.stack((positions, starts[pattern_ids]))
            end = begin + min_lengths[pattern_ids]
            match_starts.append(
                begin[:, self.tokens[begin[0] - 1] != query[begin[1] - 1]]
            )
            match_ends.append(end[:, self.tokens[end[0]] != query[end[1]]])
        # Starts and ends alternate along each diagonal (shard-query offset), so sorting pairs them.
        begin = _sort_by_diagonal(np.hstack(match_starts))
        end = _sort_by_diagonal(np.hstack(match_ends))
        return begin[0], begin[1], end[0] - begin[0]

    def _ranges(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each pattern's suffix range until it is fully matched or the range is empty.

        The first search compares as many tokens as fit in 63 bits; each later search adds one.
        """
        bits = _bit_width(self.tokens)
        prefix_len = min(63 // bits, self.depth)
        keys = _pack_shifted_values(self.tokens, range(prefix_len), bits)[self.order]
        query_keys = _pack_shifted_values(query.clip(min=0), range(prefix_len), bits)[
            starts
        ]
        wildcard_mask = (1 << bits * (prefix_len - min_lengths).clip(min=0)) - 1
        low = np.searchsorted(keys, query_keys & ~wildcard_mask)
        high = np.searchsorted(keys, query_keys | wildcard_mask, "right")
        active = np.arange(len(starts))
        for depth in range(prefix_len, min_lengths.max(initial=0)):
            active = active[
                (min_lengths[active] > depth) & (low[active] < high[active])
            ]
            targets = query[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose token at ``depth`` is >= its target."""
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            mid = (low[active] + high[active]) // 2
            is_less = self.tokens[self.order[mid] + depth] < targets[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
        return low


def _sort_suffixes(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, packing as many ranks per sort key as fit in 63 bits."""
    rank, prefix_len = tokens.astype(np.int64), 1
    while True:
        bits = _bit_width(rank)
        shifts = range(0, depth, prefix_len)[: 63 // bits]
        key = _pack_shifted_values(rank, shifts, bits)
        order = np.argsort(key)
        prefix_len = prefix_len * len(shifts)
        if prefix_len >= depth:
            return order
        rank[order] = sizes_to_offsets(np.diff(key[order]) != 0)


def _bit_width(values: np.ndarray) -> int:
    return max(1, int(values.max()).bit_length())


def _pack_shifted_values(values: np.ndarray, shifts: range, bits: int) -> np.ndarray:
    """Bit-pack ``values[i + shift]`` for all shifts into key ``i``, zero-padding past the end."""
    key = np.zeros(len(values), np.int64)
    for shift in shifts:
        key <<= bits
        key[: max(0, len(values) - shift)] |= values[shift:]
    return key


def _sort_by_diagonal(points: np.ndarray) -> np.ndarray:
    return points[:, np.lexsort((points[1], points[0] - points[1]))]
