"""Sort suffixes with a mergesort that compares them by polynomial hashes.

Prefix hashes give the hash of any substring in constant time, so a binary search finds the longest
common prefix (LCP) of two suffixes, and the next byte decides their order. The final order is
verified against the raw bytes. All comparisons in a step run as one vectorized operation.
"""

from collections.abc import Callable

import numpy as np

# Arithmetic is modulo 2^64, where any odd base has an inverse.
HASH_BASE = 0x9E3779B97F4A7C15

Extension = Callable[[np.ndarray, np.ndarray], np.ndarray]


def powers(base: int, count: int) -> np.ndarray:
    """Return base^1 through base^count, modulo 2^64."""
    return np.cumprod(np.full(count, base, np.uint64))


def prefix_hashes(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of the first i bytes of `data`, for each i from 0 to its length."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * weights[: len(data)], out=sums[1:])
    return sums


class Suffixes:
    """The suffixes of `data` that begin at `starts`, truncated to `lengths` bytes."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = HASH_BASE,
    ):
        self.data = np.append(data, np.uint8(0))
        self.starts, self.lengths = starts, lengths
        self.powers = powers(base, len(self.data))
        self.hashes = prefix_hashes(self.data, self.powers)

    def sort(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array within each group and its LCP array. `groups` must be ascending.

        The LCP array holds each suffix's common prefix length with the previous one, or -1 at the
        start of a group. If a hash collision corrupts either array, both are recomputed by
        comparing bytes.
        """
        non_first = np.flatnonzero(groups[1:] == groups[:-1]) + 1
        for compute_lcp in (self._hashed_extension, self._exact_extension):
            order = self._mergesort(groups, compute_lcp)
            previous = order[non_first - 1]
            current = order[non_first]
            lcp = self._exact_extension(previous, current)
            if (self._byte(previous, lcp) <= self._byte(current, lcp)).all():
                break
        lcp_array = np.full(len(order), -1)
        lcp_array[non_first] = lcp
        return order, lcp_array

    def _mergesort(self, groups: np.ndarray, compute_lcp: Extension) -> np.ndarray:
        """Run a bottom-up mergesort, ranking each suffix by binary search in its sibling run."""
        order = np.arange(len(groups))
        group_start = np.searchsorted(groups, groups)
        group_end = np.searchsorted(groups, groups, "right")
        width = 1
        while len(idx := np.flatnonzero(group_end - group_start > width)):
            run_start = idx - (idx - group_start[idx]) % width
            is_right = (run_start - group_start[idx]) // width % 2
            sibling_start = np.minimum(
                run_start + width - 2 * width * is_right, group_end[idx]
            )
            low = sibling_start.copy()
            high = np.minimum(sibling_start + width, group_end[idx])
            while len(active := np.flatnonzero(low < high)):
                middle = (low[active] + high[active]) // 2
                current, probe = order[idx[active]], order[middle]
                lcp = compute_lcp(current, probe)
                is_after = self._byte(current, lcp) + is_right[active] > self._byte(
                    probe, lcp
                )
                low[active[is_after]] = middle[is_after] + 1
                high[active[~is_after]] = middle[~is_after]
            # Placing by rank keeps `order` a permutation even if hash collisions duplicate a position.
            positions = idx - width * is_right + low - sibling_start
            order[idx] = order[idx[np.argsort(positions, kind="stable")]]
            width *= 2
        return order

    def _hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find each pair's LCP length by binary search on hashes, trying the full length first."""
        low = np.zeros(len(left), np.int64)
        high = np.minimum(self.lengths[left], self.lengths[right])
        active, length = np.arange(len(left)), high.copy()
        while len(active):
            i = self.starts[left[active]]
            j = self.starts[right[active]]
            left_hash = (self.hashes[i + length] - self.hashes[i]) * self.powers[j]
            is_match = (
                left_hash == (self.hashes[j + length] - self.hashes[j]) * self.powers[i]
            )
            low[active] = np.where(is_match, length, low[active])
            high[active] = np.where(is_match, high[active], length - 1)
            active = active[low[active] < high[active]]
            length = (low[active] + high[active] + 1) // 2
        return low

    def _exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        width = int(max_lcp.max(initial=0)) + 1
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.data, (0, width)), width
        )
        is_mismatch = windows[self.starts[left]] != windows[self.starts[right]]
        is_mismatch[np.arange(len(left)), max_lcp] = True
        return is_mismatch.argmax(axis=1)

    def _byte(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the byte at `offset` in each suffix, or -1 past its last byte."""
        byte = self.data[self.starts[suffix] + offset].astype(np.int64)
        return np.where(offset < self.lengths[suffix], byte, -1)
