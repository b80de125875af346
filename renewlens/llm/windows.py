"""Vectorized detection of duplicate windows (fixed-length byte substrings) using minimizers.

A window's minimizer is its quarter-length substring with the smallest hash, so equal windows have
equal minimizers at equal offsets. A segment (or stretch) is a run of consecutive windows that
share a minimizer:

    start    position of the first window in the text
    windows  number of windows in the segment
    offset   position of the minimizer, relative to `start`
    key      hash of bytes common to all its windows; initially the minimizer's hash

Only segments with equal keys need comparing, and only suffixes at their minimizers need sorting.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from renewlens.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from renewlens.llm.suffix_sort import HASH_BASE, Suffixes, powers, prefix_hashes

SEGMENT_SCHEMA = "key long, start int, windows int, offset int"
SPANS_TYPE = "array<struct<start int, stop int>>"

_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)
# Periodic text ("-----") yields a segment per period. From this many repeats, keep only the first.
_PERIODS = 4


def find_stretches(texts: pa.Array, length: int) -> pa.Array:
    """Return each text's segments (`stretches`) and `periodic` spans, where all windows repeat."""
    data, offsets = flatten_bytes(texts)
    key, start, windows, offset = np.hstack([*_iter_segments(data, offsets, length)])
    text_idx = np.searchsorted(offsets, start, "right") - 1

    keep_mask, periodic = np.ones(len(key), bool), []
    matches_next = (
        (key[1:] == key[:-1])
        & (windows[1:] == windows[:-1])
        & (text_idx[1:] == text_idx[:-1])
    )
    runs = np.flatnonzero(np.diff(matches_next, prepend=False, append=False)).reshape(
        -1, 2
    )
    for first, last in runs[runs[:, 1] - runs[:, 0] >= _PERIODS]:
        begin = start[first]
        period = windows[first]
        end = start[last] + windows[last] + length - 1
        if np.array_equal(data[begin : end - period], data[begin + period : end]):
            keep_mask[first + 1 : last + 1] = False
            periodic.append((begin, end))

    segments = struct_array(
        key=key,
        start=(start - offsets[text_idx]).astype(np.int32),
        windows=windows.astype(np.int32),
        offset=offset.astype(np.int32),
    )
    return struct_array(
        stretches=list_array(
            np.searchsorted(start[keep_mask], offsets), segments.filter(keep_mask)
        ),
        periodic=_spans_by_text(
            *np.array(periodic, np.int64).reshape(-1, 2).T, offsets
        ),
    )


def find_repeated_spans(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the byte range (`start`, `stop`) covered by each segment's duplicate windows.

    Segments must be sorted by `block` and include their `bytes`. Two windows with the same
    minimizer offset are equal if they match both backwards and forwards from the minimizer, which
    is checked with a suffix array per direction. All windows of a segment overlap at the minimizer.
    """
    data, offsets = flatten_bytes(segments["bytes"])
    block, start, windows, offset = (
        segments[name].to_numpy().astype(np.int64)
        for name in ("block", "start", "windows", "offset")
    )
    minimizer_pos = offsets[:-1] + offset
    forward_order, forward_lcp = Suffixes(
        data, minimizer_pos, offsets[1:] - minimizer_pos
    ).sort(block)
    backward_order, backward_lcp = Suffixes(
        data[::-1], len(data) - minimizer_pos, offset
    ).sort(block)
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)

    min_prefix_len = np.full(len(block), length)
    max_prefix_len = np.full(len(block), -1)
    for prefix_len in range(offset.max() + 1):
        candidates = np.flatnonzero(
            (offset - windows < prefix_len) & (prefix_len <= offset)
        )
        suffix_ids = np.cumsum(forward_lcp < length - prefix_len)[
            forward_rank[candidates]
        ]
        prefix_ids = np.cumsum(backward_lcp < prefix_len)[backward_rank[candidates]]
        _, window_ids, counts = np.unique(
            suffix_ids << 32 | prefix_ids, return_inverse=True, return_counts=True
        )
        repeated = candidates[counts[window_ids] > 1]
        min_prefix_len[repeated] = np.minimum(min_prefix_len[repeated], prefix_len)
        max_prefix_len[repeated] = prefix_len
    spans = {
        "text_id": segments["text_id"],
        "start": (start + offset - max_prefix_len).astype(np.int32),
        "stop": (start + offset - min_prefix_len + length).astype(np.int32),
    }
    return pa.record_batch(spans).filter(max_prefix_len >= 0)


def split_segments(segments: pa.RecordBatch, length: int, grid: int) -> list[dict]:
    """Split segments at every `grid`-th window, counting from the minimizer.

    The windows of a shorter segment share more bytes, so its key is more selective. Identical
    subsegments within a block have already been matched, so they are deduplicated.
    """
    subsegments = {}
    for row in segments.to_pylist():
        data = row["bytes"]
        offset = row["offset"]
        min_prefix_len = row["offset"] - row["windows"] + 1
        for prefix_len in range(
            min_prefix_len - min_prefix_len % grid, offset + 1, grid
        ):
            first = max(offset - (prefix_len + grid - 1), 0)
            last = offset - max(prefix_len, min_prefix_len)
            subsegment_bytes = data[first : last + length]
            if (
                dedup_key := (row["block"], subsegment_bytes, offset - first)
            ) not in subsegments:
                shared_bytes = data[
                    offset - prefix_len : offset - (prefix_len + grid - 1) + length
                ]
                subsegments[dedup_key] = {
                    "text_id": row["text_id"],
                    "key": xxhash.xxh3_64_intdigest(shared_bytes, prefix_len) >> 1,
                    "start": row["start"] + first,
                    "windows": last - first + 1,
                    "offset": offset - first,
                    "bytes": subsegment_bytes,
                }
    return list(subsegments.values())


def remove_spans(texts: pa.Array, spans: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Merge each text's adjacent or overlapping spans; return them and the remaining bytes."""
    data, offsets = flatten_bytes(texts)
    text_starts = np.repeat(offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, stops = (
        np.sort(text_starts + bounds.to_numpy()) for bounds in spans.flatten().flatten()
    )
    gaps = (starts[1:] > stops[:-1]) | (text_starts[1:] != text_starts[:-1])
    starts, stops = np.append(starts[:1], starts[1:][gaps]), np.append(
        stops[:-1][gaps], stops[-1:]
    )
    remaining_bytes = np.concatenate(
        [data[a:b] for a, b in zip([0, *stops], [*starts, len(data)])]
    )
    removed_before = lengths_to_offsets(stops - starts)[
        np.searchsorted(starts, offsets)
    ]
    return _spans_by_text(starts, stops, offsets), binary_array(
        remaining_bytes, offsets - removed_before
    )


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield the segments of concatenated texts as arrays with rows key, start, windows, offset."""
    minimizer_len = max(length // 4, 1)
    chunk_size = _WINDOWS_PER_CHUNK + length - 1
    base_powers = powers(HASH_BASE, chunk_size)
    inverse_powers = powers(pow(HASH_BASE, -1, 2**64), chunk_size) * np.uint64(
        HASH_BASE
    )
    positions = np.arange(chunk_size, dtype=np.uint64)
    # Each pair of bounds delimits the start positions whose windows overrun the end of their text.
    ends = offsets[1:]
    bounds = np.column_stack(
        [np.maximum(ends - length + 1, offsets[:-1]), ends]
    ).ravel()

    yield np.empty((4, 0), np.int64)
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        sums = prefix_hashes(data[chunk_start : chunk_start + chunk_size], base_powers)
        keys = (sums[minimizer_len:] - sums[:-minimizer_len]) * inverse_powers[
            : len(sums) - minimizer_len
        ]
        minimizers = _sliding_min(
            keys & ~_POSITION_MASK | positions[: len(keys)], length - minimizer_len + 1
        )
        local_bounds = (
            bounds[
                slice(
                    *np.searchsorted(
                        bounds, [chunk_start, chunk_start + len(minimizers)]
                    )
                )
            ]
            - chunk_start
        )
        is_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_start[local_bounds] = True
        starts = np.flatnonzero(is_start)
        minimizer_pos = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
        windows = np.diff(starts, append=len(minimizers))
        segments = np.stack(
            [
                keys[minimizer_pos].view(np.int64),
                chunk_start + starts,
                windows,
                minimizer_pos - starts,
            ]
        )
        yield segments[
            :, np.searchsorted(bounds, chunk_start + starts, "right") % 2 == 0
        ]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _spans_by_text(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
    start, stop = np.array([starts - text_starts, stops - text_starts], np.int32)
    return list_array(
        np.searchsorted(starts, offsets), struct_array(start=start, stop=stop)
    )
