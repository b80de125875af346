"""Arrow and NumPy helpers for work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# How much text a task works on at a time. Its arrays take a small multiple of this.
SLICE_BYTES = 2 << 20


def bounded_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts or lists into runs whose lengths add up to `limit`; a longer one is its own run."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    offsets = lengths_to_offsets(length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by `key`, so that no group is divided. Groups must be small."""
    held = None
    for batch in filter(len, batches):
        batch = batch if held is None else pa.concat_batches([held, batch])
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        held = batch[last_group:]
        if last_group:
            yield batch[:last_group]
    if held is not None:
        yield held


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The total of each run of `values`."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets of the texts. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(offsets, values, is_null: pa.Array | None = None) -> pa.ListArray:
    """The runs of `values` as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=is_null)


def struct_array(**fields) -> pa.StructArray:
    """Equally long arrays as the fields of one."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """A table that tells for each byte value whether it is one of `members`."""
    return np.isin(np.arange(256), list(members))


NOT_WHITESPACE = ~byte_lookup_table(b" \t\n\v\f\r")


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All maximal runs of `word_bytes` in the texts, and the offsets of each text's words."""
    data, offsets = flatten_bytes(texts)
    inside = word_bytes.take(data)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    text_starts = offsets[offsets < len(data)]
    first[text_starts] = inside[text_starts]
    letters = data[inside]
    cuts = np.append(np.flatnonzero(first[inside]), len(letters))
    return binary_array(letters, cuts), np.searchsorted(np.flatnonzero(first), offsets)
