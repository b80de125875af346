"""Sets of word shingles, as 64-bit hashes, and their MinHash signatures."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from renewlens.llm.arrays import (
    NOT_WHITESPACE,
    list_array,
    lengths_to_offsets,
    split_words,
    struct_array,
)
from renewlens.llm.frames import sliced_arrow_udf

# A signature stores two bytes of each minimum hash.
SIGNATURE_TYPE = np.dtype("<u2")

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 2048


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the hashes of the distinct `width`-word shingles in a text.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `width`
    words has one shingle, and a null text or one without words has none.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = list(_sets(texts, width))
        return list_array(
            lengths_to_offsets([*map(len, shingle_sets)]),
            np.concatenate(shingle_sets).view(np.int64),
        )

    return sliced_arrow_udf(compute_shingles, "array<long>")(text)


def minhash_sketch(
    text: Column | str, width: int, num_hashes: int, seed: int
) -> Column:
    """Return the `size`, 128-bit `fingerprint` and MinHash `signature` of a text's shingle set."""
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(num_hashes, 1), dtype=np.uint32
        )
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        min_hashes = np.full(num_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _SHINGLES_PER_CHUNK):
            permuted = multipliers * odd_hashes[start : start + _SHINGLES_PER_CHUNK]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 1).astype(SIGNATURE_TYPE).tobytes()

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = list(_sets(texts, width))
        return struct_array(
            size=[len(shingles) for shingles in shingle_sets],
            fingerprint=[xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            signature=[compute_signature(shingles) for shingles in shingle_sets],
        )

    return sliced_arrow_udf(
        compute_sketches, "size long, fingerprint binary, signature binary"
    )(text)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts), NOT_WHITESPACE)
    words = words.dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    # ngram_hashes[n][i] is the hash of the n + 1 words starting at word i.
    ngram_hashes = [word_hashes[words.indices.to_numpy()]]
    for n in range(1, width):
        mixed = ngram_hashes[-1][:-1] * _ODD_MULTIPLIER
        ngram_hashes.append((mixed ^ mixed >> 32) + ngram_hashes[0][n:])
    for start, stop in pairwise(offsets.tolist()):
        n = max(min(width, stop - start) - 1, 0)
        shingles = np.sort(ngram_hashes[n][start : stop - n])
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
