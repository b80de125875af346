"""SentencePiece encoding and decoding of whole documents.

Texts are split into words at byte boundaries that no piece can span, and `Lattice` segments the
words. Joining every word occurrence to its pieces would shuffle several times the corpus size.
Instead, a bounded number of frequent words are segmented once and broadcast. Documents are packed
into blocks of compressed word ids. Each block is shuffled once along with its uncached words, which
are segmented in the destination partition.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from renewlens.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from renewlens.llm.frames import sliced_arrow_udf, materialize_and_clean_shuffle
from renewlens.llm.lattice import Lattice
from renewlens.llm.piece_model import PieceModel

_BLOCK_BYTES = 2 << 20
# Words that occur only once in a slice of this size are not counted as frequent.
_COUNTING_BYTES = 8 << 20
_MAX_CACHED_WORD_LENGTH = 64
# Slot of the row that holds a block's documents. Word rows use slots starting at 0.
_DOCUMENTS_ROW_MARKER = -1


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    kind: str = "bpe",
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
    cached_words: int = 1 << 20,
    max_word_chars: int = 1024,
) -> DataFrame:
    """Tokenize each row's full text and return the `keep` columns with its `token_ids`.

    Null text gives null ids, and empty text gives an empty array. Out-of-vocabulary characters fall
    back to their UTF-8 bytes. This includes U+2581, which SentencePiece itself treats as a space,
    so `decode` restores every text exactly. `cached_words` caps the broadcast size and affects only
    performance. `with_decoded` adds the round-tripped text as `decoded`, computed in the same
    Python worker rather than a second one.

    Segmentation is quadratic in word length, so words are also split every `max_word_chars`
    characters. This is lossless, but prevents a piece from spanning the split.
    """
    spark = docs.sparkSession
    lattice = Lattice(spark, model, kind)
    splitter = _WordSplitter(model.joined_bytes(), max_word_chars)
    texts = docs.select(
        F.struct(*keep).alias("kept"), F.make_valid_utf8("text").alias("text")
    )

    frequent_words = _find_frequent_words(texts.select("text"), splitter, cached_words)
    encoder = _Speller.of(model)
    encoded_words = lattice.segment(frequent_words, ["word"]).mapInArrow(
        lambda batches: (
            batch.set_column(2, "ids", encoder.ids(batch)) for batch in batches
        ),
        "word binary, n long, ids array<int>",
    )
    cache = encoded_words.toArrow().sort_by([("n", "descending")])
    broadcast_words, broadcast_ids = (
        spark.sparkContext.broadcast(cache[c].combine_chunks()) for c in ("word", "ids")
    )

    # Sort so that a retried task packs the same blocks regardless of input row order.
    blocks = texts.sortWithinPartitions(F.xxhash64("kept", "text")).mapInArrow(
        partial(_pack_blocks, splitter=splitter, cached=broadcast_words),
        "block long, slot int, word binary, documents binary",
    )
    segmented = lattice.segment(_repartition_by_key(blocks, "block"), ["slot", "block"])
    schema = StructType(
        [texts.schema["kept"], StructField("token_ids", ArrayType(IntegerType()))]
    )
    schema = schema.add("decoded", "string") if with_decoded else schema
    surfaces = pa.array(model.surfaces)

    def unpack(block: pa.Table) -> pa.Table:
        passthrough, token_ids = _unpack_block(block, encoder, broadcast_ids)
        decoded = (
            [_join_pieces(token_ids, surfaces).view(pa.string())]
            if with_decoded
            else []
        )
        return pa.table([passthrough, token_ids, *decoded], schema.names)

    encoded = segmented.groupBy("block").applyInArrow(unpack, schema)
    return encoded.select("kept.*", *schema.names[1:])


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    Control, null and out-of-range ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = sliced_arrow_udf(
        partial(_join_pieces, surfaces=pa.array(model.surfaces)), "binary", 1 << 19
    )
    return F.make_valid_utf8(decode_udf(token_ids).cast("string"))


@dataclass(frozen=True)
class _WordSplitter:
    joined_bytes: np.ndarray
    max_chars: int

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Prefix each non-empty text with a space and return the words and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined_bytes.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        for i in np.flatnonzero(np.diff(boundaries) > self.max_chars):
            char_offsets = boundaries[i] + np.flatnonzero(
                data[boundaries[i] : boundaries[i + 1]] >> 6 != 0b10
            )
            is_boundary[char_offsets[:: self.max_chars]] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


@dataclass(frozen=True)
class _Speller:
    pieces: pa.Array
    piece_ids: np.ndarray
    first_byte_id: int

    @classmethod
    def of(cls, model: PieceModel) -> "_Speller":
        pieces = pa.array(list(model.ids), pa.binary())
        return cls(
            pieces, np.fromiter(model.ids.values(), np.int32), model.first_byte_id
        )

    def ids(self, segmented: pa.RecordBatch) -> pa.Array:
        """Return the token ids of each `word`, merging characters at its `joints` offsets."""
        data, offsets = flatten_bytes(segmented["word"])
        merge_offsets = segmented["joints"]
        word_starts = np.repeat(offsets[:-1], merge_offsets.value_lengths())
        is_boundary = data >> 6 != 0b10
        is_boundary[word_starts + merge_offsets.flatten().to_numpy()] = False
        boundaries = np.append(np.flatnonzero(is_boundary), len(data))
        piece_idx = (
            pc.index_in(binary_array(data, boundaries), self.pieces)
            .fill_null(-1)
            .to_numpy()
        )
        ids = data + np.int32(self.first_byte_id)
        ids[boundaries[:-1][piece_idx >= 0]] = self.piece_ids[piece_idx[piece_idx >= 0]]
        has_id = is_boundary | np.repeat(piece_idx < 0, np.diff(boundaries))
        return list_array(lengths_to_offsets(has_id)[offsets], ids[has_id])


def _find_frequent_words(
    texts: DataFrame, splitter: _WordSplitter, limit: int
) -> DataFrame:
    """Return up to `limit` short words that repeat within a slice of text, with their counts."""

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], _COUNTING_BYTES):
                words, counts = (
                    splitter.split(batch["text"][row_slice])[0].value_counts().flatten()
                )
                yield pa.record_batch({"word": words, "n": counts}).filter(
                    pc.greater(counts, 1)
                )

    counts = texts.mapInArrow(count_repeats, "word binary, n long")
    short_words = counts.filter(F.length("word") <= _MAX_CACHED_WORD_LENGTH)
    totals = materialize_and_clean_shuffle(
        short_words.groupBy("word").agg(F.sum("n").alias("n"))
    )
    # Use a histogram, since sorting with such a high limit would send nearly every word to one task.
    frequency_bucket = F.floor(8 * F.log2("n"))
    histogram = sorted(totals.groupBy(frequency_bucket).count().collect(), reverse=True)
    cumulative_counts = accumulate(num_words for _, num_words in histogram)
    top_buckets = [
        bucket
        for (bucket, _), num_words in zip(histogram, cumulative_counts)
        if num_words <= limit
    ]
    return _repartition_by_key(
        totals.filter(frequency_bucket.isin(top_buckets)), "word"
    )


def _repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` with a high, fixed count so AQE won't coalesce before rows explode."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(2 * shuffle_partitions, key)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], splitter: _WordSplitter, cached: Broadcast
) -> Iterator[pa.RecordBatch]:
    """For each block, yield one row with its documents as word ids and one per uncached word."""
    blocks = (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["text"], _BLOCK_BYTES)
    )
    for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
        words, offsets = splitter.split(block["text"])
        words = words.dictionary_encode()
        dictionary_idx = (
            pc.index_in(cached.value, words.dictionary).fill_null(-1).to_numpy()
        )
        word_ids = np.full(len(words.dictionary), -1, np.int32)
        word_ids[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(
            dictionary_idx >= 0
        )
        uncached = np.flatnonzero(word_ids < 0)
        word_ids[uncached] = len(cached.value) + np.arange(len(uncached))
        doc_word_ids = list_array(
            offsets, word_ids[words.indices.to_numpy()], block["text"].is_null()
        )
        documents = _compress(block["kept"], doc_word_ids)
        yield pa.record_batch(
            {
                "block": np.full(len(uncached) + 1, block_id),
                "slot": np.arange(_DOCUMENTS_ROW_MARKER, len(uncached), dtype=np.int32),
                "word": pa.concat_arrays(
                    [pa.array([b" "]), words.dictionary.take(uncached)]
                ),
                "documents": pa.array([documents] + [None] * len(uncached)),
            }
        )


def _compress(passthrough: pa.Array, word_ids: pa.Array) -> bytes:
    """Serialize a block's documents as compressed Parquet.

    Frequent words have small ids, whose high bytes compress well with byte stream split encoding.
    """
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table({"kept": passthrough, "words": word_ids}),
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding={"words.list.element": "BYTE_STREAM_SPLIT"},
    )
    return sink.getvalue().to_pybytes()


def _unpack_block(
    block: pa.Table, encoder: _Speller, cached_ids: Broadcast
) -> tuple[pa.Array, pa.Array]:
    """Decompress a block's documents and replace each word id with that word's token ids."""
    block = block.sort_by("slot")
    parquet_file = pq.ParquetFile(pa.BufferReader(block["documents"][0].as_buffer()))
    passthrough, word_ids = (
        column.combine_chunks()
        for column in parquet_file.read(use_threads=False).columns
    )
    uncached_ids = encoder.ids(*block.combine_chunks().to_batches())[1:].cast(
        cached_ids.value.type
    )
    token_ids = pa.concat_arrays([cached_ids.value, uncached_ids]).take(word_ids.values)
    return passthrough, list_array(
        token_ids.offsets.take(word_ids.offsets), token_ids.values, word_ids.is_null()
    )


def _join_pieces(rows: pa.Array, surfaces: pa.Array) -> pa.Array:
    ids = rows.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces)))
    data, offsets = flatten_bytes(surfaces.take(valid_ids))
    texts = binary_array(
        data, offsets[lengths_to_offsets(rows.value_lengths().fill_null(0))]
    )
    unprefixed = pc.binary_replace_slice(texts, 0, 1, "")
    texts = pc.if_else(pc.starts_with(texts, " "), unprefixed, texts)
    return pc.if_else(rows.is_valid(), texts, None)
