"""Remove every passage that occurs more than once in a corpus, using suffix sorting.

Texts are split into segments of windows around seeds, as described in `windows`. Most seeds occur
once and cost only a narrow row. Segments with a repeated seed are joined to their bytes and
shuffled by key, then their suffixes are sorted. The result is exact: hashes are only used to
co-locate candidate strings.

A hot key, such as the boundary of a very common passage, is salted into several parts. Each part
deduplicates its segments and splits them into smaller ones with more selective keys for the next
pass. This repeats until every key fits in one block.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from renewlens.llm.arrays import bounded_slices, rebatch_by_key
from renewlens.llm.frames import (
    sliced_arrow_udf,
    materialize_and_clean_shuffle,
    stored_step,
)
from renewlens.llm.windows import (
    SPANS_TYPE,
    SEGMENT_SCHEMA,
    remove_spans,
    find_stretches,
    split_segments,
    find_repeated_spans,
)
from renewlens.operators.dedup import dedup_by_order

# Factor by which the grid used to split segments shrinks on each pass.
_GRID_REFINEMENT_FACTOR = 6


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, *, block_rows: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Text is treated as UTF-8, and null as empty. Repeats are detected on the original input. They
    may overlap or occur within one document, but never span two. All occurrences are removed,
    including those in duplicate rows.

    Returns, for every row, `doc_id`, `n_bytes`, the maximal removed `spans` as [`start`, `stop`),
    and the `remaining` bytes, which may contain partial characters. About `block_rows` suffixes are
    sorted together, which affects only performance. Empty input returns no rows.
    """
    if length < 1 or block_rows < 2:
        raise ValueError("length must be positive, and block_rows at least 2.")
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    texts_with_spans = texts.join(
        _spans_by_digest(texts, length, block_rows), "digest", "left"
    )
    output_schema = StructType.fromDDL(
        f"n_bytes long, spans {SPANS_TYPE}, remaining binary"
    )
    return texts_with_spans.select("doc_id", "text", "spans").mapInArrow(
        _remove_spans_in_batches, StructType([docs.schema["doc_id"], *output_schema])
    )


@stored_step
def _spans_by_digest(texts: DataFrame, length: int, block_rows: int) -> DataFrame:
    """Return the `spans` to remove for each `digest` that has any. Spans may overlap."""
    segment_udf = sliced_arrow_udf(
        partial(find_stretches, length=length),
        f"stretches array<struct<{SEGMENT_SCHEMA}>>, periodic {SPANS_TYPE}",
    )
    segmented = texts.select(
        "digest", F.length("text").alias("size"), segment_udf("text").alias("found")
    )
    distinct_texts = materialize_and_clean_shuffle(
        segmented.groupBy("digest", "size")
        .agg(F.count("*").alias("copies"), F.first("found").alias("found"))
        .select("*", "found.*", F.monotonically_increasing_id().alias("text_id"))
        .drop("found")
    )

    is_duplicate = (F.col("copies") > 1) & (F.col("size") >= length)
    full_span = F.array(_span(F.lit(0), F.col("size")))
    known_spans = F.when(is_duplicate, full_span).otherwise(F.col("periodic"))
    spans_per_pass = _iter_repeated_spans(
        _with_bytes(distinct_texts, texts, length, block_rows), length, block_rows
    )
    spans = reduce(
        DataFrame.unionByName,
        spans_per_pass,
        distinct_texts.select("text_id", F.inline(known_spans)),
    )
    spans_by_text = spans.groupBy("text_id").agg(
        F.collect_list(_span(F.col("start"), F.col("stop"))).alias("spans")
    )
    return spans_by_text.join(
        distinct_texts.select("text_id", "digest"), "text_id"
    ).drop("text_id")


def _span(start: Column, stop: Column) -> Column:
    return F.struct(start.alias("start"), stop.alias("stop"))


def _filter_repeated_keys(segments: DataFrame, block_rows: int) -> DataFrame:
    """Keep segments with a repeated key, and add the number of `parts` to split each key into."""
    repeated_keys = segments.groupBy("key").count().where(F.col("count") > 1)
    parts_per_key = repeated_keys.select(
        "key", F.ceil(F.col("count") / block_rows).alias("parts")
    )
    return segments.join(materialize_and_clean_shuffle(parts_per_key), "key")


def _with_bytes(
    distinct_texts: DataFrame, texts: DataFrame, length: int, block_rows: int
) -> DataFrame:
    """Return the segments that may contain a repeat, each with its `bytes`."""
    candidates = _filter_repeated_keys(
        distinct_texts.select("text_id", F.inline("stretches")), block_rows
    )
    segment_struct = F.struct("key", "parts", "start", "windows", "offset")
    segments_by_text = candidates.groupBy("text_id").agg(
        F.collect_list(segment_struct).alias("stretches")
    )
    segments_by_text = materialize_and_clean_shuffle(
        segments_by_text.join(distinct_texts.select("text_id", "digest"), "text_id")
    )
    text_by_digest = dedup_by_order(
        texts.select("digest", "text"), ["digest"], [F.length("text")]
    )

    def extract_segments(text: Column) -> Column:
        def add_bytes(segment: Column) -> Column:
            size = segment["windows"] + length - 1
            return segment.withField(
                "bytes", F.substring(text, segment["start"] + 1, size)
            )

        return F.transform("stretches", add_bytes)

    # Bind the text to a lambda argument so it is read once; a column would be copied per segment.
    with_bytes = F.transform(F.array("text"), extract_segments)[0]
    return text_by_digest.join(segments_by_text, "digest").select(
        "text_id", F.inline(with_bytes)
    )


def _iter_repeated_spans(
    segments: DataFrame, length: int, block_rows: int
) -> Iterator[DataFrame]:
    """Yield the repeated spans found in each pass."""
    grid = length
    # Each row is either a span (`stop` is set) or a segment for the next pass (`bytes` is set).
    output_schema = StructType.fromDDL(
        f"text_id long, stop int, {SEGMENT_SCHEMA}, bytes binary"
    )
    salted_key = F.xxhash64("key", F.pmod(F.xxhash64("text_id", "start"), "parts"))
    while True:
        grid = max(grid // _GRID_REFINEMENT_FACTOR, 1)
        find_spans = partial(
            _find_spans_in_batches,
            length=length,
            grid=grid,
            schema=to_arrow_schema(output_schema),
        )
        blocks = (
            segments.withColumn("block", salted_key).drop("key").repartition("block")
        )
        results = materialize_and_clean_shuffle(
            blocks.sortWithinPartitions("block").mapInArrow(find_spans, output_schema)
        )
        yield results.where(F.isnotnull("stop")).select("text_id", "start", "stop")
        next_segments = results.where(F.isnull("stop")).drop("stop")
        if next_segments.isEmpty():
            return
        segments = _filter_repeated_keys(next_segments, block_rows)


def _find_spans_in_batches(
    batches: Iterator[pa.RecordBatch], length: int, grid: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "block"):
        spans = pa.Table.from_batches([find_repeated_spans(batch, length)])
        hot_key_segments = batch.filter(pc.greater(batch["parts"], 1))
        next_segments = pa.Table.from_pylist(
            split_segments(hot_key_segments, length, grid), schema
        )
        yield from pa.concat_tables(
            [next_segments, spans], promote_options="default"
        ).to_batches()


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in bounded_slices(batch["text"]):
            doc_ids, texts, spans = batch[row_slice].columns
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.record_batch(
                [doc_ids, sizes, *remove_spans(texts, spans)],
                ["doc_id", "n_bytes", "spans", "remaining"],
            )
