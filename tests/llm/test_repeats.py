import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from renewlens.llm import queries
from renewlens.llm.repeats import remove_repeated_substrings
from renewlens.llm.suffix_sort import HASH_BASE, Suffixes
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_tuples


def brute_force_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if substring_counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_repeat in zip(text, repeat_mask) if not is_repeat
        )


def assert_matches_brute_force(spark, rows, length, **options):
    result = collect_tuples(
        remove_repeated_substrings(make_documents_df(spark, rows), length, **options)
    )
    actual = Counter(
        (i, size, tuple(map(tuple, spans)), bytes(b)) for i, size, spans, b in result
    )
    assert actual == Counter(brute_force_repeats(rows, length))


def test_repeats_at_and_around_minimum_length(spark):
    rng = random.Random(11)
    passage = generate_text(rng, 200)
    duplicate = generate_text(rng, 100)
    texts = [
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>",
        passage[300:500],
    ]
    texts += [
        duplicate,
        duplicate,
        f"{generate_text(rng, 9000)}{duplicate[50:400]}é{generate_text(rng, 9000)}",
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "c" * 200_000,
        "word " * 3000 + "end",
        f"x{'word ' * 41}y",
    ]
    texts += [
        f"{(in_doc_repeat := generate_text(rng, 60))}|{in_doc_repeat}",
        "é" * 150,
        "ê" + "é" * 100,
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *EDGE_CASE_ROWS], 200)


def test_frequent_passages_are_processed_in_blocks(spark):
    rng = random.Random(12)
    passages = [generate_text(rng, num_words) for num_words in (5, 7, 20)]
    padding = ("".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(600))
    rows = [
        (i, next(padding) + rng.choice(passages) + next(padding)) for i in range(300)
    ]
    assert_matches_brute_force(spark, rows, 48, block_rows=12)


@pytest.mark.parametrize("length", [1, 13])
def test_dense_repeats_with_small_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(i, "".join(rng.choices("aab", k=rng.randint(0, 90)))) for i in range(60)]
    assert_matches_brute_force(spark, [*rows, (60, "z")], length, block_rows=256)


def test_handles_multi_megabyte_documents(spark):
    passage = random.Random(15).randbytes(2_000_000).hex()
    docs = make_documents_df(spark, [(1, f"<{passage}>"), (2, f"[[{passage}]]")])
    assert sorted(collect_tuples(remove_repeated_substrings(docs))) == [
        (1, 4_000_002, [(1, 4_000_001)], b"<>"),
        (2, 4_000_004, [(2, 4_000_002)], b"[[]]"),
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.text("ab", min_size=1, max_size=60),
    st.integers(1, 60),
    st.sampled_from([HASH_BASE, 1]),
)
def test_suffixes_sort_correctly_even_when_hashes_collide(text, group_size, base):
    starts = np.arange(len(text))
    suffixes = Suffixes(
        np.frombuffer(text.encode(), np.uint8), starts, len(text) - starts, base
    )
    order, lcp_array = suffixes.sort(starts // group_size)
    assert order.tolist() == sorted(starts, key=lambda i: (i // group_size, text[i:]))
    for rank, lcp in enumerate(lcp_array):
        previous, current = text[order[rank - 1] :], text[order[rank] :]
        expected_lcp = max(
            n for n in range(len(current) + 1) if previous[:n] == current[:n]
        )
        assert lcp == (expected_lcp if rank % group_size else -1)


def test_hash_only_comparison_sorts_suffixes_correctly():
    data = np.random.default_rng(13).integers(2, size=700, dtype=np.uint8)
    starts = np.arange(len(data))
    suffixes = Suffixes(data, starts, len(data) - starts)
    order = suffixes._mergesort(np.zeros(len(data), int), suffixes._hashed_extension)
    assert order.tolist() == sorted(starts, key=lambda i: data[i:].tobytes())


def test_query_matches_brute_force(spark, corpus_dir):
    rows = collect_tuples(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").select("doc_id", "text")
    )
    assert sorted(
        collect_tuples(queries.repeated_passages(spark, corpus_dir))
    ) == sorted(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeats(rows, 200)
    )
