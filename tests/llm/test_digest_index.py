import hashlib
from collections import Counter

from renewlens.llm.digest_index import DigestIndex
from renewlens.llm.frames import (
    select_kept_documents,
    materialize_and_clean_shuffle,
    text_hash,
    with_document,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import NO_BROADCAST, collect_multiset, final_plan, make_df, settings

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_dedup_keeps_longest_text_then_lowest_id(spark, tmp_path):
    docs = make_documents_df(
        spark, [(1, "a b"), (3, "a\t b"), (2, " ab\n"), (4, "A b"), *EDGE_CASE_ROWS]
    )
    decisions = DigestIndex(spark, tmp_path / "index").add(docs)
    assert collect_multiset(decisions.select(*DECISION_COLUMNS)) == Counter(
        [
            *((1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 4, 1, True)),
            *((901, 903, 3, False), (902, 903, 3, False), (903, 903, 3, True)),
            *((904, 904, 1, True), (905, 905, 1, True), (None, None, 1, True)),
            *((906, 906, 2, True), (906, 906, 2, False)),
        ]
    )
    assert (
        decisions.filter("doc_id = 1").first().text_sha256
        == hashlib.sha256(b"ab").hexdigest()
    )
    expected_docs = docs.filter(
        "doc_id IS NULL OR doc_id IN (2, 4) OR doc_id > 902"
    ).distinct()
    assert collect_multiset(select_kept_documents(docs, decisions)) == collect_multiset(
        expected_docs
    )


def test_reopened_index_deduplicates_new_batches_idempotently(
    spark, tmp_path, small_keys_are_hot
):
    index = DigestIndex(spark, tmp_path / "index", buckets=4)
    assert index.add(make_documents_df(spark, [])).count() == 0
    index.add(make_documents_df(spark, [(1, "seen")]))

    reopened = DigestIndex(spark, tmp_path / "index")
    batch_df = make_documents_df(
        spark, [(0, "s e e n"), *((i, "fresh") for i in range(10, 110))]
    )
    expected = Counter(
        [(0, 1, 1, False), *((i, 10, 100, i == 10) for i in range(10, 110))]
    )
    for _ in range(2):
        assert (
            collect_multiset(reopened.add(batch_df).select(*DECISION_COLUMNS))
            == expected
        )
    assert reopened.folder.buckets() == 4 and reopened.read().count() == 2


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, tmp_path / "index", buckets=4)
    index.add(make_documents_df(spark, [(i, str(i)) for i in range(50)]))
    plan = final_plan(index.unseen(make_df(spark, "digest binary", [(b"x",)])))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_document_join_shuffles_each_side_once(spark):
    docs = materialize_and_clean_shuffle(make_documents_df(spark, EDGE_CASE_ROWS))
    with settings(spark, NO_BROADCAST):
        plan = final_plan(
            with_document(
                materialize_and_clean_shuffle(docs.select("doc_id", text_hash())), docs
            )
        )
    assert plan.count("Exchange hashpartitioning") == 2
