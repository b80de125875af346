import random
from collections import Counter

import pytest
import sentencepiece

from renewlens.llm import queries
from renewlens.llm.piece_model import PieceModel
from renewlens.llm.tokenizing import decode, encode
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import final_plan, make_df, collect_tuples

MODEL = queries.default_model_path()
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Serialized protobuf fields that each override one setting when appended to a model.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_OVERRIDE = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def varied_rows(piece_model):
    rng = random.Random(4)
    pieces = list(piece_model.ids)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [generate_text(rng, 30, "aab") for _ in range(20)]
    texts += [" " * n + "x" for n in range(40)] + ["a\r\n\tb \U0001f9ec\x00", "=" * 100]
    return list(enumerate(texts))


@pytest.mark.parametrize("cached_words", [0, 50])
def test_token_ids_match_sentencepiece(spark, piece_model, varied_rows, cached_words):
    reference = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    encoded = encode(
        make_documents_df(spark, varied_rows), piece_model, cached_words=cached_words
    )
    assert dict(collect_tuples(encoded)) == {
        doc_id: reference.encode(text) for doc_id, text in varied_rows
    }


def test_unigram_path_scores_match_sentencepiece(spark, piece_model):
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=MODEL.read_bytes() + UNIGRAM_MODEL_OVERRIDE
    )
    rows = list(enumerate(generate_text(random.Random(5), 200).split()))
    for doc_id, ids in collect_tuples(
        encode(make_documents_df(spark, rows), piece_model, kind="unigram")
    ):
        text = rows[doc_id][1]
        assert reference.decode(ids) == text
        assert sum(reference.get_score(ids)) == sum(
            reference.get_score(reference.encode(text))
        )


def test_edge_case_and_very_long_texts_round_trip(spark, piece_model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "é" * 300_000),
        (2, "to be or not " * 400_000),
        (3, f" {SPACE_MARK} "),
    ]
    encoded = encode(
        make_documents_df(spark, rows), piece_model, keep=["doc_id", "kept"]
    )
    decoded = encoded.select("doc_id", decode("token_ids", piece_model))
    assert Counter(collect_tuples(decoded)) == Counter(rows)


def test_decoding_skips_ids_without_text(spark, piece_model):
    word_id = piece_model.ids[" the"]
    invalid_byte_id = piece_model.first_byte_id + 0xFF
    df = make_df(
        spark,
        "ids array<int>",
        [([1, word_id, None, -5, 10**6, word_id],), ([invalid_byte_id],), ([],)],
    )
    assert collect_tuples(df.select(decode("ids", piece_model))) == [
        ("the the",),
        ("�",),
        ("",),
    ]


def test_handles_empty_input(spark, piece_model):
    assert encode(make_documents_df(spark, []), piece_model).count() == 0


def test_rejects_lossy_model(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        MODEL.read_bytes() + REMOVE_EXTRA_WHITESPACE_OVERRIDE
    )
    with pytest.raises(ValueError, match="loses text"):
        PieceModel.load(tmp_path / "lossy.model")


def test_query_shuffles_once_and_matches_sentencepiece(spark, corpus_dir):
    encoded = queries.encoded_documents(spark, corpus_dir)
    assert final_plan(encoded).count("Exchange hashpartitioning") == 1
    reference = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    expected = sorted((doc.doc_id, reference.encode(doc.text)) for doc in docs)
    assert sorted(collect_tuples(encoded)) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    ]
