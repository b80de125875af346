import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from renewlens.llm.queries import default_model_path
from renewlens.llm.token_counts import PieceAutomaton, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_multiset

PIECES = st.text("abc", min_size=1, max_size=4)


def tokenize_greedily(word, vocabulary):
    num_pieces, prefix = 0, ""
    while word:
        length = next(
            (n for n in range(len(word), 0, -1) if prefix + word[:n] in vocabulary), 0
        )
        if not length:
            return 0
        word, num_pieces, prefix = word[length:], num_pieces + 1, "##"
    return num_pieces


@settings(max_examples=400, deadline=None, database=None)
@given(st.sets(PIECES), st.sets(PIECES), st.text("abc", min_size=1, max_size=14))
def test_automaton_matches_greedy_tokenization(
    initial_pieces, continuation_pieces, word
):
    vocabulary = initial_pieces | {f"##{piece}" for piece in continuation_pieces}
    assert PieceAutomaton(vocabulary).count(word) == tokenize_greedily(word, vocabulary)


def test_counts_match_tokenizers_library(spark, tmp_path):
    rng = random.Random(3)
    stems = {word[:3] for word in generate_text(rng, 300).split()} | set("abcdefghi.!")
    vocabulary = ["[UNK]", *stems, *(f"##{stem}" for stem in stems)]
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary), encoding="utf-8")
    reference = Tokenizer(
        models.WordPiece(
            {p: n for n, p in enumerate(vocabulary)}, max_input_chars_per_word=10**6
        )
    )
    reference.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def get_expected_counts(text):
        tokens = reference.encode(text).tokens
        return (
            len(reference.pre_tokenizer.pre_tokenize_str(text)),
            len(tokens),
            tokens.count("[UNK]"),
        )

    rows = [
        (1, generate_text(rng, 30_000).replace("a ", "a, ")),
        (2, "abc" * 150),
        *EDGE_CASE_ROWS,
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), PieceAutomaton.load(tmp_path / "vocab.txt")
    )
    assert collect_multiset(counts_df) == Counter(
        (doc_id, *get_expected_counts(text or "")) for doc_id, text in rows
    )


def test_handles_very_long_word_and_empty_input(spark):
    automaton = PieceAutomaton(["a", "##a", "##" + "a" * 10, "##" + "a" * 30 + "b"])
    counts_df = count_tokens(
        make_documents_df(spark, [(1, "a" * 1_000_004)]), automaton
    )
    assert collect_multiset(counts_df) == {(1, 1, 1 + 100_000 + 3, 0): 1}
    assert count_tokens(make_documents_df(spark, []), automaton).count() == 0


def test_loads_vocabulary_from_sentencepiece_model():
    automaton = PieceAutomaton.load(default_model_path())
    assert [automaton.count(word) for word in ("the", "tokenizing", "2024", "")] == [
        1,
        2,
        4,
        0,
    ]
