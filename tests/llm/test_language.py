import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from renewlens.llm import queries
from renewlens.llm.language import (
    fit_profiles,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = {"aa": "abcdeé", "bb": "cdefgh", "cc": "абвгде"}


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
            padded = f" {word} "
            counts.update(word)
            counts.update(
                padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
            )
    ranked_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:size])}


def brute_force_detect_language(text, profiles, size):
    doc_profile = build_ngram_profile([text or ""], size)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(ranks[g] - rank) if g in ranks else size
                for g, rank in doc_profile.items()
            ),
            language,
        )
        for language, ranks in profiles.items()
    )
    return language, round(1 - distance / (size * len(doc_profile)), 9)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 40, ALPHABETS[lang]), lang)
        for i, lang in enumerate(list(ALPHABETS) * 8)
    ]
    return [
        *rows,
        (50, generate_text(rng, 70_000, ALPHABETS["aa"]).upper(), "aa"),
        (51, None, "dd"),
    ]


def test_distances_match_brute_force(spark, labelled):
    rows = labelled + [(*row, None) for row in EDGE_CASE_ROWS]
    docs = make_documents_df(spark, rows, LABELLED_SCHEMA)
    actual = collect_tuples(identify_languages(docs, fit_profiles(docs, size=60)))
    profiles = {
        x: build_ngram_profile([t for _, t, lang in labelled if lang == x], 60)
        for x in ALPHABETS
    }
    assert Counter((i, lang, round(score, 9)) for i, lang, score in actual) == Counter(
        (doc_id, *brute_force_detect_language(text, profiles, 60))
        for doc_id, text, _ in rows
    )


def test_filter_drops_unrecognized_languages(spark, labelled):
    profiles = fit_profiles(make_documents_df(spark, labelled[:24], LABELLED_SCHEMA))
    docs = make_documents_df(
        spark, [(1, labelled[0][1]), (2, "ωψχ φυτ"), (3, "42"), (4, None)]
    )
    assert (
        filter_by_language_score(docs, profiles).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_language_is_undetermined_without_labels(spark):
    profiles = fit_profiles(make_documents_df(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        identify_languages(make_documents_df(spark, [(1, "ab")]), profiles)
    ) == [(1, "und", 0.0)]
    assert (
        collect_tuples(identify_languages(make_documents_df(spark, []), profiles)) == []
    )


def test_held_out_accuracy(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).filter("held_out")
    joined_df = predictions.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    )
    total, correct = joined_df.agg(
        F.count("*"), F.count_if(F.expr("lang = lang_pred"))
    ).first()
    assert total > 200 and correct >= 0.98 * total
