"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character 1- to 3-grams of lowercase words, each padded with a
space on both sides. The out-of-place distance between a text and a language is the sum of the rank
differences between their profiles, taken over the n-grams in the text's profile.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens.llm.arrays import bounded_slices, struct_array
from renewlens.llm.frames import broadcast_model, sliced_arrow_udf

UNDETERMINED = "und"

# Limits the size of the profiles, which every task holds in memory.
MAX_LANGUAGES = 256

# Each n-gram is packed into one integer, using this many bits per code point.
_CODE_POINT_BITS = 21
_CHARS_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language ranks for the sorted `grams`. N-grams absent from a profile have rank `size`."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def closest(self, text: str | None) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its similarity score."""
        ngrams, counts = _count_ngrams(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        ngram_idx = np.searchsorted(self.grams[:-1], top_ngrams)
        matched_idx = np.flatnonzero(self.grams[ngram_idx] == top_ngrams)
        ranks = self.ranks[ngram_idx[matched_idx]]
        similarities = (
            (self.size - abs(ranks - matched_idx[:, None])) * (ranks < self.size)
        ).sum(axis=0)
        best_idx = similarities.argmax()
        return self.languages[best_idx], similarities[best_idx] / (
            self.size * len(top_ngrams)
        )


def fit_profiles(labelled_docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Fit a profile of the top `size` n-grams per `lang`, using the full `text` of labelled rows.

    Frequency ties are broken by length, then by code points. Duplicate rows are each counted.
    """
    texts = labelled_docs.select(
        "lang", F.make_valid_utf8("text").alias("text")
    ).dropna()
    counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= size)
        .orderBy("rank")
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
    )
    languages, language_idx = np.unique(ranked["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    ngrams, ngram_idx = np.unique(ranked["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), size, np.min_scalar_type(size))
    ranks[ngram_idx, language_idx] = ranked["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` per row, scoring the full text without a shuffle.

    The score is 1 for identical profiles and 0 for disjoint ones; ties go to the language that
    sorts first. Text that is null or has no letters is labelled `und` with score 0, as is all text
    when `profiles` is empty. Duplicate rows are preserved, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", _predict_language(docs, profiles).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language_score(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.2
) -> DataFrame:
    """Keep rows that match a language in `profiles` with a score of at least `min_score`."""
    prediction = _predict_language(docs, profiles)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = broadcast_model(docs.sparkSession, profiles)

    def closest_languages(texts: pa.Array) -> pa.Array:
        languages, scores = zip(
            *map(broadcast_profiles.value.closest, texts.to_pylist())
        )
        return struct_array(lang_pred=languages, score=scores)

    return sliced_arrow_udf(closest_languages, "lang_pred string, score double")(
        F.make_valid_utf8("text")
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in bounded_slices(texts):
                ngrams, counts = _count_ngrams(" ".join(texts[chunk].to_pylist()))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, and their counts."""
    padded = f" {text.lower()} "
    chunk_counts = [
        np.unique(
            _extract_ngrams(padded[start : start + _CHARS_PER_CHUNK + 2]),
            return_counts=True,
        )
        for start in range(0, len(padded) - 1, _CHARS_PER_CHUNK)
    ]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = np.hstack(chunk_counts)
    unique_ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(ngram_idx, counts).astype(np.int64)


def _extract_ngrams(chunk: str) -> np.ndarray:
    """Extract the n-grams around each letter. The first and last characters are context only."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    symbols = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
    trigrams = (
        symbols[:-2] << 2 * _CODE_POINT_BITS
        | symbols[1:-1] << _CODE_POINT_BITS
        | symbols[2:]
    )[is_letter[1:-1]]
    bigrams = trigrams >> _CODE_POINT_BITS
    word_end_bigrams = (
        trigrams[trigrams & (1 << _CODE_POINT_BITS) - 1 == ord(" ")]
        & (1 << 2 * _CODE_POINT_BITS) - 1
    )
    return np.concatenate(
        [bigrams & (1 << _CODE_POINT_BITS) - 1, bigrams, word_end_bigrams, trigrams]
    )
