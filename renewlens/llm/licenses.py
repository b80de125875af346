"""Detect licence notices with an exact set-similarity join (Xiao et al., PPJoin, 2008).

A block of text matches a template if it contains enough of the template's distinct words. With
words sorted by ascending corpus frequency, a matching pair must share a word within a short prefix
of each set, so only those prefixes are joined. Length and positional filters prune the candidates
further, and the rest are verified. None of the filters introduces false negatives.
"""

import math
import string
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.llm.arrays import (
    byte_lookup_table,
    list_array,
    split_words,
    struct_array,
)
from renewlens.llm.frames import (
    sliced_arrow_udf,
    literal_array,
    materialize_and_clean_shuffle,
)
from renewlens.llm.license_notices import PHRASES, TEMPLATES

# Limits the size of the template index, which is broadcast.
MAX_TEMPLATE_WORDS = 200_000

_WORD_BYTES = byte_lookup_table(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)

# Matches a line that ends a sentence ("v." does not) or has only punctuation, e.g. comment markers.
_LINE_END_PATTERN = r"(^|([^a-z]|\S[a-z])[.!?])[[:punct:][:space:]]*$"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    *,
    threshold: float = 0.8,
    block_separator: str = "\n",
    wrap_width: int = 0,
) -> DataFrame:
    """Detect the licences named or quoted anywhere in each row's text.

    `templates` and `phrases` both map text to a licence label. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lower-cased. Each line is a block, except that a line
    of up to `wrap_width` characters that ends mid-sentence is treated as wrapped and merged with
    the next line. Returns:

    - `doc_id` and `n_words`.
    - `n_base`: the number of exact phrase matches. `first_word` and `last_word` are the word
      offsets where the first and last start (0-based, or null), and `base_labels` their labels.
    - `matches`: each `block` (its first line, 0-based) and template `label` whose `containment`,
      the fraction of the template's words found in the block, is at least `threshold`.
    - `labels`: the base labels plus the template match labels, excluding matches subsumed by a
      better one, e.g. version 2 of a licence when the text quotes version 3.
    - `score`: 1 if a phrase matches, else the highest containment of a match, else 0.

    Labels are deduplicated, sorted and comma-separated. Null text is treated as empty. Tied matches
    all contribute a label, duplicate rows are scanned separately, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    encoder = _VocabularyEncoder(templates, phrases, block_separator, wrap_width)
    encoded = sliced_arrow_udf(encoder.read_words, encoder.SCHEMA)(
        F.make_valid_utf8("text")
    )
    encoded_docs = materialize_and_clean_shuffle(
        docs.select("doc_id", encoded.alias("read")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "read.*"
        )
    )
    blocks = encoded_docs.select("row", F.inline("blocks"))
    template_matches = _join_templates(blocks, encoder, Fraction(str(threshold)))

    phrase_labels = literal_array([label for _, label in encoder.phrases], "string")
    base_labels = F.transform(
        "places.phrase", lambda phrase_id: phrase_labels[phrase_id]
    )
    matches = F.coalesce("matches", F.array())
    return encoded_docs.join(template_matches, "row", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        _format_labels(base_labels).alias("base_labels"),
        _format_labels(F.concat(base_labels, F.coalesce("labels", F.array()))).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0)))
        .alias("score"),
        matches.alias("matches"),
    )


class _VocabularyEncoder:
    """Encodes texts as indices into `vocabulary`, dropping words not in any phrase or template."""

    SCHEMA = (
        "n_words long, places array<struct<word long, phrase int>>,"
        " blocks array<struct<block long, words array<int>>>"
    )

    def __init__(
        self,
        templates: Mapping[str, str],
        phrases: Mapping[str, str],
        separator: str,
        width: int,
    ):
        words, offsets = _tokenize(pa.array([*templates, *phrases], pa.string()))
        if len(words) > MAX_TEMPLATE_WORDS or 0 in np.diff(offsets):
            raise ValueError(
                f"Each text needs a word, and all at most {MAX_TEMPLATE_WORDS}."
            )
        words = words.dictionary_encode()
        encoded = list_array(offsets, words.indices).to_pylist()
        labelled = list(zip(encoded, [*templates.values(), *phrases.values()]))
        self.templates = labelled[: len(templates)]
        self.phrases = labelled[len(templates) :]
        self.vocabulary = words.dictionary
        self.separator, self.wrap_width = separator, width

    def read_words(self, texts: pa.Array) -> pa.Array:
        text_lines = pc.split_pattern(texts.fill_null(""), self.separator)
        lines = text_lines.flatten()
        first_lines = text_lines.offsets.to_numpy().astype(np.int64)
        words, line_starts = _tokenize(lines)
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        block_ids = np.repeat(self._blocks(lines, first_lines), np.diff(line_starts))
        text_starts = line_starts[first_lines]
        return struct_array(
            n_words=np.diff(text_starts),
            places=self._places(word_ids, text_starts),
            blocks=self._word_sets(word_ids, block_ids, first_lines),
        )

    def _blocks(self, lines: pa.Array, first_lines: np.ndarray) -> np.ndarray:
        """Return, for each line, the index of the first line of its block."""
        is_long = pc.greater(pc.utf8_length(lines), self.wrap_width)
        is_block_start = np.append(
            True, pc.or_(is_long, pc.match_substring_regex(lines, _LINE_END_PATTERN))
        )
        is_block_start[first_lines] = True
        return np.maximum.accumulate(np.arange(len(lines)) * is_block_start[:-1])

    def _places(self, word_ids: np.ndarray, text_starts: np.ndarray) -> pa.Array:
        matches = [np.empty((2, 0), np.int64)]
        for phrase_id, (phrase_word_ids, _) in enumerate(self.phrases):
            starts = np.flatnonzero(word_ids == phrase_word_ids[0])
            text_ends = text_starts[np.searchsorted(text_starts, starts, "right")]
            starts = starts[starts + len(phrase_word_ids) <= text_ends]
            for offset, word in enumerate(phrase_word_ids):
                starts = starts[word_ids[starts + offset] == word]
            matches.append(np.stack([starts, np.full(len(starts), phrase_id)]))
        starts, phrase_id = np.unique(np.hstack(matches), axis=1)
        word = starts - text_starts[np.searchsorted(text_starts, starts, "right") - 1]
        occurrences = struct_array(word=word, phrase=phrase_id.astype(np.int32))
        return list_array(np.searchsorted(starts, text_starts), occurrences)

    def _word_sets(
        self, word_ids: np.ndarray, block_ids: np.ndarray, first_lines: np.ndarray
    ) -> pa.Array:
        pairs = np.sort((block_ids << 32 | word_ids)[word_ids >= 0])
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        blocks, starts = np.unique(pairs >> 32, return_index=True)
        word_sets = struct_array(
            block=blocks
            - first_lines[np.searchsorted(first_lines, blocks, "right") - 1],
            words=list_array(np.append(starts, len(pairs)), pairs.astype(np.int32)),
        )
        return list_array(np.searchsorted(blocks, first_lines), word_sets)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts), _WORD_BYTES)


def _join_templates(
    blocks: DataFrame, encoder: _VocabularyEncoder, threshold: Fraction
) -> DataFrame:
    """Return `matches` and `labels` for each `row` that has a block matching a template."""
    frequency = dict(blocks.select(F.explode("words")).groupBy("col").count().collect())
    counts = [frequency.get(word_id, 0) for word_id in range(len(encoder.vocabulary))]
    word_ranks = np.argsort(np.argsort(counts, kind="stable")).tolist()

    templates = []
    for template_id, (word_ids, label) in enumerate(encoder.templates):
        ranked = sorted({word_ranks[word_id] for word_id in word_ids})
        templates.append(
            (template_id, label, ranked, math.ceil(threshold * len(ranked)))
        )
    min_overlap = min(
        (required_overlap for *_, required_overlap in templates), default=1
    )
    templates = blocks.sparkSession.createDataFrame(
        templates, "template int, label string, wanted array<int>, needed int"
    )
    prefixes = templates.select(
        "template",
        "needed",
        F.explode(_rare_word_prefix("wanted", F.col("needed"))).alias("word"),
    )

    rank_lookup = literal_array(word_ranks, "int")
    ranked = F.sort_array(F.transform("words", lambda word_id: rank_lookup[word_id]))
    candidates = (
        blocks.filter(F.size("words") >= min_overlap)
        .withColumn("words", ranked)
        .select(
            "*",
            F.posexplode(_rare_word_prefix("words", F.lit(min_overlap))).alias(
                "position", "word"
            ),
        )
        .join(F.broadcast(prefixes), "word")
        .filter(F.size("words") - F.col("position") >= F.col("needed"))
    )
    # The join emits a pair once per shared prefix word. Deduplicate by keeping only the rarest.
    verified = (
        candidates.join(F.broadcast(templates.drop("needed")), "template")
        .withColumn("shared", F.array_intersect("words", "wanted"))
        .filter(
            (F.size("shared") >= F.col("needed"))
            & (F.array_min("shared") == F.col("word"))
        )
    )
    containment = (F.size("shared") / F.size("wanted")).alias("containment")
    matches_by_block = verified.groupBy("row", "block").agg(
        F.collect_list(F.struct("block", "label", containment, "shared")).alias("found")
    )
    best_matches = F.filter(
        "found", lambda match: ~F.exists("found", lambda other: _subsumes(other, match))
    )
    output_matches = F.transform("found", lambda match: match.dropFields("shared"))
    return matches_by_block.groupBy("row").agg(
        F.sort_array(F.flatten(F.collect_list(output_matches))).alias("matches"),
        F.flatten(F.collect_set(best_matches["label"])).alias("labels"),
    )


def _rare_word_prefix(words_col: str, min_overlap: Column) -> Column:
    """Return enough of a set's rarest words that any subset of size `min_overlap` includes one."""
    return F.slice(words_col, 1, F.size(words_col) - min_overlap + 1)


def _subsumes(other: Column, match: Column) -> Column:
    is_superset = F.size(F.array_except(match["shared"], other["shared"])) == 0
    has_larger_overlap = F.size(other["shared"]) > F.size(match["shared"])
    return is_superset & (
        has_larger_overlap | (other["containment"] > match["containment"])
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
