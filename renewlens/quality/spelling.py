"""Fuzzy-match labels to more frequent ones to find candidates for the correction rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.operators.aggregates import summarize
from renewlens.operators.dedup import find_duplicate_keys
from renewlens.operators.skew import join_many_to_one
from renewlens.session import materialize

# Categorical columns in the staged tables.
LABEL_COLUMNS = {
    "raw_live": (
        "subsidiarytype",
        "accountstage",
        "membershipstatus",
        "auditstatus",
        "package",
        "band",
    ),
    "raw_renewals": ("product", "band", "prospectstatus", "prospectoutcome"),
    "raw_supplemental": ("ssipmember", "companytype", "industrysector"),
}

# Only fuzzy-match alphabetic words. In codes and numbers, such as 'Band C1' or '30 days', a
# single character changes the meaning, so those must match exactly.
_WORD_PATTERN = r"^\p{L}{4,64}\z"

_COLUMN_KEYS = ("source_table", "column_name")


def spelling_variants(
    label_counts: DataFrame, min_frequency_ratio: int = 5
) -> DataFrame:
    """Propose a more frequent label from the same column for each likely typo.

    `label_counts` has `source_table`, `column_name`, `raw_value` and `row_count`. A variant's
    `kind` is 'formatting' if it differs only in case, spacing or punctuation. It is 'spelling' if
    one word has a letter inserted, deleted, substituted or moved, and the proposal is at least
    `min_frequency_ratio` times as frequent.

    Deletion signatures avoid pairwise comparison. Each label gets one per deletable letter, so
    near-duplicates share a signature, and only the most frequent label per signature is kept.
    The cost is linear in label length, even for long free-text values.
    """
    labels = materialize(label_counts).withColumns(
        {
            "label": F.xxhash64(*_COLUMN_KEYS, "raw_value"),
            "words": F.regexp_extract_all(
                F.lower("raw_value"), F.lit(r"[\p{L}\p{N}]+"), 0
            ),
        }
    )
    signatures = materialize(
        _generate_deletion_signatures(_filter_candidate_labels(labels))
    )
    most_frequent = summarize(
        signatures, ["signature"], best=F.max(F.struct("row_count", "label", "wording"))
    )

    has_same_words = F.col("wording") == F.col("best.wording")
    min_row_count = F.when(has_same_words, F.col("row_count") + 1).otherwise(
        F.col("row_count") * min_frequency_ratio
    )
    matches = join_many_to_one(signatures, most_frequent, "signature")
    proposals = summarize(
        matches.filter(F.col("best.row_count") >= min_row_count),
        ["label", "wording"],
        best=F.max("best"),
    )
    label_lookup = labels.select("label", "raw_value").toDF(
        "proposed_label", "proposed_value"
    )
    return (
        labels.join(proposals, "label")
        .join(label_lookup, F.col("best.label") == F.col("proposed_label"))
        .select(
            *label_counts.columns,
            "proposed_value",
            F.col("best.row_count").alias("proposed_row_count"),
            F.when(has_same_words, "formatting").otherwise("spelling").alias("kind"),
        )
    )


def _filter_candidate_labels(labels: DataFrame) -> DataFrame:
    """Keep labels that share a blocking key (all odd- or all even-indexed words) with another.

    Labels that differ in one word always share a key, so this prunes most free text without
    losing matches.
    """

    def build_blocking_key(parity: int) -> Column:
        words = F.filter("words", lambda _, index: index % 2 == parity)
        return F.xxhash64(*_COLUMN_KEYS, F.size("words"), F.lit(parity), words)

    blocking_keys = F.array(build_blocking_key(0), build_blocking_key(1))
    label_keys = labels.select("label", F.explode(blocking_keys).alias("half"))
    candidates = join_many_to_one(
        label_keys, find_duplicate_keys(label_keys, ["half"]), "half", "left_semi"
    )
    return labels.join(candidates, "label", "left_semi")


def _generate_deletion_signatures(labels: DataFrame) -> DataFrame:
    """Return a signature row for each word of a label and each of its single-letter deletions."""
    # `wording` is an XOR of the word hashes, so XORing a word's hash again removes that word.
    word_hashes = F.transform("words", lambda word, index: F.xxhash64(index, word))
    combined_hash = F.aggregate(
        word_hashes, F.xxhash64(*_COLUMN_KEYS), lambda acc, x: acc.bitwiseXOR(x)
    )
    word, index = F.col("word"), F.col("index")
    other_words_hash = F.col("wording").bitwiseXOR(F.xxhash64(index, word))
    # Deleting at the position after the last letter leaves the word unchanged.
    first_position = F.when(word.rlike(_WORD_PATTERN), 1).otherwise(F.length(word) + 1)
    signature = F.xxhash64(
        other_words_hash, index, F.overlay(word, F.lit(""), "position", 1)
    )
    passthrough_columns = ["label", "row_count", "wording"]
    return (
        labels.withColumn("wording", combined_hash)
        .select(*passthrough_columns, F.posexplode("words").alias("index", "word"))
        .withColumn(
            "position", F.explode(F.sequence(first_position, F.length(word) + 1))
        )
        .select(*passthrough_columns, signature.alias("signature"))
    )
