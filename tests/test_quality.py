"""Tests for data quality checks with no SQL equivalent. The misspelt labels are synthetic."""

import pytest
from pyspark.errors import PySparkException

from renewlens.quality import queries
from renewlens.quality.goals import (
    LIVE_QUALITY_RULES,
    DataQualityError,
    enforce_rules,
    rule_violations,
)
from renewlens.quality.spelling import spelling_variants
from renewlens.sources.schemas import CLEAN_LIVE
from tests.support import make_df, make_table_df, collect_tuples


def collect_spelling_proposals(spark, **columns):
    counts_df = make_df(
        spark,
        "source_table string, column_name string, raw_value string, row_count long",
        [
            ("t", name, *entry)
            for name, counts in columns.items()
            for entry in counts.items()
        ],
    )
    return {
        r.raw_value: (r.proposed_value, r.kind)
        for r in spelling_variants(counts_df).collect()
    }


def test_single_edit_typos_map_to_canonical_label(spark):
    word = "Renewal"
    typos = set()
    for i in range(len(word)):
        typos |= {
            word[:i] + word[i + 1 :],
            word[:i] + "x" + word[i:],
            word[:i] + "é" + word[i + 1 :],
            word[:i] + word[i : i + 2][::-1] + word[i + 2 :],
        }
    labels = [f"{typo} Process" for typo in typos - {word}]
    proposals = collect_spelling_proposals(
        spark, stage={"Renewal Process": 500, **dict.fromkeys(labels, 3)}
    )
    assert proposals == dict.fromkeys(labels, ("Renewal Process", "spelling"))


def test_case_whitespace_and_punctuation_variants_are_classified_as_formatting(spark):
    variants = ["can't pass", "Can’t Pass", " Can't  Pass ", "Can't\xa0Pass"]
    proposals = collect_spelling_proposals(
        spark, status={"Can't Pass": 10, **dict.fromkeys(variants, 9)}
    )
    assert proposals == dict.fromkeys(variants, ("Can't Pass", "formatting"))


def test_similar_but_distinct_labels_are_not_flagged(spark):
    assert not collect_spelling_proposals(
        spark,
        band={
            "Band B": 900,
            "Band H": 2,
            "Band C1": 900,
            "Band C": 2,
            None: 5,
            "": 5,
            "?": 1,
        },
        status={"Wait 30 days": 900, "Wait 60 days": 2, "Roofing": 100, "Proofing": 60},
        other_column={"Bond B": 1},
    )


def test_detects_typo_at_end_of_long_string(spark):
    prefix = "awaiting résumé copy " * 10_000
    proposals = collect_spelling_proposals(
        spark, audit={prefix + "signed": 50, prefix + "singed": 1, prefix + "lost": 1}
    )
    assert proposals == {prefix + "singed": (prefix + "signed", "spelling")}


def test_detects_known_typos_in_sample_data(spark, sample_dir):
    variants_df = queries.spelling_variants(spark, sample_dir)
    proposals = dict(collect_tuples(variants_df.select("raw_value", "proposed_value")))
    assert proposals["Bond B"] == "Band B"
    assert proposals["vetting"] == "Vetting"
    assert not proposals.keys() & {
        "Band H",
        "Band C",
        "Need time to consider - 45 days",
    }


@pytest.mark.parametrize("key", ["a", None])
def test_duplicate_key_violates_enforced_rule(spark, key):
    live_df = make_table_df(spark, CLEAN_LIVE, [{"coref": key}, {"coref": key}])
    with pytest.raises(DataQualityError, match="live_repeated_key"):
        enforce_rules(live_df, LIVE_QUALITY_RULES)
    with pytest.raises(PySparkException, match="live_repeated_key"):
        rule_violations(live_df, live_df, LIVE_QUALITY_RULES).count()


def test_missing_prices_are_counted_but_not_fatal(spark):
    live_df = make_table_df(spark, CLEAN_LIVE, [{"coref": "a"}, {"coref": None}])
    enforce_rules(live_df, LIVE_QUALITY_RULES)
    assert ("live_null_price", 2, 2) in collect_tuples(
        rule_violations(live_df, live_df, LIVE_QUALITY_RULES)
    )
