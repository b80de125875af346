import random
import re
import textwrap
from collections import Counter

import pytest

from renewlens.llm.license_notices import PHRASES, TEMPLATES
from renewlens.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_multiset, collect_tuples


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def summarize_phrases(text):
    words = split_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_phrases_match_across_lines_but_not_across_documents(spark):
    rows = [
        (1, "Under the\nMIT-license; CC BY-NC cc_by_nc"),
        (2, "x " * 100_000 + "Apache License, Version 2.0 and cc by"),
        (3, "nc under the mit licenseé, under the MİT license"),
        *EDGE_CASE_ROWS,
    ]
    scanned = scan_licenses(
        make_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    actual = scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"
    )
    assert collect_multiset(actual) == Counter(
        (doc_id, *summarize_phrases(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(14)]

    def generate_line(min_words):
        return " ".join(
            rng.choices(vocabulary, range(1, 15), k=rng.randint(min_words, 12))
        )

    templates = {generate_line(1): f"t{n}" for n in range(12)}
    rows = [(i, "\n".join(generate_line(0) for _ in range(4))) for i in range(60)]
    expected = Counter()
    for doc_id, text in rows:
        for block, content in enumerate(text.split("\n")):
            for template, label in templates.items():
                template_words = set(split_words(template))
                overlap = len(template_words & set(split_words(content)))
                if 100 * overlap >= percent * len(template_words):
                    expected[doc_id, block, label, overlap / len(template_words)] += 1
    scanned = scan_licenses(
        make_documents_df(spark, rows), templates, {}, threshold=percent / 100
    )
    assert (
        expected
        and collect_multiset(scanned.selectExpr("doc_id", "inline(matches)"))
        == expected
    )


def test_notice_gets_best_matching_label(spark):
    rows = [
        (
            1,
            "Intro.\nThis work is licensed under the GNU General Public License, version 3.",
        ),
        (
            2,
            "Licensed under CC BY-NC 4.0.\nAll rights reserved. SPDX-License-Identifier: MIT",
        ),
        (3, "This is free and unencumbered code, released into the public domain"),
        (4, "The rights of all the public."),
    ]
    scanned = scan_licenses(make_documents_df(spark, rows)).select(
        "doc_id", "labels", "score"
    )
    assert sorted(collect_tuples(scanned)) == [
        (1, "gpl-3", 1.0),
        (2, "all-rights-reserved,cc-by-nc,mit", 1.0),
        (3, "unlicense", 10 / 11),
        (4, "", 0.0),
    ]


def test_detects_every_notice_regardless_of_line_wrapping(spark):
    cases = [
        (
            label,
            "\r\n".join(textwrap.wrap(notice, width, break_long_words=False)),
            prefix,
        )
        for notice, label in TEMPLATES.items()
        for width, prefix in [(24, ""), (40, "# "), (72, " * ")]
    ]
    rows = [
        (
            doc_id,
            f"Intro\n{prefix}\n{textwrap.indent(wrapped, prefix)}\n{prefix}\nimport os",
        )
        for doc_id, (_, wrapped, prefix) in enumerate(cases)
    ]
    scanned = scan_licenses(make_documents_df(spark, rows), phrases={}, wrap_width=80)
    actual = scanned.selectExpr("doc_id", "labels", "score", "array_max(matches.block)")
    assert collect_multiset(actual) == Counter(
        (doc_id, case[0], 1.0, 2) for doc_id, case in enumerate(cases)
    )


def test_wrapped_block_ends_at_sentence_paragraph_or_document_boundary(spark):
    rows = [
        (1, "all\nrights\nreserved"),
        (2, 'That is "all."\nRights reserved'),
        (3, "all\n//\nrights reserved"),
        (4, f"{'long ' * 20}all\nrights reserved"),
        (5, "all rights"),
        (6, "reserved"),
        *EDGE_CASE_ROWS,
    ]
    docs = make_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    actual = scan_licenses(docs, wrap_width=80).select("doc_id", "n_words", "labels")
    assert collect_multiset(actual) == Counter(
        (doc_id, len(split_words(text)), "all-rights-reserved" * (doc_id == 1))
        for doc_id, text in rows
    )


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
