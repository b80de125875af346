import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewlens.llm.domains import fit_domains
from renewlens.llm.mixing import fit_sampling_rates, compute_mixture, resample
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_multiset, make_df

LABEL_SCHEMA = "doc_id long, domain string"
MEMBERSHIP_SCHEMA = "tokens long, posterior array<double>"


def fit_and_collect_rates(spark, rows, shares, **options):
    memberships = make_df(spark, MEMBERSHIP_SCHEMA, rows)
    rate_rows = memberships.withColumn(
        "rate", fit_sampling_rates(memberships, shares, **options)
    ).collect()
    token_totals = sum(
        row.rate * row.tokens * np.array(row.posterior) for row in rate_rows
    )
    return np.array([row.rate for row in rate_rows]), token_totals


def test_hard_memberships_use_domain_sampling_ratio(spark):
    rates, _ = fit_and_collect_rates(
        spark, [(30, [1.0, 0.0]), (50, [1.0, 0.0]), (20, [0.0, 1.0])], [1, 1]
    )
    assert rates == pytest.approx([50 / 80, 50 / 80, 50 / 20])


def test_soft_memberships_meet_targets_within_rate_bounds(spark):
    rng = np.random.default_rng(6)
    posteriors = rng.dirichlet([0.9, 0.3, 0.2], 600).tolist()
    rows = list(zip(rng.integers(0, 500, 600).tolist(), posteriors))
    rates, token_totals = fit_and_collect_rates(
        spark, rows, [3, 5, 2], budget=60_000, max_rate=1.5
    )
    assert token_totals == pytest.approx([18_000, 30_000, 12_000], abs=15)
    assert rates.min() == 0 and rates.max() == 1.5


def test_infeasible_target_is_approximated_and_logged(spark, caplog):
    rows = [(90, [1.0, 0.0]), (10, [0.0, 1.0])]
    rates, _ = fit_and_collect_rates(spark, rows, [1, 1], budget=100, max_rate=2)
    assert rates == pytest.approx([50 / 90, 2]) and "The domains reach" in caplog.text
    _, token_totals = fit_and_collect_rates(spark, rows, [1, 1], max_rate=2)
    assert token_totals == pytest.approx([20, 20])


def test_scarce_minority_domain_does_not_downsample_majority_domain(spark):
    rates, _ = fit_and_collect_rates(
        spark, [(990, [1.0, 0.0]), (10, [0.0, 1.0])], [9, 1], max_rate=1
    )
    assert rates == pytest.approx([1, 1])


def test_mixing_and_resampling_documents(spark):
    rng = random.Random(7)
    domains = ["news"] * 240 + ["code"] * 60
    rows = [
        (i, f"{generate_text(rng, 20)} {domain}") for i, domain in enumerate(domains)
    ] + EDGE_CASE_ROWS
    labels = [*list(enumerate(domains))[::2], (None, "news"), (1, None)]
    docs = make_documents_df(spark, rows)
    classifier = fit_domains(docs, make_df(spark, LABEL_SCHEMA, labels))
    mixture = compute_mixture(docs, classifier, {"news": 1, "code": 1, "unseen": 5})
    mixture_rows = mixture.collect()

    assert len(mixture_rows) == len(rows)
    assert all(
        row.domain == domains[row.doc_id]
        for row in mixture_rows
        if row.doc_id in range(300)
    )
    expected_tokens = [
        sum(r.rate * r.tokens * r.posterior[x] for r in mixture_rows)
        for x in ("news", "code")
    ]
    assert expected_tokens == pytest.approx(
        [sum(row.tokens for row in mixture_rows) / 2] * 2, rel=1e-3
    )
    assert all(abs(row.copies - row.rate) < 1 for row in mixture_rows)
    assert sum(row.copies for row in mixture_rows) == pytest.approx(
        sum(r.rate for r in mixture_rows), rel=0.1
    )

    resampled = resample(docs, mixture)
    assert resampled.columns == docs.columns
    copy_counts = mixture.filter("copies > 0").groupBy("doc_id").agg(F.sum("copies"))
    assert collect_multiset(resampled.groupBy("doc_id").count()) == collect_multiset(
        copy_counts
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_every_row_is_sampled_once_without_labels(spark, rows):
    docs = make_documents_df(spark, rows)
    mixture = compute_mixture(
        docs, fit_domains(docs, make_df(spark, LABEL_SCHEMA, [])), {"news": 1}
    )
    assert [(row.domain, row.copies) for row in mixture.collect()] == [(None, 1)] * len(
        rows
    )


def test_held_out_accuracy_on_quality(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "*", "quality AS domain"
    )
    classifier = fit_domains(docs, labels.filter("doc_id % 4 > 0"))
    held_out = (
        classifier.posteriors(docs)
        .join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    assert np.mean([row.posterior[row.quality] > 0.5 for row in held_out]) > 0.95
