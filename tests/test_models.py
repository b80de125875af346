"""Tests for fitted models, using held-out accuracy or brute-force reference results."""

import random
from collections import Counter
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from renewlens import Book
from renewlens.functions.numbers import format_money
from renewlens.models import churn, queries
from renewlens.models.accounts import (
    SEGMENT_MEASURES,
    customer_segments,
    tenure_anchoring_fit,
)
from renewlens.models.bands import BANDS, band_model
from renewlens.registry import QUERIES
from renewlens.sources.schemas import CLEAN_LIVE, CLEAN_RENEWALS, CLEAN_SUPPLEMENTAL
from tests.support import make_df, make_table_df, collect_tuples


def area_under_roc(labels, scores) -> float:
    positives = scores[labels == 1].to_numpy()
    negatives = scores[labels == 0].to_numpy()
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


@pytest.fixture(scope="module")
def book(spark, sample_dir):
    return Book(spark, sample_dir)


@pytest.fixture(scope="module")
def scores(book):
    return churn.score_renewals(book.renewals, book.supplemental)


def test_churn_model_beats_client_count_baseline_and_is_calibrated(book, scores):
    scores_pdf = scores.join(
        book.renewals.select("coref", "clients"), "coref"
    ).toPandas()
    assert scores.count() == book.renewals.count()
    assert len(scores_pdf) == book.renewals.where(F.col("coref").isNotNull()).count()
    assert scores_pdf.loss_probability.between(0, 1).all()
    test_pdf = scores_pdf[scores_pdf.data_split == "test"]
    assert len(test_pdf) >= 1000 and test_pdf.coref.str[-1].isin(["0", "1"]).all()

    auc = area_under_roc(test_pdf.label, test_pdf.loss_probability)
    assert auc > area_under_roc(test_pdf.label, -test_pdf.clients.fillna(0)) + 0.05
    assert test_pdf.loss_probability.mean() == pytest.approx(
        test_pdf.label.mean(), abs=0.03
    )

    metrics = churn.evaluate_on_test_split(scores).first()
    assert metrics.test_rows == len(test_pdf)
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-12)
    assert metrics.brier_score == pytest.approx(
        ((test_pdf.loss_probability - test_pdf.label) ** 2).mean()
    )


def test_churn_model_has_no_leakage_from_statuses_or_held_out_labels(book, scores):
    is_held_out = F.col("coref").rlike("[01]$")
    masked_df = book.renewals.drop(
        "prospectstatus", "prospectstatus_category"
    ).withColumn(
        "prospectoutcome",
        F.when(is_held_out, "Won").otherwise(F.col("prospectoutcome")),
    )
    rescored_df = churn.score_renewals(masked_df, book.supplemental)
    before, after = (
        dict(collect_tuples(df.select("coref", "loss_probability")))
        for df in (scores, rescored_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_forecast_weights_pending_revenue_by_retention_probability(scores):
    expected = Counter()
    for row in scores.where("prospectoutcome = 'Pending'").collect():
        expected[row.band] += float(row.price or 0) * (1 - row.loss_probability)
    for row in churn.revenue_forecast(scores).collect():
        retained_revenue = expected.pop(row.band, 0)
        assert float(row.expected_kept_revenue) == pytest.approx(
            retained_revenue, abs=0.01
        )
    assert not expected


def test_forecast_computes_all_metrics(spark):
    rows = [
        ("A", 100, "Won", 0.9),
        ("A", 200, "Pending", 0.25),
        ("A", None, "Pending", 0.5),
        ("A", 400, "Lost", 0.1),
        (None, 50, None, 0.5),
    ]
    schema = "band string, price int, prospectoutcome string, loss_probability double"
    forecast_df = churn.revenue_forecast(make_df(spark, schema, rows))
    assert set(collect_tuples(forecast_df)) == {
        ("A", 100, 2, 200, 1.25, 150),
        (None, 0, 0, 0, 0.0, 0),
    }


def test_forecast_includes_won_revenue_for_null_keys(spark, make_book):
    renewals = [
        {"coref": key, "prospectoutcome": "Won", "price": "629"} for key in ("a", None)
    ]
    data_dir = make_book(raw_renewals=renewals).data_dir
    won_revenue = (
        queries.revenue_forecast(spark, data_dir)
        .agg(format_money(F.sum("won_revenue")))
        .first()
    )
    assert collect_tuples(QUERIES["arr_by_outcome"](spark, data_dir)) == [
        ("Won", *won_revenue)
    ]
    assert won_revenue == ("1,258",)
    assert collect_tuples(queries.churn_model(spark, data_dir).select("coref")) == [
        ("a",)
    ]


def test_forecast_runs_after_cleaning_job_in_same_session(spark, make_book):
    outcomes = {
        "a": "Won",
        "b": "Won",
        "c": "Won",
        "d": "Lost",
        "e": "Pending",
        "f": "Pending",
    }
    renewals = [
        {"coref": c, "prospectoutcome": o, "price": "200"} for c, o in outcomes.items()
    ]
    data_dir = make_book(raw_renewals=renewals).data_dir
    QUERIES["build_clean_layer"](spark, data_dir).collect()
    # All customers have identical features, so each pending one has a 75% retention probability.
    forecast = collect_tuples(queries.revenue_forecast(spark, data_dir))
    assert forecast == [(None, 600, 2, 400, pytest.approx(1.5), 300)]


def test_churn_model_distinguishes_all_sectors_and_long_tenures(spark):
    sectors = ["Insulation", "Demolition", *(f"Trade {n}" for n in range(298))]
    customers = [
        {
            "coref": f"{sector} {year} {suffix}",
            "industrysector": sector,
            "registrationdate": date(year, 1, 1),
            "renewaldate": date(2020, 1, 1),
            "prospectoutcome": (
                "Lost" if n % 2 or (year, suffix) == (1985, "a") else "Won"
            ),
        }
        for n, sector in enumerate(sectors)
        for year in (1950, 1985)
        for suffix in "ab"
    ]
    input_dfs = (
        make_table_df(spark, t, customers) for t in (CLEAN_RENEWALS, CLEAN_SUPPLEMENTAL)
    )
    risk = dict(
        collect_tuples(
            churn.score_renewals(*input_dfs).select("coref", "loss_probability")
        )
    )
    risk_by_sector = [risk[f"{sector} 1950 a"] for sector in sectors]
    assert max(risk_by_sector[::2]) < min(risk_by_sector[1::2])
    assert risk["Insulation 1950 a"] < risk["Insulation 1985 a"]


def test_churn_model_predicts_smoothed_rate_for_single_class(spark):
    rows = [{"coref": coref, "prospectoutcome": "Lost"} for coref in "abc"] + [
        {"coref": "d"}
    ]
    scores_df = churn.score_renewals(
        make_table_df(spark, CLEAN_RENEWALS, rows),
        make_table_df(spark, CLEAN_SUPPLEMENTAL, []),
    )
    assert collect_tuples(scores_df.select("loss_probability")) == [(0.8,)] * 4


def test_churn_model_scores_after_cleaning_job_in_same_session(spark, make_book):
    renewals = [
        {"coref": f"{price} {outcome} {n}", "prospectoutcome": outcome, "price": price}
        for price, closed_outcome in (("100", "Lost"), ("6400", "Won"))
        for outcome in (closed_outcome, "Pending")
        for n in range(10)
    ]
    data_dir = make_book(raw_renewals=renewals).data_dir
    QUERIES["build_clean_layer"](spark, data_dir).collect()
    scores_pdf = queries.churn_model(spark, data_dir).toPandas()
    assert Counter(scores_pdf.data_split) == {"train": 16, "test": 4, "open": 20}
    is_low_price = scores_pdf.coref.str.startswith("100 ")
    assert scores_pdf.loss_probability[is_low_price].between(0.75, 1).all()
    assert scores_pdf.loss_probability[~is_low_price].between(0, 0.25).all()


def test_churn_model_scores_all_edge_case_rows(spark, awkward_dir):
    assert (
        queries.churn_model(spark, awkward_dir)
        .toPandas()
        .loss_probability.between(0, 1)
        .all()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.churn_model,
        queries.revenue_forecast,
        queries.band_model,
        queries.customer_segments,
    ],
)
def test_models_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("seed, block_width", [(0, 1 << 18), (1, 1), (2, 10)])
def test_band_model_finds_optimal_monotonic_assignment(spark, seed, block_width):
    rng = random.Random(seed)
    sizes = [1, 2, 5, 40, 41, 2**31 - 1]
    counts = Counter((rng.choice(sizes), rng.choice(BANDS)) for _ in range(150))
    ignored = [(None, "Band A"), (0, "Band G"), (3, "Band H"), (3, None)]
    rows = [
        {"employees": size, "band": band}
        for size, band in [*counts.elements(), *ignored]
    ]
    renewals_df = make_table_df(spark, CLEAN_RENEWALS, rows)
    predictions = (
        band_model(renewals_df, block_width=block_width).sort("employees").collect()
    )

    assignments = list(combinations_with_replacement(BANDS, len(sizes)))
    assert [row.employees for row in predictions] == sizes
    assert tuple(row.predicted_band for row in predictions) in assignments
    assert all(
        row.agreeing == counts[row.employees, row.predicted_band] for row in predictions
    )
    max_matches = max(
        sum(counts[pair] for pair in zip(sizes, bands)) for bands in assignments
    )
    assert sum(row.agreeing for row in predictions) == max_matches


@pytest.mark.parametrize("spacing", [1, 21_000])
def test_band_model_is_exact_for_high_cardinality_employee_counts(spark, spacing):
    row_id = F.col("id")
    band = F.lit(list(BANDS))[F.floor(row_id / 12_503).cast("int")]
    employees = (row_id * spacing + 1).cast("int")
    df = spark.range(100_001).select(employees, band).toDF("employees", "band")
    assert band_model(df).agg(F.count("*"), F.sum("agreeing")).first() == (
        100_001,
        100_001,
    )


def test_regression_is_undefined_for_constant_column_across_partitions(spark):
    row_id = F.col("id")
    df = spark.range(49 * 8, numPartitions=8).select(
        F.lit("b"), F.sign(row_id + 1).cast("int"), row_id
    )
    constant_x_fit = tenure_anchoring_fit(df.toDF("band", "noofanchorings", "tenure"))
    constant_y_fit = tenure_anchoring_fit(df.toDF("band", "tenure", "noofanchorings"))
    assert collect_tuples(constant_x_fit) == [("b", 392, None, None, None)]
    assert collect_tuples(constant_y_fit) == [("b", 392, 0.0, 1.0, None)]


@pytest.mark.parametrize("outlier", [None, "tenure", "noofanchorings"])
def test_segments_are_compact_and_non_empty(spark, book, outlier):
    outlier_row = {
        "coref": "x",
        "price": 189,
        "tenure": 1,
        "noofanchorings": 1,
        outlier: 2**31 - 1,
    }
    live_df = book.live.union(
        make_table_df(spark, CLEAN_LIVE, [outlier_row] if outlier else [])
    )
    pdf = customer_segments(live_df).toPandas().merge(live_df.toPandas())
    has_all_features = pdf[list(SEGMENT_MEASURES)].notna().all(axis="columns")
    assert (
        len(pdf) == live_df.count() and (pdf.segment.notna() == has_all_features).all()
    )

    points = pdf.loc[has_all_features, list(SEGMENT_MEASURES)].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assigned_clusters = pdf.segment[has_all_features].to_numpy(int) - 1
    assert set(assigned_clusters) == set(range(6))
    centroids = np.array(
        [points[assigned_clusters == i].mean(axis=0) for i in range(6)]
    )
    nearest_clusters = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_clusters == assigned_clusters).mean() >= 0.99
    assert ((points - centroids[assigned_clusters]) ** 2).sum() <= 0.35 * (
        points**2
    ).sum()


def test_segments_handle_constant_features_and_few_points(spark):
    tenures = {"a": 1, "b": 1, "c": 2**31 - 1, "d": None}
    rows = [
        {"coref": c, "tenure": t, "price": 5, "noofanchorings": 0}
        for c, t in tenures.items()
    ]
    segments = dict(
        collect_tuples(customer_segments(make_table_df(spark, CLEAN_LIVE, rows)))
    )
    assert segments == {"a": 1, "b": 1, "c": 2, "d": None}
