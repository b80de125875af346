"""Fit the churn model and publish its scores and evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from renewlens.models.churn import evaluate_on_test_split, score_renewals
from renewlens.sources.store import Store

log = logging.getLogger(__name__)

CHURN_SCORES = "churn_scores"
CHURN_MODEL_QUALITY = "churn_model_quality"


def publish_churn_scores(
    renewals_df: DataFrame, supplemental_df: DataFrame, score_dir: str
) -> DataFrame:
    """Replace `churn_scores` and `churn_model_quality` in `score_dir` and return the scores."""
    with Store(renewals_df.sparkSession, score_dir).publish() as release:
        scores_df = release.write(
            CHURN_SCORES, score_renewals(renewals_df, supplemental_df)
        )
        metrics_df = release.write(
            CHURN_MODEL_QUALITY, evaluate_on_test_split(scores_df)
        )
    log.info("Churn model on held-out rows: %s", metrics_df.first().asDict())
    return scores_df
