"""Entry points that fit each model to the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from renewlens.book import Book
from renewlens.models import accounts, bands, churn
from renewlens.plans.scoring import publish_churn_scores
from renewlens.session import new_scratch_path


def churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prospect's churn probability, and publish the scores with their test metrics."""
    book = Book(spark, data_dir)
    scores = publish_churn_scores(
        book.renewals, book.supplemental, new_scratch_path(spark)
    )
    return scores.dropna(subset="coref").select(
        "coref", "data_split", "label", "loss_probability"
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the churn model to forecast how much pending revenue each band will retain."""
    book = Book(spark, data_dir)
    return churn.revenue_forecast(
        churn.score_renewals(book.renewals, book.supplemental)
    )


def band_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the best-fitting price band for each employee count."""
    return bands.band_model(Book(spark, data_dir).renewals)


def tenure_anchoring_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress tenure on the number of anchorings, per band."""
    return accounts.tenure_anchoring_fit(Book(spark, data_dir).live)


def customer_segments(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster live customers into `k` segments by price, tenure and anchorings."""
    return accounts.customer_segments(Book(spark, data_dir).live, k)
