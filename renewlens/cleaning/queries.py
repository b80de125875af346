"""Queries that run individual cleaning steps on the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.book import Book
from renewlens.cleaning import bands, statuses
from renewlens.cleaning.renewals import cast_clients_to_int, parse_renewals
from renewlens.cleaning.supplemental import PROFILES_VIEW
from renewlens.operators.aggregates import summarize
from renewlens.operators.ordering import sort_with_tiebreaker
from renewlens.sources.schemas import RAW_RENEWALS
from renewlens.sources.tables import read_table


def live_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed account records with prices and tenure filled in, before deduplication."""
    return Book(spark, data_dir).live_typed


def renewals_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed renewal rows with bands and prices, before deduplication."""
    return Book(spark, data_dir).renewals_typed


def renewal_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return renewals with company attributes, and register the `renewal_profiles` temp view."""
    profiles = Book(spark, data_dir).profiles
    profiles.createOrReplaceTempView(PROFILES_VIEW)
    return cast_clients_to_int(profiles)


def categorize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn category and row count for each recorded status."""
    raw_renewals = read_table(spark, data_dir, RAW_RENEWALS)
    counts = summarize(raw_renewals, ["prospectstatus"], row_count=F.count("*"))
    categorized_df = statuses.categorize_status(counts)
    return categorized_df.select(
        "prospectstatus", "prospectstatus_category", "row_count"
    )


def mark_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by status and recorded outcome, reclassifying undecided outcomes as pending."""
    raw_renewals = read_table(spark, data_dir, RAW_RENEWALS)
    counts = summarize(
        raw_renewals, ["prospectstatus", "prospectoutcome"], row_count=F.count("*")
    )
    result = statuses.mark_pending(
        counts.withColumn("recorded_outcome", F.col("prospectoutcome"))
    )
    return result.select(
        "prospectstatus", "recorded_outcome", "prospectoutcome", "row_count"
    )


def band_from_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each renewal row's band from its employee count, sorted by ascending count."""
    renewals = parse_renewals(read_table(spark, data_dir, RAW_RENEWALS))
    order = [F.asc_nulls_last("employees"), "coref"]
    sorted_df = sort_with_tiebreaker(renewals.select("coref", "employees"), order)
    return sorted_df.withColumn(
        "adjusted_band", bands.band_from_employees(F.col("employees"))
    )
