"""Parse staged prospect rows and deduplicate them to one classified renewal per customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.cleaning.bands import band_from_product, resolve_band_c
from renewlens.cleaning.repairs import DEFAULT_REPAIRS, Repairs
from renewlens.cleaning.statuses import apply_status_rules, drop_duplicate_entries
from renewlens.functions.labels import recode
from renewlens.functions.parsing import (
    parse_amount,
    parse_date,
    parse_int,
    parsed_columns,
)
from renewlens.operators.dedup import dedup_by_order
from renewlens.operators.lookup import Lookup


def parse_renewal_date(text: Column) -> Column:
    """Parse a renewal date, correcting known malformed values first."""
    return parse_date(recode(text, rules.RENEWAL_DATE_CORRECTIONS))


PARSERS = {
    "renewaldate": parse_renewal_date,
    "employees": parse_int,
    "clients": parse_int,
    "price": parse_amount,
}


def parse_renewals(
    raw_renewals: DataFrame, repairs: Repairs = DEFAULT_REPAIRS
) -> DataFrame:
    """Parse the date and numeric columns, and extract `band` from the product name."""
    band = band_from_product(F.col("product"), repairs)
    return raw_renewals.drop("dummy_col").withColumns(
        {**parsed_columns(PARSERS), "band": band}
    )


def assign_renewal_bands(
    raw_renewals: DataFrame, repairs: Repairs = DEFAULT_REPAIRS
) -> DataFrame:
    """Apply `parse_renewals` and split Band C so that the bands match the price list."""
    band = resolve_band_c(F.col("band"), F.col("employees"), repairs)
    return parse_renewals(raw_renewals, repairs).withColumn("band", band)


def build_typed_renewals(
    raw_renewals: DataFrame, price_list: Lookup, repairs: Repairs = DEFAULT_REPAIRS
) -> DataFrame:
    """Parse all renewal rows, assign bands, and look up prices."""
    return price_list.fill(assign_renewal_bands(raw_renewals, repairs))


def dedup_criteria() -> list[Column]:
    """Return the sort keys that rank a customer's rows, in ascending order with nulls last.

    Rows without a renewal date rank first, followed by the most recent date. The other columns
    only break ties, so the result doesn't depend on input order.
    """
    tiebreakers = (
        "employees",
        "product",
        "prospectstatus",
        "prospectoutcome",
        "clients",
        "price",
    )
    return [
        F.col("renewaldate").isNotNull(),
        -F.unix_date("renewaldate"),
        *map(F.col, tiebreakers),
    ]


def dedup_order() -> list[Column]:
    """Return `dedup_criteria` as a sort order, with the row to keep first."""
    return [criterion.asc_nulls_last() for criterion in dedup_criteria()]


def dedup_renewals(typed_df: DataFrame) -> DataFrame:
    """Drop flagged duplicates, then keep each customer's latest row according to `dedup_order`."""
    return dedup_by_order(drop_duplicate_entries(typed_df), ["coref"], dedup_order())


def enrich_renewals(deduped_df: DataFrame, client_counts: DataFrame) -> DataFrame:
    """Fill in client counts and classify the statuses.

    Customers missing from `client_counts` keep their recorded `clients`. Counts are 64-bit.
    """
    counts = client_counts.withColumnRenamed("clients", "_counted")
    clients = F.coalesce("_counted", "clients")
    enriched_df = deduped_df.join(counts, "coref", "left").withColumn(
        "clients", clients
    )
    return apply_status_rules(enriched_df.drop("_counted"))


def clean_renewals(typed_df: DataFrame, client_counts: DataFrame) -> DataFrame:
    """Build the clean renewals table from the output of `build_typed_renewals`."""
    return enrich_renewals(dedup_renewals(typed_df), client_counts)


def cast_clients_to_int(df: DataFrame) -> DataFrame:
    """Cast `clients` to a 32-bit integer to match the extracts; overflowing values become null."""
    return df.withColumn("clients", F.col("clients").try_cast("int"))


def find_overflowing_counts(client_counts: DataFrame) -> DataFrame:
    """Return the counts that would overflow in `cast_clients_to_int`."""
    return client_counts.filter(F.col("clients") >= 2**31)
