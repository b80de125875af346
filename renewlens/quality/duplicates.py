"""Audits of duplicate customer records, for review before and after deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.cleaning.renewals import dedup_order
from renewlens.cleaning.statuses import drop_duplicate_entries
from renewlens.operators.aggregates import union_with_label, summarize
from renewlens.operators.dedup import find_duplicate_keys
from renewlens.operators.ordering import with_row_number, sort_with_tiebreaker
from renewlens.operators.skew import join_many_to_one

# Rows that match on all of these columns are considered duplicates.
LIVE_DEDUP_KEYS = (
    "coref",
    "subsidiarytype",
    "accountstage",
    "membershipstatus",
    "auditstatus",
)
RENEWAL_DEDUP_KEYS = (
    "coref",
    "renewaldate",
    "employees",
    "product",
    "prospectstatus",
    "prospectoutcome",
)


def find_duplicate_rows(df: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Return all but the first row of each `dedup_keys` group, with `row_num` and `copies`."""
    order_by = [name for name in df.columns if name not in dedup_keys] or list(
        dedup_keys
    )
    return with_row_number(df, dedup_keys, order_by).filter(F.col("row_num") > 1)


def superseded_renewals(typed_renewals_df: DataFrame) -> DataFrame:
    """Return the renewal rows dropped by deduplication, ranked from 2 within each customer."""
    ranked_df = with_row_number(
        drop_duplicate_entries(typed_renewals_df), ["coref"], dedup_order()
    )
    return ranked_df.filter(F.col("row_num") > 1).drop("copies")


def find_duplicate_customer_rows(df: DataFrame) -> DataFrame:
    """Return every row whose non-null `coref` occurs more than once."""
    non_null_df = df.filter(F.col("coref").isNotNull())
    return join_many_to_one(
        non_null_df, find_duplicate_keys(non_null_df, ["coref"]), "coref", "left_semi"
    )


def duplicate_key_rows(
    typed_live_df: DataFrame, typed_renewals_df: DataFrame
) -> DataFrame:
    """Union the duplicate customer rows of both extracts, newest first per source and customer."""
    duplicate_dfs = {
        "raw_live": find_duplicate_customer_rows(typed_live_df),
        "raw_renewals": find_duplicate_customer_rows(typed_renewals_df),
    }
    is_live = F.col("source_table") == "raw_live"
    record_date = F.when(is_live, F.col("auditstatusdate")).otherwise(
        F.col("renewaldate")
    )
    order_by = ["source_table", "coref", record_date.desc_nulls_first()]
    return sort_with_tiebreaker(
        union_with_label(duplicate_dfs, "source_table"), order_by
    )


def key_uniqueness(df: DataFrame) -> DataFrame:
    """Return one row with the total row count and the distinct and null customer key counts."""
    return summarize(
        df,
        [],
        total_rows=F.count("*"),
        unique_corefs=F.count_distinct("coref"),
        null_corefs=F.count_if(F.col("coref").isNull()),
    )
