"""Parse staged live accounts and deduplicate them to one record per customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.functions.dates import add_years, completed_years
from renewlens.functions.labels import priority_rank, recode
from renewlens.functions.parsing import (
    parse_amount,
    parse_date,
    parse_int,
    parsed_columns,
)
from renewlens.operators.dedup import dedup_by_order
from renewlens.operators.joins import join_null_safe
from renewlens.operators.lookup import Lookup

PARSERS = {
    "noofsubsidiaries": parse_int,
    "noofanchorings": parse_int,
    "accountstagedate": parse_date,
    "registrationdate": parse_date,
    "renewaldate": parse_date,
    "auditstatusdate": parse_date,
    "tenure": parse_int,
    "price": parse_amount,
}


def parse_live(raw_live: DataFrame) -> DataFrame:
    """Parse the date and numeric columns, and standardise the account stage."""
    stage = recode(F.col("accountstage"), rules.STAGE_CORRECTIONS)
    return raw_live.withColumns({**parsed_columns(PARSERS), "accountstage": stage})


def with_derived_tenure(
    accounts: DataFrame, stage_dates: DataFrame | None = None
) -> DataFrame:
    """Add `derived_tenure`: the years since registration, including the current partial year.

    Extracts have no extraction date, so the latest stage date is used as the as-of date. Passing
    the distinct `stage_dates` avoids scanning the accounts to find it.
    """
    dates_df = accounts if stage_dates is None else stage_dates
    extract_date = dates_df.agg(F.max("accountstagedate")).scalar()
    years = completed_years(F.col("registrationdate"), F.col("_as_of"))
    return (
        accounts.withColumn("_as_of", extract_date)
        .withColumn("derived_tenure", years + 1)
        .drop("_as_of")
    )


def build_typed_live(
    raw_live: DataFrame, price_list: Lookup, stage_dates: DataFrame | None = None
) -> DataFrame:
    """Parse all account records, look up prices by band, and fill in missing tenure."""
    accounts = price_list.fill(with_derived_tenure(parse_live(raw_live), stage_dates))
    tenure = F.coalesce("tenure", "derived_tenure")
    return accounts.withColumn("tenure", tenure).drop("derived_tenure")


def dedup_live(
    typed_df: DataFrame,
    stage_priority: Sequence[str] = rules.STAGE_PREFERENCE,
    membership_priority: Sequence[str] = rules.MEMBERSHIP_PREFERENCE,
) -> DataFrame:
    """Keep each customer's top-ranked record by stage, membership, recency, price, then tenure.

    The remaining columns break ties, so the result doesn't depend on input order.
    """
    date_cols = ("accountstagedate", "auditstatusdate", "renewaldate")
    last_activity = F.greatest(
        *(F.coalesce(c, F.lit(rules.MISSING_ACTIVITY_DATE)) for c in date_cols)
    )
    order = [
        priority_rank(F.col("accountstage"), stage_priority),
        priority_rank(F.col("membershipstatus"), membership_priority),
        last_activity.desc(),
        F.desc_nulls_last("price"),
        F.desc_nulls_last("tenure"),
        *(
            F.asc_nulls_last(c)
            for c in typed_df.columns
            if c not in ("coref", "price", "tenure")
        ),
    ]
    return dedup_by_order(typed_df, ["coref"], order)


def impute_renewal_date(accounts: DataFrame) -> DataFrame:
    """Fill a missing renewal date with the registration date plus `tenure` years."""
    anniversary = add_years(F.col("registrationdate"), F.col("tenure"))
    return accounts.withColumn("renewaldate", F.coalesce("renewaldate", anniversary))


def clean_live(typed_df: DataFrame) -> DataFrame:
    """Build the clean live table from the output of `build_typed_live`."""
    return impute_renewal_date(dedup_live(typed_df))


def get_changed_accounts(live: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the rows of a cleaned incremental extract that differ from the clean live table.

    `change_kind` is 'inserted' or 'updated'; unchanged accounts are excluded.
    """
    # Semi-join on the delta's keys first, so a small delta avoids shuffling the live table.
    matched_df = join_null_safe(live, delta, ["coref"], "left_semi")
    existing_df = matched_df.select("coref", F.struct(*delta.columns).alias("_stored"))
    change_kind = F.when(F.col("_stored").isNull(), "inserted").otherwise("updated")
    return (
        join_null_safe(delta, existing_df, ["coref"], "left")
        .filter(~F.struct(*delta.columns).eqNullSafe(F.col("_stored")))
        .select(*delta.columns, change_kind.alias("change_kind"))
    )
