"""Company attributes, with one row per hiring client. Identical rows are not duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.functions.parsing import parse_date, parse_flag, parsed_columns
from renewlens.operators.aggregates import summarize
from renewlens.operators.skew import materialize_with_hot_keys, salted_join

PARSERS = {"registrationdate": parse_date, "ssipmember": parse_flag}

PROFILES_VIEW = "renewal_profiles"
PROFILE_ATTRIBUTES = ("ssipmember", "companytype", "industrysector", "registrationdate")
PROFILE_COLUMNS = (
    "coref",
    "prospectoutcome",
    "prospectstatus",
    "prospectstatus_category",
    "clients",
    "band",
    "price",
    *PROFILE_ATTRIBUTES,
)


def clean_supplemental(
    raw_supplemental: DataFrame, default_type: str = "Other"
) -> DataFrame:
    """Parse the registration date and membership flag, and fill in missing company types."""
    company_type = F.coalesce("companytype", F.lit(default_type))
    typed_df = raw_supplemental.withColumns(
        {**parsed_columns(PARSERS), "companytype": company_type}
    )
    return typed_df.drop("dummy")


def client_counts(supplemental: DataFrame) -> DataFrame:
    """Count hiring `clients` per customer from a raw table, clean table or stream."""
    valid_df = supplemental.filter(F.col("coref").isNotNull())
    return summarize(valid_df, ["coref"], clients=F.count("*"))


class AttributeSets:
    """Distinct attribute combinations per customer, materialized in a single scan.

    Rows are deduplicated before any join, so a customer is a hot key only if it has many distinct
    combinations, regardless of its client count.
    """

    def __init__(self, supplemental: DataFrame, attributes: Sequence[str]):
        valid_df = supplemental.filter(F.col("coref").isNotNull())
        counts = summarize(valid_df, ["coref", *attributes], _clients=F.count("*"))
        self._sets, self._is_hot = materialize_with_hot_keys(counts, "coref")

    def client_counts(self) -> DataFrame:
        """Return the number of hiring `clients` per customer."""
        return summarize(self._sets, ["coref"], clients=F.sum("_clients"))

    def attach(self, customers: DataFrame) -> DataFrame:
        """Join customers to each of their attribute combinations, dropping unmatched customers."""
        return salted_join(
            self._is_hot, self._sets.drop("_clients"), customers, "coref"
        )


def with_attributes(
    customers: DataFrame, supplemental: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per customer and distinct combination of `attributes` in `supplemental`."""
    return AttributeSets(supplemental, attributes).attach(customers)


def renewal_profiles(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Join renewals to their company attributes. A customer in two sectors has two profiles."""
    return with_attributes(renewals, supplemental, PROFILE_ATTRIBUTES).select(
        *PROFILE_COLUMNS
    )
