"""Column-level checks on staged string data: profiling, length checks and parse checks.

Most checks compute value counts first, so each distinct value is evaluated only once regardless of
its frequency.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.functions.labels import first_match
from renewlens.functions.parsing import (
    Parser,
    is_unparseable,
    parse_date,
    stored_length,
)
from renewlens.operators.aggregates import (
    summarize,
    value_counts,
    filter_after_aggregation,
)

# Declared maximum length of each staged column, in characters.
DECLARED_WIDTHS = {
    "raw_prices": {"band": 50, "price": 50},
    "raw_live": {
        "coref": 50,
        "subsidiarytype": 50,
        "holdingcoref": 50,
        "accountstage": 50,
        "membershipstatus": 50,
        "auditstatus": 200,
        "package": 50,
        "band": 50,
    },
    "raw_renewals": {
        "coref": 50,
        "renewaldate": 50,
        "employees": 20,
        "product": 100,
        "prospectstatus": 100,
        "prospectoutcome": 50,
        "clients": 20,
        "price": 20,
    },
    "raw_supplemental": {
        "coref": 50,
        "registrationdate": 50,
        "ssipmember": 1,
        "companytype": 100,
        "industrysector": 200,
    },
}


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Return each column's null, empty, padded and distinct counts and its most frequent value."""
    value = F.col("raw_value")
    row_count = F.col("row_count")
    # Add a zero-count row per column so that an empty table's columns still appear in the profile.
    placeholder_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(raw_df.columns)), F.lit(None), F.lit(0)
    )

    def row_count_if(condition):
        return F.when(condition, row_count).otherwise(0)

    return summarize(
        value_counts(raw_df, raw_df.columns).union(placeholder_df),
        ["column_name"],
        row_count=F.sum(row_count),
        null_count=F.sum(row_count_if(value.isNull())),
        empty_count=F.sum(row_count_if(value == "")),
        padded_count=F.sum(row_count_if(value != F.trim(value))),
        distinct_count=F.count(value),
        top_value=F.min_by(
            value, F.when(value.isNotNull(), F.struct(-row_count, value))
        ),
        top_count=F.max(row_count_if(value.isNotNull())),
    )


def width_check(raw_df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Return the maximum length and the count of over-length rows for each column in `widths`."""
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(width).alias("declared_width"),
            F.max(name).alias("max_length"),
            F.count_if(F.col(name) > width).alias("too_long"),
        )
        for name, width in widths.items()
    ]
    lengths_df = raw_df.select(
        *(stored_length(F.col(name)).alias(name) for name in widths)
    )
    return lengths_df.agg(F.array(*stats).alias("findings")).select(
        F.inline("findings")
    )


def preview_date_parsing(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct value in `columns` with its parsed date and a parse-failure flag."""
    value = F.col("raw_value")
    return value_counts(raw_df, columns).select(
        "column_name",
        value,
        parse_date(value).alias("parsed"),
        is_unparseable(value, parse_date).alias("is_invalid"),
        "row_count",
    )


def find_unparseable_values(
    raw_df: DataFrame, parsers: Mapping[str, Parser]
) -> DataFrame:
    """Return the distinct values that their column's parser converts to null, with row counts."""
    return filter_after_aggregation(
        value_counts(raw_df, parsers), fails_to_parse(parsers)
    )


def fails_to_parse(parsers: Mapping[str, Parser]) -> Column:
    """Return a predicate matching `value_counts` rows that their column's parser cannot parse."""
    return first_match(
        (F.col("column_name") == name, is_unparseable(F.col("raw_value"), parser))
        for name, parser in parsers.items()
    )
