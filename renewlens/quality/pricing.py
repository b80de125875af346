"""Previews of the bands, prices and tenures derived during cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.cleaning.bands import band_text
from renewlens.cleaning.live import parse_live, with_derived_tenure
from renewlens.cleaning.renewals import parse_renewals
from renewlens.operators.aggregates import union_with_label, summarize
from renewlens.operators.lookup import Lookup


def band_domain(
    prices: DataFrame, live_typed: DataFrame, renewals_typed: DataFrame
) -> DataFrame:
    """Profile each band to show missing or duplicate price list entries and unpriced rows."""
    tables = {"prices": prices, "live": live_typed, "renewals": renewals_typed}
    band_prices = union_with_label(
        {name: df.select("band", "price") for name, df in tables.items()}, "source"
    )
    counts = summarize(band_prices, ["source", "band", "price"], rows=F.count("*"))
    source, price = F.col("source"), F.col("price")
    list_price = F.when(source == "prices", price)

    def count_rows_where(condition):
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    return summarize(
        counts,
        ["band"],
        price_rows=count_rows_where(source == "prices"),
        distinct_prices=F.count(list_price),
        list_price=F.max(F.when(F.col("band").isNotNull(), list_price)),
        live_rows=count_rows_where(source == "live"),
        renewal_rows=count_rows_where(source == "renewals"),
        unpriced_rows=count_rows_where((source != "prices") & price.isNull()),
    )


def band_preview(raw_renewals: DataFrame) -> DataFrame:
    """Return the band text extracted from each product name, before any corrections."""
    products = summarize(
        raw_renewals,
        ["product"],
        row_count=F.count("*"),
        customers=F.count_distinct("coref"),
    )
    extracted_band = band_text(F.col("product")).alias("band_text")
    return products.select("product", extracted_band, "row_count", "customers")


def price_fill_preview(df: DataFrame, price_list: Lookup) -> DataFrame:
    """Return the original and replacement price for each row whose band is in the price list."""
    original_prices = df.select("coref", "band", "price")
    return (
        price_list.attach(original_prices, "list_price", "_listed")
        .filter("_listed")
        .drop("_listed")
    )


def tenure_formula_check(raw_live: DataFrame) -> DataFrame:
    """Compare recorded tenures with the formula used to impute missing values."""
    accounts = with_derived_tenure(parse_live(raw_live))
    recorded = accounts.filter(F.col("tenure").isNotNull())
    pair_counts = summarize(
        recorded, ["tenure", "derived_tenure"], row_count=F.count("*")
    )
    difference = F.col("tenure").cast("long") - F.col("derived_tenure")
    return pair_counts.select(
        "tenure", "derived_tenure", difference.alias("difference"), "row_count"
    )


def employee_range(raw_renewals: DataFrame) -> DataFrame:
    """Return the range of employee counts per recorded band, before Band C is split."""
    return summarize(
        parse_renewals(raw_renewals),
        ["band"],
        row_count=F.count("*"),
        emp_range=F.max("employees").cast("long") - F.min("employees"),
        min_employees=F.min("employees"),
        max_employees=F.max("employees"),
    )
