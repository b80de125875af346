"""Clean the annual price table and build the price lookup by size band."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.functions.parsing import parse_money, parsed_columns
from renewlens.operators.aggregates import summarize
from renewlens.operators.lookup import Lookup

PARSERS = {"price": parse_money}


def clean_prices(raw_prices: DataFrame) -> DataFrame:
    """Trim band names and parse prices. All rows are kept, including duplicates."""
    typed_df = raw_prices.withColumns(parsed_columns(PARSERS))
    return typed_df.select(F.trim("band").alias("band"), "price")


def price_list(prices: DataFrame) -> Lookup:
    """Build a lookup of the maximum price per band, so duplicate bands can't cause join fan-out."""
    return Lookup(
        summarize(prices, ["band"], price=F.max("price")), key="band", value="price"
    )
