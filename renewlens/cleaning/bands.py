"""Derive the price band and client tier of a renewing customer."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.cleaning.repairs import DEFAULT_REPAIRS, Repairs
from renewlens.functions.labels import Ranges, bucketize, recode
from renewlens.functions.parsing import text_after


def band_text(product: Column) -> Column:
    """Return the product name without its first word."""
    return text_after(product, " ")


def band_from_product(product: Column, repairs: Repairs = DEFAULT_REPAIRS) -> Column:
    """Extract the band from the product name and correct known misspellings."""
    return recode(band_text(product), repairs.bands)


def resolve_band_c(
    band: Column, employees: Column, repairs: Repairs = DEFAULT_REPAIRS
) -> Column:
    """Resolve Band C into C1 or C2 by employee count, leaving other bands unchanged."""
    sub_band = bucketize(employees, repairs.band_c_halves, repairs.band_c_default)
    return F.when(band == rules.UNSPLIT_BAND, sub_band).otherwise(band)


def band_from_employees(
    employees: Column, bands: Ranges = rules.EMPLOYEE_BANDS
) -> Column:
    """Return the band for an employee count, or null if the count is missing or not positive."""
    return bucketize(employees, bands)


def client_tier(
    clients: Column,
    tiers: Ranges = rules.CLIENT_TIERS,
    default: str = rules.CLIENT_TIER_DEFAULT,
) -> Column:
    """Return the tier for a hiring client count. Zero and null also map to `default`."""
    return bucketize(clients, tiers, default)
