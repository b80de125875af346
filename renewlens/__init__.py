"""Cleaning, churn and lifetime-value analytics for subscription businesses, on Spark."""

from renewlens.book import Book
from renewlens.cleaning.repairs import Repairs
from renewlens.session import build_session
from renewlens.sources.store import Store

__all__ = ["Book", "Repairs", "Store", "build_session"]
