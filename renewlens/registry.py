"""Registry of queries by name. Each query takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from renewlens.cleaning import queries as cleaning
from renewlens.models import queries as models
from renewlens.plans import queries as plans
from renewlens.quality import queries as quality
from renewlens.reports import queries as reports
from renewlens.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, cleaning, quality, reports, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
