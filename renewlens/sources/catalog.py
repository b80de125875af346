"""Register stored tables in a catalog namespace for SQL access."""

import threading
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from renewlens.sources.schemas import Table

_MANAGED_NAMESPACE_COMMENT = "Recreated by every renewlens staging run"

_catalog_lock = threading.Lock()


def recreate_namespace(
    spark: SparkSession, namespace: str, data_dir: str, tables: Sequence[Table]
) -> None:
    """Drop and recreate the namespace, registering the tables in `data_dir` as external tables.

    Only catalog entries are dropped; no data is deleted. Raises ValueError if the namespace was
    not created by this function or contains unexpected tables.
    """
    params = {"name": namespace}
    with _catalog_lock:
        if spark.catalog.databaseExists(namespace):
            _require_managed_namespace(spark, namespace, tables)
            # Dropping a namespace deletes its directory, so point it at a new, empty one first.
            spark.sql(
                f"ALTER DATABASE IDENTIFIER(:name) SET LOCATION {_new_namespace_location(data_dir)}",
                params,
            )
            spark.sql("DROP DATABASE IDENTIFIER(:name) CASCADE", params)
        properties = f"COMMENT '{_MANAGED_NAMESPACE_COMMENT}' LOCATION {_new_namespace_location(data_dir)}"
        spark.sql(f"CREATE DATABASE IDENTIFIER(:name) {properties}", params)
        for table in tables:
            spark.catalog.createTable(
                f"{namespace}.{table.name}",
                table.path_in(data_dir),
                "parquet",
                table.schema,
            )


def quote_sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal, for clauses that don't support parameter binding."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _require_managed_namespace(
    spark: SparkSession, namespace: str, tables: Sequence[Table]
) -> None:
    expected = {(table.name, "EXTERNAL") for table in tables}
    catalog_tables = spark.catalog.listTables(namespace)
    actual = {
        (table.name, table.tableType)
        for table in catalog_tables
        if not table.isTemporary
    }
    if (
        spark.catalog.getDatabase(namespace).description != _MANAGED_NAMESPACE_COMMENT
        or actual - expected
    ):
        raise ValueError(
            f"The namespace {namespace} has other uses; choose another for staging."
        )


def _new_namespace_location(data_dir: str) -> str:
    return quote_sql_string(f"{data_dir}/_namespace-{uuid.uuid4().hex[:8]}")
