"""Read declared tables from a data folder in batch or streaming mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from renewlens.sources import files
from renewlens.sources.schemas import Table


class SchemaMismatch(ValueError):
    """Raised when a stored table does not match its declared schema."""


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read if table.schema is None else spark.read.schema(table.schema)
    return reader.parquet(table.path_in(data_dir))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream."""
    path = stream_path(spark, table.path_in(data_dir))
    return stream_reader(spark, files_per_batch).schema(table.schema).parquet(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """Adapt `path` for a streaming file source, which accepts a single file only as a glob."""
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}{{{name}}}" if files.is_file(spark, path) else path


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a stream reader limited to `files_per_batch` new files per trigger, if set."""
    # By default, Spark ignores files that are a week or more older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def validate_columns(spark: SparkSession, data_dir: str, table: Table) -> None:
    """Raise if a declared column has the wrong type or is missing (it would read as all null)."""
    actual = set(spark.read.parquet(table.path_in(data_dir)).dtypes)
    expected = {(field.name, field.dataType.simpleString()) for field in table.schema}
    if expected - actual:
        raise SchemaMismatch(
            f"{table.name} lacks {sorted(expected - actual)} and has {sorted(actual - expected)}"
        )
