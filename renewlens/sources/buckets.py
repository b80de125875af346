"""Parquet tables bucketed and sorted by key.

Joins on the key avoid shuffling the table, and key lookups benefit from bucket pruning. Other
readers can treat the directory as plain Parquet.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from renewlens.sources import files
from renewlens.sources.catalog import quote_sql_string

_BUCKET_MARKER_PREFIX = "_buckets-"


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed table at `path`, with its bucket count stored in the name of a marker file."""

    spark: SparkSession
    path: str
    key: Sequence[str]

    def buckets(self) -> int | None:
        """Return the bucket count, or None if the directory is missing or not bucketed."""
        markers = [
            n
            for n in files.list_names(self.spark, self.path)
            if n.startswith(_BUCKET_MARKER_PREFIX)
        ]
        return int(markers[0].removeprefix(_BUCKET_MARKER_PREFIX)) if markers else None

    def create(self, num_buckets: int | None = None) -> None:
        """Create an empty table if none exists, defaulting to one bucket per shuffle partition."""
        if self.buckets() is None:
            num_buckets = num_buckets or self.spark.conf.get(
                "spark.sql.shuffle.partitions"
            )
            files.create_marker(
                self.spark, f"{self.path}/{_BUCKET_MARKER_PREFIX}{num_buckets}"
            )

    def append(self, df: DataFrame) -> None:
        """Append `df`, writing one sorted file per bucket."""
        with self._in_catalog(df.schema) as table_name:
            df.repartition(self.buckets(), *self.key).write.insertInto(table_name)

    def read(self, schema: StructType) -> DataFrame:
        """Read the table's current contents."""
        with self._in_catalog(schema) as table_name:
            return self.spark.table(table_name)

    @contextmanager
    def _in_catalog(self, schema: StructType) -> Iterator[str]:
        """Temporarily register the table in the catalog and yield its name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping
        it deletes no files.
        """
        table_name = f"renewlens_{uuid.uuid4().hex}"
        key_sql = ", ".join(self.key)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({key_sql}) SORTED BY ({key_sql}) INTO {self.buckets()} BUCKETS"
            f" LOCATION {quote_sql_string(files.qualify_path(self.spark, self.path))}"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
