"""Key-value lookups optimised for small tables, with a join fallback for larger ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.functions.labels import first_match
from renewlens.operators.skew import join_many_to_one, salted_join

MAX_INLINE_ENTRIES = 64

# Hot keys can't be detected on a stream, so every key is salted into this many buckets.
_STREAM_SALTS = 64


class Lookup:
    """A lookup table with one value per non-null key.

    Lookup keys such as price band have low cardinality, so shuffling on them would be badly
    skewed. Up to `max_inline_entries` entries are therefore inlined in the plan as an expression,
    which avoids a join. Larger tables are joined, with hot keys salted.
    """

    def __init__(
        self,
        entries: DataFrame,
        key: str,
        value: str,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self.key = key
        self.value = value
        self.entries = entries.select(key, value).filter(F.col(key).isNotNull())
        head = self.entries.take(max_inline_entries + 1)
        self._inline = dict(head) if len(head) <= max_inline_entries else None

    def attach(self, df: DataFrame, output_col: str, found_col: str) -> DataFrame:
        """Add the lookup value as `output_col` and a flag for matched keys as `found_col`."""
        if self._inline is not None:
            key = F.col(self.key)
            cases = [
                (key == entry_key, value) for entry_key, value in self._inline.items()
            ]
            lookup_value = first_match(cases).cast(
                self.entries.schema[self.value].dataType
            )
            is_found = key.isNotNull() & key.isin(list(self._inline))
            return df.withColumns({output_col: lookup_value, found_col: is_found})

        lookup_df = self.entries.toDF(self.key, output_col).withColumn(
            found_col, F.lit(True)
        )
        if df.isStreaming:
            joined_df = salted_join(
                F.lit(True), df, lookup_df, self.key, "left", _STREAM_SALTS
            )
        else:
            joined_df = join_many_to_one(df, lookup_df, self.key, "left")
        return joined_df.select(
            *df.columns, output_col, F.col(found_col).isNotNull().alias(found_col)
        )

    def fill(self, df: DataFrame, only_null: bool = False) -> DataFrame:
        """Overwrite the value column of matched rows, even when the lookup value is null.

        Unmatched rows are unchanged. If `only_null` is set, only null values are overwritten.
        """
        current_value = F.col(self.value)
        should_replace = (
            F.col("_found") & current_value.isNull() if only_null else F.col("_found")
        )
        return (
            self.attach(df, "_value", "_found")
            .withColumn(
                self.value,
                F.when(should_replace, F.col("_value")).otherwise(current_value),
            )
            .drop("_value", "_found")
        )
