"""Exact deduplication against a persistent text digest index, using only DataFrame operations."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from renewlens.llm.frames import materialize_and_clean_shuffle, text_hash
from renewlens.operators.skew import join_many_to_one
from renewlens.sources.buckets import BucketedTable

_WHITESPACE = " \t\n\v\f\r"


def text_digest(text: Column) -> Column:
    """Compute the SHA-256 of the text with ASCII whitespace removed. Null is treated as empty."""
    normalized = reduce(F.replace, map(F.lit, _WHITESPACE), F.coalesce(text, F.lit("")))
    return F.unhex(F.sha2(normalized, 256))


class DigestIndex:
    """An index mapping each ingested text's `digest` to the `keep_id` of its canonical document.

    Stored as a Parquet table at `path`, bucketed and sorted by digest so that a batch can be merged
    without shuffling the index. `buckets` only applies at creation; later sessions read the bucket
    count from the table directory. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.folder = BucketedTable(spark, str(path), ["digest"])
        self.folder.create(buckets)

    def read(self) -> DataFrame:
        """Read the current index entries."""
        return self.folder.read(StructType.fromDDL("digest binary, keep_id long"))

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` is not in the index."""
        return digests.join(self.read().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Append a batch's new digests to the index and return a deduplication decision per row.

        Returns `doc_id`, `keep_id`, `group_size` (rows in this batch with the same digest), `kept`,
        `text_sha256` and `text_hash`. The first document indexed for a digest remains canonical.
        Within a batch, the document with the most code points is chosen, with ties broken by the
        smallest ID, nulls last. Only one copy of a duplicate row is kept. Null and blank texts
        share one digest. An empty batch adds no entries.

        Idempotent: replaying a batch, even after a partial append, returns the same decisions.
        """
        hashed_docs = materialize_and_clean_shuffle(
            docs.select(
                F.col("doc_id").cast("long"),
                text_hash(),
                text_digest(F.col("text")).alias("digest"),
                F.coalesce(F.length("text"), F.lit(0)).alias("length"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        canonical_row = F.min(
            F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id", "text_hash", "row")
        )
        groups = materialize_and_clean_shuffle(
            hashed_docs.groupBy("digest").agg(
                canonical_row.alias("best"), F.count("*").alias("group_size")
            )
        )
        candidate_entries = groups.select(
            "digest", F.col("best.doc_id").alias("keep_id")
        )
        self.folder.append(self.unseen(candidate_entries))

        entries = materialize_and_clean_shuffle(
            groups.join(self.read().hint("merge"), "digest")
        )
        is_kept = (F.col("row") == F.col("best.row")) & F.equal_null(
            "doc_id", "keep_id"
        )
        return join_many_to_one(hashed_docs, entries, "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )
