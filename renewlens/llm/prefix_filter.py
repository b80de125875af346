"""Generate all candidate pairs for a Jaccard threshold without cross-joining whole groups.

With shingles sorted by ascending frequency, similar sets share a shingle in their prefixes. Sets
that share only a frequent passage are never paired, since their rare shingles are unique to them.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens.llm.components import normalize_edges, with_root
from renewlens.llm.frames import materialize_and_clean_shuffle


class PrefixFilter:
    """An inverted index of the rarest shared shingles, built from rows of `node` and `shingles`.

    In each entry, `left` counts the node's remaining shingles, including this one. If this is the
    first shingle it shares with another node, `left` is an upper bound on their overlap.
    """

    def __init__(self, shingle_sets: DataFrame, threshold: Fraction):
        self.threshold = threshold
        size = F.size("shingles").cast("long").alias("size")
        shingles = shingle_sets.select(
            "node", size, F.explode("shingles").alias("shingle")
        )
        shared_shingles = materialize_and_clean_shuffle(
            shingles.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("count"), "shingle"
        )
        self.entries = materialize_and_clean_shuffle(
            shingles.join(shared_shingles, "shingle")
            .withColumn("left", F.row_number().over(frequency_window).cast("long"))
            .filter(self._suffices(F.col("left"), F.col("size"), F.col("left")))
            .drop("count")
        )

    def likeliest_pairs(self) -> DataFrame:
        """Pair each node with the representative node of its rarest shingle that has one.

        In a cluster of edited copies the representative is the original, so these pairs connect
        most of the cluster.
        """
        representative = F.max(
            F.struct("other_left", -F.col("other_size"), "other_size", "b")
        )
        hubs = (
            self._as_smaller(self.entries)
            .groupBy("shingle")
            .agg(representative.alias("hub"))
        )
        candidates = self._meet(
            self.entries,
            materialize_and_clean_shuffle(hubs.select("shingle", "hub.*")),
            ["shingle"],
        )
        by_node = candidates.filter(F.col("node") != F.col("b")).groupBy(
            F.col("node").alias("a")
        )
        return by_node.agg(F.max_by("b", "left").alias("b"))

    def pairs_across(self, roots: DataFrame) -> DataFrame:
        """Return all cross-component pairs that may meet the threshold.

        Nodes are first joined to per-component aggregates, so no intra-component pairs are created.
        """
        entries = materialize_and_clean_shuffle(
            with_root(self.entries, roots, "node", "root")
        )
        smaller_entries = self._as_smaller(entries, F.col("root").alias("other_root"))
        component_bounds = smaller_entries.groupBy("shingle", "other_root").agg(
            F.max("other_left").alias("other_left"),
            F.min("other_size").alias("other_size"),
        )
        cross_matches = self._meet(
            entries, materialize_and_clean_shuffle(component_bounds), ["shingle"]
        ).filter("root != other_root")
        cross_matches = cross_matches.drop("other_left", "other_size")
        pairs = self._meet(cross_matches, smaller_entries, ["shingle", "other_root"])
        return normalize_edges(pairs.withColumnRenamed("node", "a"))

    def _as_smaller(self, entries: DataFrame, *extra_cols: Column) -> DataFrame:
        """Select the entries that can be a node's first match with a set at least as large."""
        return entries.filter(
            self._suffices(F.col("left"), F.col("size"), F.col("size"))
        ).select(
            "shingle",
            F.col("node").alias("b"),
            F.col("left").alias("other_left"),
            F.col("size").alias("other_size"),
            *extra_cols,
        )

    def _meet(
        self, entries: DataFrame, smaller_entries: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        max_overlap = F.least("left", "other_left")
        is_candidate = self._suffices(max_overlap, F.col("size"), F.col("other_size"))
        return entries.join(smaller_entries, join_keys).filter(is_candidate)

    def _suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return meets_jaccard_threshold(self.threshold, overlap, size, other_size)


def meets_jaccard_threshold(
    threshold: Fraction, overlap: Column, size: Column, other_size: Column
) -> Column:
    """Check whether Jaccard similarity is at least `threshold`, using exact integer arithmetic."""
    union_size = size.cast("long") + other_size - overlap
    return (
        overlap.cast("long") * threshold.denominator >= union_size * threshold.numerator
    )
