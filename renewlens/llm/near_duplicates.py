"""Group near-duplicate documents with an LSH forest of MinHash signatures.

Documents with identical shingle sets are deduplicated into one node, so copies add no further cost.
The forest generates candidate pairs, and every edge is verified against the full sets. To minimise
comparisons, each node is first compared only with its best candidates. A second pass verifies only
the candidates that are not yet connected. In dense regions, where the forest omits pairs, an exact
prefix filter supplies the missing candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.components import (
    normalize_edges,
    connected_components,
    merge_roots,
    with_root,
)
from renewlens.llm.forest import LSHForest
from renewlens.llm.frames import (
    materialize_and_clean_shuffle,
    stored_step,
    text_hash,
    with_document,
)
from renewlens.llm.prefix_filter import PrefixFilter, meets_jaccard_threshold
from renewlens.llm.shingles import shingle_set, minhash_sketch
from renewlens.operators.dedup import dedup_by_order
from renewlens.operators.skew import join_many_to_one


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash` for every row.

    Documents share an edge if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the smallest id in a connected component, and the document with that id is
    marked `kept`. Documents with null text or no words have no edges. Duplicate rows get the same
    result. `component_id` is null only if all ids in the component are null. Empty input returns
    no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive."
        )
    sketch_col = minhash_sketch(
        "text", shingle_words, forest.hashes, forest.seed
    ).alias("sketch")
    sketches = materialize_and_clean_shuffle(
        docs.select("doc_id", text_hash(), sketch_col).select(
            "doc_id",
            "text_hash",
            "sketch.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    id_order = [F.asc_nulls_last("doc_id"), F.col("node")]
    nodes = materialize_and_clean_shuffle(
        dedup_by_order(sketches.filter(F.col("size") > 0), ["fingerprint"], id_order)
    )
    roots = _link(
        docs, nodes, forest, shingle_words, Fraction(threshold).limit_denominator(10**6)
    )

    components = _name_components(nodes, roots)
    component_id = F.coalesce("component_id", "doc_id")
    return join_many_to_one(
        sketches.drop("signature"), components, "fingerprint", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        F.equal_null("doc_id", component_id).alias("kept"),
        "text_hash",
    )


@stored_step
def _name_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each `fingerprint` to its `component_id`, salting very large components to avoid skew."""
    members = with_root(
        nodes.select("fingerprint", "node", "doc_id"), roots, "node", "root"
    )
    members = materialize_and_clean_shuffle(members.drop("node"))
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_many_to_one(members, component_ids, "root").select(
        "fingerprint", "component_id"
    )


@stored_step
def _link(
    docs: DataFrame,
    nodes: DataFrame,
    forest: LSHForest,
    shingle_words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the `root` of each `node` connected, directly or transitively, to a lower node id."""
    regions = forest.regions(nodes)
    candidates = materialize_and_clean_shuffle(
        forest.candidates(nodes, regions, float(threshold))
    )
    dense_nodes = forest.crowded(regions)

    candidate_nodes = candidates.select(
        F.explode(F.array("a", "b")).alias("node")
    ).union(dense_nodes)
    doc_keys = nodes.select("node", "doc_id", "text_hash").join(
        candidate_nodes, "node", "left_semi"
    )
    shingles = shingle_set("document.text", shingle_words).alias("shingles")
    shingle_sets = materialize_and_clean_shuffle(
        with_document(doc_keys, docs.select("doc_id", "text")).select("node", shingles)
    )
    prefix_filter = PrefixFilter(
        shingle_sets.join(dense_nodes, "node", "left_semi"), threshold
    )

    best_match = F.max_by("a", F.struct("agreement", -F.col("a"))).alias("a")
    best_pairs = (
        candidates.groupBy("b")
        .agg(best_match)
        .unionByName(prefix_filter.likeliest_pairs())
    )
    roots = connected_components(
        _verify_candidate_pairs(normalize_edges(best_pairs), shingle_sets, threshold)
    )

    all_pairs = normalize_edges(
        candidates.select("a", "b").union(prefix_filter.pairs_across(roots))
    )
    pairs_with_roots = with_root(
        with_root(all_pairs, roots, "a", "root_a"), roots, "b", "root_b"
    )
    cross_edges = _verify_candidate_pairs(
        materialize_and_clean_shuffle(pairs_with_roots.filter("root_a != root_b")),
        shingle_sets,
        threshold,
    )
    root_updates = connected_components(
        cross_edges.select("root_a", "root_b").toDF("a", "b")
    )
    return materialize_and_clean_shuffle(merge_roots(roots, root_updates))


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs_with_sets = pairs.join(shingle_sets.toDF("a", "set_a"), "a").join(
        shingle_sets.toDF("b", "set_b"), "b"
    )
    overlap = F.size(F.array_intersect("set_a", "set_b"))
    is_similar = meets_jaccard_threshold(
        threshold, overlap, F.size("set_a"), F.size("set_b")
    )
    return pairs_with_sets.filter(is_similar).select(*pairs.columns)
