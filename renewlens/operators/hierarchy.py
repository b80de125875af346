"""Resolve roots in parent-child hierarchies of any depth, with cycle detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.operators.skew import find_hot_keys, get_min_hot_key_rows, salted_join
from renewlens.session import drop_materialized, materialize


def with_roots(nodes: DataFrame, key: str, parent: Column) -> DataFrame:
    """Add each node's `root`, its `depth` from that root, and `is_circular`.

    `nodes` must be unique on `key`. A node is a root if its `parent` is null or matches no key.
    A node that is in a cycle, or leads into one, is circular and has a null root and depth.

    Uses pointer jumping: each node tracks its highest known ancestor and that ancestor's parent
    (`_ahead`). Each jump doubles the distance covered, so a chain of n edges takes about log2(n)
    iterations. Only parent nodes are iterated over; one final jump resolves all the leaves.
    """
    initial_df = materialize(
        nodes.withColumns(
            {"root": F.col(key), "depth": F.lit(0).cast("long"), "_ahead": parent}
        )
    )
    parent_keys = initial_df.select(F.col("_ahead").alias(key)).distinct()
    parents = initial_df.select(key, "root", "depth", "_ahead").join(
        parent_keys, key, "left_semi"
    )
    is_hot = find_hot_keys(_filter_unresolved(initial_df), ["_ahead"])
    resolved_df = _jump_to_ancestors(
        initial_df, _resolve_roots(parents, key), key, is_hot
    )

    has_root = F.col("_ahead").isNull()
    return resolved_df.select(
        *nodes.columns,
        F.when(has_root, F.col("root")).alias("root"),
        F.when(has_root, F.col("depth").cast("int")).alias("depth"),
        (~has_root).alias("is_circular"),
    )


def _resolve_roots(nodes: DataFrame, key: str) -> DataFrame:
    """Repeat pointer jumping until no more nodes resolve; any remaining nodes are circular.

    If an unresolved node has a root, so do all its ancestors, and the highest unresolved node on
    that path resolves in the next iteration.
    """
    nodes = materialize(nodes)
    prev_unresolved_count = None
    while True:
        unresolved_count = _filter_unresolved(nodes).count()
        if unresolved_count in (0, prev_unresolved_count):
            return nodes
        may_be_skewed = unresolved_count >= get_min_hot_key_rows(nodes.sparkSession)
        is_hot = (
            find_hot_keys(_filter_unresolved(nodes), ["_ahead"])
            if may_be_skewed
            else None
        )
        updated_df = materialize(_jump_to_ancestors(nodes, nodes, key, is_hot))
        drop_materialized(nodes)
        nodes = updated_df
        prev_unresolved_count = unresolved_count


def _jump_to_ancestors(
    nodes: DataFrame, parents: DataFrame, key: str, is_hot: Column | None
) -> DataFrame:
    """Advance each unresolved node to the highest known ancestor of its `_ahead` node."""
    parent_states = parents.select(
        F.col(key).alias("_ahead"), F.struct("root", "depth", "_ahead").alias("_step")
    )
    updated_df = salted_join(
        is_hot, _filter_unresolved(nodes), parent_states, "_ahead", "left"
    ).withColumns(
        {
            "root": F.coalesce("_step.root", "root"),
            "depth": F.col("depth") + F.coalesce(F.col("_step.depth") + 1, F.lit(0)),
            "_ahead": F.col("_step._ahead"),
        }
    )
    return nodes.filter(F.col("_ahead").isNull()).unionByName(updated_df.drop("_step"))


def _filter_unresolved(nodes: DataFrame) -> DataFrame:
    return nodes.filter(F.col("_ahead").isNotNull())
