"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the signatures after rotating them by a different offset. Nodes that match on the
first `min_depth` values share an LSH bucket (`region`). Within a region, a node's candidates are
the nodes with which it has the longest common prefix. The prefix is extended until at most
`leaf_size` nodes share it, so the depth adapts to the region's density.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.arrays import flatten_bytes, rebatch_by_key
from renewlens.llm.frames import materialize_and_clean_shuffle, stored_step
from renewlens.llm.shingles import SIGNATURE_TYPE

# Maximum probability of rejecting a pair at the threshold because too few signature values match.
_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest for finding similar signatures.

    A pair with similarity s shares no region with probability (1 - s^min_depth)^trees. With the
    defaults, this is 3e-6 at s = 0.8 and 2e-8 at s = 0.85. Regions with more than `block_rows` nodes
    are split into blocks that are sorted separately.
    """

    trees: int = 24
    min_depth: int = 4
    leaf_size: int = 8
    block_rows: int = 512
    seed: int = 0

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.trees * self.min_depth

    @stored_step
    def regions(self, nodes: DataFrame) -> DataFrame:
        """Return the `region` and its size (`members`) per `node` and `tree`, except singletons."""
        prefix_bytes = self.min_depth * SIGNATURE_TYPE.itemsize
        prefix = F.substring(
            "signature", F.col("tree") * prefix_bytes + 1, prefix_bytes
        )
        assignments = nodes.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(self.trees - 1)))
        )
        assignments = assignments.select(
            "node", "tree", F.xxhash64("tree", prefix).alias("region")
        )
        region_sizes = assignments.groupBy("region").agg(F.count("*").alias("members"))
        return assignments.join(
            materialize_and_clean_shuffle(region_sizes.filter(F.col("members") > 1)),
            "region",
        )

    def crowded(self, regions: DataFrame) -> DataFrame:
        """Return nodes in regions larger than `leaf_size`, where not every pair is a candidate."""
        return (
            regions.filter(F.col("members") > self.leaf_size).select("node").distinct()
        )

    def candidates(
        self, nodes: DataFrame, regions: DataFrame, threshold: float
    ) -> DataFrame:
        """Return candidate pairs `a` < `b` with enough signature `agreement` for `threshold`."""
        offset = F.col("tree") * self.min_depth * SIGNATURE_TYPE.itemsize
        rotated_signature = F.concat(
            F.substr("signature", offset + 1), F.substring("signature", 1, offset)
        )
        num_blocks = F.ceil(F.col("members") / max(self.block_rows, self.leaf_size))
        block_id = F.xxhash64(
            "tree", "region", F.pmod(F.xxhash64("tree", "node"), num_blocks)
        )
        generate_pairs = partial(
            _generate_candidate_pairs,
            leaf_size=self.leaf_size,
            least_agreement=self._least_agreement(threshold),
        )
        return (
            regions.join(nodes, "node")
            .select(block_id.alias("block"), "node", rotated_signature.alias("label"))
            .repartition("block")
            .sortWithinPartitions("block", "label", "node")
            .mapInArrow(generate_pairs, "a long, b long, agreement long")
            .distinct()
        )

    def _least_agreement(self, threshold: float) -> int:
        n, p = self.hashes, threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= _FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], leaf_size: int, least_agreement: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "block"):
        node_ids = batch["node"].to_numpy()
        block_ids = batch["block"].to_numpy()
        signatures = (
            flatten_bytes(batch["label"])[0]
            .view(SIGNATURE_TYPE)
            .reshape(len(batch), -1)
        )
        prefix_lengths = np.logical_and.accumulate(
            signatures[1:] == signatures[:-1], axis=1
        ).sum(axis=1)
        prefix_lengths[block_ids[1:] != block_ids[:-1]] = -1
        leaf_ids = assign_leaf_ids(prefix_lengths, leaf_size)
        for offset in range(1, max(leaf_size, 2)):
            # Also pair adjacent nodes across leaves, so nodes in singleton leaves are compared.
            group_ids = block_ids if offset == 1 else leaf_ids
            left_idx = np.flatnonzero(group_ids[offset:] == group_ids[:-offset])
            agreement = (signatures[left_idx] == signatures[left_idx + offset]).sum(
                axis=1
            )
            a, b = np.sort([node_ids[left_idx], node_ids[left_idx + offset]], axis=0)
            pairs = pa.record_batch({"a": a, "b": b, "agreement": agreement})
            yield pairs.filter(agreement >= least_agreement)


def assign_leaf_ids(prefix_lengths: np.ndarray, leaf_size: int) -> np.ndarray:
    """Assign leaf IDs to sorted signatures, given the common prefix length of each adjacent pair.

    Adjacent signatures go to different leaves if more than `leaf_size` signatures share their
    common prefix.
    """
    padded = np.pad(prefix_lengths, leaf_size, constant_values=-1)
    window_prefix_lengths = sliding_window_view(padded, leaf_size).min(axis=1)
    split_depths = sliding_window_view(window_prefix_lengths, leaf_size).max(axis=1)[
        1:-1
    ]
    return np.cumsum(np.append(False, prefix_lengths <= split_depths))
