"""Segment words into subword pieces using a lattice built with DataFrame operations.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches
form the edges of the word's lattice, and a higher-order `aggregate` runs the Viterbi algorithm over
them. Single-character transitions are always valid, so they need no explicit edges. The output
column `joints` lists merge positions: byte offsets where adjacent characters share a piece.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.llm.frames import materialize_and_clean_shuffle
from renewlens.llm.piece_model import PieceModel

_POSITION_BITS = 32


class _BpePaths:
    """Byte-pair encoding (BPE) paths, represented as sorted lists of (rank, position) merges.

    BPE always applies the lowest-ranked available merge, so its path is the lexicographically
    smallest. Adding the same merges to two paths preserves their order, which is all that Viterbi
    requires. This assumes no piece ranks ahead of its own parts, which training guarantees.
    """

    def table(self, model: PieceModel) -> dict[str, list]:
        merges = {piece: steps for piece, steps in model.merges().items() if steps}
        packed_merges = [
            [rank << _POSITION_BITS | position for rank, position in steps]
            for steps in merges.values()
        ]
        return {"piece": list(merges), "joints": packed_merges}

    def empty(self) -> Column:
        # A trailing sentinel larger than any merge makes a path with an extra merge sort first.
        return F.lit([2**63 - 1])

    def extend(self, path: Column, edge: Column) -> Column:
        return F.sort_array(F.concat(path, _absolute_merge_positions(edge)))

    def joints(self, path: Column) -> Column:
        merges = F.slice(path, 1, F.size(path) - 1)
        return F.transform(
            merges, lambda merge: merge.bitwiseAND(2**_POSITION_BITS - 1)
        )


class _UnigramPaths:
    """Unigram paths, whose cost is their total character score minus their total piece score."""

    def table(self, model: PieceModel) -> dict[str, list]:
        # SentencePiece's score for an out-of-vocabulary character.
        unknown_score = min(model.scores.values()) - 10
        pieces = [piece for piece in model.scores if len(piece) > 1]
        char_score_sums = [
            sum(model.scores.get(char, unknown_score) for char in piece)
            for piece in pieces
        ]
        return {
            "piece": pieces,
            "joints": [
                [len(piece[:n].encode()) for n in range(1, len(piece))]
                for piece in pieces
            ],
            "cost": [
                score - model.scores[piece]
                for piece, score in zip(pieces, char_score_sums)
            ],
        }

    def empty(self) -> Column:
        return F.struct(
            F.lit(0.0).alias("cost"), F.array().cast("array<long>").alias("joints")
        )

    def extend(self, path: Column, edge: Column) -> Column:
        merge_positions = F.concat(path["joints"], _absolute_merge_positions(edge))
        return F.struct(
            (path["cost"] + edge["cost"]).alias("cost"), merge_positions.alias("joints")
        )

    def joints(self, path: Column) -> Column:
        return path["joints"]


_PATHS_BY_MODEL_TYPE = {"bpe": _BpePaths, "unigram": _UnigramPaths}


class Lattice:
    """A segmenter for a `bpe` or `unigram` model. The vocabulary size bounds its piece table."""

    def __init__(self, spark: SparkSession, model: PieceModel, kind: str):
        if kind not in _PATHS_BY_MODEL_TYPE:
            raise ValueError(
                f"kind must be one of {list(_PATHS_BY_MODEL_TYPE)}, not {kind}."
            )
        self._paths = _PATHS_BY_MODEL_TYPE[kind]()
        table = self._paths.table(model)
        table["piece"] = [piece.encode() for piece in table["piece"]]
        self._longest = max(map(len, table["piece"]))
        self._pieces = materialize_and_clean_shuffle(
            spark.createDataFrame(pa.table(table)).coalesce(1)
        )

    def segment(self, words: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the merge positions (`joints`) for each non-empty, binary `word`.

        `keys` must uniquely identify a row. If `words` is already partitioned by a subset of the
        keys, the edges are not shuffled.
        """
        start, stop = F.col("start"), F.col("stop")
        starts = F.sequence(
            *(F.greatest(stop - length, F.lit(0)) for length in (self._longest, 2))
        )
        # The row for a word's first byte is not an edge; it passes the other columns through.
        is_passthrough = stop == 1
        edges = (
            words.withColumn("stop", F.explode(F.sequence(F.lit(1), F.length("word"))))
            .withColumn("start", F.explode(starts))
            .withColumn("piece", F.substring("word", start + 1, stop - start))
            .join(F.broadcast(self._pieces), "piece", "left")
            .filter(is_passthrough | F.isnotnull("joints"))
        )
        edge = F.struct(stop, start, *self._pieces.drop("piece").columns)
        grouped = edges.select(
            *keys,
            F.when(is_passthrough, F.struct(*words.drop(*keys).columns)).alias(
                "others"
            ),
            F.when(~is_passthrough, edge).alias("edge"),
        ).groupBy(*keys)
        return grouped.agg(
            F.first("others", ignorenulls=True).alias("others"),
            self._viterbi(F.sort_array(F.collect_list("edge"))).alias("joints"),
        ).select(*keys, "others.*", "joints")

    def _viterbi(self, edges: Column) -> Column:
        """Run Viterbi decoding over edges sorted by end position.

        In the state, `settled` holds the best path to each position before the latest end position.
        `best` holds the best path so far to that end position, and single-character transitions
        extend it to any later position.
        """

        def relax_edge(state: Column, edge: Column) -> Column:
            finalized_paths = state["settled"]
            best_path = state["best"]
            num_new_positions = edge["stop"] - F.size(finalized_paths)
            padded_paths = F.when(
                num_new_positions > 0,
                F.concat(finalized_paths, F.array_repeat(best_path, num_new_positions)),
            )
            candidate_path = self._paths.extend(
                F.coalesce(F.get(finalized_paths, edge["start"]), best_path), edge
            )
            return _state(
                padded_paths.otherwise(finalized_paths),
                F.least(best_path, candidate_path),
            )

        empty_path = self._paths.empty()
        return F.aggregate(
            edges,
            _state(F.array(empty_path), empty_path),
            relax_edge,
            lambda state: self._paths.joints(state["best"]),
        )


def _state(finalized_paths: Column, best_path: Column) -> Column:
    return F.struct(finalized_paths.alias("settled"), best_path.alias("best"))


def _absolute_merge_positions(edge: Column) -> Column:
    return F.transform(edge["joints"], lambda position: position + edge["start"])
