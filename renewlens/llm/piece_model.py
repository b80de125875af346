"""The vocabulary of a SentencePiece model."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import sentencepiece

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Covers whitespace, case, a ligature and a combining accent, so any normalisation changes it.
_NORMALIZATION_PROBE = " A  \N{LATIN SMALL LIGATURE FI}e\N{COMBINING ACUTE ACCENT}\t\n "


@dataclass(frozen=True)
class PieceModel:
    """Token ids and scores by piece, with the whitespace marker replaced by a plain space.

    `surfaces` holds the bytes that each id decodes to. Byte b has the id `first_byte_id + b`.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    first_byte_id: int

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a lossless model: one with byte fallback and no normalisation but a space prefix."""
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        first_byte_id = processor.piece_to_id("<0x00>")
        expected = f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK)
        if processor.normalize(_NORMALIZATION_PROBE) != expected or any(
            processor.piece_to_id(f"<0x{byte:02X}>") != first_byte_id + byte
            for byte in range(256)
        ):
            raise ValueError(
                f"{path} normalises text or lacks byte fallback, so it loses text."
            )

        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            processor.id_to_piece(token_id).replace(_SPACE_MARK, " "): token_id
            for token_id in range(len(processor))
            if not any(is_special(token_id) for is_special in special_checks)
        }
        surfaces = {token_id: piece.encode() for piece, token_id in ids.items()}
        surfaces |= {first_byte_id + byte: bytes([byte]) for byte in range(256)}
        return cls(
            ids,
            {piece: processor.get_score(token_id) for piece, token_id in ids.items()},
            [surfaces.get(token_id, b"") for token_id in range(len(processor))],
            first_byte_id,
        )

    def merges(self) -> dict[str, list[tuple[int, int]]]:
        """Return the (rank, byte offset) of the BPE merges that build each piece.

        Pieces that byte-pair encoding can never produce are omitted.
        """
        ranks = {
            s: rank
            for rank, s in enumerate(sorted(set(self.scores.values()), reverse=True))
        }
        merges_by_piece = {}
        for piece in self.ids:
            boundaries, piece_merges = list(range(len(piece) + 1)), []
            while candidates := [
                (ranks[self.scores[piece[start:stop]]], middle)
                for start, middle, stop in zip(
                    boundaries, boundaries[1:], boundaries[2:]
                )
                if piece[start:stop] in self.scores
            ]:
                rank, middle = min(candidates)
                boundaries.remove(middle)
                piece_merges.append((rank, len(piece[:middle].encode())))
            if len(boundaries) == 2:
                merges_by_piece[piece] = piece_merges
        return merges_by_piece

    def joined_bytes(self) -> np.ndarray:
        """Return a mask, set at 256 * a + b if byte b can follow a within a piece or character."""
        can_follow = np.zeros((256, 256), bool)
        can_follow[:, 0x80:0xC0] = True
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            can_follow[pair] = True
        return can_follow.ravel()
