"""A SentencePiece model as tasks use it: its vocabulary, and texts cut where no piece can cross."""

from __future__ import annotations

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from reelgrid.llm.arrays import TokenizedBlock, texts_to_buffers, buffers_to_texts

# What SentencePiece writes for a space.
MARKER = "▁"
# Appended to a model file, this message overrides three fields of its normaliser: no character map,
# no marker in front, and runs of markers kept.
_NO_NORMALISATION_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


class PieceModel:
    """Made from the bytes of a model file, which is only parsed when it is needed."""

    def __init__(self, content: bytes):
        self._content = content

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._content + _NO_NORMALISATION_SPEC
        )

    @cached_property
    def scores(self) -> dict[str, float]:
        """The pieces that can match text, with their scores."""
        model = self.processor
        return {
            model.id_to_piece(i): model.get_score(i)
            for i in range(len(model))
            if not (
                model.is_byte(i)
                or model.is_control(i)
                or model.is_unknown(i)
                or model.is_unused(i)
            )
        }

    @property
    def has_byte_fallback(self) -> bool:
        return self.processor.is_byte(self.processor.piece_to_id("<0x00>"))

    def pieces_cross_words(self) -> bool:
        """Whether some piece has a marker after another character."""
        crossing = re.compile(f"[^{MARKER}]{MARKER}")
        return any(map(crossing.search, self.scores))

    def chunks(self, texts: pa.Array, whole: bool) -> TokenizedBlock:
        """The normalised texts, cut in front of every run of markers unless they must stay ``whole``."""
        return TokenizedBlock.split(texts, lambda block: self._cut(block, whole))

    def _cut(self, texts: pa.Array, whole: bool) -> tuple[pa.Array, np.ndarray]:
        data, offsets = texts_to_buffers(
            pa.array(map(self.processor.normalize, texts.to_pylist()), pa.string())
        )
        begins = np.zeros(len(data) + 1, bool)
        if not whole:
            first, second, third = MARKER.encode()
            markers = np.flatnonzero(data[:-2] == first)
            markers = markers[
                (data[markers + 1] == second) & (data[markers + 2] == third)
            ]
            begins[markers[np.diff(markers, prepend=-4) != 3]] = True
        begins[offsets] = True
        cuts = np.flatnonzero(begins)
        return buffers_to_texts(data, cuts), np.searchsorted(cuts, offsets)

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """The piece ids of each chunk."""
        groups = (
            chunks[start : start + 20_000].to_pylist()
            for start in range(0, len(chunks), 20_000)
        )
        return pa.concat_arrays(
            [
                pa.array(
                    self._segmenter.encode(group, num_threads=1), pa.list_(pa.int32())
                )
                for group in groups
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null counts as none."""
        texts = (
            self.processor.decode(row.values.to_numpy()) if row.is_valid else ""
            for row in ids
        )
        return pa.array(texts, pa.string())
