"""Count the tokens a unigram tokenizer would produce for each text, without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. A Viterbi pass stores only the
best score and its token count at each position, so no lattice or backtracking is needed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from reelgrid.llm.arrays import WordCache, in_blocks, segment_sums
from reelgrid.llm.columns import document_id, limit_arrow_batch_size, sanitized_text
from reelgrid.llm.piece_model import PieceModel

BLOCK_BYTES = 8 << 20
# Unigram tokenizers score an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the pieces in the most probable segmentation.

    Follows unigram tokenizer semantics: scores are summed left to right, and ties go to the path with the
    longest final piece. An out-of-vocabulary character may be emitted as unknown. With ``byte_fallback``
    it counts as one piece per UTF-8 byte; otherwise consecutive unknown characters count as one piece.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, text: str) -> int:
        if not self._characters.issuperset(text):
            return self._count_with_unknowns(text)
        # Entry i describes the best path ending at character i; the extra entry at index -1 is the empty path.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        # Matches with the same end position come longest first, so a strict comparison breaks ties by length.
        for end, (length, score) in self._automaton.iter(text):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
        return counts[len(text) - 1]

    def _count_with_unknowns(self, text: str) -> int:
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        matches = self._automaton.iter(text)
        match, last_unknown_pos = next(matches, None), -2
        for end, character in enumerate(text):
            while match and match[0] == end:
                length, score = match[1]
                if best_scores[end - length] + score > best_scores[end]:
                    best_scores[end], counts[end] = (
                        best_scores[end - length] + score,
                        counts[end - length] + 1,
                    )
                match = next(matches, None)
            if (
                character not in self._characters
                and best_scores[end - 1] + self._unknown_score > best_scores[end]
            ):
                increment = (
                    len(character.encode())
                    if self._byte_fallback
                    else last_unknown_pos != end - 1
                )
                best_scores[end], counts[end] = (
                    best_scores[end - 1] + self._unknown_score,
                    counts[end - 1] + increment,
                )
                last_unknown_pos = end
        return counts[len(text) - 1]


def count_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, n_tokens``, using a SentencePiece model's pieces and scores as the unigram vocabulary.

    Texts are normalized with the model's normalizer. Scores are summed in double precision per word
    (including its whitespace markers), or over the whole text if pieces can cross word boundaries. Each
    task caches counts per distinct word, and no shuffle is needed. For non-unigram models, the count is for
    the highest-scoring segmentation over the vocabulary, which may differ from the model's own.

    Every row is counted without truncation, including duplicates and null ids; other columns are ignored.
    A null or empty text has a count of 0, and empty input returns an empty result.
    """
    model_bytes = Path(model_path).read_bytes()
    model = PieceModel(model_bytes)
    keep_whole = model.pieces_cross_words()
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model_bytes, model.scores)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_model = PieceModel(model_broadcast.value[0])
        counter = PieceCounter(model_broadcast.value[1], task_model.has_byte_fallback)
        cache = WordCache(
            lambda chunks: pa.array(map(counter.count, chunks.to_pylist()), pa.int64())
        )
        for block in in_blocks(batches, BLOCK_BYTES):
            chunks = task_model.chunks(block["text"], keep_whole)
            counts = cache.lookup(chunks.distinct).to_numpy()[chunks.slots]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": segment_sums(counts, chunks.offsets),
                }
            )

    texts_df = limit_arrow_batch_size(docs).select(document_id(), sanitized_text())
    return texts_df.mapInArrow(count_partition, "doc_id bigint, n_tokens bigint")
