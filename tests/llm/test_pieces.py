"""Tests for SentencePiece token ids and unigram token counts against the reference tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from reelgrid.llm import jobs, piece_encoding
from reelgrid.llm.piece_counts import PieceCounter, count_pieces
from reelgrid.llm.piece_model import PieceModel
from reelgrid.llm.settings import SENTENCEPIECE_MODEL_FILE, get_tokenizer_path
from tests.llm.support import (
    documents,
    collect_input_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_data_dir, get_executed_plan


@pytest.fixture(scope="module")
def model_path():
    return get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


def _write_unigram_model(path: Path, scores: dict[str, float]) -> str:
    """Write a synthetic unigram model in SentencePiece's protobuf format, with default normalisation options."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(text, score, 1) for text, score in scores.items()
    )
    path.write_bytes(
        pieces
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )
    return str(path)


def _make_unigram_tokenizer(scores: dict[str, float], byte_fallback: bool) -> Tokenizer:
    fallback_pieces = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * byte_fallback)),
    ]
    return Tokenizer(
        models.Unigram(
            [*((piece, 0.0) for piece in fallback_pieces), *scores.items()],
            0,
            byte_fallback,
        )
    )


def test_encode_and_decode_match_sentencepiece_on_edge_cases(
    spark, model_path, small_blocks
):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    rows = make_edge_case_rows()
    expected = [
        (i, ids, tokenizer.decode(ids))
        for i, text in rows
        for ids in [tokenizer.encode(text or "")]
    ]
    encoded = piece_encoding.encode(documents(spark, rows), model_path)
    assert_rows_equal(piece_encoding.decode(encoded, model_path), expected)


def test_segments_each_distinct_chunk_once_without_shuffling_blocks(
    spark, model_path, monkeypatch
):
    segmented_count = spark.sparkContext.accumulator(0)
    original_segment = PieceModel.segment

    def count_and_segment(self, chunks):
        segmented_count.add(len(chunks))
        return original_segment(self, chunks)

    monkeypatch.setattr(PieceModel, "segment", count_and_segment)
    rows = [(i, generate_text(i % 5, 300)) for i in range(40)]
    plan = get_executed_plan(
        piece_encoding.encode(documents(spark, rows, pieces=4), model_path)
    )
    assert segmented_count.value == len(
        {word for _, text in rows for word in text.split()}
    )
    assert plan.partition("== Initial Plan ==")[0].count(
        "Exchange hashpartitioning"
    ) == len(["out", "back"])


@pytest.mark.parametrize(
    "crossing", [{}, {"a▁b": -1.0}], ids=["within_words", "across_words"]
)
def test_unigram_ids_and_counts_match_sentencepiece(spark, tmp_path, crossing):
    scores = {
        "▁": -1,
        "a": -1,
        "b": -1,
        "ab": -2,
        "ba": -2,
        "▁a": -2,
        "aba": -3,
        "bb": -3,
    } | crossing
    path = _write_unigram_model(tmp_path / "made_up.model", scores)
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices("aaabbb  ?", k=i % 30))) for i in range(300)]
    expected = [
        (i, SentencePieceProcessor(model_file=path).encode(text)) for i, text in rows
    ]
    assert_rows_equal(piece_encoding.encode(documents(spark, rows), path), expected)
    assert_rows_equal(
        count_pieces(documents(spark, rows), path),
        [(i, len(ids)) for i, ids in expected],
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_tokenizers_library_on_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(1)
    for _ in range(150):
        # Scores proportional to piece length make most segmentations tie.
        pieces = ["".join(rng.choices("abcé", k=rng.randint(1, 4))) for _ in range(25)]
        scores = {piece: -float(len(piece) + (rng.random() < 0.2)) for piece in pieces}
        counter = PieceCounter(scores, byte_fallback)
        tokenizer = _make_unigram_tokenizer(scores, byte_fallback)
        for text in ("".join(rng.choices("aabbcé梦", k=size)) for size in range(25)):
            assert counter.count(text) == len(tokenizer.encode(text).ids), (
                scores,
                text,
            )


def test_counts_match_unigram_tokenizer_on_edge_case_and_provided_texts(
    spark, model_path
):
    model = PieceModel(Path(model_path).read_bytes())
    tokenizer = _make_unigram_tokenizer(model.scores, byte_fallback=True)
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex("▁+[^▁]*"), "isolated")

    def get_expected_counts(rows) -> list[tuple]:
        return [
            (i, len(tokenizer.encode(model.processor.normalize(text or "")).ids))
            for i, text in rows
        ]

    assert_rows_equal(
        count_pieces(documents(spark, make_edge_case_rows()), model_path),
        get_expected_counts(make_edge_case_rows()),
    )
    assert_rows_equal(
        jobs.unigram_token_counts(spark, get_data_dir("sf0.01")),
        get_expected_counts(collect_input_rows()),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no_rows", "no_words"]
)
def test_handles_tables_without_text(spark, model_path, rows):
    docs = documents(spark, rows)
    assert_rows_equal(
        piece_encoding.encode(docs, model_path, with_decoded=True),
        [(i, [], "") for i, _ in rows],
    )
    assert_rows_equal(count_pieces(docs, model_path), [(i, 0) for i, _ in rows])


def test_null_ids_decode_to_empty_string(spark, model_path):
    encoded = spark.createDataFrame([(None, "stale")], "ids array<int>, decoded string")
    assert_rows_equal(piece_encoding.decode(encoded, model_path), [(None, "")])


def test_round_trip_job_digests_match_sentencepiece(spark, model_path):
    def compute_digests(ids: list[int]) -> list[str]:
        return [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), tokenizer.decode(ids))
        ]

    tokenizer = SentencePieceProcessor(model_file=model_path)
    expected = [
        (i, len(ids), *compute_digests(ids))
        for i, text in collect_input_rows()
        for ids in [tokenizer.encode(text)]
    ]
    assert_rows_equal(jobs.piece_round_trip(spark, get_data_dir("sf0.01")), expected)
