"""Tests for wavelet matrices against NumPy arrays, and for token shards against the tokenizers library."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from tokenizers import Tokenizer

from reelgrid.llm import jobs, token_shards
from reelgrid.llm.arrays import WordCache
from reelgrid.llm.settings import EOS_TOKEN_ID, WORD_TOKENIZER_FILE, get_tokenizer_path
from reelgrid.llm.token_ids import BlockEncoder
from reelgrid.llm.token_shards import TokenShards, write_token_shards
from reelgrid.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    documents,
    collect_input_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_data_dir


def _reference_encode(rows, tokenizer_file: str = WORD_TOKENIZER_FILE) -> list[tuple]:
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        (
            doc_id,
            [
                *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
                EOS_TOKEN_ID,
            ],
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("size", [1, 63, 64, 512, 513, 5000])
@pytest.mark.parametrize("alphabet", [1, 2, 5, 300, 70_000])
def test_wavelet_access_rank_and_select_match_numpy(size, alphabet):
    symbols = (
        np.random.default_rng(size)
        .integers(alphabet, size=size)
        .astype(np.min_scalar_type(alphabet))
    )
    matrix = WaveletMatrix.build(symbols)
    assert np.array_equal(matrix.to_array(), symbols)
    assert np.array_equal(matrix.access(np.arange(size)), symbols)
    for symbol in {0, *symbols[:3].tolist()}:
        positions = np.flatnonzero(symbols == symbol)
        assert np.array_equal(
            matrix.rank(symbol, np.arange(size + 1)),
            np.cumsum([0, *(symbols == symbol)]),
        )
        assert np.array_equal(
            matrix.select(symbol, np.arange(len(positions))), positions
        )


def test_word_cache_computes_only_new_words_until_full():
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.append(words.to_pylist())
        return pc.utf8_length(words)

    cache = WordCache(compute_lengths, capacity=2)
    for words in (["a", "bb"], ["bb"], ["ccc", "a"], ["a"]):
        assert cache.lookup(pa.array(words)).to_pylist() == list(map(len, words))
    assert cache_misses == [["a", "bb"], [], ["ccc"], ["a"]]


def test_block_encoder_matches_reference_on_unicode_and_punctuation():
    rng = random.Random(0)
    characters = [chr(code_point) for code_point in range(0x560)]
    letters = [character for character in characters if character.isalpha()]

    def generate_word() -> str:
        suffix = rng.choices(
            rng.choice([characters, "-.,;:!?)#'s<"]), k=rng.randint(0, 2)
        )
        return "".join(rng.choices(letters, k=rng.randint(1, 4)) + suffix)

    texts = [" ".join(generate_word() for _ in range(20)) for _ in range(500)]
    encoder = BlockEncoder(
        Path(get_tokenizer_path(WORD_TOKENIZER_FILE)).read_text(encoding="utf-8")
    )
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        ids[:-1] for _, ids in _reference_encode(enumerate(texts))
    ]


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_shards_support_read_count_and_search(spark, tmp_path, monkeypatch, tokenizer):
    monkeypatch.setattr(token_shards, "SHARD_BYTES", 1000)
    rows = make_edge_case_rows([generate_text(i, 100) for i in range(30)])
    output_dir = str(tmp_path / "tokens")
    write_token_shards(
        documents(spark, rows[::-1]),
        output_dir,
        get_tokenizer_path(tokenizer),
        EOS_TOKEN_ID,
    )
    assert len(list(tmp_path.glob("tokens/shards/*.parquet"))) > 12

    shards = TokenShards(spark, output_dir)
    stored_rows = shards.documents().orderBy("start").collect()
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in stored_rows],
        _reference_encode(rows, tokenizer),
    )
    assert [row.doc_id for row in stored_rows] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert [*(row.start for row in stored_rows), shards.size] == [
        0,
        *accumulate(len(row.ids) for row in stored_rows),
    ]

    stream = [
        (token, row.doc_id, offset)
        for row in stored_rows
        for offset, token in enumerate(row.ids)
    ]
    counts = Counter(token for token, _, _ in stream)
    [(top_token, _)] = counts.most_common(1)
    assert_rows_equal(
        shards.counts([top_token, EOS_TOKEN_ID, 10**6]),
        [(top_token, counts[top_token]), (EOS_TOKEN_ID, counts[EOS_TOKEN_ID])],
    )
    assert_rows_equal(
        shards.occurrences(top_token),
        [
            (i, *location)
            for i, (token, *location) in enumerate(stream)
            if token == top_token
        ],
    )
    assert_rows_equal(shards.span(7, 900), [(i, stream[i][0]) for i in range(7, 900)])


def test_empty_input_writes_no_shards_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    args = (
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    shards = write_token_shards(*args)
    assert shards.size == 0 and shards.documents().collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(*args)


def test_job_offsets_and_checksums_match_reference(spark):
    encoded = sorted(_reference_encode(collect_input_rows()))
    start_offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, start_offsets)
    ]
    assert_rows_equal(
        jobs.wavelet_token_shards(spark, get_data_dir("sf0.01")), expected
    )
