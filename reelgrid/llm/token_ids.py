"""Encode blocks of texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from tokenizers import Tokenizer

from reelgrid.llm.arrays import WordCache, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# End of the Latin, Greek and Cyrillic ranges. Unicode composes none of their letters with the preceding letter.
_MAX_PLAIN_CODE_POINT = 0x52F
# Synthetic text for checking that a tokenizer produces the same ids word by word as for the full text.
_PROBE_TEXT = (
    " Ünïcode's WORDS,\tdon't  mind\r\nspacing...\v1984 (or) Слова!?\f é MiXed#$ \n"
)


class BlockEncoder:
    """Encode texts to the same ids as the ``tokenizers`` library, without adding special tokens.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes words independently. In that case each
    distinct word is encoded once and cached across a task's blocks. Other tokenizers encode full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._table = None
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if getattr(self._model, "end_of_word_suffix", None) and all(
            re.fullmatch(r"<\S+>", token) for token in added_tokens
        ):
            self._spellings = self._plain_letters()
            self._plain_word = re.compile(
                f"([{''.join(map(chr, self._spellings))}]+)([-.,;:!?)#*$%&]*)"
            )
            self._marks = lru_cache(1 << 12)(self._encode)
            if [
                i for word in _PROBE_TEXT.split() for i in self._encode_word(word)
            ] == self._encode(_PROBE_TEXT):
                self._table = WordCache(
                    lambda words: pa.array(
                        map(self._encode_word, words.to_pylist()), _TOKEN_IDS_TYPE
                    )
                )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_letters(self) -> dict[int, str]:
        """Map each letter that doesn't split a word to its form after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {}
        for letter in filter(str.isalpha, map(chr, range(_MAX_PLAIN_CODE_POINT + 1))):
            word = (
                normalizer.normalize_str(f"a{letter}a")
                if normalizer is not None
                else f"a{letter}a"
            )
            pieces = (
                [piece for piece, _ in pre_tokenizer.pre_tokenize_str(word)]
                if pre_tokenizer is not None
                else [word]
            )
            if len(pieces) == 1:
                translation_table[ord(letter)] = pieces[0][1:-1]
        return translation_table

    def _encode_word(self, word: str) -> list[int]:
        """Encode one word. Plain letters go directly to the model, which is much faster than the full pipeline."""
        match = self._plain_word.fullmatch(word)
        if match is None:
            return self._encode(word)
        return [
            token.id
            for token in self._model.tokenize(match[1].translate(self._spellings))
        ] + self._marks(match[2])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._table is None:
            return pa.concat_arrays(
                [
                    pa.array([self._encode(text.as_py())], _TOKEN_IDS_TYPE)
                    for text in texts
                ]
            )
        words = split_words(texts)
        return words.joined(self._table.lookup(words.distinct))
