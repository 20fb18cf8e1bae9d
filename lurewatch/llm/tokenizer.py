"""Batch encoding with a public tokenizer, producing the same ids as encoding each text whole.

Most tokenizers split a text into words before applying their model, so the two sides of a word
boundary can be encoded independently. This avoids one huge call for a long text and lets a worker
cache the ids of each distinct word, which is many times faster than re-encoding it.
"""

import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, filterfalse, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lurewatch.llm.arrays import (
    as_bytes,
    flatten,
    iter_text_chunks,
    lengths_to_offsets,
    unflatten,
)

ID_TYPE = np.dtype("<u4")

# Limits on entry count and word length keep each worker's word cache to about 100 MB.
MAX_KNOWN_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48

_WORDS_PER_CALL = 256

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# Covers every kind of boundary that `_split_words` and `iter_text_chunks` use, in every context.
_BOUNDARY_PROBE = " ".join(
    map(
        "".join,
        product(
            ["a", "It's", "7", "1234", "é", "я", "'", ".", "x)"],
            [" ", "\n", "  ", " \n", "\n\n", "\n ", ".", ",", ". ", ".\n", "..."],
            ["b", "B", "'s", "8", "é", "-", "\u0301"],
        ),
    )
)


@dataclass(frozen=True)
class TokenizerFile:
    """A `tokenizers` .json file or a `sentencepiece` .model file, serialized with the tasks."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file from `directory`, which defaults to $TOKENIZER_DIR."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _BACKENDS:
            raise ValueError(f"Expected a .json or .model tokenizer, not {name}")
        return cls(path.suffix, path.read_bytes())


class Encoder:
    """Encodes without added special tokens, truncation or padding. Treats null texts as empty.

    Texts are not split if the tokenizer's tokens can span word boundaries.
    """

    def __init__(self, file: TokenizerFile):
        self.backend = _BACKENDS[file.suffix](file.content)
        self._known: dict[bytes, bytes] = {}

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without materializing its id sequence."""
        totals = np.zeros(len(texts), np.int64)
        for row_indices, lengths, _ in self._walk(texts, self.backend.encode_batch):
            totals[row_indices] += lengths
        return totals

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with `end_id` after each text, and the text offsets."""
        totals = np.zeros(len(texts), np.int64)
        ids = [np.empty(0, ID_TYPE)]
        for row_indices, lengths, encoded_words in self._walk(
            texts, self.backend.encode_words
        ):
            totals[row_indices] += lengths
            ids.append(flatten(encoded_words.dictionary_decode())[0].view(ID_TYPE))
        return np.insert(
            np.concatenate(ids), np.cumsum(totals), end_id
        ), lengths_to_offsets(totals + 1)

    def _walk(
        self, texts: pa.Array, encode_fn: Callable
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
        """Yield the row indices, per-row token counts and per-word token ids of each batch."""
        for row_indices, batch in iter_text_chunks(
            texts, cut=self.backend.splits_at_words
        ):
            unsplit = batch, np.arange(len(batch) + 1)
            words, word_offsets = (
                _split_words(batch) if self.backend.splits_at_words else unsplit
            )
            words = words.dictionary_encode()
            ids = pa.array(
                self._ids_of(as_bytes(words.dictionary), encode_fn), pa.large_binary()
            )
            byte_offsets = lengths_to_offsets(
                pc.binary_length(ids).take(words.indices).to_numpy()
            )
            lengths = np.diff(byte_offsets[word_offsets]) // ID_TYPE.itemsize
            yield row_indices, lengths, pa.DictionaryArray.from_arrays(
                words.indices, ids
            )

    def _ids_of(self, words: list[bytes], encode_fn: Callable) -> list[bytes]:
        if len(self._known) > MAX_KNOWN_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            while len(self._known) > MAX_KNOWN_WORDS * 3 // 4:
                self._known.popitem()
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            encoded = encode_fn([words[i].decode(errors="replace") for i in indices])
            for i, ids in zip(indices, encoded, strict=True):
                packed_ids[i] = struct.pack(f"<{len(ids)}I", *ids)
                if len(words[i]) <= MAX_CACHED_WORD_BYTES:
                    self._known[words[i]] = packed_ids[i]
        return packed_ids


@lru_cache(maxsize=1)
def encoder_for(file: TokenizerFile) -> Encoder:
    """Return this process's encoder for `file`, so its word cache is reused across tasks."""
    return Encoder(file)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and return them with the index of each text's first word.

    Splits occur before a space or line feed that follows a visible character, and before a period
    or comma that follows an ASCII letter. No characters are dropped.
    """
    data, offsets = flatten(texts)
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    # Two-byte characters at or above U+00C0 are never whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous | 0x20) - np.uint8(ord("a")) < len(string.ascii_lowercase)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[1:-1] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return unflatten(data, bounds), np.searchsorted(bounds, offsets)


class _SentencePiece:
    """A `sentencepiece` model, whose pieces may contain spaces."""

    splits_at_words = False

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self.largest_id = self._processor.get_piece_size() - 1

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    encode_words = encode_batch


class _Pipeline:
    """A `tokenizers` pipeline: added tokens, normalizer, pre-tokenizer and model."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self.splits_at_words = self._cuts_at_every_boundary()
        self._spelling = self._plain_spelling() if self.splits_at_words else None

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Like `encode_batch`, but pass alphabetic words directly to the model."""
        if self._spelling is None:
            return self.encode_batch(words)
        fallback_words = list(filterfalse(_PLAIN_WORD.fullmatch, words))
        encoded = dict(
            zip(fallback_words, self.encode_batch(fallback_words), strict=True)
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        return [
            (
                encoded[word]
                if word in encoded
                else [t.id for t in tokenize(word.translate(char_map))]
            )
            for word in words
        ]

    def _cuts_at_every_boundary(self) -> bool:
        """Return whether the tokenizer splits at every boundary that `_split_words` does."""
        if self._tokenizer.pre_tokenizer is None or getattr(
            self._tokenizer.model, "dropout", None
        ):
            return False
        for token in self._added:
            is_context_sensitive = token.lstrip or token.rstrip or token.single_word
            if is_context_sensitive or set(token.content) & set(" \n.,"):
                return False
        words = as_bytes(_split_words(pa.array([_BOUNDARY_PROBE]))[0])
        split_pre_tokens = [
            piece for word in words for piece in self._pre_tokens(word.decode())
        ]
        return split_pre_tokens == self._pre_tokens(_BOUNDARY_PROBE)

    def _plain_spelling(self) -> dict[int, str] | None:
        """Build a translation table for letters and a leading space.

        Return None if the table alone cannot reproduce the preprocessing of alphabetic words.
        """
        char_map = {
            ord(letter): "".join(self._pre_tokens(letter)) for letter in _LETTERS
        }
        char_map[ord(" ")] = "".join(self._pre_tokens(" a")).removesuffix(
            char_map[ord("a")]
        )
        all_pairs = "".join(map("".join, product(_LETTERS, repeat=2)))
        for word in (all_pairs, f" {all_pairs}"):
            if self._pre_tokens(word) != [word.translate(char_map)]:
                return None
        return (
            None if any(token.content.isalpha() for token in self._added) else char_map
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


_BACKENDS = {".json": _Pipeline, ".model": _SentencePiece}
