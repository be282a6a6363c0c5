"""Encode texts as BPE token ids, tokenizing each distinct chunk of pre-tokens only once.

A BPE tokenizer first splits text into pre-tokens and never merges across them. Text can therefore be split at any
guaranteed pre-token boundary and the chunks encoded independently. Each split point depends only on the characters
immediately before and after it.
"""

import os
import re
from array import array
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millpond.llm.arrays import hash_strings
from millpond.llm.texts import get_utf8_buffers

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_MAX_CACHED_CHUNKS = 600_000
_MAX_CACHED_CHUNK_BYTES = 48
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_PROBE_TEXT = " It's 12.5, we'll see...\n\n  A Café (naïve),\tend.\r\nA\xa0 ́b 'x' 日本語。 ÜBER Straße.  "


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE_MASK = _build_byte_mask(b" \t\n\v\f\r")
_SPACE_OR_PUNCT_MASK = _SPACE_MASK | _build_byte_mask(b".,")
_LETTER_MASK = _build_byte_mask(
    bytes(byte for byte in range(128) if chr(byte).isalpha())
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_MASK = _build_byte_mask(b"\xc2\x80\x81\x9a")


class EncodedBatch(NamedTuple):
    """Concatenated token ``ids`` for a batch of texts, with their chunk boundaries.

    ``byte_offsets`` and ``id_offsets`` hold each chunk's offset into the texts' UTF-8 bytes and ``ids``, respectively.
    ``first_chunks`` holds the index of each text's first chunk. All three have a final entry marking the end.
    """

    ids: np.ndarray
    id_offsets: np.ndarray
    byte_offsets: np.ndarray
    first_chunks: np.ndarray


class Encoder:
    """A tokenizer for use on executors. Its definition, a few megabytes, is read on the driver and broadcast.

    ``path`` points to a ``tokenizers`` JSON file and defaults to one in ``TOKENIZER_DIR``. The tokenizer must place a
    pre-token boundary between a word and any following whitespace, period or comma. A probe text validates this.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        definition = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        probe_cache, (chunks, _) = _ChunkTokenCache(definition), _split_into_chunks(
            pa.array([_PROBE_TEXT])
        )
        if b"".join(
            map(probe_cache.tokenize, chunks.to_pylist())
        ) != probe_cache.tokenize(_PROBE_TEXT.encode()):
            raise ValueError(
                "This tokenizer merges across words, so texts cannot be encoded in chunks"
            )
        # Workers retain broadcast values, so a cache added to this dict is reused by all of a worker's tasks.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.StringArray) -> EncodedBatch:
        """Encode a batch, producing the same ids as tokenizing each full text without adding special tokens."""
        worker_state = self._shared.value
        if "ids" not in worker_state:
            worker_state["ids"] = _ChunkTokenCache(worker_state["definition"])
        chunks, first_chunks = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        id_bytes, offsets = get_utf8_buffers(
            worker_state["ids"]
            .look_up(dict_encoded.dictionary)
            .take(dict_encoded.indices)
        )
        return EncodedBatch(
            id_bytes.view(np.uint32),
            offsets // 4,
            get_utf8_buffers(chunks)[1],
            first_chunks,
        )


class _ChunkTokenCache:
    """A cache mapping chunks to packed 32-bit token ids.

    Short chunks are cached on first use until the cache is full, which captures the frequent ones. Each worker has
    its own copy, so entries are stored in flat arrays and looked up by hash; a dict takes several times the memory.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        # Fast path: a space followed by these letters is one pre-token, mapped character by character, so it can be
        # passed directly to the model.
        letters = "".join(
            letter
            for letter in _LATIN_LETTERS
            if len(self._pre_tokens(f" a{letter}a")) == 1
        )
        self._plain_word = re.compile(f" [{letters}]+" if letters else "(?!)")
        self._spelling = {
            ord(letter): self._pre_tokens(letter)[0] for letter in letters
        }
        self._spelling[ord(" ")] = self._pre_tokens(" a")[0].removesuffix("a")
        added_tokens = [
            token.content.strip()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._has_added_words = any(
            self._plain_word.fullmatch(f" {content}") for content in added_tokens
        )
        # Seed the cache with the empty chunk so that every lookup resolves to a valid index.
        self._chunks = self._ids = pa.array([b""])
        self._sorted_hashes = hash_strings(self._chunks)
        self._places = np.zeros(1, np.int32)

    def look_up(self, distinct_chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Return each chunk's token ids. Cache hits are verified byte for byte to guard against hash collisions."""
        hashes = hash_strings(distinct_chunks)
        cache_indices = self._places.take(
            np.searchsorted(self._sorted_hashes, hashes), mode="clip"
        )
        is_miss = pc.not_equal(self._chunks.take(cache_indices), distinct_chunks)
        new_ids = pa.array(
            map(
                self.tokenize,
                distinct_chunks.filter(is_miss).to_numpy(zero_copy_only=False),
            ),
            pa.binary(),
        )
        ids = pc.replace_with_mask(self._ids.take(cache_indices), is_miss, new_ids)

        is_cacheable = (
            pc.binary_length(distinct_chunks).to_numpy() <= _MAX_CACHED_CHUNK_BYTES
        )
        free_slots = _MAX_CACHED_CHUNKS - len(self._chunks)
        if len(
            indices_to_cache := np.flatnonzero(
                is_miss.to_numpy(zero_copy_only=False) & is_cacheable
            )[:free_slots]
        ):
            self._remember(
                hashes[indices_to_cache],
                distinct_chunks.take(indices_to_cache),
                ids.take(indices_to_cache),
            )
        return ids

    def tokenize(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if self._plain_word.fullmatch(text) and not self._has_added_words:
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _remember(
        self, hashes: np.ndarray, chunks: pa.BinaryArray, ids: pa.BinaryArray
    ) -> None:
        order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[order]
        )
        self._places = np.insert(
            self._places, insert_positions, len(self._chunks) + order
        )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, chunks]
        ), pa.concat_arrays([self._ids, ids])

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _split_into_chunks(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts where whitespace begins and between an ASCII letter and a period or comma, without copying bytes."""
    data, text_offsets = get_utf8_buffers(texts)
    candidate_offsets = np.flatnonzero(_SPACE_OR_PUNCT_MASK[data[1:]]) + 1
    prev_bytes = data[candidate_offsets - 1]
    may_follow_space = (prev_bytes <= ord(" ")) | (
        (prev_bytes >= 0x80) & _MULTIBYTE_SPACE_MASK[data[candidate_offsets - 2]]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidate_offsets] = np.where(
        _SPACE_MASK[data[candidate_offsets]],
        ~may_follow_space,
        _LETTER_MASK[prev_bytes],
    )
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return chunks, np.searchsorted(offsets, text_offsets)
