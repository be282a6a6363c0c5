"""Helpers for running vectorized functions over texts in batches of a few megabytes, and for word tokenization."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from millpond.llm.arrays import slice_by_cost

SLICE_BYTES = 2 * 2**20


def filled(texts: pa.Array) -> pa.StringArray:
    """Cast to string and replace nulls with empty strings."""
    return texts.cast(pa.string()).fill_null("")


def slice_texts_by_bytes(
    texts: pa.StringArray, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return slices of about ``target_bytes`` to bound the size of derived arrays. A text is never split."""
    return slice_by_cost(pc.binary_length(texts).to_numpy(), target_bytes)


def make_text_udf(
    func: Callable[[pa.StringArray], pa.Array],
    result_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per text in a slice. Nulls are treated as empty."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        texts = filled(texts)
        return pa.concat_arrays(
            [
                func(texts[text_slice])
                for text_slice in slice_texts_by_bytes(texts, target_bytes)
            ]
        )

    return F.arrow_udf(apply_in_slices, result_type)


def get_utf8_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes, and their start offsets followed by the final end offset."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty words with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), pc.list_parent_indices(word_lists).to_numpy()[is_word]


def normalize_words(
    texts: pa.StringArray, char_class: str
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Lowercase words, keeping only combining marks and ``char_class``, a regex class that must include all letters.

    Returns the vocabulary and, for each occurrence, its vocabulary index and source text index. Occurrences with no
    character in ``char_class`` are dropped.
    """
    words, text_ids = split_words(texts)
    encoded_words = words.dictionary_encode()
    trimmed = pc.ascii_trim(pc.utf8_lower(encoded_words.dictionary), string.punctuation)
    needs_cleaning = pc.invert(pc.utf8_is_alpha(trimmed))
    cleaned = pc.replace_substring_regex(
        trimmed.filter(needs_cleaning), rf"^[^{char_class}]+|[^{char_class}\pM]+", ""
    )
    normalized = pc.replace_with_mask(
        trimmed, needs_cleaning, cleaned
    ).dictionary_encode()
    word_ids = normalized.indices.to_numpy()[encoded_words.indices.to_numpy()]
    is_nonempty = (pc.binary_length(normalized.dictionary).to_numpy() > 0)[word_ids]
    return normalized.dictionary, word_ids[is_nonempty], text_ids[is_nonempty]
