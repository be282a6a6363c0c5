"""Deduplicate passages using a sliding window of sentences.

Each span of consecutive sentences is hashed, the first document containing each hash is found across the corpus, and
sentences covered by later occurrences are removed. Detection shuffles only (hash, id) pairs, and map-side aggregation
reduces even a passage found in every document to one row per task. Spans are compared by 64-bit hash.
"""

import re
from dataclasses import dataclass
from itertools import accumulate, chain, groupby
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.columns import project_once
from millpond.llm.arrays import (
    flatten_list_array,
    hash_pairs,
    hash_strings,
    segment_ids,
    concat_ranges,
    to_list_array,
    to_struct,
)
from millpond.llm.frames import wrap_rows, document_key, steps, unwrap_rows
from millpond.llm.texts import filled, make_text_udf, slice_texts_by_bytes
from millpond.storage.scratch import materialize

# A sentence ends at terminal punctuation followed by whitespace, at full-width terminal punctuation or at a line break.
_SENTENCE_END_PATTERN = re.compile(
    r"""([.!?…。！？\n\r](?:(?<=[.!?…])["'”’»)\]]*\s+|(?<![.!?…])\s*))"""
)

_REMOVED_TYPE = "array<struct<start: bigint, end: bigint>>"
_REMOVED_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


@dataclass(frozen=True)
class SpanRule:
    """Minimum span size: either ``sentences`` sentences and ``min_words`` words, or ``long_words`` words alone.

    The first threshold preserves short phrases that recur by chance; the second catches passages made of a few long
    sentences. Each sentence yields the shortest qualifying span starting at it and the shortest ending at it. Together
    these fully cover any duplicate passage that meets the minimum size.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("A span needs at least one sentence and one word")


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence spans from ``text``, keeping the first occurrence by ``doc_id`` and then position.

    All rows are returned. Matching is case-insensitive and normalizes whitespace. Adds ``removed_spans``, the ``start``
    and ``end`` code point offsets of each range removed from the original text, and ``removed_chars``, their total
    length. Line breaks between the remaining sentences are preserved, and text without duplicates is unchanged.

    Null and empty texts pass through, and long texts are never truncated. Rows with the same ``doc_id`` are not
    deduplicated against each other. Rows with a null ``doc_id`` sort last. Empty input returns no rows. Other columns
    are preserved unless they share a name with an added column.
    """
    rows = wrap_rows(docs, key=document_key())
    summary_udf = make_text_udf(
        lambda texts: _summarise_spans(texts, rule),
        "struct<spans: array<bigint>, echoes: boolean>",
    )
    with steps(docs.sparkSession) as materialize_step:
        hashed = materialize_step(
            rows.select("key", summary_udf("row.text").alias("found")).select(
                "key", "found.*"
            )
        )
        spans = hashed.select("key", F.explode("spans").alias("span"))
        key_bounds = spans.groupBy("span").agg(
            F.min("key").alias("first"), F.max("key").alias("last")
        )
        shared_spans = materialize_step(key_bounds.filter("first < last").drop("last"))
        duplicates = (
            spans.join(shared_spans, "span").filter("key > first").select("key", "span")
        )
        affected = duplicates.unionByName(
            hashed.filter("echoes").select("key"), allowMissingColumns=True
        )
        seen_spans = materialize(
            affected.groupBy("key").agg(F.collect_set("span").alias("seen"))
        )

    is_affected = F.isnotnull("seen")
    joined = rows.join(seen_spans, "key", "left")
    deduped = joined.select(
        "row",
        "seen",
        project_once(
            cut=_remove_seen_spans(
                F.when(is_affected, F.col("row.text")), F.col("seen"), rule
            )
        ),
    )
    return unwrap_rows(
        deduped,
        text=F.when(is_affected, F.col("cut.text")).otherwise(F.col("row.text")),
        removed_chars=F.expr(
            "aggregate(cut.removed, 0L, (total, span) -> total + span.end - span.start)"
        ),
        removed_spans=F.col("cut.removed"),
    )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so that they concatenate to ``text.lstrip()``."""
    parts = _SENTENCE_END_PATTERN.split(text.lstrip())
    return [*map(add, parts[::2], parts[1::2]), *filter(None, parts[-1:])]


class _Spans(NamedTuple):
    """Spans for a batch of texts, with batch-wide sentence indices. ``is_echo`` flags repeats within the same text."""

    owners: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray
    is_echo: np.ndarray


def _find_spans(texts: list[list[str]], rule: SpanRule) -> _Spans:
    sentences = pa.array(
        [" ".join(sentence.lower().split()) for sentence in chain.from_iterable(texts)],
        pa.string(),
    )
    text_indices = segment_ids(np.fromiter(map(len, texts), np.int64))
    word_counts = pc.count_substring(sentences, " ").to_numpy() + 1

    forward = _compute_min_span_lengths(word_counts, text_indices, rule)
    backward = _compute_min_span_lengths(word_counts[::-1], text_indices[::-1], rule)[
        ::-1
    ]
    first_idx = np.flatnonzero(forward)
    last_idx = np.flatnonzero(backward)
    last_idx = last_idx[
        forward[last_idx - backward[last_idx] + 1] != backward[last_idx]
    ]
    starts = np.append(first_idx, last_idx - backward[last_idx] + 1)
    sizes = np.append(forward[first_idx], backward[last_idx])
    order = np.argsort(starts, kind="stable")
    starts, sizes = starts[order], sizes[order]

    sentence_hashes = hash_strings(sentences)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(sizes.max(initial=0)):
        active = np.flatnonzero(sizes > offset)
        hashes[active] = hash_pairs(
            hashes[active], sentence_hashes[starts[active] + offset]
        )

    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        np.unique(
            _hash_with_text_index(text_indices[starts], hashes), return_index=True
        )[1]
    ] = False
    return _Spans(text_indices[starts], starts, sizes, hashes, is_duplicate)


def _compute_min_span_lengths(
    word_counts: np.ndarray, text_indices: np.ndarray, rule: SpanRule
) -> np.ndarray:
    """Return the sentence count of the shortest valid span starting at each sentence, or 0 if its text ends first."""
    word_offsets = np.append(0, np.cumsum(word_counts))
    starts = np.arange(len(word_counts))
    ends = np.maximum(
        starts + rule.sentences,
        np.searchsorted(word_offsets, word_offsets[:-1] + rule.min_words),
    )
    ends = np.minimum(
        ends, np.searchsorted(word_offsets, word_offsets[:-1] + rule.long_words)
    )
    return np.where(
        np.append(text_indices, -1)[ends - 1] == text_indices, ends - starts, 0
    )


def _hash_with_text_index(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return hash_pairs(text_indices.astype(np.uint64), hashes.view(np.uint64))


def _summarise_spans(texts: pa.StringArray, rule: SpanRule) -> pa.StructArray:
    spans = _find_spans([split_sentences(text) for text in texts.to_pylist()], rule)
    is_first = ~spans.is_echo
    return to_struct(
        spans=to_list_array(
            spans.hashes[is_first],
            np.bincount(spans.owners[is_first], minlength=len(texts)),
        ),
        echoes=np.bincount(spans.owners[spans.is_echo], minlength=len(texts)) > 0,
    )


def _remove_seen_spans(text: Column, seen: Column, rule: SpanRule) -> Column:
    def dedupe_slice(texts: list[str], seen: pa.ListArray) -> pa.StructArray:
        sentences = [split_sentences(text) for text in texts]
        spans, (seen_hashes, seen_sizes) = _find_spans(
            sentences, rule
        ), flatten_list_array(seen)
        is_seen = np.isin(
            _hash_with_text_index(spans.owners, spans.hashes),
            _hash_with_text_index(segment_ids(seen_sizes), seen_hashes),
        )
        is_duplicate = spans.is_echo | is_seen

        bounds = list(accumulate(map(len, sentences), initial=0))
        drop_mask = np.zeros(bounds[-1], bool)
        drop_mask[
            concat_ranges(spans.starts[is_duplicate], spans.sizes[is_duplicate])
        ] = True
        results = [
            _remove_sentences(*args)
            for args in zip(texts, sentences, np.split(drop_mask, bounds[1:]))
        ]
        return to_struct(
            text=pa.array([deduped for deduped, _ in results], pa.string()),
            removed=pa.array([removed for _, removed in results], _REMOVED_ARROW_TYPE),
        )

    def dedupe_batch(texts: pa.Array, seen: pa.Array) -> pa.Array:
        texts = filled(texts)
        return pa.concat_arrays(
            [
                dedupe_slice(texts[part].to_pylist(), seen[part])
                for part in slice_texts_by_bytes(texts)
            ]
        )

    return F.arrow_udf(dedupe_batch, f"struct<text: string, removed: {_REMOVED_TYPE}>")(
        text, seen
    )


def _remove_sentences(
    text: str, sentences: list[str], drop_mask: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the sentences flagged in ``drop_mask``, returning the remaining text and the removed character ranges."""
    end = len(text) - sum(map(len, sentences))
    retained, removed = [], []
    for should_drop, run in groupby(
        zip(drop_mask.tolist(), sentences), key=lambda pair: pair[0]
    ):
        start = end
        end = end + sum(len(sentence) for _, sentence in run)
        if not should_drop:
            retained.append(text[start if removed else 0 : end])
            continue
        removed.append((start, end))
        if retained:
            stripped = retained[-1].rstrip()
            if end == len(text):
                retained[-1] = stripped
            elif "\n" in text[start:end] and "\n" not in retained[-1][len(stripped) :]:
                retained[-1] = stripped + "\n"
    return "".join(retained), removed
