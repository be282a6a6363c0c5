"""Language identification with support for multilingual texts.

Each language is modelled as a distribution over hashed byte n-grams, counted over all labelled texts. A text is a
mixture in which each word comes from one language. Expectation-maximisation (EM) estimates the proportions, and a
language is added to a text's set only if it improves the likelihood by more than a penalty (following Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents"). Inference requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.columns import project_once
from millpond.llm.arrays import segment_offsets, to_list_array, to_struct
from millpond.llm.frames import wrap_rows, unwrap_rows
from millpond.llm.texts import (
    SLICE_BYTES,
    filled,
    normalize_words,
    make_text_udf,
    slice_texts_by_bytes,
    get_utf8_buffers,
)

UNDETERMINED = "und"

_LETTER_PATTERN = r"\pL"
_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
# Interpolation weight of the average distribution, so that no n-gram has zero probability in any language.
_SMOOTHING = 0.01
# Cap on a single word's evidence, in nats, so that a name or a typo cannot add a language.
_MAX_EVIDENCE = 12.0
_RESULT_TYPE = "struct<lang: string, score: double, languages: array<struct<lang: string, share: double>>>"


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram ``log_probabilities``, one row per language. Each row takes 0.5 MB regardless of training set size."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_profiles(
    labelled_df: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Train one n-gram profile per ``lang`` from each full ``text``, skipping rows with a null in either column.

    Duplicate rows are all counted. To bound the profile size, more than ``max_languages`` labels raise ``ValueError``.
    """
    labelled_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    if (num_languages := labelled_df.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"There are {num_languages} languages, but at most {max_languages} are allowed"
        )
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, bucket bigint, count double"
    )
    totals = (
        partial_counts_df.groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = sorted(totals["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_BUCKETS))
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    language_probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = (language_probs.sum(axis=0) + 1 / _NUM_BUCKETS) / (
        len(languages) + 1
    )
    return LanguageProfiles(
        tuple(languages),
        np.log(
            (1 - _SMOOTHING) * language_probs + _SMOOTHING * background_probs
        ).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    penalty: float = 4.0,
    iterations: int = 10,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` to each row, based only on its full ``text``.

    ``languages`` lists each detected ``lang`` with its ``share`` of the words in descending order, and ``lang_pred``
    is the top language. ``score`` is that language's share times the probability against the excluded languages. Each
    additional language must improve the log-likelihood by more than ``penalty`` times the log of the word count,
    after ``iterations`` EM steps.

    A text that is null, empty or has no letters gets 'und' with score 0 and no languages, as does every text if the
    profiles are empty. Ties are broken by language name, and duplicate rows get identical results. Empty input returns
    no rows. Input columns are preserved unless an added column has the same name.
    """
    mixture = _infer_language_mixture(
        docs.sparkSession, F.col("row.text"), profiles, penalty, iterations
    )
    return unwrap_rows(
        wrap_rows(docs).select("row", project_once(found=mixture)),
        lang_pred=F.col("found.lang"),
        score=F.col("found.score"),
        languages=F.col("found.languages"),
    )


def _hash_ngrams_to_buckets(
    words: pa.StringArray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at every byte offset for each n-gram length, and the byte length of each padded word.

    Words are padded with a space on both sides. N-grams that run past their word go to the extra bucket
    ``_NUM_BUCKETS``.
    """
    data, offsets = get_utf8_buffers(pc.binary_join_element_wise(" ", words, " ", ""))
    word_sizes = np.diff(offsets)
    remaining_bytes = np.repeat(offsets[1:], word_sizes) - np.arange(
        len(data), dtype=np.int32
    )
    padded = np.append(data, np.zeros(_MAX_NGRAM_LENGTH, np.uint8))
    packed = np.zeros(len(data), np.uint32)
    buckets = []
    for byte_index in range(_MAX_NGRAM_LENGTH):
        packed = (packed << 8) | padded[byte_index : byte_index + len(data)]
        buckets.append(
            np.where(
                remaining_bytes > byte_index,
                (packed * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS),
                _NUM_BUCKETS,
            )
        )
    return buckets, word_sizes


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = filled(batch["text"].filter(pc.equal(batch["lang"], language)))
            bucket_counts = counts_by_language.setdefault(
                language, np.zeros(_NUM_BUCKETS + 1)
            )
            for text_slice in slice_texts_by_bytes(texts):
                words, word_indices, _ = normalize_words(
                    texts[text_slice], _LETTER_PATTERN
                )
                buckets, word_sizes = _hash_ngrams_to_buckets(words)
                occurrences = np.repeat(
                    np.bincount(word_indices, minlength=len(words)).astype(float),
                    word_sizes,
                )
                bucket_counts += sum(
                    np.bincount(bucket_ids, occurrences, len(bucket_counts))
                    for bucket_ids in buckets
                )
    for language, bucket_counts in counts_by_language.items():
        nonzero_buckets = np.flatnonzero(bucket_counts[:_NUM_BUCKETS])
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero_buckets)),
                "bucket": nonzero_buckets,
                "count": bucket_counts[nonzero_buckets],
            }
        )


@dataclass(frozen=True)
class _Evidence:
    """Per-language ``likelihoods`` and occurrence ``counts`` for the distinct words of each text in a batch.

    ``sizes`` is the number of distinct words per text.
    """

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "_Evidence":
        word_mask = np.repeat(text_mask, self.sizes)
        return _Evidence(
            self.likelihoods.compress(word_mask, axis=1),
            self.counts[word_mask],
            self.sizes[text_mask],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, segment_offsets(self.sizes), axis=-1)

    def estimate(
        self, language_mask: np.ndarray, iterations: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the languages in ``language_mask`` and return each text's shares and log-likelihood."""
        shares = language_mask / language_mask.sum(axis=0)
        for _ in range(iterations):
            shares = shares * self.per_text(
                self.likelihoods * (self.counts / self._mixed(shares))
            )
            shares /= shares.sum(axis=0)
        return shares, self.per_text(self.counts * np.log(self._mixed(shares)))

    def _mixed(self, shares: np.ndarray) -> np.ndarray:
        return np.einsum(
            "lw,lw->w", self.likelihoods, np.repeat(shares, self.sizes, axis=1)
        )


def _compute_evidence(
    texts: pa.StringArray, log_probabilities: np.ndarray
) -> tuple[_Evidence, np.ndarray]:
    """Return the evidence for texts that contain words, and a mask selecting those texts."""
    words, word_indices, text_indices = normalize_words(texts, _LETTER_PATTERN)
    buckets, word_sizes = _hash_ngrams_to_buckets(words)
    logliks = np.empty((len(log_probabilities), len(words)))
    for language_logliks, profile in zip(logliks, log_probabilities):
        profile = np.append(profile, np.float32(0))
        language_logliks[:] = np.add.reduceat(
            sum(profile.take(bucket_ids) for bucket_ids in buckets),
            segment_offsets(word_sizes),
            dtype=float,
        )
    # Every byte appears in n-grams of each length, so divide by the number of lengths to correct for overcounting.
    likelihoods = np.exp(
        np.maximum((logliks - logliks.max(axis=0)) / _MAX_NGRAM_LENGTH, -_MAX_EVIDENCE)
    )

    text_word_keys, counts = np.unique(
        text_indices << 32 | word_indices, return_counts=True
    )
    sizes = np.bincount(text_word_keys >> 32, minlength=len(texts))
    return (
        _Evidence(
            likelihoods.take(text_word_keys & 0xFFFFFFFF, axis=1),
            counts.astype(float),
            sizes[sizes > 0],
        ),
        sizes > 0,
    )


def _select_languages(
    evidence: _Evidence, penalty: float, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select languages, returning the shares by language and text, and each text's score.

    Candidates are tried in descending order of their share in a mixture fitted over all languages.
    """
    monolingual_loglik = evidence.per_text(
        evidence.counts * np.log(evidence.likelihoods)
    )
    min_gain = penalty * np.log1p(evidence.per_text(evidence.counts))
    full_shares, full_loglik = evidence.estimate(
        np.ones(monolingual_loglik.shape), iterations
    )
    top_language, *candidates = np.argsort(-full_shares, axis=0, kind="stable")

    language_indices = np.arange(len(monolingual_loglik))[:, None]
    text_indices = np.arange(len(top_language))
    shares = (language_indices == top_language).astype(float)
    best_loglik = monolingual_loglik[top_language, text_indices]
    for candidate in candidates:
        can_improve = full_loglik - best_loglik > min_gain
        if not can_improve.any():
            break
        language_mask = ((shares > 0) | (language_indices == candidate))[:, can_improve]
        candidate_shares, candidate_loglik = evidence.of_texts(can_improve).estimate(
            language_mask, iterations
        )
        is_accepted = (
            candidate_loglik - best_loglik[can_improve] > min_gain[can_improve]
        )
        accepted_indices = text_indices[can_improve][is_accepted]
        shares[:, accepted_indices], best_loglik[accepted_indices] = (
            candidate_shares[:, is_accepted],
            candidate_loglik[is_accepted],
        )

    excluded_odds = np.where(
        shares > 0, 0, np.exp(np.minimum(monolingual_loglik - best_loglik, 0))
    ).sum(axis=0)
    return shares, shares.max(axis=0) / (1 + excluded_odds)


def _infer_language_mixture(
    spark: SparkSession,
    text: Column,
    profiles: LanguageProfiles,
    penalty: float,
    iterations: int,
) -> Column:
    num_languages = len(profiles.languages)
    labels = pa.array([*profiles.languages, UNDETERMINED])
    broadcast_log_probs = spark.sparkContext.broadcast(profiles.log_probabilities)

    def infer_batch(texts: pa.StringArray) -> pa.StructArray:
        shares = np.zeros((len(texts), num_languages + 1))
        scores = np.zeros(len(texts))
        if num_languages:
            evidence, has_words = _compute_evidence(texts, broadcast_log_probs.value)
            estimated_shares, scores[has_words] = _select_languages(
                evidence, penalty, iterations
            )
            shares[has_words, :num_languages] = estimated_shares.T.round(6)
        ranking = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, ranking, axis=1)
        is_detected = sorted_shares > 0
        return to_struct(
            lang=labels.take(np.where(is_detected[:, 0], ranking[:, 0], num_languages)),
            score=scores.round(6),
            languages=to_list_array(
                to_struct(
                    lang=labels.take(ranking[is_detected]),
                    share=sorted_shares[is_detected],
                ),
                is_detected.sum(axis=1),
            ),
        )

    return make_text_udf(
        infer_batch, _RESULT_TYPE, SLICE_BYTES // (1 + num_languages // 8)
    )(text)
