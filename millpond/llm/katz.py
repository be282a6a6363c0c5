"""Text scoring with a distributed Katz backoff language model.

    P(word | context) = discounted count(context, word) / total(context)    if that n-gram was seen
                      = backoff(context) * P(word | shorter context)        otherwise

Good-Turing discounting is applied to counts up to a threshold, and backoff weights normalize each context's
probabilities to sum to exactly 1. The mass discounted from unigrams goes to a single unknown token. N-grams are not
pruned. Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Words and n-grams are
identified by 64-bit hashes.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.llm.arrays import hash_pairs, hash_strings, concat_ranges, segment_offsets
from millpond.llm.frames import document_key, steps
from millpond.llm.sharded import (
    MESSAGE_SCHEMA,
    SHARD_SCHEMA,
    Entries,
    Layout,
    LookupRequest,
    ShardedTable,
    partition_by_key_range,
    group_by_shard,
    unpack_bundles,
)
from millpond.llm.texts import filled, split_words, slice_texts_by_bytes
from millpond.operators.frames import empty_frame
from millpond.storage.folders import Folder
from millpond.storage.scratch import materialize

BLOCK_BYTES = 4 * 2**20
MAX_FAN_OUT = 1024

_MIN_BLOCK_BYTES = 2**17
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_EMPTY_CONTEXT = np.uint64(0)


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model.

    ``table`` maps each n-gram hash to its count, plus its total and log backoff weight when used as a context.
    ``discounts[n - 1][r]`` is the discount ratio for an n-gram seen r times. ``tokens`` is the number of training
    tokens and ``vocabulary`` is the number of distinct ones.
    """

    table: ShardedTable
    discounts: tuple[np.ndarray, ...]
    tokens: int
    vocabulary: int

    def save(self, path: str) -> None:
        """Save the model to a new folder so that it outlives the shared scratch folder."""
        folder = Folder(self.table.rows.sparkSession, path)
        self.table.rows.write.parquet((folder / "table").path)
        metadata = (
            asdict(self.table.layout),
            [ratios.tolist() for ratios in self.discounts],
            self.tokens,
            self.vocabulary,
        )
        folder.create_text("model.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        folder = Folder(spark, path)
        layout, discounts, num_tokens, vocab_size = json.loads(
            folder.read_text("model.json")
        )
        table_df = spark.read.schema(SHARD_SCHEMA).parquet((folder / "table").path)
        return cls(
            ShardedTable(table_df, 3, Layout(**layout)),
            tuple(map(np.array, discounts)),
            num_tokens,
            vocab_size,
        )


def train_katz(
    docs: DataFrame,
    order: int = 2,
    max_discounted: int = 5,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> KatzModel:
    """Train a model on all n-grams up to ``order`` in each full ``text`` and store it in the shared scratch folder.

    ``block_bytes`` (bytes of text per shard) and ``max_fan_out`` bound task memory without affecting results. A null
    or empty text counts as one end token, and duplicate rows are all counted. Other columns are ignored. Empty input
    produces a model in which every token is unknown and has probability 1.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    layout = Layout.for_shards(_estimate_num_blocks(docs, block_bytes), max_fan_out)
    tables = []
    discounts = []
    lower_order_probs = ShardedTable(
        empty_frame(docs.sparkSession, SHARD_SCHEMA), 1, layout
    )
    with steps(docs.sparkSession) as materialize_temp:
        for length in range(1, order + 1):
            counts_df = materialize_temp(
                _count_ngrams(docs, length, layout, max_discounted, block_bytes)
            )
            num_tokens, counts_of_counts = _collect_count_stats(
                counts_df, max_discounted
            )
            if length == 1:
                vocab_size = int(counts_of_counts.sum())
            discounts.append(good_turing_discounts(counts_of_counts[:-1]))

            ngrams = counts_df.select(F.col("shard").alias("block"), "bundle")
            context_table = ShardedTable(
                materialize(
                    _compute_backoff_weights(ngrams, lower_order_probs, discounts[-1])
                ),
                3,
                layout,
            )
            tables += [
                context_table.rows,
                materialize(_rekey_counts(ngrams, layout.shards)),
            ]
            if length < order:
                lower_order_probs = ShardedTable(
                    materialize_temp(
                        _compute_probabilities(ngrams, context_table, discounts[-1])
                    ),
                    1,
                    layout,
                )
    return KatzModel(
        ShardedTable(reduce(DataFrame.union, tables), 3, layout),
        tuple(discounts),
        num_tokens,
        vocab_size,
    )


def score_texts(
    docs: DataFrame, model: KatzModel, passes: int = 3, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score the full ``text`` of each row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities: ``score``
    from the model and ``base_score`` from an add-one smoothed unigram baseline.

    Rows are scored in ``passes`` equal splits, so only one split's lookups are on disk at a time. A null or empty
    text counts as one end token. Duplicate rows and rows with a null ``doc_id`` are scored normally. Empty input
    returns no rows. Other columns are ignored.
    """
    num_blocks = _estimate_num_blocks(docs, block_bytes, passes)
    order = len(model.discounts)
    discounts = model.discounts
    add_one_total = model.tokens + model.vocabulary + 1

    def prepare_lookup(rows: pa.Table) -> LookupRequest:
        stream, positions, text_lengths = _build_token_stream(
            filled(rows["text"].combine_chunks()), order
        )

        def compute_scores(lookup_values: np.ndarray) -> pa.Table:
            empty_context_entries = np.broadcast_to(
                lookup_values[:, :1], (len(lookup_values), len(stream))
            )
            entries_by_length = [
                empty_context_entries,
                *np.split(lookup_values[:, 1:], order, axis=1),
            ]
            word_counts = entries_by_length[1][0, positions]
            offsets = segment_offsets(text_lengths)
            return pa.table(
                {
                    "doc_id": rows["doc_id"],
                    "n_tokens": text_lengths,
                    "n_known": np.add.reduceat(
                        word_counts > 0, offsets, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(
                        np.log10((word_counts + 1) / add_one_total), offsets
                    ),
                    "score": np.add.reduceat(
                        _compute_log_probabilities(
                            positions, entries_by_length, discounts
                        ),
                        offsets,
                    ),
                }
            )

        return (
            np.concatenate([[_EMPTY_CONTEXT], *_hash_ngrams_by_length(stream, order)]),
            compute_scores,
        )

    bucket = F.pmod(
        F.xxhash64(document_key(), F.octet_length("text")), F.lit(num_blocks * passes)
    )
    columns = (
        F.col("doc_id").cast("bigint"),
        "text",
        F.floor(bucket / passes).cast("int").alias("block"),
    )
    with steps(docs.sparkSession):
        splits = [
            docs.filter(bucket % passes == pass_index).select(*columns)
            for pass_index in range(passes)
        ]
        scored_splits = [
            materialize(
                model.table.look_up(split, num_blocks, prepare_lookup, _SCORES_SCHEMA)
            )
            for split in splits
        ]
    return reduce(DataFrame.union, scored_splits)


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return Katz discount ratios by count, where ``counts_of_counts[r]`` is the number of n-grams seen r times.

    Counts at or above the last index are not discounted. Neither are counts whose estimated ratio is outside (0, 1),
    which happens when the data is sparse or heavily duplicated.
    """
    counts = np.arange(len(counts_of_counts))
    mass = counts * counts_of_counts
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = mass[-1] / mass[1]
        ratios = (mass[2:] / mass[1:-1] - cutoff_ratio) / (1 - cutoff_ratio)
    return np.concatenate(
        [
            [1.0],
            np.where((0 < ratios) & (ratios < 1) & (cutoff_ratio < 1), ratios, 1),
            [1.0],
        ]
    )


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts.astype(np.int64), mode="clip")


def _compute_log_probabilities(
    positions: np.ndarray,
    entries_by_length: list[np.ndarray],
    discounts: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute log10 probabilities for the tokens at ``positions``, backing off recursively for unseen n-grams.

    ``entries_by_length[n]`` holds the model entry for the n-gram ending at each position.
    """
    if not discounts:
        return np.zeros(len(positions))
    counts, (_, totals, backoffs) = (
        entries_by_length[-1][0, positions],
        entries_by_length[-2],
    )
    is_seen = counts > 0
    log_probs = np.empty(len(positions))
    seen = positions[is_seen]
    unseen = positions[~is_seen]
    log_probs[is_seen] = np.log10(
        _apply_discounts(counts[is_seen], discounts[-1]) / totals[seen - 1]
    )
    log_probs[~is_seen] = backoffs[unseen - 1] + _compute_log_probabilities(
        unseen, entries_by_length[:-1], discounts[:-1]
    )
    return log_probs


def _estimate_num_blocks(docs: DataFrame, block_bytes: int, passes: int = 1) -> int:
    """Estimate the number of blocks per pass needed to keep each within ``block_bytes``.

    Uses at least one block per shuffle partition, unless that would make the blocks too small.
    """
    bytes_per_pass = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    ) // passes
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        bytes_per_pass // block_bytes + 1,
        min(num_partitions, bytes_per_pass // _MIN_BLOCK_BYTES),
    )


def _build_token_stream(
    texts: pa.StringArray, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stream of token hashes, the token positions in that stream and the token count of each text.

    Each text is padded with ``order`` - 1 start markers, which are excluded from the positions and counts.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    encoded_words = words.dictionary_encode()
    # The markers contain a space, so they cannot be confused with a real word.
    start_hash, end_hash = hash_strings(pa.array(["text start", "text end"]))

    text_lengths = np.bincount(text_indices, minlength=len(texts)) + 1
    offsets = segment_offsets(text_lengths + order - 1) + order - 1
    stream = np.full((text_lengths + order - 1).sum(), start_hash)
    stream[concat_ranges(offsets, text_lengths - 1)] = hash_strings(
        encoded_words.dictionary
    )[encoded_words.indices.to_numpy()]
    stream[offsets + text_lengths - 1] = end_hash
    return stream, concat_ranges(offsets, text_lengths), text_lengths


def _hash_contexts_and_suffixes(
    stream: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the context and suffix (all but the first token) of the n-gram ending at each position."""
    if length == 1:
        return np.full(len(stream), _EMPTY_CONTEXT), stream
    lower_order_hashes = hash_pairs(*_hash_contexts_and_suffixes(stream, length - 1))
    return np.roll(lower_order_hashes, 1), lower_order_hashes


def _hash_ngrams_by_length(stream: np.ndarray, order: int) -> list[np.ndarray]:
    return [
        hash_pairs(*_hash_contexts_and_suffixes(stream, length))
        for length in range(1, order + 1)
    ]


def _aggregate_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray | None
) -> Entries:
    """Return the sorted distinct n-gram keys with the context, suffix and total count of each."""
    keys, inverse_indices = np.unique(
        hash_pairs(contexts, suffixes), return_inverse=True
    )
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse_indices] = np.arange(len(inverse_indices))
    return keys, [
        contexts[unique_indices],
        suffixes[unique_indices],
        np.bincount(inverse_indices, counts).astype(float),
    ]


def _count_ngrams(
    docs: DataFrame, length: int, layout: Layout, max_discounted: int, block_bytes: int
) -> DataFrame:
    """Count n-grams into one (context, suffix, count) bundle per shard.

    Each row also has the shard's total count (``tokens``) and its counts of counts (``spectrum``).
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = filled(batch["text"])
            for text_slice in slice_texts_by_bytes(texts, block_bytes):
                stream, positions, _ = _build_token_stream(texts[text_slice], length)
                contexts, suffixes = _hash_contexts_and_suffixes(stream, length)
                yield from partition_by_key_range(
                    *_aggregate_ngram_counts(
                        contexts[positions], suffixes[positions], None
                    ),
                    layout.fan_out,
                ).to_batches()

    def merge_counts(rows: pa.Table) -> Entries:
        key_parts, (counts,) = unpack_bundles(rows["bundle"], 2, 1)
        return _aggregate_ngram_counts(*key_parts, counts)

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        keys, columns = merge_counts(rows)
        counts = columns[-1].astype(np.int64)
        counts_of_counts = np.bincount(
            np.minimum(counts, max_discounted + 2), minlength=max_discounted + 3
        )
        bundles = partition_by_key_range(keys, columns, layout.shards)
        return bundles.append_column("tokens", [[counts.sum()]]).append_column(
            "spectrum", [[counts_of_counts]]
        )

    partial_counts_df = (
        docs.select("text")
        .mapInArrow(count_partition, SHARD_SCHEMA)
        .withColumn("sender", F.spark_partition_id())
    )
    schema = f"{SHARD_SCHEMA}, tokens bigint, spectrum array<bigint>"
    return group_by_shard(partial_counts_df, merge_counts, layout).applyInArrow(
        aggregate_shard, schema
    )


def _collect_count_stats(
    counts_df: DataFrame, max_discounted: int
) -> tuple[int, np.ndarray]:
    agg_exprs = [
        F.sum("tokens"),
        *[F.sum(F.col("spectrum")[count]) for count in range(max_discounted + 3)],
    ]
    num_tokens, *counts_of_counts = (
        value or 0 for value in counts_df.agg(*agg_exprs).first()
    )
    return num_tokens, np.array(counts_of_counts, float)


def _compute_backoff_weights(
    ngrams: DataFrame, lower_order_probs: ShardedTable, discounts: np.ndarray
) -> DataFrame:
    """Compute the total count and log backoff weight of each context.

    The weight is the mass discounted from the context's n-grams, divided by the lower-order mass of all words unseen
    in that context. A context with no discounted mass gets one pseudocount, so that no word has zero probability.
    """
    layout = lower_order_probs.layout

    def sum_by_context(contexts: np.ndarray, columns: Sequence[np.ndarray]) -> Entries:
        keys, inverse_indices = np.unique(contexts, return_inverse=True)
        return keys, [
            keys,
            *(np.bincount(inverse_indices, column) for column in columns),
        ]

    def prepare_lookup(rows: pa.Table) -> LookupRequest:
        (contexts, suffixes), (counts,) = unpack_bundles(rows["bundle"], 2, 1)

        def compute_partial_sums(lookup_values: np.ndarray) -> pa.Table:
            sums = sum_by_context(
                contexts,
                [
                    counts,
                    counts - _apply_discounts(counts, discounts),
                    lookup_values[0],
                ],
            )
            return partition_by_key_range(*sums, layout.fan_out, rows["block"][0])

        return suffixes, compute_partial_sums

    def merge_partial_sums(rows: pa.Table) -> Entries:
        (contexts,), partial_sums = unpack_bundles(rows["bundle"], 1, 3)
        return sum_by_context(contexts, partial_sums)

    def compute_weights(rows: pa.Table) -> pa.Table:
        keys, (_, totals, reserved_counts, lower_order_mass) = merge_partial_sums(rows)
        totals = totals + (reserved_counts == 0)
        reserved_counts = reserved_counts + (reserved_counts == 0)
        return partition_by_key_range(
            keys,
            [
                keys,
                np.zeros(len(keys)),
                totals,
                np.log10(reserved_counts / totals / (1 - lower_order_mass)),
            ],
            layout.shards,
        )

    partial_sums_df = lower_order_probs.look_up(
        ngrams, layout.shards, prepare_lookup, MESSAGE_SCHEMA
    )
    return group_by_shard(partial_sums_df, merge_partial_sums, layout).applyInArrow(
        compute_weights, SHARD_SCHEMA
    )


def _compute_probabilities(
    ngrams: DataFrame, context_table: ShardedTable, discounts: np.ndarray
) -> DataFrame:
    num_shards = context_table.layout.shards

    def prepare_lookup(rows: pa.Table) -> LookupRequest:
        key_parts, (counts,) = unpack_bundles(rows["bundle"], 2, 1)
        keys = hash_pairs(*key_parts)
        return key_parts[0], lambda lookup_values: partition_by_key_range(
            keys,
            [keys, _apply_discounts(counts, discounts) / lookup_values[1]],
            num_shards,
        )

    return context_table.look_up(ngrams, num_shards, prepare_lookup, SHARD_SCHEMA)


def _rekey_counts(ngrams: DataFrame, num_shards: int) -> DataFrame:
    def rekey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in (bundle for batch in batches for bundle in batch["bundle"]):
            key_parts, (counts,) = unpack_bundles([bundle], 2, 1)
            keys = hash_pairs(*key_parts)
            zeros = np.zeros(len(counts))
            yield from partition_by_key_range(
                keys, [keys, counts, zeros, zeros], num_shards
            ).to_batches()

    return ngrams.mapInArrow(rekey, SHARD_SCHEMA)
