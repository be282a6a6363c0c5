"""Sharded numeric tables keyed by 64-bit hash, stored as one row per bundle of entries rather than one per entry.

An n-gram table has roughly one entry per word in its corpus, so a Spark row per entry would be several times larger
than the text. Instead, each row holds a ``shard`` (a hash range) and a compressed ``bundle`` of columns. Spark
partitions, stores and groups the rows; each task processes the arrays of one shard or input block at a time.

Shuffling every block directly to every shard would shrink bundles to single entries as the corpus grows. With many
shards, entries are therefore shuffled in several hops, each into narrower ranges, and merged between hops. This keeps
each group the size of a block, and each bundle a fixed fraction of that.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

SHARD_SCHEMA = "shard int, bundle binary"
MESSAGE_SCHEMA = f"{SHARD_SCHEMA}, sender int"

# The lowest zstd level that matches most repeated occurrences of a frequent word's hash.
_COMPRESSION_LEVEL = 4

Entries = tuple[np.ndarray, Sequence[np.ndarray]]
LookupRequest = tuple[np.ndarray, Callable[[np.ndarray], pa.Table]]


@dataclass(frozen=True)
class Layout:
    """Shuffle layout. Each hop splits a hash range into ``fan_out`` subranges; the last hop's ranges are the shards."""

    fan_out: int
    hops: int

    @classmethod
    def for_shards(cls, num_shards: int, max_fan_out: int) -> "Layout":
        if max_fan_out < 2:
            raise ValueError(
                f"A hop must divide a range at least in two, not in {max_fan_out}"
            )
        hops = next(hops for hops in count(1) if max_fan_out**hops >= num_shards)
        return cls(math.ceil(num_shards ** (1 / hops)), hops)

    @property
    def shards(self) -> int:
        return self.fan_out**self.hops


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize equal-length columns of 64-bit hashes or floats into a compressed bundle."""
    return zstandard.compress(
        b"".join(column.tobytes() for column in columns), _COMPRESSION_LEVEL
    )


def unpack_bundles(
    bundles: pa.ChunkedArray | Sequence[pa.Scalar],
    num_hash_cols: int,
    num_value_cols: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Decompress and concatenate bundles in order, returning the hash columns and the float columns."""
    num_cols = num_hash_cols + num_value_cols
    parts = [
        np.frombuffer(zstandard.decompress(bundle.as_buffer()), np.uint64)
        for bundle in bundles
    ]
    columns = np.hstack(
        [
            np.empty((num_cols, 0), np.uint64),
            *(part.reshape(num_cols, -1) for part in parts),
        ]
    )
    return columns[:num_hash_cols], columns[num_hash_cols:].view(float)


def partition_by_key_range(
    keys: np.ndarray,
    columns: Sequence[np.ndarray],
    num_ranges: int,
    sender: pa.Scalar | None = None,
) -> pa.Table:
    """Partition ``columns`` into ``num_ranges`` key ranges, one bundle per non-empty range. ``keys`` must be sorted."""
    shard_ids = ((keys >> 32) * np.uint64(num_ranges) >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    bundles = [
        pack([column[start:end] for column in columns])
        for start, end in zip(starts, [*starts[1:], None])
    ]
    rows = pa.table(
        {"shard": shard_ids[starts], "bundle": pa.array(bundles, pa.binary())}
    )
    return (
        rows
        if sender is None
        else rows.append_column("sender", pa.repeat(sender, len(rows)))
    )


def group_by_shard(
    messages: DataFrame, merge: Callable[[pa.Table], Entries], layout: Layout
) -> GroupedData:
    """Group messages partitioned for the first hop by their final shard. ``merge`` aggregates bundles between hops."""

    def make_combiner(num_ranges: int) -> Callable[[pa.Table], pa.Table]:
        return lambda rows: partition_by_key_range(
            *merge(rows), num_ranges, rows["sender"][0]
        )

    for hop in range(1, layout.hops):
        bucketed = messages.withColumn(
            "sender", F.col("sender") % layout.fan_out ** (layout.hops - hop)
        )
        messages = bucketed.groupBy("shard", "sender").applyInArrow(
            make_combiner(layout.fan_out ** (hop + 1)), MESSAGE_SCHEMA
        )
    return messages.groupBy("shard")


@dataclass(frozen=True)
class ShardedTable:
    """A lookup table. Each bundle in ``rows`` holds a sorted key column followed by ``numbers`` value columns."""

    rows: DataFrame
    numbers: int
    layout: Layout

    def look_up(
        self,
        df: DataFrame,
        num_blocks: int,
        prepare: Callable[[pa.Table], LookupRequest],
        schema: str,
    ) -> DataFrame:
        """Join the table to each ``block`` of ``df``, with block ids in ``range(num_blocks)``.

        ``prepare`` returns a block's lookup keys and a callback that builds its output rows from their values. Missing
        keys default to 0, and values are summed for keys found in several bundles. Each request is deduplicated, so
        hot keys do not cause skew. Shards are replicated when there are more blocks than shards.
        """
        return self._relay(
            df.withColumn("shard", F.lit(0)),
            1,
            -(-num_blocks // self.layout.shards),
            prepare,
            schema,
        )

    def _relay(
        self,
        df: DataFrame,
        hop: int,
        num_replicas: int,
        prepare: Callable[[pa.Table], LookupRequest],
        schema: str,
    ) -> DataFrame:
        fan_out = self.layout.fan_out
        num_value_cols = self.numbers
        group_cols = ["shard", "block"]

        def build_requests(rows: pa.Table) -> pa.Table:
            keys = np.sort(prepare(rows)[0])
            keys = np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])
            return partition_by_key_range(keys, [keys], fan_out**hop, rows["block"][0])

        def serve_requests(questions: pa.Table, shard_rows: pa.Table) -> pa.Table:
            keys, build_responses = _merge_requests(questions)
            return build_responses(_lookup_keys(shard_rows, num_value_cols, keys))

        def apply_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
            keys, build_result = prepare(rows)
            _, values = unpack_bundles(
                responses.sort_by("range")["bundle"], 0, num_value_cols
            )
            return build_result(
                values.take(np.unique(keys, return_inverse=True)[1], axis=1)
            )

        messages = df.groupBy(group_cols).applyInArrow(build_requests, MESSAGE_SCHEMA)
        requests = messages.withColumn("block", F.expr(f"int(sender div {fan_out})"))
        if hop < self.layout.hops:
            responses = self._relay(
                requests, hop + 1, num_replicas, _merge_requests, MESSAGE_SCHEMA
            )
        else:
            replicas = self.rows.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
            )
            responses = (
                requests.groupBy(group_cols)
                .cogroup(replicas.groupBy(group_cols))
                .applyInArrow(serve_requests, MESSAGE_SCHEMA)
            )
        routed = responses.selectExpr(
            f"int(shard div {fan_out}) AS shard",
            "sender AS block",
            "shard AS range",
            "bundle",
        )
        return (
            df.groupBy(group_cols)
            .cogroup(routed.groupBy(group_cols))
            .applyInArrow(apply_responses, schema)
        )


def _merge_requests(questions: pa.Table) -> LookupRequest:
    """Merge keys from several senders into one request whose callback builds a response for each sender."""
    keys_by_sender = [
        unpack_bundles([bundle], 1, 0)[0][0] for bundle in questions["bundle"]
    ]

    def build_responses(values: np.ndarray) -> pa.Table:
        responses = np.split(
            values,
            np.cumsum([len(keys) for keys in keys_by_sender], dtype=np.int64),
            axis=1,
        )[:-1]
        bundles = pa.array(map(pack, responses), pa.binary())
        return pa.table(
            {
                "shard": questions["shard"],
                "bundle": bundles,
                "sender": questions["sender"],
            }
        )

    return np.concatenate([np.empty(0, np.uint64), *keys_by_sender]), build_responses


def _lookup_keys(
    shard_rows: pa.Table, num_value_cols: int, query_keys: np.ndarray
) -> np.ndarray:
    totals = np.zeros((num_value_cols, len(query_keys)))
    for bundle in shard_rows["bundle"]:
        (keys,), values = unpack_bundles([bundle], 1, num_value_cols)
        indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
        hits = np.flatnonzero(keys[indices] == query_keys)
        totals[:, hits] += values[:, indices[hits]]
    return totals
