"""Bin-pack tokenized documents into as few training sequences as possible, splitting only oversized documents.

Spark tokenizes the corpus and builds a histogram of piece lengths, which is the only input the configuration solver
needs. The resulting plan assigns a range of numbered slots to each length, and each piece maps to the slot matching
its rank, so no task packs or sorts more than its own partition.
"""

import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.llm.arrays import (
    segment_ids,
    concat_ranges,
    segment_offsets,
    to_list_array,
    to_struct,
)
from millpond.llm.configurations import Configuration, plan_sequences
from millpond.llm.encoding import Encoder
from millpond.llm.frames import steps
from millpond.llm.texts import SLICE_BYTES, make_text_udf
from millpond.operators.numbering import with_offset
from millpond.session import overridden

SEQUENCE_LENGTH = 2048

# Texts are encoded one slice at a time, so a larger batch would only be buffered, in both the JVM and Python.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``sequence_id`` and ``offset`` in the sequence.

    ``eos_id`` is appended to each document. Documents longer than ``capacity`` are split into pieces of that length
    plus a remainder. Each row has ``doc_id``, ``piece``, ``start`` (within the document), ``length`` and ``ids_crc32``
    (a checksum of the token ids as little-endian 32-bit integers). ``with_ids`` adds the ``ids`` column required by
    ``assemble_sequences``.

    Null or empty text produces only the EOS token. All rows are packed, including duplicates and rows with a null
    ``doc_id``; pieces of equal length are assigned in id order. Empty input returns no rows. Other columns are ignored.
    """
    return assign_pieces_to_sequences(
        split_into_pieces(docs, encoder, capacity, eos_id, with_ids), capacity
    )


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int, eos_id: int, with_ids: bool
) -> DataFrame:
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}")

    def tokenize_and_split(texts: pa.StringArray) -> pa.ListArray:
        encoded = encoder.encode(texts)
        bounds = encoded.id_offsets[encoded.first_chunks].astype(np.int64)
        ids = np.insert(encoded.ids, bounds[1:], eos_id).astype("<u4", copy=False)
        doc_lengths = np.diff(bounds) + 1

        piece_counts = -(-doc_lengths // capacity)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            doc_lengths[segment_ids(piece_counts)] - piece_idx * capacity, capacity
        )
        checksums = np.array(
            [
                zlib.crc32(piece)
                for piece in np.split(ids, segment_offsets(lengths))[1:]
            ],
            np.int64,
        )
        fields = dict(
            piece=piece_idx.astype(np.int32),
            start=piece_idx * capacity,
            length=lengths,
            ids_crc32=checksums,
        )
        if with_ids:
            fields["ids"] = to_list_array(ids.astype(np.int32), lengths)
        return to_list_array(to_struct(**fields), piece_counts)

    piece_schema = (
        "piece: int, start: bigint, length: bigint, ids_crc32: bigint"
        + ", ids: array<int>" * with_ids
    )
    return docs.select(
        "doc_id",
        F.inline_outer(
            make_text_udf(tokenize_and_split, f"array<struct<{piece_schema}>>")("text")
        ),
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a contiguous, zero-based ``sequence_id`` and an ``offset`` to the output of ``split_into_pieces``."""
    with overridden(pieces.sparkSession, _ARROW_BATCH_CONF), steps(
        pieces.sparkSession
    ) as materialize_step:
        pieces = materialize_step(pieces)
        histogram = np.zeros(capacity + 1, np.int64)
        for length, count in pieces.groupBy("length").count().collect():
            histogram[length] = count
        ranked = with_offset(
            pieces.withColumn("one", F.lit(1)),
            "one",
            ["length", "doc_id", "piece", "ids_crc32"],
        )
    slot = _lookup_slot(pieces.sparkSession, F.col("offset"), plan_sequences(histogram))
    return ranked.select(*pieces.columns, slot.alias("slot")).select(
        *pieces.columns, "slot.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, keeping the pieces' ``offsets`` and ``doc_ids`` for masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.offset AS offsets",
        "pieces.doc_id AS doc_ids",
    )


def _lookup_slot(
    spark: SparkSession, rank: Column, plan: Counter[Configuration]
) -> Column:
    """Map a piece's rank by length to its slot. A run covers all slots of one length in one configuration."""
    runs, first_sequence = [], 0
    for configuration, num_sequences in sorted(plan.items()):
        first_offset = 0
        for length, group in groupby(configuration):
            copies = len(list(group))
            runs.append((length, first_sequence, num_sequences, first_offset, copies))
            first_offset += length * copies
        first_sequence += num_sequences
    broadcast_runs = spark.sparkContext.broadcast(
        np.array(sorted(runs), np.int64).reshape(-1, 5)
    )

    def ranks_to_slots(ranks: pa.Array) -> pa.Array:
        lengths, first_sequences, num_sequences, first_offsets, copies = (
            broadcast_runs.value.T
        )
        first_ranks = segment_offsets(num_sequences * copies)
        run = np.searchsorted(first_ranks, ranks.to_numpy(), "right") - 1
        sequence, slot = np.divmod(ranks.to_numpy() - first_ranks[run], copies[run])
        return to_struct(
            sequence_id=first_sequences[run] + sequence,
            offset=first_offsets[run] + slot * lengths[run],
        )

    return F.arrow_udf(ranks_to_slots, "struct<sequence_id: bigint, offset: bigint>")(
        rank
    )
