import struct
import zlib
from collections import Counter
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from pyspark.sql import functions as F

from millpond.llm.configurations import (
    solve_fractional_cover,
    solve_knapsack,
    plan_sequences,
)
from millpond.llm.packing import assemble_sequences, pack_documents
from millpond.llm.texts import SLICE_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    create_texts_df,
    generate_long_text,
)
from tests.support.plain import group_by
from tests.support.tables import assert_same_rows


def reference_chunks(rows, encode_whole, capacity):
    for doc_id, text in rows:
        token_ids = [*encode_whole(text), 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def collect_validated_sequences(chunks, capacity):
    sequences = group_by(
        sorted(chunks, key=lambda chunk: chunk.offset), lambda chunk: chunk.sequence_id
    )
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        *offsets, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and end <= capacity
    return sequences


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        free_space.append(
            capacity - length
            if best_fit is None
            else free_space.pop(free_space.index(best_fit)) - length
        )
    return len(free_space)


def test_knapsack_matches_brute_force(rng):
    values = np.array(
        [
            0,
            0,
            *(
                rng.choice([0, rng.uniform(0.5, 1.5) * length])
                for length in range(2, 13)
            ),
        ]
    )
    candidates = [
        items
        for size in range(7)
        for items in combinations_with_replacement(range(2, 13), size)
    ]
    expected = [
        max(values[list(items)].sum() for items in candidates if sum(items) <= limit)
        for limit in range(13)
    ]
    assert solve_knapsack(values)[0] == pytest.approx(expected)


@pytest.mark.parametrize("scale", [1, 10**9])
def test_plan_is_near_optimal_on_best_fit_worst_case(scale):
    demand = {51: 600, 27: 600, 26: 600, 23: 1200}
    histogram = (
        np.bincount(list(demand), list(demand.values()), 101).astype(np.int64) * scale
    )
    assert best_fit_decreasing(Counter(demand).elements(), 100) == 1100
    assert 900 * scale <= plan_sequences(histogram).total() <= 910 * scale


@pytest.mark.parametrize(
    ("shortest", "longest"), [(1, 256), (50, 130), (100, 200), (1, 3)]
)
def test_plan_covers_each_chunk_once_and_is_comparable_to_best_fit(
    rng, shortest, longest
):
    lengths = [rng.randint(shortest, longest) for _ in range(2000)]
    histogram = np.bincount(lengths, minlength=257)
    cover = solve_fractional_cover(histogram)
    plan = plan_sequences(histogram)
    assert sum(
        weight * np.bincount(pattern, minlength=257)
        for pattern, weight in cover.items()
    ) == pytest.approx(histogram)
    assert Counter(
        length for pattern in plan.elements() for length in pattern
    ) == Counter(lengths)
    assert max(map(sum, plan)) <= 256
    assert plan.total() <= 1.005 * best_fit_decreasing(lengths, 256)


@pytest.mark.usefixtures("many_tasks")
def test_documents_round_trip_through_packed_sequences(
    spark, encoder, encode_whole, rng
):
    rows = list(
        enumerate(
            [
                generate_prose(rng, rng.randint(1, 9))[: rng.randrange(900)]
                for _ in range(200)
            ]
            + ["Same."] * 100
        )
    )
    packed_df = pack_documents(
        create_texts_df(spark, rows), encoder, capacity=64, with_ids=True
    )
    chunks = packed_df.collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks], list(reference_chunks(rows, encode_whole, 64))
    )
    assert (
        len(collect_validated_sequences(chunks, 64))
        <= 1.01 * sum(chunk.length for chunk in chunks) / 64
    )

    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    restored = {}
    for chunk in sorted(chunks):
        restored.setdefault(chunk.doc_id, []).extend(
            sequences[chunk.sequence_id][chunk.offset :][: chunk.length]
        )
    assert restored == {doc_id: [*encode_whole(text), 0] for doc_id, text in rows}


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, encoder, encode_whole
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048, generate_long_text()]),
        (None, "x"),
        (4, "x"),
        (4, "other"),
    ]
    docs_df = create_texts_df(spark, rows).withColumns(
        dict.fromkeys(["length", "offset", "slot"], F.lit("x"))
    )
    chunks = pack_documents(docs_df, encoder).collect()
    assert_same_rows(
        [chunk[:5] for chunk in chunks],
        list(reference_chunks(rows, encode_whole, 2048)),
    )
    collect_validated_sequences(chunks, 2048)


def test_empty_input_returns_no_rows(spark, encoder):
    assert pack_documents(create_texts_df(spark, []), encoder).isEmpty()


def test_tokenizer_batch_bytes_are_bounded(spark, encoder, encode_whole):
    class SizeCheckingEncoder:
        def encode(self, texts):
            if (batch_bytes := texts.get_total_buffer_size()) > 2 * SLICE_BYTES:
                raise MemoryError(f"A batch holds {batch_bytes} bytes")
            return encoder.encode(texts)

    text, num_rows = "word " * 2000, 1000
    docs_df = spark.range(num_rows, numPartitions=1).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    chunks = pack_documents(docs_df, SizeCheckingEncoder()).collect()
    assert sum(chunk.length for chunk in chunks) == num_rows * (
        len(encode_whole(text)) + 1
    )
