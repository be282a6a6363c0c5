from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from millpond.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    link_fingerprints,
    simhash,
    simhash_components,
)
from millpond.operators.frames import create_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    generate_prose,
    tokenize_lowercase,
    create_texts_df,
    generate_long_text,
)
from tests.support.tables import assert_same_rows


def plain_simhash(text, width=3):
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_python_reference(spark, rng, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b\vC\fd",
        "a a a a b",
        *(generate_prose(rng, count) for count in range(1, 9)),
        generate_long_text(),
    ]
    rows = (
        create_texts_df(spark, enumerate(texts))
        .select("doc_id", simhash("text", width))
        .collect()
    )
    assert [fingerprint % 2**64 for _, fingerprint in sorted(rows)] == [
        plain_simhash(text, width) for text in texts
    ]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast_bytes"),
    [(3, 1024, 2**20), (3, 20, 0), (6, 100, 0)],
)
def test_components_match_brute_force(spark, rng, radius, tree_size, broadcast_bytes):
    def flip_bits(fingerprint, distance, bit_width=64):
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(range(bit_width), distance)
        )

    cluster_centre, chain_tail = rng.getrandbits(64), 0
    fingerprints = [rng.getrandbits(64) for _ in range(150)] + [0, 2**64 - 1]
    fingerprints += [
        flip_bits(fingerprint, rng.randint(0, 8)) for fingerprint in fingerprints
    ]
    fingerprints += [
        flip_bits(cluster_centre, rng.randint(0, 7), bit_width=24) for _ in range(250)
    ]
    fingerprints += [chain_tail := flip_bits(chain_tail, 3) for _ in range(60)]
    ids = rng.sample(range(5000), len(fingerprints))
    rows = zip(ids, np.array(fingerprints, np.uint64).view(np.int64).tolist())
    fingerprints_df = create_frame(spark, rows, "key bigint, fingerprint bigint")
    expected = find_connected_components(
        ids,
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count()
        <= radius,
    )
    components_df = link_fingerprints(
        fingerprints_df, radius, tree_size, broadcast_bytes
    )
    assert_same_rows(components_df.select("key", "least"), list(zip(ids, expected)))


@pytest.mark.parametrize(("count", "masks"), [(10**5, 4), (10**9, 10), (10**11, 20)])
def test_block_masks_cover_all_pairs_within_hamming_radius(count, masks):
    block_masks = build_block_masks(count, 3)
    assert len(block_masks) == masks
    differences = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(
        any(mask & difference == 0 for mask in block_masks)
        for difference in differences
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, rng):
    text = generate_prose(rng, 5)
    unique_text = generate_prose(rng, 5)
    rows = [
        (1, None),
        (2, " "),
        (3, text),
        (3, text),
        (4, text.upper()),
        (None, text),
        (None, unique_text),
    ]
    docs_df = create_texts_df(spark, rows).withColumns(
        dict.fromkeys(["key", "copy", "fingerprint"], F.lit("x"))
    )
    components_df = simhash_components(docs_df).selectExpr(
        "doc_id", f"least(component_id, {2**62})"
    )
    assert_same_rows(
        components_df,
        [(1, 1), (2, 1), (3, 3), (3, 3), (4, 3), (None, 3), (None, 2**62)],
    )
    expected = [(1, None), (3, text), (None, unique_text)]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, "x", "x", "x") for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(create_texts_df(spark, [])).isEmpty()
