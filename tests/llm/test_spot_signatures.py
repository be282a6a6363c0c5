import numpy as np
import pytest
from pyspark.sql import functions as F

from millpond.llm import spot_signatures as matching
from millpond.llm.spot_signatures import (
    ANCHORS,
    STOP_WORDS,
    SpotRule,
    jaccard_similarity,
    cluster_by_similarity,
    spot_signatures,
)
from millpond.operators.frames import create_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    generate_prose,
    create_texts_df,
    generate_long_text,
    mutate_text,
)
from tests.support.tables import assert_same_rows


def plain_signatures(text, distance=1, length=3):
    words = [
        "".join(filter(str.isalnum, word.lower())) for word in (text or "").split()
    ]
    words, signatures = list(filter(None, words)), set()
    for index, word in enumerate(words):
        if word in ANCHORS:
            content_words = [
                next_word
                for next_word in words[index + 1 :]
                if next_word not in ANCHORS + STOP_WORDS
            ]
            if chain := content_words[distance - 1 :: distance][:length]:
                signatures.add((word, *chain))
    return signatures or set(filter(None, [(text or "").strip()]))


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


@pytest.mark.parametrize(("distance", "length"), [(1, 3), (2, 2)])
def test_signatures_and_similarity_match_python_reference(spark, rng, distance, length):
    texts = [
        generate_prose(rng, rng.randint(1, 9), rng.choice(["en", "de"]))
        for _ in range(30)
    ]
    pairs = [(text, mutate_text(rng, text, 3)) for text in texts]
    pairs += [
        (left, right)
        for left in (*EDGE_CASE_TEXTS, "the", "The END.", "the end")
        for right in (None, "the end", left)
    ]
    rule = SpotRule(spot_distance=distance, chain_length=length)
    signatures_df = create_frame(spark, pairs, "a string, b string").withColumns(
        {column: spot_signatures(column, rule) for column in "ab"}
    )
    expected = [
        [plain_signatures(text, distance, length) for text in pair] for pair in pairs
    ]
    assert signatures_df.select(
        F.size("a"), jaccard_similarity("a", "b")
    ).collect() == [(len(a), jaccard(a, b)) for a, b in expected]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("threshold", "block_signatures"), [(0.8, 5_000), (0.5, 2**19)]
)
def test_clusters_match_brute_force(spark, rng, threshold, block_signatures):
    footer, base_text, drifting_text = (
        generate_prose(rng, 1),
        generate_prose(rng, 12),
        generate_prose(rng, 20),
    )
    texts = [f"{generate_prose(rng, rng.randint(0, 6))} {footer}" for _ in range(60)]
    texts += [mutate_text(rng, base_text, rng.randint(0, 6)) for _ in range(120)]
    texts += [
        drifting_text := mutate_text(rng, drifting_text, 2)[40:] for _ in range(30)
    ]
    ids = rng.sample(range(1000), len(texts))
    signatures = list(map(plain_signatures, texts))
    expected = find_connected_components(
        ids,
        lambda left, right: jaccard(signatures[left], signatures[right]) >= threshold,
    )
    clusters_df = cluster_by_similarity(
        create_texts_df(spark, zip(ids, texts)), SpotRule(), threshold, block_signatures
    )
    assert_same_rows(clusters_df.select("doc_id", "class_id"), list(zip(ids, expected)))
    assert 1 < np.unique(expected, return_counts=True)[1].max() < len(ids)


def test_large_near_duplicate_cluster_needs_few_comparisons_per_block(
    spark, monkeypatch
):
    recorded_counts = []
    original_compare = matching._compare_blocks

    def counting_compare(blocks_df, pairs_df, *args):
        recorded_counts.append((blocks_df.count(), pairs_df.count()))
        return original_compare(blocks_df, pairs_df, *args)

    monkeypatch.setattr(matching, "_compare_blocks", counting_compare)
    chains = [f"the a{n} b{n} c{n}" for n in range(40)]
    texts = [" ".join([*chains, f"the own{n}"]) for n in range(1200)]
    # The first extra text just meets the similarity threshold with a single cluster member; the second matches none.
    texts += [
        " ".join([*chains[:32], "the own700"]),
        " ".join([*chains[8:], "the stranger"]),
    ]
    clusters_df = cluster_by_similarity(
        create_texts_df(spark, enumerate(texts)), block_signatures=10_000
    )
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"),
        [*((n, 0) for n in range(1201)), (1201, 1201)],
    )
    block_counts, pair_counts = zip(*recorded_counts)
    assert min(block_counts) > 50 and sum(pair_counts) < 4 * max(block_counts)


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    long_text = generate_long_text()
    chains = [f"the a{n} b{n} c{n}" for n in range(5)]
    rows = [
        (1, None),
        (2, ""),
        (3, "no anchor"),
        (3, "no anchor"),
        (None, "no anchor"),
        (4, "none either"),
    ]
    rows += [
        (5, long_text),
        (6, f"{long_text} the very end"),
        (7, " ".join(chains)),
        (8, " ".join(chains[:4])),
    ]
    docs_df = create_texts_df(spark, rows).withColumns(
        dict.fromkeys(["set", "key", "fingerprint", "class_id"], F.lit("x"))
    )
    assert_same_rows(
        cluster_by_similarity(docs_df).select("doc_id", "class_id"),
        [
            (1, 1),
            (2, 1),
            (3, 3),
            (3, 3),
            (None, 3),
            (4, 4),
            (5, 5),
            (6, 5),
            (7, 7),
            (8, 7),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_similarity(create_texts_df(spark, [])).isEmpty()
