"""Test the operators on the sample tables using production settings."""

import zlib
from collections import Counter

import numpy as np
import pytest

from millpond.llm import queries
from millpond.llm.sentence_spans import SpanRule
from tests.llm.corpus import find_connected_components, get_sample_dir, read_sample_rows
from tests.llm.test_katz import ReferenceKatzModel
from tests.llm.test_neighbours import compute_recall
from tests.llm.test_packing import collect_validated_sequences, reference_chunks
from tests.llm.test_sentence_spans import reference_deduplicate_sentences
from tests.llm.test_simhash import plain_simhash
from tests.support.tables import assert_same_rows


def read_sample_texts(scale="sf0.001"):
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_sample_rows("documents", scale)
        )
    )


def is_held_out(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


def test_token_shares_match_domain_weights(spark):
    token_counts = Counter()
    for row in (
        queries.mixed_documents(spark, get_sample_dir("sf0.1"))
        .select("leaf", "n_tokens")
        .collect()
    ):
        token_counts[row.leaf[0]] += row.n_tokens
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        {"web": 0.55, "books": 0.15, "news": 0.2, "science": 0.1}, abs=0.02
    )


def test_repeated_passages_are_removed(spark):
    rows = (
        queries.documents_without_repeats(spark, get_sample_dir())
        .orderBy("doc_id")
        .collect()
    )
    assert [
        row.text.lower().split() for row in rows
    ] == reference_deduplicate_sentences(read_sample_texts().values(), SpanRule())


def test_held_out_languages_are_identified(spark):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents", "sf0.01")
    }
    rows = queries.document_languages(spark, get_sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id, 4) for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_near_duplicates_are_linked(spark):
    texts = read_sample_texts("sf0.01")
    fingerprints = list(map(plain_simhash, texts.values()))
    component_ids = find_connected_components(
        list(texts),
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3,
    )
    expected = list(
        zip(
            texts,
            (f"{fingerprint:016x}" for fingerprint in fingerprints),
            component_ids,
        )
    )
    assert_same_rows(
        queries.near_duplicate_components(spark, get_sample_dir("sf0.01")), expected
    )


def test_packing_reaches_the_lower_bound(spark, encode_whole):
    chunks = queries.packed_pieces(spark, get_sample_dir("sf0.01")).collect()
    expected = list(
        reference_chunks(read_sample_texts("sf0.01").items(), encode_whole, 2048)
    )
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    assert len(collect_validated_sequences(chunks, 2048)) == -(
        -sum(chunk.length for chunk in chunks) // 2048
    )


def test_neighbour_recall_is_at_least_90_percent(spark):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows("embeddings", "sf0.1")
    )
    neighbours_df = queries.embedding_neighbours(spark, get_sample_dir("sf0.1"))
    assert (
        compute_recall(
            neighbours_df,
            np.array([vector for _, vector in rows]),
            range(0, len(rows), 20),
            20,
        )
        >= 0.9
    )


def test_likelihood_model_is_fit_on_training_folds_only(spark):
    texts = read_sample_texts()
    reference_model = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not is_held_out(doc_id, 7)], 2
    )
    scores_by_doc = {
        doc_id: reference_model.scores(text) for doc_id, text in texts.items()
    }
    assert_same_rows(
        queries.document_likelihoods(spark, get_sample_dir()),
        [
            (
                doc_id,
                is_held_out(doc_id, 7),
                *scores[:2],
                reference_model.followers[()].total(),
                *scores[2:],
            )
            for doc_id, scores in scores_by_doc.items()
        ],
    )
