from functools import partial
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from millpond.llm.hilbert import hilbert_index
from millpond.llm.neighbours import nearest_neighbours
from millpond.operators.frames import create_frame
from tests.support.tables import assert_same_rows


def create_embeddings_df(spark, rows):
    return create_frame(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def brute_force_knn(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(neighbour_ids, 1)
        )


def compute_recall(neighbours_df, matrix, query_ids, k):
    rows = neighbours_df.collect()
    assert len(rows) == k * len(query_ids)
    assert [row.score for row in rows] == pytest.approx(
        [matrix[row.query_id] @ matrix[row.vec_id] for row in rows]
    )
    true_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(matrix, query_ids, k)
    }
    return len(true_pairs & {(row.query_id, row.vec_id) for row in rows}) / len(
        true_pairs
    )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 5), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    index = hilbert_index(cells.T.astype(np.uint8), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_small_window_has_high_recall_on_clustered_vectors(spark):
    np_rng = np.random.default_rng(1)
    matrix = np_rng.normal(size=(200, 32))[
        np_rng.integers(200, size=5000)
    ] + 0.15 * np_rng.normal(size=(5000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=10, curves=8, window=20
    )
    assert compute_recall(neighbours_df, matrix, range(0, 5000, 100), 10) >= 0.95


@pytest.mark.usefixtures("many_tasks")
def test_calibrated_window_has_high_recall_with_unsampled_queries_and_varying_norms(
    spark,
):
    np_rng = np.random.default_rng(2)
    matrix = np_rng.normal(size=(3000, 48)) * np_rng.lognormal(0, 0.3, (3000, 1))
    vectors_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), sample_size=40, page_size=512
    )
    assert compute_recall(neighbours_df, matrix, range(0, 3000, 10), 20) >= 0.9


def test_duplicate_vectors_break_ties_by_id_across_pages(spark):
    matrix = np.random.default_rng(3).normal(size=(300, 7))
    matrix[::3] = matrix[0]
    vectors_df = create_embeddings_df(spark, enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df, k=5, curves=2, window=300, page_size=64
    )
    assert_same_rows(neighbours_df, list(brute_force_knn(matrix, range(300), 5)))


def test_multi_pass_search_matches_single_pass_and_cleans_up_intermediates(spark):
    vectors_df = create_embeddings_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(400, 8)).tolist())
    )
    search = partial(
        nearest_neighbours,
        vectors_df,
        vectors_df.filter("vec_id % 4 = 0"),
        k=5,
        curves=5,
        window=8,
    )
    single_pass_df = search()
    scratch_dir = Path(urlparse(single_pass_df.inputFiles()[0]).path).parents[1]
    paths_before = set(scratch_dir.iterdir())
    assert_same_rows(
        search(pass_components=2 * 400 * 8),
        [tuple(row) for row in single_pass_df.collect()],
    )
    assert len(set(scratch_dir.iterdir()) - paths_before) == 1


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0]),
        (3, [0.0, 1.0, 5.0]),
        (None, [1.0]),
        *enumerate(invalid, 4),
    ]
    vectors_df = create_embeddings_df(spark, rows).withColumns(
        dict.fromkeys(["id", "vector", "score", "rank"], F.lit("x"))
    )
    expected = [
        (1, 1, 3, 2.0),
        (1, 2, 2, -3.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -3.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 0.0),
    ]
    assert_same_rows(nearest_neighbours(vectors_df, vectors_df), expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    neighbours_df = nearest_neighbours(
        create_embeddings_df(spark, rows), create_embeddings_df(spark, rows)
    )
    assert (neighbours_df.columns, neighbours_df.count()) == (
        ["query_id", "rank", "vec_id", "score"],
        0,
    )
