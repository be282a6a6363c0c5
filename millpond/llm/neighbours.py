"""Approximate nearest neighbour search by inner product, using windows on several shifted Hilbert curves.

Spark range-partitions and ranks all vectors along each curve. A query's candidates are the vectors within a window of
ranks around its position. They are scored exactly, one page of consecutive ranks per task, and merged across curves.
The required window size depends on how clustered the vectors are, so it is estimated from a sample of the queries.

Each curve requires its own shuffle of the vectors. Large tables are therefore searched one curve at a time, retaining
only each query's running top k, so the shuffled copies for all curves are never on disk at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.llm.arrays import flatten_list_array, to_list_array
from millpond.llm.frames import steps
from millpond.llm.hilbert import Curves
from millpond.operators.frames import empty_frame
from millpond.operators.keyed import find_skewed_keys, replicate_for_salts, with_salt
from millpond.operators.numbering import with_offset
from millpond.storage.scratch import Materializer, materialize, relay, workspace

PAGE_SIZE = 4096
COMPONENTS_PER_PASS = 2**25

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 64


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    curves: int = 24,
    window: int | None = None,
    recall: float = 0.96,
    sample_size: int = 256,
    seed: int = 0,
    page_size: int = PAGE_SIZE,
    pass_components: int = COMPONENTS_PER_PASS,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A vector with the query's own id is
    excluded, and ties go to the smaller id. ``window`` is the number of ranks searched on either side of a query. It
    defaults to the smallest window that achieves ``recall`` on ``sample_size`` queries checked by brute force.
    ``pass_components`` limits the vector components shuffled per pass, though each pass searches at least one curve.
    Neither it nor ``page_size`` affects the results.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite component. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest vector. Returns no rows if either input
    is empty.
    """
    if min(k, curves, page_size, sample_size) < 1:
        raise ValueError(
            "The numbers of neighbours and curves and the sizes of page and sample must be at least 1"
        )
    spark = vectors.sparkSession
    top_k_df = _top_k_per_query(empty_frame(spark, _SCORED_SCHEMA), k)
    with steps(spark) as materialize_temp, relay() as materialize_rolling:
        with workspace() as materialize_staging:
            vectors, queries = materialize_staging(
                _get_valid_vectors(vectors)
            ), materialize_staging(_get_valid_vectors(queries))
            num_vectors, dimensions, max_norm = vectors.agg(
                F.count("*"), F.max(F.size("vector")), F.max("norm")
            ).first()
            (query_dimensions,) = queries.agg(F.max(F.size("vector"))).first()
            if not dimensions or not query_dimensions:
                return top_k_df
            dimensions = max(dimensions, query_dimensions)

            positions = _places(
                vectors,
                queries,
                Curves.draw(curves, dimensions, seed),
                dimensions,
                max_norm,
                materialize_staging,
            )
            vectors = materialize_temp(
                vectors.join(positions.filter("indexed = 1"), "id").select(
                    "id", "vector", "places"
                )
            )
            queries = materialize_temp(
                queries.join(positions.filter("indexed = 0"), "id").select(
                    "id", "vector", "places"
                )
            )
        if window is None:
            sample = (
                queries.orderBy(F.xxhash64("id", F.lit(seed)))
                .limit(sample_size)
                .toArrow()
            )
            window = _estimate_window_size(vectors, sample, k, dimensions, recall)

        curves_per_pass = max(pass_components // (num_vectors * dimensions), 1)
        for first_curve in range(0, curves, curves_per_pass):
            pass_curves = range(curves)[first_curve : first_curve + curves_per_pass]
            candidates = _search_windows(
                vectors,
                queries,
                pass_curves,
                k,
                dimensions,
                max(window, k + 1),
                page_size,
                materialize_temp,
            )
            materialize_result = (
                materialize_rolling if pass_curves.stop < curves else materialize
            )
            top_k_df = materialize_result(
                _top_k_per_query(candidates.union(top_k_df.drop("rank")), k)
            )
        return top_k_df


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, component: F.hypot(acc, component)
    )
    df = df.select(
        F.expr("bigint(vec_id) AS id"),
        F.col("embedding").alias("vector"),
        norm.alias("norm"),
    )
    valid_df = df.filter(
        F.isnotnull("id") & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    )
    return (
        valid_df.groupBy("id")
        .agg(F.max(F.struct("vector", "norm")).alias("row"))
        .select("id", "row.*")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, sizes = flatten_list_array(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(sizes), dimensions))
    matrix[np.arange(dimensions) < sizes[:, None]] = values
    return matrix


def _places(
    vectors: DataFrame,
    queries: DataFrame,
    curves: Curves,
    dimensions: int,
    max_norm: float,
    materialize_temp: Materializer,
) -> DataFrame:
    """Compute the position of each vector (``indexed`` = 1) and query (``indexed`` = 0) on every curve.

    A position is the number of indexed vectors that precede the point on that curve.
    """

    def compute_curve_keys(vectors: pa.Array, scales: pa.Array) -> pa.Array:
        keys = curves.keys(_to_matrix(vectors, dimensions) / scales.to_numpy()[:, None])
        return to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))

    def select_curve_keys(df: DataFrame, scale: Column, indexed: int) -> DataFrame:
        keys = F.arrow_udf(compute_curve_keys, "array<bigint>")("vector", scale)
        return df.select("id", F.lit(indexed).alias("indexed"), keys.alias("keys"))

    with relay() as materialize_rolling:
        keys_df = materialize_rolling(
            select_curve_keys(vectors, F.lit(max_norm), 1).union(
                select_curve_keys(queries, F.col("norm"), 0)
            )
        )
        points = keys_df.select(
            "id", "indexed", F.posexplode("keys").alias("curve", "key")
        )
        ranked_df = with_offset(
            points,
            "indexed",
            ["key", "indexed", "id"],
            within=["curve"],
            keep=materialize_rolling,
        )
        offsets_by_curve = F.sort_array(F.collect_list(F.struct("curve", "offset")))
        return materialize_temp(
            ranked_df.groupBy("id", "indexed").agg(
                offsets_by_curve["offset"].alias("places")
            )
        )


def _find_top_k_pairs(
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    candidate_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and scores of each query's top ``k`` vectors within ``candidate_mask``.

    A matrix product shortlists the candidates. Its rounding depends on the matrix shapes, so they are rescored by
    summing the components in order. A pair then has the same score in every task, and equal vectors tie exactly.
    """
    if not candidate_mask.any():
        return *np.nonzero(candidate_mask), np.zeros(0)
    approx_scores = np.where(candidate_mask, queries @ vectors.T, -np.inf)
    kth_index = -min(k, len(vectors))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    rows, columns = np.nonzero(
        candidate_mask
        & (
            approx_scores
            >= (
                np.partition(approx_scores, kth_index, axis=1)[:, kth_index] - tolerance
            )[:, None]
        )
    )
    scores = np.zeros(len(rows))
    for query_components, vector_components in zip(queries.T, vectors.T):
        scores += query_components[rows] * vector_components[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[order], columns[order], scores[order]


def _top_k_per_query(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct rows per query. Spark applies the limit in each task before the shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = scored_df.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", *scored_df.columns[1:]).distinct()


def _estimate_window_size(
    vectors: DataFrame, sample: pa.Table, k: int, dimensions: int, recall: float
) -> int:
    """Estimate the window that covers a ``recall`` fraction of the sample's true neighbours on at least one curve."""
    num_curves = len(sample["places"][0])
    broadcast_sample = vectors.sparkSession.sparkContext.broadcast(
        (
            sample["id"].to_numpy(),
            _to_matrix(sample["vector"], dimensions),
            _to_matrix(sample["places"], num_curves),
        )
    )

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, queries, query_positions = broadcast_sample.value
        for batch in filter(len, batches):
            ids = batch["id"].to_numpy()
            matrix = _to_matrix(batch["vector"], dimensions)
            rows, columns, scores = _find_top_k_pairs(
                queries, matrix, ids, query_ids[:, None] != ids, k
            )
            rank_gaps = np.abs(
                query_positions[rows] - _to_matrix(batch["places"], num_curves)[columns]
            ).min(axis=1)
            yield pa.record_batch(
                {
                    "query_id": query_ids[rows],
                    "vec_id": ids[columns],
                    "score": scores,
                    "gap": rank_gaps,
                }
            )

    true_neighbours = _top_k_per_query(
        vectors.mapInArrow(find_exact_neighbours, f"{_SCORED_SCHEMA}, gap double"), k
    )
    return int(true_neighbours.agg(F.ceil(F.percentile("gap", recall))).first()[0] or 0)


def _search_windows(
    vectors: DataFrame,
    queries: DataFrame,
    curves: range,
    k: int,
    dimensions: int,
    window: int,
    page_size: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return each query's top ``k`` candidates from every page that its window overlaps.

    Pages with many queries are replicated and their queries salted to mitigate skew.
    """

    def explode_by_curve(df: DataFrame) -> DataFrame:
        positions = F.slice("places", curves.start + 1, len(curves))
        return df.select(
            "id", "vector", F.posexplode(positions).alias("curve", "place")
        )

    page_range_expr = f"sequence(greatest(place - {window}, 0) div {page_size}, (place + {window}) div {page_size})"
    query_pages = explode_by_curve(queries).withColumn(
        "page", F.explode(F.expr(page_range_expr))
    )
    skewed_keys = materialize_temp(
        find_skewed_keys(query_pages, ["curve", "page"], page_size)
    )
    vector_pages = replicate_for_salts(
        explode_by_curve(vectors).withColumn("page", F.expr(f"place div {page_size}")),
        skewed_keys,
    )

    def search_page(page_queries: pa.Table, page: pa.Table) -> pa.Table:
        """Score queries against a page in small batches, since adjacent queries have nearly the same window."""
        page_queries = page_queries.sort_by("place")
        page = page.sort_by("place")
        ids = page["id"].to_numpy()
        matrix = _to_matrix(page["vector"], dimensions)
        query_positions = page_queries["place"].to_numpy()[:, None]
        vector_positions = page["place"].to_numpy()
        window_starts = np.searchsorted(vector_positions, query_positions - window)
        window_ends = np.searchsorted(
            vector_positions, query_positions + window, "right"
        )

        results = [
            pa.table({"query_id": ids[:0], "vec_id": ids[:0], "score": np.zeros(0)})
        ]
        for start in range(0, len(page_queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_ids = page_queries["id"][batch].to_numpy()
            queries = _to_matrix(page_queries["vector"][batch], dimensions)
            candidate_indices = np.arange(
                window_starts[batch].min(), window_ends[batch].max()
            )
            candidate_mask = (
                (window_starts[batch] <= candidate_indices)
                & (candidate_indices < window_ends[batch])
                & (query_ids[:, None] != ids[candidate_indices])
            )
            rows, columns, scores = _find_top_k_pairs(
                queries,
                matrix[candidate_indices],
                ids[candidate_indices],
                candidate_mask,
                k,
            )
            results.append(
                pa.table(
                    {
                        "query_id": query_ids[rows],
                        "vec_id": ids[candidate_indices[columns]],
                        "score": scores,
                    }
                )
            )
        return pa.concat_tables(results)

    group_keys = ["curve", "page", "part"]
    cogrouped = (
        with_salt(query_pages, skewed_keys, "id")
        .groupBy(*group_keys)
        .cogroup(vector_pages.groupBy(*group_keys))
    )
    return cogrouped.applyInArrow(search_page, _SCORED_SCHEMA)
