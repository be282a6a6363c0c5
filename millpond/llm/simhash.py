"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

When fingerprints are split into blocks of bits, two within Hamming distance r differ in at most r blocks. Each
distinct fingerprint is assigned to one shard per block combination, so every near-duplicate pair shares a shard. Each
shard is indexed as a BK-tree, where children are keyed by Hamming distance to their parent; a search follows only edges
whose key is within r of the query's distance to that parent. Skewed shards are salted into several bounded-size trees.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.columns import ColumnOrName
from millpond.llm.arrays import (
    slice_by_cost,
    flatten_list_array,
    hash_strings,
    segment_ids,
    concat_ranges,
    segment_offsets,
    to_list_array,
    to_struct,
)
from millpond.llm.frames import (
    wrap_rows,
    document_key,
    get_component_min_ids,
    steps,
    unwrap_rows,
)
from millpond.llm.texts import split_words, make_text_udf
from millpond.operators.graph import contract
from millpond.operators.keyed import find_skewed_keys, with_salt
from millpond.storage.scratch import Materializer, materialize

SHINGLE_SIZE = 3
MAX_DISTANCE = 3
TREE_SIZE = 1024
BROADCAST_BYTES = 8 * 2**20

_FINGERPRINT_BITS = 64
_TARGET_SHARD_SIZE = 128
_BYTES_PER_NODE = 16
_COMPARISON_BATCH_SIZE = 2**20
# Entry d selects the bits of a node's edge bitmap that represent distances up to and including d.
_EDGE_MASKS_BY_DISTANCE = np.array(
    [2**distance - 1 for distance in range(_FINGERPRINT_BITS + 1)], np.uint64
)


def simhash(text: ColumnOrName, shingle_size: int = SHINGLE_SIZE) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes, counting duplicates.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. Text with fewer than ``shingle_size``
    words forms a single shingle. Null text or text with no words returns 0.
    """
    if shingle_size < 1:
        raise ValueError("A shingle needs at least one word")

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        words, text_indices = split_words(pc.ascii_lower(texts))
        word_counts = np.bincount(text_indices, minlength=len(texts))
        shingle_counts = np.maximum(
            word_counts - shingle_size + 1, np.minimum(word_counts, 1)
        )
        starts, text_indices = concat_ranges(
            segment_offsets(word_counts), shingle_counts
        ), segment_ids(shingle_counts)
        parts = [
            words.take(pa.array(starts + i, mask=(word_counts <= i)[text_indices]))
            for i in range(shingle_size)
        ]
        hashes = hash_strings(
            pc.binary_join_element_wise(*parts, " ", null_handling="skip")
        )

        byte_to_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1
        ).astype(float)
        votes = [
            np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ byte_to_bits
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(2 * np.hstack(votes) > shingle_counts[:, None]).view(np.int64)
        )

    return make_text_udf(compute_fingerprints, "bigint")(text)


def simhash_components(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``: the minimum id in its connected component,
    where edges link fingerprints within Hamming distance ``max_distance``.

    ``tree_size`` and ``broadcast_bytes`` affect execution only, not the result. The trees are broadcast if their total
    size is at most ``broadcast_bytes``; otherwise each is shuffled only to the tasks that search it.

    Texts are never truncated. Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows
    are preserved. Rows with a null ``doc_id`` use a surrogate key of at least 2**62. Empty input returns no rows.
    Other columns are ignored.
    """
    members = docs.select(
        "doc_id",
        document_key().alias("key"),
        simhash("text", shingle_size).alias("fingerprint"),
    )
    return link_fingerprints(members, max_distance, tree_size, broadcast_bytes).select(
        "doc_id", "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_SIZE, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the lowest-id document in each of the ``simhash_components``, preserving all columns regardless of name.

    Rows with the same id and text are deduplicated. Different texts that share an id are kept or dropped together.
    """
    members = docs.select(document_key().alias("doc_id"), "text")
    canonical = simhash_components(members, shingle_size, max_distance).filter(
        "doc_id = component_id"
    )
    retained = wrap_rows(docs, key=document_key()).join(
        canonical.select(F.col("doc_id").alias("key")), "key", "semi"
    )
    dedupe_window = Window.partitionBy("key", F.xxhash64("row.text")).orderBy(
        F.to_json(F.col("row").dropFields("text"))
    )
    return unwrap_rows(
        retained.withColumn("copy", F.row_number().over(dedupe_window)).filter(
            "copy = 1"
        )
    )


def link_fingerprints(
    members: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``least``, the minimum key in the connected component, to rows with ``key`` and a 64-bit ``fingerprint``."""
    if not 0 <= max_distance < _FINGERPRINT_BITS // 4:
        raise ValueError(
            f"The distance must be between 0 and {_FINGERPRINT_BITS // 4 - 1} bits, not {max_distance}"
        )
    with steps(members.sparkSession) as materialize_step:
        members = materialize(members)
        edges = _find_near_duplicate_edges(
            members.select("fingerprint"),
            max_distance,
            tree_size,
            broadcast_bytes,
            materialize_step,
        )
        return members.join(get_component_min_ids(members, edges), "fingerprint")


def _find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int,
    broadcast_bytes: int,
    materialize_step: Materializer,
) -> DataFrame:
    """Return edges that form the same connected components as all near-duplicate pairs, without listing every pair."""
    distinct = materialize_step(fingerprints.distinct())
    num_fingerprints = distinct.count()
    masks = build_block_masks(num_fingerprints, radius)
    shards_per_mask = num_fingerprints // _TARGET_SHARD_SIZE + 1
    shard_ids = [
        F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(mask)), F.lit(shards_per_mask)
        )
        + mask_idx * shards_per_mask
        for mask_idx, mask in enumerate(masks)
    ]
    sharded = distinct.select(
        "fingerprint", F.explode(F.array(*shard_ids)).alias("shard")
    )
    salted = with_salt(
        sharded,
        materialize_step(find_skewed_keys(sharded, ["shard"], tree_size)),
        "fingerprint",
    )
    grouped = salted.groupBy("shard", "part").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("members")
    )
    build_trees_udf = F.arrow_udf(
        _build_bk_trees, "struct<nodes: array<bigint>, edges: array<bigint>>"
    )
    trees = materialize_step(
        grouped.select("shard", "part", build_trees_udf("members").alias("tree"))
    )

    probes = trees.selectExpr("shard", "part AS probe_part", "tree.nodes AS probes")
    can_broadcast = num_fingerprints * len(masks) * _BYTES_PER_NODE <= broadcast_bytes
    searches = probes.join(
        F.broadcast(trees) if can_broadcast else trees, "shard"
    ).filter("part <= probe_part")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_comparisons = (
                flatten_list_array(batch["probes"])[1]
                * flatten_list_array(batch["nodes"])[1]
            )
            for part in slice_by_cost(max_comparisons, _COMPARISON_BATCH_SIZE):
                yield contract(*_search_bk_trees(batch[part], radius))

    # Materialize the edges, since contracting them further in the same task would need a second Python worker.
    # Executors reuse workers in rotation, so each worker would also hold its own copy of whatever later jobs load.
    return materialize_step(
        searches.select("probes", "tree.*").mapInArrow(
            search_trees, "node bigint, root bigint"
        )
    )


def build_block_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    More blocks produce more, but wider, masks. Uses the fewest blocks whose masks can distinguish all shards.
    """
    num_blocks = radius + 1
    while (
        2 ** (_FINGERPRINT_BITS * (num_blocks - radius) // num_blocks)
        * _TARGET_SHARD_SIZE
        < num_fingerprints
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_bk_trees(members: pa.Array) -> pa.Array:
    """Build a BK-tree for each list of distinct fingerprints, one level at a time, vectorized across all trees.

    ``nodes`` are in level order, with siblings sorted by distance. Bit d - 1 of a node's ``edges`` is set if it has a
    child at distance d, so any child can be located with a popcount.
    """
    values, sizes = flatten_list_array(members)
    values = values.view(np.uint64)
    tree_ids = segment_ids(sizes)
    edges = np.zeros(len(values), np.uint64)
    levels = [np.arange(0)]
    pending = np.arange(len(values))
    slot_keys = tree_ids
    while len(pending):
        _, first_idx, slot_ids = np.unique(
            slot_keys, return_index=True, return_inverse=True
        )
        levels.append(pending[first_idx])
        parents = levels[-1][slot_ids]
        is_descendant = pending != parents
        pending = pending[is_descendant]
        parents = parents[is_descendant]
        slot_ids = slot_ids[is_descendant]
        distances = np.bitwise_count(values[pending] ^ values[parents])
        np.bitwise_or.at(edges, parents, np.uint64(1) << (distances - 1))
        slot_keys = slot_ids * (_FINGERPRINT_BITS + 1) + distances
    order = np.concatenate(levels)
    order = order[np.argsort(tree_ids[order], kind="stable")]
    return to_struct(
        nodes=to_list_array(values[order], sizes),
        edges=to_list_array(edges[order], sizes),
    )


def _search_bk_trees(
    searches: pa.RecordBatch, radius: int
) -> tuple[pa.Array, pa.Array]:
    """Search each row's tree and return all (probe, node) pairs within ``radius`` as two parallel arrays."""
    (probes, probe_counts), (nodes, sizes) = flatten_list_array(
        searches["probes"]
    ), flatten_list_array(searches["nodes"])
    edges = flatten_list_array(searches["edges"])[0].view(np.uint64)
    child_offsets = segment_offsets(np.bitwise_count(edges)) + segment_ids(sizes) + 1

    frontier = np.repeat(segment_offsets(sizes), probe_counts)
    matches = [np.empty((2, 0), np.int64)]
    while len(frontier):
        distances = np.bitwise_count((probes ^ nodes[frontier]).view(np.uint64)).astype(
            np.int64
        )
        is_match = distances <= radius
        matches.append(np.stack([probes[is_match], nodes[frontier[is_match]]]))
        child_start = np.bitwise_count(
            edges[frontier]
            & _EDGE_MASKS_BY_DISTANCE.take(distances - radius - 1, mode="clip")
        )
        child_end = np.bitwise_count(
            edges[frontier]
            & _EDGE_MASKS_BY_DISTANCE.take(distances + radius, mode="clip")
        )
        child_counts = (child_end - child_start).astype(np.int64)
        probes = np.repeat(probes, child_counts)
        frontier = concat_ranges(child_offsets[frontier] + child_start, child_counts)
    left, right = np.hstack(matches)
    return pa.array(left), pa.array(right)
