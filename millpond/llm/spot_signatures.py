"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, "SpotSigs").

A signature is a common word (the anchor) followed by a short chain of content words. Anchors are frequent in prose
and rare in menus and tables, so a document's signature set represents its main text. Sets are compared by Jaccard
similarity, after pruning candidates with length and prefix filtering. Large clusters of near-duplicates are linked
first, in linear time, so that the exact similarity join can skip the pairs within them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.functions.columns import ColumnOrName, let
from millpond.llm.arrays import (
    flatten_list_array,
    hash_pairs,
    hash_strings,
    segment_ids,
    to_list_array,
)
from millpond.llm.frames import document_key, get_component_min_ids, steps
from millpond.llm.texts import normalize_words, make_text_udf
from millpond.operators.frames import empty_frame
from millpond.operators.graph import connected_components, contract
from millpond.operators.keyed import find_skewed_keys, replicate_for_salts, with_salt
from millpond.storage.scratch import Materializer, materialize, workspace

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had
    der die das den dem des ein eine ist sind war hat
    le la les un une est sont était ont
    el los las una es son era ha
    """.split())
# Prepositions, conjunctions and pronouns of the same languages, which are skipped when building a chain.
STOP_WORDS = tuple("""
    and as at but by for from in it not of on or that this to with
    als auch auf aus für im mit nicht sich und von zu
    au aux ce dans de du en et il ne par pas pour que qui sur
    al con del lo no para por se su y
    """.split())

SIMILARITY_THRESHOLD = 0.8
SIGNATURES_PER_BLOCK = 2**19

# Fixed cost per set, measured in signatures, so that the number of sets in a block is bounded as well.
_SET_OVERHEAD = 512
_SIGNATURE_BATCH_SIZE = 2048
_PAIRS_PER_COPY = 64
# Tolerance on the bounds, so that rounding never prunes a pair that is exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotRule:
    """Signature settings: after each anchor, take every ``spot_distance``-th content word, ``chain_length`` times."""

    anchors: tuple[str, ...] = ANCHORS
    function_words: tuple[str, ...] = STOP_WORDS
    spot_distance: int = 1
    chain_length: int = 3

    def __post_init__(self) -> None:
        if min(self.spot_distance, self.chain_length) < 1:
            raise ValueError(
                "The distance and the length of a chain must be at least 1"
            )


def spot_signatures(text: ColumnOrName, rule: SpotRule = SpotRule()) -> Column:
    """Return the sorted, distinct signatures of the full text as 64-bit hashes, ignoring case and punctuation.

    A chain truncated by the end of the text is kept if it has a content word. A text with no chains uses the hash of
    the trimmed text as its only signature, so it matches only exact duplicates. Null or blank text gives an empty set.
    """

    def compute_signatures(texts: pa.StringArray) -> pa.ListArray:
        vocab, word_ids, text_ids = normalize_words(texts, r"\pL\pN")
        hashes = hash_strings(vocab)

        def build_word_mask(words: tuple[str, ...]) -> np.ndarray:
            return pc.is_in(vocab, pa.array(words, pa.string())).to_numpy(
                zero_copy_only=False
            )[word_ids]

        anchor_indices = np.flatnonzero(build_word_mask(rule.anchors))
        is_content = ~build_word_mask(rule.anchors + rule.function_words)
        content_hashes = np.append(hashes[word_ids[is_content]], np.uint64(0))
        content_text_ids = np.append(text_ids[is_content], -1)
        content_offsets = np.cumsum(is_content)[anchor_indices]
        text_ids = text_ids[anchor_indices]
        chains = hashes[word_ids[anchor_indices]]
        has_word = np.zeros(len(anchor_indices), bool)
        for step in range(1, rule.chain_length + 1):
            content_indices = (
                np.minimum(
                    content_offsets + step * rule.spot_distance, len(content_text_ids)
                )
                - 1
            )
            is_in_text = content_text_ids[content_indices] == text_ids
            chains = np.where(
                is_in_text, hash_pairs(chains, content_hashes[content_indices]), chains
            )
            has_word |= is_in_text

        sizes = np.bincount(text_ids[has_word], minlength=len(texts))
        trimmed = pc.utf8_trim_whitespace(texts)
        needs_fallback = (sizes == 0) & (pc.binary_length(trimmed).to_numpy() > 0)
        signatures = np.insert(
            chains[has_word],
            np.cumsum(sizes)[needs_fallback],
            hash_strings(trimmed.filter(needs_fallback)),
        )
        return to_list_array(signatures, sizes + needs_fallback)

    return F.sort_array(
        F.array_distinct(make_text_udf(compute_signatures, "array<bigint>")(text))
    )


def fingerprint(signatures: ColumnOrName) -> Column:
    """Return a 64-bit hash of a signature set."""
    return F.xxhash64(signatures)


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1.0 if both are empty."""

    def jaccard(intersection_size: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                intersection_size, F.size(left) + F.size(right) - intersection_size
            ),
            F.lit(1.0),
        )

    return let(F.size(F.array_intersect(left, right)), jaccard)


def cluster_by_similarity(
    docs: DataFrame,
    rule: SpotRule = SpotRule(),
    threshold: float = SIMILARITY_THRESHOLD,
    block_signatures: int = SIGNATURES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``class_id`` for every row.

    ``class_id`` is the minimum id in the row's connected component, where edges are pairs with a ``jaccard_similarity``
    of at least ``threshold``. The search is exact; ``block_signatures`` only controls the block size.

    Null and blank texts form one cluster. Duplicate rows are preserved, and a row without ``doc_id`` uses a surrogate
    key of at least 2**62. Texts are never truncated. Empty input returns no rows; other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    relaxed_threshold = threshold * (1 - _EPSILON)
    with steps(docs.sparkSession) as keep:
        with workspace() as materialize_temp:
            doc_signatures = docs.select(
                "doc_id",
                document_key().alias("key"),
                spot_signatures("text", rule).alias("set"),
            )
            doc_signatures = materialize_temp(
                doc_signatures.withColumn("fingerprint", fingerprint("set"))
            )
            members = materialize(doc_signatures.drop("set"))
            sets = keep(
                doc_signatures.select("fingerprint", "set").dropDuplicates(
                    ["fingerprint"]
                )
            )
        candidates = keep(
            _find_candidates(
                sets, keep(_build_pruned_index(sets, relaxed_threshold, keep)), keep
            )
        )
        oversized_clusters = _find_oversized_clusters(
            candidates, relaxed_threshold, block_signatures, keep
        )
        regrouped = candidates.join(
            oversized_clusters, "fingerprint", "left"
        ).withColumn("home", F.coalesce("crowd", "home"))
        blocks = _build_blocks(regrouped, block_signatures, keep)
        clusters = get_component_min_ids(
            members,
            _compare_blocks(
                blocks, _find_block_pairs(blocks), relaxed_threshold, keep
            ).union(oversized_clusters),
        )
    return members.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", F.col("least").alias("class_id")
    )


def _build_pruned_index(
    sets: DataFrame, threshold: float, keep: Materializer
) -> DataFrame:
    """Build an inverted index of fingerprints in which any two similar sets share a posting ``list``.

    Length filter: the threshold bounds the size ratio of similar sets, so they fall in the same or adjacent length
    partitions. Prefix filter: with signatures sorted by ascending frequency, their prefixes must overlap. Signatures
    unique to one set sort first and need no posting list, so most sets are not indexed at all.
    """
    exploded = sets.select(
        "fingerprint", F.size("set").alias("size"), F.explode("set").alias("signature")
    )
    shared_signatures = keep(exploded.groupBy("signature").count().filter("count > 1"))
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "signature"))).alias(
        "shared"
    )
    ordered = (
        exploded.join(shared_signatures, "signature")
        .groupBy("fingerprint", "size")
        .agg(rarest_first)
    )

    prefix_length = F.size("shared") - F.ceil(F.col("size") * threshold).cast("int") + 1
    partition = F.floor(F.log("size") / -math.log(threshold))
    return (
        ordered.filter(prefix_length > 0)
        .select(
            "fingerprint",
            "size",
            F.explode(F.slice("shared.signature", 1, prefix_length)).alias("signature"),
        )
        .withColumn("partition", F.explode(F.array(partition, partition + 1)))
        .select("fingerprint", F.xxhash64("signature", "partition").alias("list"))
    )


def _find_candidates(
    sets: DataFrame, postings: DataFrame, keep: Materializer
) -> DataFrame:
    """Return sets that share posting ``lists``, with the longest as blocking key (``home``) and a cost (``load``)."""
    list_lengths = keep(postings.groupBy("list").count().filter("count > 1"))
    longest_list = F.max(F.struct("count", "list"))["list"].alias("home")
    lists_per_set = (
        postings.join(list_lengths, "list")
        .groupBy("fingerprint")
        .agg(longest_list, F.collect_set("list").alias("lists"))
    )
    return lists_per_set.join(sets, "fingerprint").withColumn(
        "load", F.size("set") + _SET_OVERHEAD
    )


def _find_oversized_clusters(
    candidates: DataFrame, threshold: float, block_signatures: int, keep: Materializer
) -> DataFrame:
    """Find clusters larger than one block and map each ``fingerprint`` to its cluster's minimum (``crowd``).

    When a blocking key spans several blocks, each is compared only with the first, and the first blocks with each
    other. Edges missed here are found by the later exact search, which only skips pairs within an oversized cluster.
    """
    with workspace() as materialize_temp:
        skewed_keys = materialize_temp(
            find_skewed_keys(candidates, ["home"], block_signatures, F.col("load"))
        )
        if skewed_keys.isEmpty():
            return empty_frame(
                candidates.sparkSession, "fingerprint bigint, crowd bigint"
            )
        skewed_candidates = candidates.join(skewed_keys, "home", "semi")
        blocks = _build_blocks(
            skewed_candidates.withColumn("crowd", F.lit(None).cast("bigint")),
            block_signatures,
            materialize_temp,
        )
        first_blocks = materialize_temp(
            blocks.groupBy("home").agg(F.min("block").alias("block"))
        )
        star_pairs = (
            first_blocks.join(blocks.selectExpr("home", "block AS other"), "home")
            .filter("block < other")
            .drop("home")
        )
        pairs = _find_block_pairs(blocks.join(first_blocks, "block", "semi")).union(
            star_pairs
        )

        roots = connected_components(
            _compare_blocks(blocks, pairs, threshold, materialize_temp)
        ).toDF("fingerprint", "root")
        clustered = skewed_candidates.join(roots, "fingerprint", "left").withColumn(
            "crowd", F.coalesce("root", "fingerprint")
        )
        oversized_clusters = materialize_temp(
            find_skewed_keys(clustered, ["crowd"], block_signatures, F.col("load"))
        )
        return keep(
            clustered.join(oversized_clusters, "crowd", "semi").select(
                "fingerprint", "crowd"
            )
        )


def _build_blocks(
    candidates: DataFrame, block_signatures: int, keep: Materializer
) -> DataFrame:
    """Group ``sets`` and ``lists`` into bounded blocks by salted blocking key. ``block`` is the minimum fingerprint."""
    skewed_keys = keep(
        find_skewed_keys(candidates, ["home"], block_signatures, F.col("load"))
    )
    return keep(
        with_salt(candidates, skewed_keys, "fingerprint")
        .groupBy("home", "crowd", "part")
        .agg(
            F.min("fingerprint").alias("block"),
            F.collect_list(F.struct("fingerprint", "set")).alias("sets"),
            F.array_distinct(F.flatten(F.collect_list("lists"))).alias("lists"),
        )
    )


def _find_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return pairs of blocks that share a posting list, including self-pairs, except within an oversized cluster.

    The first join treats an oversized cluster as a single group, so pairs of its own blocks are never generated.
    """
    postings = blocks.select(
        F.explode("lists").alias("list"),
        F.coalesce("crowd", "block").alias("party"),
        "block",
    )
    other_postings = postings.toDF("list", "other_party", "other")
    group_matches = postings.join(
        other_postings.drop("other").distinct(), "list"
    ).filter("party < other_party")
    cross_group_pairs = (
        group_matches.join(other_postings, ["list", "other_party"])
        .select("block", "other")
        .distinct()
    )
    return cross_group_pairs.union(
        blocks.filter("crowd IS NULL").selectExpr("block", "block AS other")
    )


def _compare_blocks(
    blocks: DataFrame, pairs: DataFrame, threshold: float, keep: Materializer
) -> DataFrame:
    """Return edges connecting similar sets in paired blocks. Blocks in many pairs are replicated to reduce skew."""

    def link_similar_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edge_batches = [
                _find_spanning_edges(left.values, right.values, threshold)
                for left, right in zip(*batch.columns)
            ]
            if edge_batches:
                yield pa.concat_batches(edge_batches)

    pairs_with_sets = pairs = keep(pairs)
    for side, other_side in (("block", "other"), ("other", "block")):
        skewed_keys = keep(find_skewed_keys(pairs, [side], _PAIRS_PER_COPY))
        replicas = replicate_for_salts(
            blocks.selectExpr(f"block AS {side}", f"sets AS {side}_sets"), skewed_keys
        )
        pairs_with_sets = (
            with_salt(pairs_with_sets, skewed_keys, other_side)
            .join(replicas, [side, "part"])
            .drop("part")
        )
    # Materialize the edges: contracting them in the same task would need a second Python worker.
    return keep(
        pairs_with_sets.select("block_sets", "other_sets").mapInArrow(
            link_similar_sets, "node bigint, root bigint"
        )
    )


def _find_spanning_edges(
    left: pa.StructArray, right: pa.StructArray, threshold: float
) -> pa.RecordBatch:
    """Return the fewest edges connecting the similar sets of two blocks. Overlaps are incidence matrix products."""
    (left_values, left_sizes), (right_values, right_sizes) = (
        flatten_list_array(side.field("set")) for side in (left, right)
    )
    shared_signatures = np.intersect1d(left_values, right_values)
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_signatures), _SIGNATURE_BATCH_SIZE):
        columns = shared_signatures[start : start + _SIGNATURE_BATCH_SIZE]
        overlaps += (
            _build_incidence_matrix(left_values, left_sizes, columns)
            @ _build_incidence_matrix(right_values, right_sizes, columns).T
        )
    left_indices, right_indices = np.nonzero(
        overlaps >= threshold * (left_sizes[:, None] + right_sizes - overlaps)
    )
    return contract(
        left.field("fingerprint").take(left_indices),
        right.field("fingerprint").take(right_indices),
    )


def _build_incidence_matrix(
    values: np.ndarray, sizes: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Build a 0/1 membership matrix with a row per set and a column per signature in the sorted ``columns``."""
    in_range = np.flatnonzero((columns[0] <= values) & (values <= columns[-1]))
    column_indices = np.searchsorted(columns, values[in_range])
    is_match = columns[column_indices] == values[in_range]
    matrix = np.zeros((len(sizes), len(columns)), np.float32)
    matrix[segment_ids(sizes)[in_range[is_match]], column_indices[is_match]] = 1
    return matrix
