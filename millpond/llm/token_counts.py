"""Incremental token counts, updated after edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are consecutive spans of whole pre-tokens, and every node stores the
character and token counts of its subtree, so the root holds the document's totals. An edit locates its leaves by
descending the character sums. Only those leaves are re-encoded, and their ancestors' sums are updated.
"""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millpond.llm.arrays import (
    segment_ids,
    concat_ranges,
    segment_offsets,
    to_list_array,
    to_struct,
)
from millpond.llm.encoding import Encoder
from millpond.llm.frames import wrap_rows, unwrap_rows
from millpond.llm.texts import (
    filled,
    make_text_udf,
    slice_texts_by_bytes,
    get_utf8_buffers,
)
from millpond.operators.keyed import find_skewed_keys
from millpond.operators.numbering import with_offset
from millpond.storage.scratch import materialize, relay

LEAF_CHUNKS = 48
EDITS_PER_BATCH = 100_000

_EDIT_ORDER = ["revision", "start", "length", "replacement"]
_TREE_TYPE = "struct<chars: array<int>, tokens: array<int>>"


def index_tokens(
    docs: DataFrame, encoder: Encoder, leaf_chunks: int = LEAF_CHUNKS
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, and the ``token_tree`` required by ``apply_edits``.

    A leaf has about ``leaf_chunks`` words. Null or empty text has no tokens, and duplicate rows get identical results.
    Empty input returns no rows. Other columns are preserved unless they share a name with an added column.
    """
    build_tree_udf = make_text_udf(
        lambda texts: _build_trees(*_split_into_leaves(texts, encoder, leaf_chunks)),
        _TREE_TYPE,
    )
    rows = wrap_rows(docs, tree=build_tree_udf("text"))
    return unwrap_rows(rows, n_tokens=_count("tree"), token_tree=F.col("tree"))


def apply_edits(
    indexed_docs: DataFrame,
    edits: DataFrame,
    encoder: Encoder,
    leaf_chunks: int = LEAF_CHUNKS,
    edits_at_once: int = EDITS_PER_BATCH,
) -> DataFrame:
    """Apply ``edits`` to the output of ``index_tokens``, updating ``text``, ``n_tokens`` and ``token_tree``.

    An edit has ``doc_id``, ``revision``, ``replacement``, and the ``start`` and ``length`` of the range to replace, in
    code points. A document's edits are applied sequentially by revision, with ties broken by start, length and
    replacement. Adds ``n_edits`` and ``reencoded_chars``. A document with more than ``edits_at_once`` edits is
    processed in batches.

    Ranges are clipped to the text. A null length or replacement defaults to 0 or '', null revisions sort first, and
    edits without ``start`` or a matching ``doc_id`` are ignored. Edits are deduplicated, and every copy of a duplicate
    document is edited. Null text is treated as empty if edited and otherwise stays null. Either input may be empty.
    Other columns of ``indexed_docs`` are preserved unless they share a name with an added column.
    """
    rows = wrap_rows(
        indexed_docs,
        doc_id=F.col("doc_id"),
        n_edits=F.lit(0).cast("bigint"),
        reencoded=F.lit(0),
    )
    edits = edits.dropna(subset=["doc_id", "start"]).selectExpr(
        "doc_id",
        "revision",
        "start",
        "greatest(length, 0) AS length",
        "coalesce(replacement, '') AS replacement",
    )
    apply_batch = partial(_apply_edit_batch, encoder=encoder, leaf_chunks=leaf_chunks)

    skewed_keys = materialize(find_skewed_keys(edits, ["doc_id"], edits_at_once))
    if num_batches := skewed_keys.agg(F.max("parts")).first()[0]:
        skewed_rows, skewed_edits = (
            df.join(skewed_keys, "doc_id", "semi") for df in (rows, edits)
        )
        numbered_edits = materialize(
            with_offset(
                skewed_edits.distinct().withColumn("one", F.lit(1)),
                "one",
                _EDIT_ORDER,
                ["doc_id"],
            )
        )
        with relay() as checkpoint:
            for batch_index, materializer in enumerate(
                [checkpoint] * (num_batches - 1) + [materialize]
            ):
                skewed_rows = materializer(
                    apply_batch(
                        skewed_rows,
                        numbered_edits.filter(
                            f"offset div {edits_at_once} = {batch_index}"
                        ),
                    )
                )
        updated = apply_batch(
            *(df.join(skewed_keys, "doc_id", "anti") for df in (rows, edits))
        ).unionByName(skewed_rows)
    else:
        updated = apply_batch(rows, edits)
    counts = {"n_edits": F.col("n_edits"), "reencoded_chars": F.col("reencoded")}
    return unwrap_rows(updated, n_tokens=_count("row.token_tree"), **counts)


def _apply_edit_batch(
    rows: DataFrame, edits: DataFrame, encoder: Encoder, leaf_chunks: int
) -> DataFrame:
    sorted_edits = F.transform(
        F.sort_array(F.collect_set(F.struct(*_EDIT_ORDER))),
        lambda edit: edit.dropFields("revision"),
    )
    edit_logs = edits.groupBy("doc_id").agg(sorted_edits.alias("log"))

    def edit_texts(texts: pa.Array, trees: pa.Array, edit_logs: pa.Array) -> pa.Array:
        texts = filled(texts)
        slices = slice_texts_by_bytes(texts)
        return pa.concat_arrays(
            [
                _edit_documents(texts[s], trees[s], edit_logs[s], encoder, leaf_chunks)
                for s in slices
            ]
        )

    def if_edited(column: str) -> Column:
        return F.when(F.isnotnull("log"), F.col(column))

    edit_udf = F.arrow_udf(
        edit_texts, f"struct<text: string, tree: {_TREE_TYPE}, reencoded: bigint>"
    )
    joined = rows.join(edit_logs, "doc_id", "left")
    edited = joined.withColumn(
        "new", edit_udf(if_edited("row.text"), if_edited("row.token_tree"), "log")
    )
    new_row = (
        F.col("row")
        .withField("text", F.col("new.text"))
        .withField("token_tree", F.col("new.tree"))
    )
    return edited.select(
        "doc_id",
        F.when(F.isnull("log"), F.col("row")).otherwise(new_row).alias("row"),
        F.expr("n_edits + coalesce(array_size(log), 0) AS n_edits"),
        F.expr("reencoded + new.reencoded AS reencoded"),
    )


def _count(tree_column: str) -> Column:
    return F.col(tree_column)["tokens"][1].cast("bigint")


def _split_into_leaves(
    texts: pa.StringArray, encoder: Encoder, leaf_chunks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a two-row array of character and token counts per leaf, and the leaf count per text (at least one)."""
    encoded = encoder.encode(texts)
    chunk_counts = np.diff(encoded.first_chunks)
    leaf_counts = np.maximum((chunk_counts + leaf_chunks // 2) // leaf_chunks, 1)
    text_ids = segment_ids(leaf_counts)
    leaf_starts = (
        encoded.first_chunks[text_ids]
        + concat_ranges(np.zeros_like(leaf_counts), leaf_counts)
        * chunk_counts[text_ids]
        // leaf_counts[text_ids]
    )
    chunk_bounds = np.append(leaf_starts, encoded.first_chunks[-1])

    byte_bounds = encoded.byte_offsets[chunk_bounds]
    continuation_bytes = np.flatnonzero(get_utf8_buffers(texts)[0] >> 6 == 0b10)
    char_bounds = byte_bounds - np.searchsorted(continuation_bytes, byte_bounds)
    return np.diff([char_bounds, encoded.id_offsets[chunk_bounds]]), leaf_counts


def _build_trees(leaves: np.ndarray, leaf_counts: np.ndarray) -> pa.StructArray:
    """Build array-backed segment trees: root at 1, children of n at 2n and 2n + 1, and leaves in the second half."""
    widths = 2 ** np.ceil(np.log2(leaf_counts)).astype(np.int64)
    tree_offsets = segment_offsets(2 * widths)
    sums = np.zeros((2, 2 * widths.sum()), np.int32)
    sums[:, concat_ranges(tree_offsets + widths, leaf_counts)] = leaves
    level_widths = widths
    while (level_widths := level_widths // 2).any():
        nodes = concat_ranges(level_widths, level_widths)
        offsets = np.repeat(tree_offsets, level_widths)
        sums[:, offsets + nodes] = (
            sums[:, offsets + 2 * nodes] + sums[:, offsets + 2 * nodes + 1]
        )
    return to_struct(
        chars=to_list_array(sums[0], 2 * widths),
        tokens=to_list_array(sums[1], 2 * widths),
    )


class _EditBuffer:
    """A mutable text and its segment tree. Token counts of ``stale`` leaves are unknown until they are re-encoded."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]):
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self.stale: set[int] = set()

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Apply an edit and merge the affected leaves into one stale leaf.

        The merge includes the character on each side of the edit, so that the outer leaf boundaries stay valid.
        """
        start, end = (
            min(max(offset, 0), len(self.text)) for offset in (start, start + length)
        )
        first_leaf = self._leaf_at(max(start - 1, 0))
        merged_size = len(replacement) - (end - start)
        for leaf in range(first_leaf, self._leaf_at(min(end, len(self.text) - 1)) + 1):
            merged_size += self.chars[leaf]
            if leaf != first_leaf:
                self._set(leaf, 0, 0)
        self._set(first_leaf, merged_size, 0)
        self.stale.add(first_leaf)
        self.text = self.text[:start] + replacement + self.text[end:]

    def stale_texts(self) -> list[str]:
        starts = {leaf: self._start_of(leaf) for leaf in sorted(self.stale)}
        return [
            self.text[start : start + self.chars[leaf]]
            for leaf, start in starts.items()
        ]

    def settle(self, new_leaves: list[list[list[int]]]) -> None:
        """Replace each stale leaf with its re-encoded leaves, rebuilding the tree if any leaf was split."""
        replacements = dict(zip(sorted(self.stale), new_leaves))
        if all(len(leaves) == 1 for leaves in new_leaves):
            for leaf, (sizes,) in replacements.items():
                self._set(leaf, *sizes)
            return
        nonempty_leaves = [
            leaf
            for leaf in range(len(self.chars) // 2, len(self.chars))
            if self.chars[leaf]
        ]
        leaves = [
            sizes
            for leaf in nonempty_leaves
            for sizes in replacements.get(leaf, [(self.chars[leaf], self.tokens[leaf])])
        ]
        self.chars, self.tokens = (
            _build_trees(np.array(leaves).T, np.array([len(leaves)]))[0]
            .as_py()
            .values()
        )

    def _leaf_at(self, offset: int) -> int:
        node, chars = 1, self.chars
        while 2 * node < len(chars):
            node *= 2
            if offset >= chars[node] and chars[node + 1]:
                offset, node = offset - chars[node], node + 1
        return node

    def _start_of(self, node: int) -> int:
        start = 0
        while node > 1:
            start = start + (self.chars[node - 1] if node % 2 else 0)
            node = node // 2
        return start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _edit_documents(
    texts: pa.StringArray,
    trees: pa.StructArray,
    edit_logs: pa.ListArray,
    encoder: Encoder,
    leaf_chunks: int,
) -> pa.StructArray:
    """Apply all edits to a slice of documents, then re-encode the affected leaves in a single batch."""
    sums = [
        field.fill_null([0, 0]).to_numpy(zero_copy_only=False)
        for field in trees.flatten()
    ]
    buffers = [
        _EditBuffer(text, chars.tolist(), tokens.tolist())
        for text, chars, tokens in zip(texts.to_pylist(), *sums)
    ]
    for buffer, edit_log in zip(buffers, edit_logs.to_pylist()):
        for edit in edit_log or ():
            buffer.replace(**edit)

    stale_by_doc = [buffer.stale_texts() for buffer in buffers]
    stale_texts = pa.array(
        [text for spans in stale_by_doc for text in spans], pa.string()
    )
    leaves, leaf_counts = _split_into_leaves(stale_texts, encoder, leaf_chunks)
    leaves = iter(leaves.T.tolist())
    new_leaves = (list(islice(leaves, count)) for count in leaf_counts.tolist())
    for buffer in buffers:
        buffer.settle(list(islice(new_leaves, len(buffer.stale))))

    return to_struct(
        text=pa.array([buffer.text for buffer in buffers], pa.string()),
        tree=to_struct(
            chars=pa.array([buffer.chars for buffer in buffers], pa.list_(pa.int32())),
            tokens=pa.array(
                [buffer.tokens for buffer in buffers], pa.list_(pa.int32())
            ),
        ),
        reencoded=np.array([sum(map(len, spans)) for spans in stale_by_doc], np.int64),
    )
