import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millpond.llm.encoding import Encoder
from millpond.llm.token_counts import apply_edits, index_tokens
from millpond.operators.frames import create_frame
from millpond.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    create_texts_df,
    generate_long_text,
)
from tests.support.tables import assert_same_rows

EDIT_SCHEMA = (
    "doc_id bigint, revision int, start bigint, length bigint, replacement string"
)
REPLACEMENTS = [
    "",
    "",
    " ",
    "\n ",
    "'s",
    ".",
    ",x",
    "́",
    "\xa0",
    "\U0001f30a",
    "12",
    "<|endoftext|>",
    "in " * 40,
]


def assert_segment_tree_sums(sums):
    assert all(
        sums[node] == sums[2 * node] + sums[2 * node + 1]
        for node in range(1, len(sums) // 2)
    )


@pytest.mark.parametrize(
    ("name", "leaf_chunks"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 4)]
)
def test_incremental_counts_match_full_encoding_after_random_edits(
    spark, rng, name, leaf_chunks
):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = Encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)
    texts = [
        generate_prose(rng, rng.randrange(6), rng.choice(["en", "es"]))
        for _ in range(150)
    ]
    indexed_df = index_tokens(
        create_texts_df(spark, enumerate(texts)), encoder, leaf_chunks
    )
    for _ in range(3):
        edits = []
        for revision in range(900):
            doc_id = rng.randrange(len(texts))
            length = rng.choice([0, 0, 1, 1, 3, 80])
            replacement = rng.choice(REPLACEMENTS)
            start = rng.choice(
                [
                    0,
                    len(texts[doc_id]),
                    *rng.choices(range(len(texts[doc_id]) + 1), k=6),
                ]
            )
            texts[doc_id] = (
                texts[doc_id][:start] + replacement + texts[doc_id][start + length :]
            )
            edits.append((doc_id, revision, start, length, replacement))
        unordered_edits_df = create_frame(
            spark, rng.sample(edits, len(edits)), EDIT_SCHEMA
        )
        indexed_df = materialize(
            apply_edits(indexed_df, unordered_edits_df, encoder, leaf_chunks)
        )

        rows = indexed_df.orderBy("doc_id").collect()
        assert [row.text for row in rows] == texts
        for row in rows:
            assert row.n_tokens == len(
                tokenizer.encode(row.text, add_special_tokens=False)
            )
            assert row.token_tree.chars[1] == len(row.text)
            assert_segment_tree_sums(row.token_tree.chars)
            assert_segment_tree_sums(row.token_tree.tokens)


def test_edit_to_long_text_reencodes_only_surrounding_text(
    spark, encoder, encode_whole
):
    text = generate_long_text()
    indexed_df = index_tokens(create_texts_df(spark, [(1, text)]), encoder)
    edited_row = apply_edits(
        indexed_df, create_frame(spark, [(1, 0, 10**6, 5, "new")], EDIT_SCHEMA), encoder
    ).first()
    assert edited_row.n_tokens == len(
        encode_whole(text[: 10**6] + "new" + text[10**6 + 5 :])
    )
    assert 0 < edited_row.reencoded_chars < 1000


def test_skewed_edits_are_applied_in_batches(spark, encoder, encode_whole):
    edits = [(1, revision, 0, 1, f"{revision} w") for revision in range(25)] + [
        (2, 0, 0, 0, "more ")
    ]
    text = "start"
    for *_, replacement in edits[:-1]:
        text = replacement + text[1:]
    indexed_df = index_tokens(
        create_texts_df(spark, [(1, "start"), (2, "calm"), (None, "still")]), encoder
    )
    edited_df = apply_edits(
        indexed_df,
        create_frame(spark, edits + edits[9:11], EDIT_SCHEMA),
        encoder,
        edits_at_once=10,
    )
    assert_same_rows(
        edited_df.select("text", "n_tokens", "n_edits"),
        [(text, len(encode_whole(text)), 25), ("more calm", 2, 1), ("still", 1, 0)],
    )


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, encoder, encode_whole
):
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    docs_df = create_texts_df(
        spark, [*unchanged_rows, (20, None), (21, "ab cd"), (21, "ab cd")]
    )
    indexed_df = index_tokens(
        docs_df.withColumns(dict.fromkeys(["tree", "log", "n_tokens"], F.lit("x"))),
        encoder,
    )
    edits = [
        (20, 1, 50, 9, "far"),
        (20, 1, 50, 9, "far"),
        (20, None, -4, None, "so "),
        (21, 1, 0, 1, None),
    ]
    edits += [
        (21, 1, 3, -2, "!"),
        (1, 1, None, 1, "x"),
        (None, 1, 0, 1, "x"),
        (99, 1, 0, 1, "x"),
    ]
    edited_df = apply_edits(
        indexed_df,
        create_frame(spark, edits, EDIT_SCHEMA).withColumn("text", F.lit("x")),
        encoder,
    )
    expected = [
        *((*row, 0) for row in unchanged_rows),
        (20, "so far", 2),
        (21, "b c!d", 2),
        (21, "b c!d", 2),
    ]
    assert_same_rows(
        edited_df.select("doc_id", "text", "n_edits", "n_tokens", "tree", "log"),
        [(*row, len(encode_whole(row[1])), "x", "x") for row in expected],
    )


def test_handles_empty_documents_and_edits_tables(spark, encoder):
    empty_edits_df = create_frame(spark, [], EDIT_SCHEMA)
    assert apply_edits(
        index_tokens(create_texts_df(spark, []), encoder), empty_edits_df, encoder
    ).isEmpty()
    assert (
        apply_edits(
            index_tokens(create_texts_df(spark, [(1, "a b")]), encoder),
            empty_edits_df,
            encoder,
        )
        .first()
        .n_tokens
        == 2
    )
