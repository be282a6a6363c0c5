import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_identified, run
from millpond.operators.frames import create_frame
from millpond.storage.scratch import materialize, unmarked_writer
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_prose,
    get_sample_dir,
    generate_long_text,
    mutate_text,
)


def run_all_stages(spark, docs_df):
    outputs, schema = [], docs_df.dtypes
    for _, stage in STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, "unused"))
        outputs.append(docs_df.collect())
    return outputs


def test_each_stage_processes_previous_stage_output(spark, rng, encode_whole):
    clean_docs = {
        doc_id: (generate_prose(rng, 12, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 15)
    }
    passage = generate_prose(rng, 6)
    long_text = generate_long_text()
    edge_cases = [
        *[
            (100, None, "en"),
            (101, "", None),
            (102, "12 34 !!", "de"),
            (103, generate_prose(rng, 9, "de"), None),
        ],
        *[(104, clean_docs[0][0], "en"), (1, *clean_docs[1])],
        *[(105, long_text, "en"), (106, mutate_text(rng, long_text, 3), "en")],
        *[
            (107, f"{generate_prose(rng, 9)}\n{passage}", "en"),
            (108, f"{passage}\n{generate_prose(rng, 9)}", "en"),
            (109, passage, "en"),
        ],
        (None, generate_prose(rng, 9, "es"), "es"),
    ]
    rows = [
        (doc_id, text, lang, "src0" if doc_id % 5 else "src1", len(text))
        for doc_id, (text, lang) in clean_docs.items()
    ]
    docs_df = create_frame(
        spark, rows + [(*row, None, None) for row in edge_cases], DOCUMENT_SCHEMA
    )
    colliding_columns = [
        "row",
        "key",
        "score",
        "lang_pred",
        "removed_chars",
        "epoch",
        "length",
    ]
    identified, doc_deduped, span_deduped, mixed, packed = run_all_stages(
        spark, docs_df.withColumns(dict.fromkeys(colliding_columns, F.lit("x")))
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(docs_df.collect()) - count_ids(identified) == Counter(
        [100, 101, 102]
    )
    assert [row.lang for row in identified if row.doc_id == 103] == ["de"]
    assert count_ids(identified) - count_ids(doc_deduped) == Counter([1, 104, 106])
    assert count_ids(doc_deduped) - count_ids(span_deduped) == Counter([109])

    before, after = (
        {row.doc_id: row.text for row in rows} for rows in (doc_deduped, span_deduped)
    )
    assert {
        doc_id: text for doc_id, text in after.items() if text != before[doc_id]
    } == {108: before[108].split("\n")[1]}
    assert all(row.n_chars == len(row.text) for row in span_deduped)

    assert set(mixed) < set(span_deduped) and set(count_ids(mixed).values()) == {1, 2}
    assert {row[name] for row in mixed for name in colliding_columns} == {"x"}
    assert count_ids(chunk for chunk in packed if chunk.piece == 0) == count_ids(mixed)
    assert sum(chunk.length for chunk in packed) == sum(
        len(encode_whole(row.text)) + 1 for row in mixed
    )


def test_query_plans_have_at_most_one_python_operator(spark, rng, monkeypatch, capsys):
    python_operator_counts = []

    def counting_writer(df):
        df.explain()
        python_operator_counts.append(
            len(re.findall("EvalPython|InArrow|InPandas", capsys.readouterr().out))
        )
        return unmarked_writer(df)

    monkeypatch.setattr("millpond.storage.scratch.unmarked_writer", counting_writer)
    rows = [(doc_id, generate_prose(rng, 5), "en", "src0", None) for doc_id in range(9)]
    run_all_stages(spark, create_frame(spark, rows, DOCUMENT_SCHEMA))
    assert max(python_operator_counts) == 1


def test_empty_input_passes_through_all_stages(spark):
    assert run_all_stages(spark, create_frame(spark, [], DOCUMENT_SCHEMA)) == [
        []
    ] * len(STAGES)


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = create_frame(
        spark,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(["word", "1", None])
        ],
        DOCUMENT_SCHEMA,
    )
    assert keep_identified(spark, docs_df, "unused").collect() == [
        (0, "word", None, None, None)
    ]


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(STAGES[1:]).values(), [1, 3, 0, 3])),
    ids=dict(STAGES[1:]),
)
def test_downstream_stages_handle_all_null_rows(spark, stage, rows):
    docs_df = create_frame(
        spark, [(None,) * 5, (None,) * 5, (1, "", None, None, None)], DOCUMENT_SCHEMA
    )
    assert len(stage(spark, docs_df, "unused").collect()) == rows


def test_sample_corpus_packs_into_nearly_full_sequences(spark):
    num_tokens, num_sequences = (
        run(spark, get_sample_dir())
        .agg(F.sum("length"), F.count_distinct("sequence_id"))
        .first()
    )
    assert num_tokens > 0.97 * 2048 * num_sequences > 0
