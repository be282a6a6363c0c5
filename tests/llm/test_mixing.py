import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millpond.llm.mixing import MixLevel, allocate_leaf_budgets, mix_sources
from millpond.operators.frames import create_frame
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support.plain import group_by

LEVELS = [
    MixLevel("lang", {"en": 3, "de": 1}),
    MixLevel("source", {("en", "a"): 2, "off": 0}),
]


def compute_budgets(spark, available, total_tokens, levels=LEVELS, max_epochs=1):
    rows = [(path.split("/"), tokens) for path, tokens in available.items()]
    budgets_df = allocate_leaf_budgets(
        create_frame(spark, rows, "path array<string>, available bigint"),
        levels,
        total_tokens,
        max_epochs,
    )
    return {"/".join(row.path): row.budget for row in budgets_df.collect()}


@pytest.mark.parametrize(
    ("available", "expected"),
    [
        (
            {"en/a": 999, "en/b": 999, "de/a": 999, "de/off": 999},
            {"en/a": 200, "en/b": 100, "de/a": 100, "de/off": 0},
        ),
        (
            {"en/a": 50, "en/b": 999, "en/c": 110, "de/a": 999},
            {"en/a": 50, "en/b": 140, "en/c": 110, "de/a": 100},
        ),
        (
            {"en/a": 50, "en/b": 70, "de/a": 999, "de/b": 999},
            {"en/a": 50, "en/b": 70, "de/a": 140, "de/b": 140},
        ),
        ({"en/a": 5, "en/b": 0, "de/a": 7}, {"en/a": 5, "en/b": 0, "de/a": 7}),
    ],
    ids=["enough", "siblings_make_up_for_it", "then_the_next_level", "too_little"],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(
    spark, available, expected
):
    assert compute_budgets(spark, available, 400) == expected


def test_integer_budgets_sum_to_total_at_any_scale(spark, rng):
    available = {
        f"d{n % 3}/l{n % 7}/s{n}": rng.choice((1, 10**6, 10**12)) + n for n in range(60)
    }
    levels = [
        MixLevel("domain", {"d0": 0.1, "d1": 7}),
        MixLevel("lang", {"l1": 0.3}),
        MixLevel("source"),
    ]
    budgets = compute_budgets(spark, available, 10**13 + 1, levels, max_epochs=1.5)
    assert sum(budgets.values()) == 10**13 + 1
    assert all(0 < budgets[leaf] <= 1.5 * tokens for leaf, tokens in available.items())


@pytest.mark.usefixtures("many_tasks")
def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(spark, rng):
    leaves = [("en", "a")] * 40 + [("en", "b")] * 600 + [("de", "a")] * 130
    rows = [
        (n, "word " * rng.randrange(30), *leaf, None) for n, leaf in enumerate(leaves)
    ]
    docs_df = create_frame(spark, rows, DOCUMENT_SCHEMA).repartition(5)
    mixed_rows = mix_sources(docs_df, LEVELS, seed=5, max_epochs=3).collect()

    candidates_df = docs_df.select(
        "*", F.explode(F.lit([0, 1, 2])).alias("epoch")
    ).withColumn("draw", F.expr("shiftrightunsigned(xxhash64(5L, epoch, doc_id), 1)"))
    budgets = {tuple(row.leaf): row.leaf_budget for row in mixed_rows}
    expected = []
    for leaf, leaf_rows in group_by(
        candidates_df.orderBy("epoch", "draw").collect(),
        lambda row: (row.lang, row.source),
    ).items():
        used_tokens = 0
        for row in leaf_rows:
            if used_tokens < budgets[leaf]:
                expected.append((row.doc_id, row.epoch))
            used_tokens += len(row.text.split())
    assert sorted((row.doc_id, row.epoch) for row in mixed_rows) == sorted(expected)
    assert sum(budgets.values()) == sum(len(row[1].split()) for row in rows)
    assert [
        max(row.epoch for row in mixed_rows if row.leaf == ["en", source])
        for source in "ab"
    ] == [2, 0]


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [(1, "a b", None, None, None)] * 2 + [
        (2, None, None, None, 4),
        (None, "c " * 10**6, "en", "a", 0),
    ]
    rows += [(3, "", "de", "a", 0)]
    colliding_cols = dict.fromkeys(["path", "row", "key", "Epoch"], F.lit("x"))
    docs_df = create_frame(spark, rows, DOCUMENT_SCHEMA).withColumns(colliding_cols)
    mixed_rows = mix_sources(docs_df, LEVELS, total_tokens=10**9).drop("text").collect()
    sample_counts = Counter(row.doc_id for row in mixed_rows)
    assert (sample_counts[1], sample_counts[None], sample_counts[3]) == (
        4,
        2,
        0,
    ) and sample_counts[2] in (1, 2)
    assert {(row.path, row.row, row.key, row.Epoch) for row in mixed_rows} == {
        ("x", "x", "x", 0),
        ("x", "x", "x", 1),
    }
    assert {row.doc_id: row.n_tokens for row in mixed_rows} == {1: 2, 2: 0, None: 10**6}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_frame(spark, [], DOCUMENT_SCHEMA), LEVELS).isEmpty()


def test_plan_has_no_hash_shuffle_or_python_udfs(spark, capsys):
    docs_df = spark.range(10**5).selectExpr(
        "id AS doc_id", "'a b' AS text", "'en' AS lang", "string(id % 3) AS source"
    )
    mix_sources(docs_df, LEVELS).explain()
    assert not re.search("Python|Arrow|hashpartitioning", capsys.readouterr().out)


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixLevel("lang", {"en": -1})
