import random

import pytest
from pyspark.sql import functions as F

from millpond.llm.language import identify_languages, train_profiles
from millpond.operators.frames import create_frame
from tests.llm.corpus import (
    SYLLABLES,
    generate_prose,
    create_texts_df,
    generate_long_text,
    generate_words,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(3)
    rows = [
        (lang, generate_prose(rng, 20, lang)) for lang in SYLLABLES for _ in range(10)
    ]
    return train_profiles(
        create_frame(
            spark,
            [*rows, (None, "no label"), ("xx", None), ("yy", "12")],
            LABELLED_SCHEMA,
        )
    )


def run_language_identification(spark, profiles, texts, **options):
    return (
        identify_languages(
            create_texts_df(spark, enumerate(texts)), profiles, **options
        )
        .orderBy("doc_id")
        .collect()
    )


def test_detects_languages_and_their_proportions(spark, profiles, rng):
    mixes = [
        {"en": 200},
        {"es": 4},
        {"de": 140, "en": 60},
        {"es": 100, "de": 70, "en": 30},
        {"en": 380, "es": 20},
    ]
    texts = [
        " ".join(
            word
            for lang, count in mix.items()
            for word in generate_words(rng, count, lang)
        )
        for mix in mixes
    ]
    for mix, row in zip(mixes, run_language_identification(spark, profiles, texts)):
        proportions = {lang: count / sum(mix.values()) for lang, count in mix.items()}
        assert [lang for lang, _ in row.languages] == list(mix)
        assert dict(row.languages) == pytest.approx(proportions, abs=0.02)
        assert (row.lang_pred, row.score) == (
            next(iter(mix)),
            pytest.approx(max(proportions.values()), abs=0.02),
        )


def test_penalty_prevents_single_foreign_word_from_adding_language(
    spark, profiles, rng
):
    text = " ".join([*generate_words(rng, 200), "schüpfung"])
    language_counts = [
        len(
            run_language_identification(spark, profiles, [text], penalty=penalty)[
                0
            ].languages
        )
        for penalty in (4.0, 0.1)
    ]
    assert language_counts == [1, 2]


def test_handles_edge_case_texts(spark, profiles, rng):
    mostly_english_text = f"{generate_prose(rng, 300, 'de')} {generate_long_text()}"
    rows = run_language_identification(
        spark,
        profiles,
        [None, "", "12 ?! ́", "日本語", mostly_english_text, "THING", "thing!"],
    )
    assert [(row.lang_pred, row.score, row.languages) for row in rows[:3]] == [
        ("und", 0.0, [])
    ] * 3
    assert rows[3].lang_pred in SYLLABLES and rows[3].score < 0.5
    assert rows[4].lang_pred == "en" and rows[5][2:] == rows[6][2:]
    assert profiles.languages == ("de", "en", "es")


def test_breaks_ties_by_language_name(spark):
    identical_profiles = train_profiles(
        create_frame(spark, [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA)
    )
    assert run_language_identification(spark, identical_profiles, ["same"])[0][2:4] == (
        "a",
        0.5,
    )


def test_handles_duplicate_rows_and_column_name_collisions(spark, profiles):
    docs_df = create_texts_df(spark, [(None, "ungkeit")] * 2).withColumns(
        dict.fromkeys(["found", "score"], F.lit("x"))
    )
    rows = identify_languages(docs_df, profiles).collect()
    assert (
        rows[0] == rows[1]
        and (rows[0].found, rows[0].lang_pred) == ("x", "de")
        and rows[0].score > 0.9
    )


def test_handles_empty_input(spark, profiles):
    assert run_language_identification(spark, profiles, []) == []
    assert (
        run_language_identification(
            spark, train_profiles(create_frame(spark, [], LABELLED_SCHEMA)), ["thing"]
        )[0].lang_pred
        == "und"
    )


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError):
        train_profiles(
            create_frame(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA),
            max_languages=1,
        )
