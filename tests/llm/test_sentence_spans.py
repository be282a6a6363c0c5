import pytest
from pyspark.sql import functions as F

from millpond.llm.sentence_spans import SpanRule, remove_repeated_spans, split_sentences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    generate_sentence,
    create_texts_df,
    generate_long_text,
)
from tests.support.tables import assert_same_rows


def reference_deduplicate_sentences(texts, rule):
    """Return each text's lowercased words after removing previously seen sentence spans.

    Texts are processed in order. Every span that meets the rule's size thresholds is checked, with no maximum length.
    """
    seen_spans, deduped_texts = set(), []
    for text in texts:
        sentences = [
            tuple(sentence.lower().split()) for sentence in split_sentences(text)
        ]
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                num_words = sum(map(len, span))
                if (
                    len(span) >= rule.sentences and num_words >= rule.min_words
                ) or num_words >= rule.long_words:
                    duplicate_indices |= (
                        set(range(start, end)) if span in seen_spans else set()
                    )
                    seen_spans.add(span)
        deduped_texts.append(
            [
                word
                for index, sentence in enumerate(sentences)
                if index not in duplicate_indices
                for word in sentence
            ]
        )
    return deduped_texts


def test_splits_sentences_on_punctuation_and_newlines():
    text = '\n Pi is 3.14, "so." Really?!  A line\r\n\n終わり。次 e.g.x'
    assert split_sentences(text) == [
        'Pi is 3.14, "so." ',
        "Really?!  ",
        "A line\r\n\n",
        "終わり。",
        "次 e.g.x",
    ]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(sentences=3, min_words=1, long_words=10**6)]
)
def test_span_deduplication_matches_brute_force(spark, rng, rule):
    pool = [
        generate_sentence(rng, length)
        for length in (1, 1, 2, 4, 6, 8, 9, 11, 12, 16, 33)
    ]
    texts = [
        "".join(
            rng.choice([str, str.upper])(sentence) + rng.choice([" ", "  ", "\n"])
            for sentence in rng.choices(pool, k=12)
        )
        for _ in range(80)
    ]
    rows = (
        remove_repeated_spans(create_texts_df(spark, enumerate(texts)), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        row.text.lower().split() for row in rows
    ] == reference_deduplicate_sentences(texts, rule)
    for row, text in zip(rows, texts):
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert (text.split(), row.removed_chars) == (
            row.text.split(),
            len(texts[row.doc_id]) - len(text),
        )


def test_shared_passage_is_kept_only_in_first_document(spark, rng):
    passage = f"{generate_sentence(rng, 48)} {generate_sentence(rng, 3)}"
    short_span = "Yes. No. Thank you."
    unique_parts = [
        (generate_prose(rng, 2), generate_prose(rng, 2)) for _ in range(200)
    ]
    texts = [
        f"{short_span} {prefix} {passage}\n{suffix}" for prefix, suffix in unique_parts
    ]
    expected = [
        texts[0],
        *(f"{short_span} {prefix}\n{suffix}" for prefix, suffix in unique_parts[1:]),
    ]
    deduped_df = remove_repeated_spans(create_texts_df(spark, enumerate(texts)))
    assert_same_rows(deduped_df.select("doc_id", "text"), list(enumerate(expected)))


def test_handles_edge_case_rows_and_column_name_collisions(spark, rng):
    passage = generate_prose(rng, 4)
    long_text = generate_long_text()
    unchanged_rows = [*enumerate(EDGE_CASE_TEXTS), (20, passage), (20, passage)]
    docs_df = create_texts_df(
        spark, [*unchanged_rows, (None, passage), (21, f"{long_text} {passage}")]
    )
    deduped_df = remove_repeated_spans(
        docs_df.withColumns(dict.fromkeys(["key", "seen", "removed_chars"], F.lit("x")))
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "key",
        "seen",
        "removed_chars",
        "removed_spans",
    ]
    assert_same_rows(
        deduped_df.select("doc_id", "text", "key", "removed_chars"),
        [
            *((*row, "x", 0) for row in unchanged_rows),
            (None, "", "x", len(passage)),
            (21, long_text, "x", len(passage)),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_texts_df(spark, [])).isEmpty()
