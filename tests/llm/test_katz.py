import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from millpond.llm.katz import KatzModel, good_turing_discounts, score_texts, train_katz
from tests.llm.corpus import EDGE_CASE_TEXTS, tokenize_lowercase, create_texts_df
from tests.support.tables import assert_same_rows

START, END = " start", " end"


class ReferenceKatzModel:
    def __init__(self, texts, order, threshold=5):
        self.order = order
        self.threshold = threshold
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.ngrams(text):
                for offset in range(order):
                    self.followers[tuple(context[offset:])][word] += 1
        self.spectrum = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.weights = cache(self.weights)

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + tokenize_lowercase(text) + [END]
        return [
            tokens[end - self.order : end] for end in range(self.order, len(tokens) + 1)
        ]

    def discounted(self, context, count):
        def count_ngrams(frequency):
            return self.spectrum[len(context), frequency]

        correction = (
            (self.threshold + 1) * count_ngrams(self.threshold + 1) / count_ngrams(1)
            if count_ngrams(1)
            else 1
        )
        if count > self.threshold or correction >= 1:
            return count
        discount = (
            (count + 1) * count_ngrams(count + 1) / (count * count_ngrams(count))
            - correction
        ) / (1 - correction)
        return count * discount if 0 < discount < 1 else count

    def weights(self, context):
        counts = self.followers[context]
        discounted_total = sum(
            self.discounted(context, count) for count in counts.values()
        )
        total = counts.total() + (discounted_total == counts.total())
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def probability(self, context, word):
        total, backoff = self.weights(context)
        if count := self.followers[context][word]:
            return self.discounted(context, count) / total
        return backoff * (self.probability(context[1:], word) if context else 1)

    def scores(self, text):
        ngrams = self.ngrams(text)
        unigram_counts = self.followers[()]
        add_one_total = unigram_counts.total() + len(unigram_counts) + 1
        base_score = sum(
            math.log10((unigram_counts[word] + 1) / add_one_total)
            for *_, word in ngrams
        )
        score = sum(
            math.log10(self.probability(tuple(context), word))
            for *context, word in ngrams
        )
        return (
            len(ngrams),
            sum(word in unigram_counts for *_, word in ngrams),
            base_score,
            score,
        )


def generate_markov_text(rng):
    """Generate text with heavy-tailed word frequencies, where about half the words depend on the previous word."""
    word_ids = [1]
    for _ in range(rng.randrange(60)):
        word_ids.append(
            word_ids[-1] * 7 % 50 if rng.random() < 0.5 else int(rng.paretovariate(0.4))
        )
    return " ".join(f"{rng.choice('wW')}{word_id}" for word_id in word_ids)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("order", "max_fan_out", "hops"), [(1, 2, 3), (2, 3, 2), (3, 99, 1), (4, 99, 1)]
)
def test_scores_match_normalized_reference_model(spark, rng, order, max_fan_out, hops):
    texts = [generate_markov_text(rng) for _ in range(260)]
    reference = ReferenceKatzModel(texts[:200], order)
    vocabulary = [*reference.followers[()], "unknown"]
    for context in [
        *rng.choices(list(reference.followers), k=20),
        ("unknown",) * (order - 1),
    ]:
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)

    model = train_katz(
        create_texts_df(spark, enumerate(texts[:200])),
        order,
        block_bytes=4000,
        max_fan_out=max_fan_out,
    )
    scored_rows = score_texts(
        create_texts_df(spark, enumerate(texts)), model, passes=2, block_bytes=1000
    ).collect()
    assert model.table.layout.shards > 5 and model.table.layout.hops == hops
    assert_same_rows(
        scored_rows,
        [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)],
    )
    assert (
        sum(row.score - row.base_score for row in scored_rows if row.doc_id >= 200) > 0
    )


def test_discounts_match_good_turing_estimates():
    assert good_turing_discounts(np.array([0, 100, 30, 10.0])) == pytest.approx(
        [1, 3 / 7, 2 / 7, 1]
    )
    assert good_turing_discounts(np.array([0, 0, 9, 0.0])).tolist() == [1, 1, 1, 1]


def test_saved_model_handles_edge_cases_and_column_name_collisions(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x y"),
        *[(20, "always this")] * 9,
        (21, "over and over again " * 250_000),
    ]
    docs_df = create_texts_df(spark, rows).withColumns(
        dict.fromkeys(["block", "shard", "score"], F.lit("x"))
    )
    reference = ReferenceKatzModel([text for _, text in rows], 2)
    unseen_row = (22, "always that")
    train_katz(docs_df).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    scored_df = score_texts(
        docs_df.unionByName(create_texts_df(spark, [unseen_row]), True), model, passes=1
    )
    assert_same_rows(
        scored_df,
        [(doc_id, *reference.scores(text)) for doc_id, text in [*rows, unseen_row]],
    )


def test_handles_empty_input(spark):
    model = train_katz(create_texts_df(spark, []))
    assert score_texts(create_texts_df(spark, []), model, passes=1).isEmpty()
    assert score_texts(
        create_texts_df(spark, [(1, "a b")]), model, passes=1
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
