"""Small synthetic corpora for tests."""

import os
import random
import re

import pyarrow.parquet as pq

from millpond.operators.frames import create_frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables used to generate synthetic words in each language.
SYLLABLES = {
    "en": "th ing er wh ble sh ea ly nd ou".split(),
    "de": "sch ung keit ü ei pf tz ach ö ge".split(),
    "es": "ción ñ os ado ll rr que í ez ja".split(),
}
STOPWORDS = {
    "en": ["the", "is", "of"],
    "de": ["der", "ist", "und"],
    "es": ["el", "es", "con"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!... 12",
    "x",
    "Two words",
    "É İß \U0001f30a áb\xa0c\x1cd",
    "\x00 <|endoftext|>",
]


def generate_words(rng, count, lang="en"):
    def generate_word():
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))

    return [
        rng.choice(STOPWORDS[lang]) if rng.random() < 0.25 else generate_word()
        for _ in range(count)
    ]


def generate_sentence(rng, num_words, lang="en"):
    return " ".join(generate_words(rng, num_words, lang)).capitalize() + "."


def generate_prose(rng, num_sentences, lang="en"):
    return " ".join(
        generate_sentence(rng, rng.randint(8, 14), lang) for _ in range(num_sentences)
    )


def mutate_text(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
    return " ".join(words)


def generate_long_text(seed=0):
    """Generate a text longer than the chunks that tasks process."""
    return generate_prose(random.Random(seed), 30_000)


def tokenize_lowercase(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def create_texts_df(spark, rows, num_partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_frame(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def get_sample_dir(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_sample_rows(table, scale="sf0.001"):
    return pq.read_table(
        os.path.join(get_sample_dir(scale), f"{table}.parquet")
    ).to_pylist()


def find_connected_components(ids, is_linked):
    """Return the minimum ID in each row's connected component, using brute-force pairwise comparison."""
    components = [{index} for index in range(len(ids))]
    for right in range(len(ids)):
        for left in range(right):
            if components[left] is not components[right] and is_linked(left, right):
                merged = components[left] | components[right]
                for index in merged:
                    components[index] = merged
    return [min(ids[index] for index in component) for component in components]
