"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the
last preserves its input columns. All stages accept an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.llm.encoding import Encoder
from millpond.llm.frames import wrap_rows, unwrap_rows
from millpond.llm.language import identify_languages, train_profiles
from millpond.llm.mixing import mix_sources
from millpond.llm.packing import pack_documents
from millpond.llm.queries import read_table, build_standard_mix
from millpond.llm.sentence_spans import remove_repeated_spans
from millpond.llm.simhash import drop_near_duplicates
from millpond.session import build_session
from millpond.storage.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents with no majority language.

    Language profiles are trained on the labeled rows. Documents whose text is null or has no letters are dropped.
    If no rows are labeled, all other documents pass through unchanged. Duplicate rows get the same result.
    """
    profiles = train_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(_wrap_with_columns(docs, "text"), profiles)
    return unwrap_rows(
        predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE),
        lang=F.col("lang_pred"),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest ID per cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans seen earlier in the corpus, recompute ``n_chars``, and drop documents emptied by the removal."""
    # Clear the nested text, which is replaced below, to avoid carrying it alongside the working copy.
    wrapped_df = _wrap_with_columns(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    deduped_df = remove_repeated_spans(wrapped_df).filter(
        "removed_chars = 0 OR text != ''"
    )
    return unwrap_rows(
        deduped_df, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample with the standard mix weights. A document appears once per epoch it is sampled in, or not at all."""
    return unwrap_rows(
        mix_sources(
            _wrap_with_columns(docs, "doc_id", "text", "lang", "source"),
            build_standard_mix(),
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. A document sampled twice is packed twice."""
    return pack_documents(docs, Encoder(spark))


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_with_columns(docs: DataFrame, *column_names: str) -> DataFrame:
    """Select the given columns plus a struct of the full row, so operators cannot overwrite the original columns."""
    return wrap_rows(docs, **{name: F.col(name) for name in column_names})


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean, mix and pack a corpus.")
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
