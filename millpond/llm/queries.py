"""Corpus operators with production settings. Each query takes a Spark session and a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.llm.encoding import Encoder
from millpond.llm.katz import score_texts, train_katz
from millpond.llm.language import identify_languages, train_profiles
from millpond.llm.mixing import MixLevel, mix_sources
from millpond.llm.neighbours import nearest_neighbours
from millpond.llm.packing import pack_documents
from millpond.llm.sentence_spans import remove_repeated_spans
from millpond.llm.simhash import simhash_components

# Standard data mix: the sources in each curated domain, and the target weights. Unlisted sources default to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "science": ("src8",),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.15, "news": 0.2, "science": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.01


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def build_standard_mix() -> list[MixLevel]:
    """Build the domain, language and source hierarchy. Sources within a language are weighted equally."""
    curated = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return [
        MixLevel(F.coalesce(*curated, F.lit("web")), DOMAIN_WEIGHTS),
        MixLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixLevel("source"),
    ]


def is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. The split depends only on ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def to_hex(fingerprint: Column | str) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the standard mix with a token budget equal to the corpus size and at most two epochs per source."""
    return mix_sources(read_table(spark, folder, "documents"), build_standard_mix())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document's remaining text and removed spans."""
    return remove_repeated_spans(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's primary language and language proportions, training on three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_profiles(docs.filter(~is_held_out(4)))
    )
    return predictions.select(
        "doc_id", is_held_out(4).alias("held_out"), "lang_pred", "score", "languages"
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum document id in its connected component."""
    return simhash_components(read_table(spark, folder, "documents")).withColumn(
        "fingerprint", to_hex("fingerprint")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each piece."""
    return pack_documents(read_table(spark, folder, "documents"), Encoder(spark))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a Katz bigram model trained on six sevenths of the corpus."""
    docs = read_table(spark, folder, "documents")
    model = train_katz(docs.filter(~is_held_out(7)))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
