"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.operators.graph import connected_components
from millpond.session import overridden
from millpond.storage.scratch import Materializer, materialize, workspace

_STEP_SPARK_CONF = {
    # A step's shuffle files are no longer needed once its output is materialized to shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def steps(spark: SparkSession) -> Iterator[Materializer]:
    """Open a ``workspace`` for corpus-scale intermediate results, cleaning up shuffle files after each step."""
    with overridden(spark, _STEP_SPARK_CONF), workspace() as materialize_step:
        yield materialize_step


def document_key() -> Column:
    """Return ``doc_id``, or a surrogate key hashed from the text if null. Surrogates start at 2**62 to sort last."""
    surrogate_key = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(2**62)
    return F.coalesce(F.col("doc_id").cast("bigint"), surrogate_key)


def wrap_rows(docs_df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add temporary columns alongside it, avoiding name collisions."""
    return docs_df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_columns.items()]
    )


def unwrap_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Expand the ``row`` struct. Each result column replaces the column of the same name or is appended."""
    columns = [
        result_columns.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *columns, *[column.alias(name) for name, column in result_columns.items()]
    )


def get_component_min_ids(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` in ``members_df`` to the minimum ``key`` in its connected component, as ``least``."""
    with workspace() as materialize_step:
        roots_df = connected_components(edges_df).toDF("fingerprint", "root")
        fingerprint_min_df = (
            members_df.groupBy("fingerprint")
            .agg(F.min("key").alias("key"))
            .join(roots_df, "fingerprint", "left")
        )
        components_df = materialize_step(
            fingerprint_min_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        component_min_df = materialize_step(
            components_df.groupBy("root").agg(F.min("key").alias("least"))
        )
        return materialize(
            components_df.join(component_min_df, "root").select("fingerprint", "least")
        )
