"""Resolve "not modified" WARC revisit records to their original content.

A revisit record holds only the headers of a 304 response. Its content comes from the latest prior full response for
the same canonical URL, provided their cache validators match (RFC 9111, sections 3.2 and 4.3.4). The as-of join sorts
only URLs, timestamps and row ids, in range partitions that can split a single URL. Payloads are shuffled once, at the
end.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millpond.functions.columns import ColumnOrName, project_once, let
from millpond.llm.frames import steps
from millpond.llm.warc import get_header, headers
from millpond.storage.scratch import Materializer, materialize

# Headers that describe the stored payload and must not be updated by a 304 response.
PAYLOAD_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)
# Headers that apply only to the connection a response was received on.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid)(=|$)"
_RECORD_COLUMNS = "record_id record_type url date profile payload_digest truncated status http_head payload".split()


def canonicalize_url(url: ColumnOrName) -> Column:
    """Lowercase the scheme and host, default the path to '/', sort query parameters, and strip the default port,
    fragment and tracking parameters. Return null if the scheme or host is missing."""

    def build_url(parts: Column) -> Column:
        base_url, query = F.get(parts, 0), F.get(parts, 1)
        origin = F.substring_index(base_url, "/", 3)
        host = F.regexp_replace(
            F.lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
        )
        path = F.substr(base_url, F.length(origin) + 2)
        params = F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
        sorted_query = let(
            F.array_join(F.sort_array(params), "&"),
            lambda joined: F.when(joined != "", joined),
        )
        canonical = F.concat_ws("?", F.concat(host, F.lit("/"), path), sorted_query)
        return F.when(base_url.rlike("^[A-Za-z][A-Za-z0-9+.-]*://[^/]"), canonical)

    return let(F.split(F.substring_index(F.trim(url), "#", 1), r"\?", 2), build_url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each server-not-modified revisit among ``warc_records``, with its ``outcome``:

    - 'resolved': it has the original's ``payload``, and the original's ``headers`` updated by its own permitted ones.
    - 'no_original': no response with status 200 and a whole payload is strictly earlier under its ``canonical_url``.
    - 'validator_mismatch': their payload digests differ, or their entity tags, or, lacking those, their Last-Modified.
    - 'unverifiable': they have validators, but none of the same kind.

    The revisit is named by ``record_id``, ``url`` and ``date``, and the response by ``original_id`` and
    ``original_date``. A record without a usable URL or date matches nothing, and any other null counts as absent. Of
    responses at one moment the greatest id wins. A repeated revisit gets a row each time, a repeated response counts
    once. Payloads of any size stay whole, and may be empty. An empty table gives no rows; other columns are ignored.
    """
    is_revisit = F.expr(
        "record_type = 'revisit' AND endswith(profile, '/server-not-modified')"
    )
    is_full = F.expr(
        "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE AND payload IS NOT NULL"
    )
    relevant = records.select(
        project_once(**{name: F.col(name) for name in _RECORD_COLUMNS})
    ).filter(is_revisit | is_full)
    with steps(records.sparkSession) as materialize_step:
        captures = materialize(
            relevant.withColumns(
                {
                    "row": F.monotonically_increasing_id(),
                    "is_full": F.col("record_type") == "response",
                    "canonical_url": canonicalize_url("url"),
                    "variant": F.xxhash64("http_head", "payload"),
                }
            )
        )
        matches = materialize(_join_latest_prior_response(captures, materialize_step))

    # Give each unmatched revisit a unique join key that matches no row, to avoid skew on the null key.
    revisits = (
        captures.filter("NOT is_full")
        .join(matches, "row", "left")
        .withColumn("own", _extract_cache_validators())
    )
    revisits = revisits.withColumn(
        "match", F.coalesce("match", -1 - F.col("row"))
    ).drop("payload")
    original_record = F.struct("record_id", "date", "http_head", "payload")
    originals = captures.filter("is_full").select(
        F.col("row").alias("match"),
        original_record.alias("original"),
        _extract_cache_validators().alias("stored"),
    )
    classified = revisits.join(originals, "match", "left").withColumn(
        "outcome", _classify_revisit(F.col("own"), F.col("stored"))
    )

    is_resolved = F.col("outcome") == "resolved"
    return classified.select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.date").alias("original_date"),
        F.when(
            is_resolved,
            merge_headers(headers("original.http_head"), headers("http_head")),
        ).alias("headers"),
        F.when(is_resolved, F.col("original.payload")).alias("payload"),
    )


def merge_headers(stored: Column, updates: Column) -> Column:
    """Upsert ``updates`` into the stored headers, ignoring updates to payload and hop-by-hop headers."""

    def filter_allowed(updates: Column) -> Column:
        options = F.array_join(
            F.filter(updates, lambda header: header["name"] == "connection")["value"],
            ",",
        )
        excluded = F.concat(
            F.lit([*PAYLOAD_HEADERS, *HOP_BY_HOP_HEADERS]),
            F.split(F.lower(options), r"\s*,\s*"),
        )
        return let(
            excluded,
            lambda names: F.filter(
                updates, lambda header: ~F.array_contains(names, header["name"])
            ),
        )

    def upsert(allowed: Column) -> Column:
        return F.concat(
            F.filter(
                stored,
                lambda header: ~F.array_contains(allowed["name"], header["name"]),
            ),
            allowed,
        )

    return let(let(updates, filter_allowed), upsert)


def _extract_cache_validators() -> Column:
    return F.struct(
        F.lower("payload_digest").alias("digest"),
        F.regexp_replace(get_header("http_head", "ETag"), "^W/", "").alias("tag"),
        get_header("http_head", "Last-Modified").alias("modified"),
    )


def _classify_revisit(revisit: Column, original: Column) -> Column:
    same_algorithm = F.substring_index(revisit["digest"], ":", 1) == F.substring_index(
        original["digest"], ":", 1
    )
    same_digest = F.when(same_algorithm, revisit["digest"] == original["digest"])
    same_version = F.coalesce(
        revisit["tag"] == original["tag"], revisit["modified"] == original["modified"]
    )
    no_validators = F.isnull(
        F.coalesce(
            revisit["tag"], revisit["modified"], original["tag"], original["modified"]
        )
    )
    return (
        F.when(F.isnull(original), "no_original")
        .when(~same_digest | ~same_version, "validator_mismatch")
        .when(same_digest | same_version | no_validators, "resolved")
        .otherwise("unverifiable")
    )


def _join_latest_prior_response(
    captures: DataFrame, materialize_step: Materializer
) -> DataFrame:
    """As-of join each revisit (``row``) to its latest prior full response (``match``), dropping unmatched revisits.

    Captures are range-partitioned and sorted. Each revisit takes the last preceding response in its own partition,
    falling back to the last response from earlier partitions, computed from one aggregate row per partition. That
    response is a match only if it has the same canonical URL.
    """
    sort_cols = ["canonical_url", "date", "is_full", "record_id", "variant", "row"]
    timeline = captures.select(*sort_cols).dropna(subset=["canonical_url", "date"])
    partitioned = materialize_step(
        timeline.repartitionByRange(*sort_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    response = F.when(F.col("is_full"), F.struct(*sort_cols))
    prior_partitions = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = partitioned.groupBy("slice").agg(F.max(response).alias("last"))
    carryover = materialize_step(
        carryover.select("slice", F.max("last").over(prior_partitions).alias("carried"))
    )

    url_window = (
        Window.partitionBy("slice", "canonical_url")
        .orderBy(*sort_cols[1:])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest = F.coalesce(F.last(response, ignorenulls=True).over(url_window), "carried")
    joined = partitioned.join(carryover, "slice").withColumn("latest", latest)
    return joined.filter(
        "NOT is_full AND latest.canonical_url = canonical_url"
    ).selectExpr("row", "latest.row AS match")
