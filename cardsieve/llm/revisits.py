"""Resolve a crawl's "304 Not Modified" records against the responses they refer to.

An as-of join by canonical URL finds the latest earlier full response. Validators are compared
and headers are merged following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    isnull,
    lit,
    lower,
    regexp_replace,
    split,
    when,
    xxhash64,
)

from cardsieve.functions.sql_text import aliased_columns
from cardsieve.llm.corpus import store, workspace
from cardsieve.llm.warc import canonical_url, get_header
from cardsieve.operators.ordering import RANGE_BUCKET, with_range_bucket

# Headers that a revisit must not update, as they describe its connection or the stored payload.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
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
_IS_FULL_RESPONSE = "warc_type = 'response' AND status = 200"
_IS_NOT_MODIFIED = """
    warc_type = 'revisit' AND endswith(profile, '/server-not-modified')
    OR warc_type IN ('revisit', 'response') AND status = 304
"""


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per distinct not-modified record in the output of ``parse_records``.

    A revisit's original is the latest strictly earlier response with status 200 and the same
    canonical URL, with ties going to the greatest ``record_id``. The ``outcome`` is

    - ``no_original`` if there is none, or the revisit has no URL or timestamp;
    - ``changed`` if their ETags differ or, when either has no ETag, their Last-Modified values do;
    - ``unverified`` if they have validators, but none of the same kind;
    - ``resolved`` otherwise.

    A resolved row has the original's ``status`` and ``payload``, and its ``headers`` as updated by
    the revisit. All other rows keep their own status and headers, and have a null payload.
    """
    relevant = records.filter(f"{_IS_FULL_RESPONSE} OR {_IS_NOT_MODIFIED}").select(
        *["record_id", "url", "fetched_at", "status", "headers", "payload"],
        canonical_url("url").alias("canonical_url"),
        expr(f"int(({_IS_FULL_RESPONSE}) <=> true) AS is_full"),
        xxhash64("record_id", "url", "fetched_at", "headers", "payload").alias(
            "fingerprint"
        ),
    )
    with workspace(records.sparkSession) as result_path:
        metadata = relevant.selectExpr(
            "* EXCEPT (headers, payload)", "if(is_full = 1, NULL, headers) AS headers"
        )
        events = store(metadata.groupBy(*metadata.columns).count())
        revisits = store(_with_latest_response(events), result_path)
        has_duplicates = not events.filter("is_full = 1 AND count > 1").isEmpty()

    join_keys = ["canonical_url", "original_fingerprint"]
    originals = relevant.filter("is_full = 1").selectExpr(
        "canonical_url",
        "fingerprint AS original_fingerprint",
        "headers AS stored",
        "payload",
    )
    if has_duplicates:
        originals = store(originals.dropDuplicates(join_keys))
    # Payloads are shuffled only here. Neither side is aggregated, so Spark can split skewed keys.
    joined = revisits.join(originals, join_keys, "left").withColumn(
        "outcome", _resolution_outcome()
    )
    is_resolved = col("outcome") == "resolved"
    return joined.select(
        *["record_id", "url", "canonical_url", "fetched_at", "outcome"],
        *["original_id", "original_fetched_at"],
        when(is_resolved, 200).otherwise(col("status")).alias("status"),
        when(is_resolved, _merge_headers()).otherwise(col("headers")).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _with_latest_response(events: DataFrame) -> DataFrame:
    """As-of join revisits to their latest earlier response. Balanced range buckets by URL and time
    spread a hot URL over many tasks, and the latest response is carried forward between buckets.
    """
    sort_keys = ["moment", "is_full", "fingerprint"]
    keyed_events = events.selectExpr(
        "*",
        "xxhash64(canonical_url) AS url_hash",
        f"coalesce(unix_micros(fetched_at), {-(2**62)}) AS moment",
        """if(is_full = 1 AND canonical_url IS NOT NULL AND fetched_at IS NOT NULL,
            struct(fetched_at, record_id, fingerprint), NULL) AS response""",
    )
    bucketed = with_range_bucket(keyed_events, ["url_hash", *sort_keys])
    partition_keys = ["canonical_url", RANGE_BUCKET]
    prior_buckets_window = f"""PARTITION BY canonical_url ORDER BY {RANGE_BUCKET}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    # Only URLs that cross a bucket boundary carry a response forward: at most one row per bucket.
    carried_forward = (
        bucketed.groupBy(*partition_keys)
        .agg(*aliased_columns(last="max(response)"))
        .selectExpr(
            *partition_keys, f"max(last) OVER ({prior_buckets_window}) AS inherited"
        )
        .filter("inherited IS NOT NULL")
    )
    running_window = f"PARTITION BY {', '.join(partition_keys)} ORDER BY {', '.join(sort_keys)} ROWS UNBOUNDED PRECEDING"
    return (
        bucketed.selectExpr("*", f"max(response) OVER ({running_window}) AS nearby")
        .filter("is_full = 0")
        .join(broadcast(carried_forward), partition_keys, "left")
        .selectExpr("*", "greatest(nearby, inherited) AS latest")
        .selectExpr(
            *["record_id", "url", "canonical_url", "fetched_at", "status", "headers"],
            "latest.record_id AS original_id",
            "latest.fetched_at AS original_fetched_at",
            "latest.fingerprint AS original_fingerprint",
        )
        .withColumn("updates", _permitted_headers())
    )


def _resolution_outcome() -> Column:
    header_columns = ("headers", "stored")
    new_etag, old_etag = (
        regexp_replace(get_header(c, "ETag"), "^W/", "") for c in header_columns
    )
    new_time, old_time = (get_header(c, "Last-Modified") for c in header_columns)
    no_validators = when(
        coalesce(new_etag, old_etag, new_time, old_time).isNull(), True
    )
    validators_match = coalesce(
        new_etag == old_etag, new_time == old_time, no_validators
    )
    return coalesce(
        when(isnull("original_fingerprint"), "no_original"),
        get(lit(["changed", "resolved"]), validators_match.cast("int")),
        lit("unverified"),
    )


def _permitted_headers() -> Column:
    """Return a revisit's headers, excluding protected ones and those listed in ``Connection``."""
    connection = lower(coalesce(get_header("headers", "Connection"), lit("")))
    hop_by_hop = split(connection, r"\s*,\s*")
    unprotected = F.filter(
        "headers", lambda h: ~lower(h["name"]).isin(*PROTECTED_HEADERS)
    )
    return F.filter(
        unprotected, lambda h: ~array_contains(hop_by_hop, lower(h["name"]))
    )


def _merge_headers() -> Column:
    """Return the stored headers that are not overridden, followed by the updated headers."""

    def has_no_update(old: Column) -> Column:
        return ~exists("updates", lambda new: lower(new["name"]) == lower(old["name"]))

    return coalesce(
        concat(F.filter("stored", has_no_update), "updates"), "stored", "updates"
    )
