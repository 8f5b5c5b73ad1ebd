"""Resolves not-modified WARC revisit records to their original responses.

A crawler that receives "304 Not Modified" stores a revisit record without a payload. Its content comes
from the latest earlier full response for the same canonical URL, provided that their cache validators
match. The stored headers are then updated from the revisit's, as an HTTP cache would do (RFC 9111).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.frames import broadcast_if_small
from waybill.llm.urls import canonical_url
from waybill.operators.ordered import max_preceding
from waybill.operators.relational import compute_once, lookup
from waybill.session import stage_as_parquet

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 response must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = [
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
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
]


def _extract_header_block(message: Column) -> Column:
    """Return the bytes before the first blank line. The string cast does not decode, so any bytes are safe."""
    return F.substring_index(message.cast("string"), "\r\n\r\n", 1).cast("binary")


def _unfold_headers(header_block: Column) -> Column:
    return F.regexp_replace(header_block, r"\r\n[ \t]+", " ")


def _parse_header_fields(header_block: Column) -> Column:
    """Unfold the headers and parse each line after the start line into a ``name`` and ``value``."""
    lines = F.split(_unfold_headers(header_block), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, idx: (idx > 0) & line.contains(":")),
        lambda line: F.struct(
            F.trim(F.substring_index(line, ":", 1)).alias("name"),
            F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t")).alias(
                "value"
            ),
        ),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first non-empty value of a header, matching its name case-insensitively."""
    matches = F.filter(
        headers,
        lambda field: (F.lower(field["name"]) == name.lower()) & (field["value"] != ""),
    )
    return F.get(matches, 0)["value"]


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the binary column ``record``, which holds one uncompressed WARC record per row.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``captured_at``, ``profile``, ``payload_digest``,
    ``truncated``, and the HTTP ``status``, ``headers`` and ``payload``. Missing or malformed fields
    are null. A record shorter than its declared Content-Length is marked as truncated.
    """
    record, block = F.col("record"), F.col("block")

    def get_warc_field(name: str) -> Column:
        return F.get(
            F.regexp_extract_all("warc", F.lit(rf"\r\n(?i:{name}):[ \t]*([^\r]*\S)")), 0
        )

    content_length = get_warc_field("Content-Length").try_cast("int")
    df = compute_once(
        raw_records.select("record"), "head", _extract_header_block(record)
    )
    df = compute_once(
        df, "warc", _unfold_headers(F.make_valid_utf8(F.col("head").cast("string")))
    )
    df = compute_once(
        df,
        "block",
        F.substring(
            record, F.length("head") + 5, F.ifnull(content_length, F.length(record))
        ),
    )
    df = compute_once(df, "http", F.decode(_extract_header_block(block), "ISO-8859-1"))
    is_truncated = F.ifnull(F.length(block) < content_length, F.lit(False))
    return df.select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_warc_field("WARC-Type")).alias("record_type"),
        F.btrim(get_warc_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        get_warc_field("WARC-Profile").alias("profile"),
        get_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        (get_warc_field("WARC-Truncated").isNotNull() | is_truncated).alias(
            "truncated"
        ),
        F.regexp_extract("http", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_header_fields(F.col("http")).alias("headers"),
        F.substr(block, F.length("http") + 5).alias("payload"),
    )


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge ``new_headers`` into ``stored_headers``, replacing each unprotected header with all of its new values."""
    connection_values = F.filter(
        new_headers, lambda field: F.lower(field["name"]) == "connection"
    )["value"]
    protected_names = F.concat(
        F.lit(PROTECTED_HEADERS),
        F.split(F.lower(F.array_join(connection_values, ",")), r"\s*,\s*"),
    )
    updates = F.ifnull(
        F.filter(
            new_headers,
            lambda field: ~F.array_contains(protected_names, F.lower(field["name"])),
        ),
        F.array(),
    )
    unchanged = F.filter(
        stored_headers,
        lambda old: ~F.exists(
            updates, lambda new: F.lower(new["name"]) == F.lower(old["name"])
        ),
    )
    return F.concat(F.ifnull(unchanged, F.array()), updates)


def _cache_validators() -> Column:
    """Extract the validators, normalised so that ETags compare weakly and standard HTTP dates as timestamps."""
    last_modified = get_header(F.col("headers"), "Last-Modified")
    last_modified_ts = F.try_to_timestamp(
        F.regexp_extract(
            last_modified, r"^\w{3}, (\d\d? \w{3} \d{4} \d\d:\d\d:\d\d) GMT$", 1
        ),
        F.lit("d MMM yyyy HH:mm:ss"),
    )
    return F.struct(
        F.regexp_replace(get_header(F.col("headers"), "ETag"), "^W/", "").alias("etag"),
        F.ifnull(last_modified_ts.cast("string"), last_modified).alias("modified"),
        F.lower("payload_digest").alias("digest"),
    )


_OUTCOME_SQL = """
    CASE
        WHEN url IS NULL OR captured_at IS NULL THEN 'invalid'
        WHEN original IS NULL THEN 'no_original'
        WHEN validators.digest != original.validators.digest THEN 'validator_mismatch'
        WHEN NOT coalesce(
            validators.etag = original.validators.etag,
            validators.modified = original.validators.modified,
            validators.digest = original.validators.digest,
            validators.etag IS NULL AND validators.modified IS NULL
        ) THEN 'validator_mismatch'
        ELSE 'resolved'
    END
"""


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``parse_records`` schema.

    Each row has the revisit's ``record_id``, ``target_uri``, ``captured_at`` and ``canonical_url``,
    the ``original_id`` and ``original_at`` of the latest strictly earlier, non-truncated response
    with status 200, and an ``outcome``:

    - ``resolved``: the row also has the merged ``headers`` and the original's ``payload``;
    - ``validator_mismatch``: the payload digests differ, the ETags differ (falling back to Last-Modified
      if either is missing), or the revisit has an ETag or Last-Modified but nothing can be compared;
    - ``no_original``: no such response exists;
    - ``invalid``: the revisit has no timestamp or no URL with a host.

    Records that differ only in payload are deduplicated, keeping the maximum payload. Ties between responses
    with the same timestamp go to the highest ``record_id``. Null headers are treated as empty, and payloads
    may be null, empty or of any length. Other columns are ignored, and empty input gives empty output.

    The as-of join runs on narrow keys, range-partitioned evenly regardless of URL skew. Only the
    payloads that a revisit needs are shuffled.
    """
    metadata_cols = [
        "record_id",
        "target_uri",
        "captured_at",
        "payload_digest",
        "headers",
    ]
    is_full_response = F.expr(
        "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
    )
    is_revisit = (F.col("record_type") == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    record_key = F.unhex(
        F.md5(
            F.to_json(
                F.struct(F.unix_micros("captured_at").alias("micros"), *metadata_cols)
            )
        )
    ).alias("key")
    relevant_records = records.filter(is_full_response | is_revisit)
    captures = stage_as_parquet(
        relevant_records.select(
            record_key,
            *metadata_cols,
            (F.col("record_type") == "response").alias("is_full"),
            canonical_url(F.col("target_uri")).alias("url"),
            _cache_validators().alias("validators"),
        ).distinct()
    )

    # Revisits sort before responses with the same timestamp, so only strictly earlier responses match.
    order_cols = ["captured_at", "is_full", "record_id", "key"]
    timeline = captures.select("url", *order_cols, "validators").dropna(
        subset=["url", "captured_at"]
    )
    candidate = F.when(
        F.col("is_full"), F.struct("captured_at", "record_id", "key", "validators")
    )
    originals = (
        max_preceding(timeline, ["url"], order_cols, "original", candidate)
        .filter("NOT is_full")
        .select("key", "original")
    )
    revisits = (
        captures.filter("NOT is_full")
        .join(originals, "key", "left")
        .withColumn("outcome", F.expr(_OUTCOME_SQL))
    )
    # Unresolved revisits keep their own key as the join key: it matches no payload and avoids skew.
    revisits = stage_as_parquet(
        revisits.withColumn(
            "key", F.expr("if(outcome = 'resolved', original.key, key)")
        )
    )

    original_keys = broadcast_if_small(
        revisits.filter("outcome = 'resolved'").select("key").distinct()
    )
    original_contents = (
        records.filter(is_full_response)
        .select(record_key, F.struct("headers", "payload").alias("content"))
        .join(original_keys, "key", "left_semi")
        .groupBy("key")
        .agg(F.max("content").alias("content"))
    )
    is_resolved = F.col("outcome") == "resolved"
    return lookup(revisits, original_contents, "key").select(
        "record_id",
        "target_uri",
        "captured_at",
        F.col("url").alias("canonical_url"),
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_at"),
        F.when(
            is_resolved, merge_headers(F.col("content.headers"), F.col("headers"))
        ).alias("headers"),
        F.when(is_resolved, F.col("content.payload")).alias("payload"),
    )
