"""Decode raw app events into typed request fields.

Each event is parsed into a variant, which preserves the JSON type of each value. A field of the wrong
type therefore becomes null without affecting the others, and a malformed event cannot fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.relational import compute_once

ID_FIELDS = ("delivery_id", "tracking_number", "vehicle_id", "route_id", "driver_id")
NUMBER_PATHS = {
    "lat": "current_location.lat",
    "lon": "current_location.lon",
    "dest_lat": "destination.lat",
    "dest_lon": "destination.lon",
    "current_speed_kmh": "current_speed_kmh",
}
FIELDS = (*ID_FIELDS, *NUMBER_PATHS)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. By default Spark rejects the whole object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_json_object(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Parse column ``text`` into variant column ``name``, which is null unless the text is exactly one JSON object.

    Spark's parser ignores trailing content after the first value, but not inside an array. The text is
    wrapped in an array with its own hash; finding that hash at index 1 confirms it was a single value.
    """
    wrapped = f"concat('[', {text}, ',', xxhash64({text}), ']')"
    parsed = f"if(startswith(ltrim(' \\t\\r\\n', {text}), '{{'), try_parse_json({wrapped}), NULL)"
    is_single_value = f"try_variant_get(_parsed, '$[1]', 'bigint') = xxhash64({text})"
    validated = F.expr(f"if({is_single_value}, try_variant_get(_parsed, '$[0]'), NULL)")
    return compute_once(
        compute_once(rows, "_parsed", F.expr(parsed)), name, validated
    ).drop("_parsed")


def _identifier_sql(field: str) -> str:
    """Return SQL that casts variant column ``field`` to a string if it holds a string or an integer."""
    # A variant cannot distinguish integers wider than 64 bits from other numbers, so fall back to the raw JSON.
    payload_text = "coalesce(from_json(event_json, 'body string').body, event_json)"
    digits = f"regexp_extract(from_json({payload_text}, '{field} string').{field}, '^-?[0-9]+$', 0)"
    is_castable = (
        f"{field} IS NULL OR schema_of_variant({field}) IN ('STRING', 'BIGINT', 'VOID')"
    )
    return f"if({is_castable}, try_cast({field} AS string), {digits})"


def decode_requests(log: DataFrame) -> DataFrame:
    """Parse ``event_json`` and add ``envelope`` and the request ``FIELDS`` to a batch or streaming DataFrame.

    The payload is the event itself ('bare'), the object in its ``body`` ('object'), or the JSON
    object encoded as a string in its ``body`` ('string'). Anything else is 'invalid' and has null
    fields. If either coordinate of a point is missing, both are null. Rows are not deduplicated.
    Calls ``allow_duplicate_json_keys`` on the session as a side effect.
    """
    allow_duplicate_json_keys(log.sparkSession)
    payload = "CASE WHEN _body IS NULL THEN _event WHEN startswith(_type, 'OBJECT') THEN _body ELSE _inner END"
    envelope = """CASE
        WHEN _payload IS NULL THEN 'invalid'
        WHEN _type IS NULL THEN 'bare'
        WHEN _type = 'STRING' THEN 'string'
        ELSE 'object' END"""
    return (
        _parse_json_object(log, "event_json", "_event")
        .selectExpr("*", "try_variant_get(_event, '$.body') AS _body")
        .selectExpr("*", "schema_of_variant(_body) AS _type")
        .selectExpr("*", "if(_type = 'STRING', string(_body), NULL) AS _body_text")
        .transform(_parse_json_object, "_body_text", "_inner")
        .transform(compute_once, "_payload", F.expr(payload))
        .selectExpr(
            *log.columns,
            f"{envelope} AS envelope",
            *(
                f"try_variant_get(_payload, '$.{field}') AS {field}"
                for field in ID_FIELDS
            ),
            # to_json keeps the quotes around strings, so only JSON numbers cast to double.
            *(
                f"try_cast(to_json(try_variant_get(_payload, '$.{path}')) AS double) AS {field}"
                for field, path in NUMBER_PATHS.items()
            ),
        )
        .selectExpr(
            *log.columns,
            "envelope",
            *(f"{_identifier_sql(f)} AS {f}" for f in ID_FIELDS),
            *NUMBER_PATHS,
        )
        .selectExpr(
            *log.columns,
            "envelope",
            *(f"if({field} = '', NULL, {field}) AS {field}" for field in ID_FIELDS),
            "if(lon IS NULL, NULL, lat) AS lat",
            "if(lat IS NULL, NULL, lon) AS lon",
            "if(dest_lon IS NULL, NULL, dest_lat) AS dest_lat",
            "if(dest_lat IS NULL, NULL, dest_lon) AS dest_lon",
            "current_speed_kmh",
        )
        .transform(compute_once, "_request", F.struct("envelope", *FIELDS))
        .selectExpr(*log.columns, "_request.*")
    )
