"""Test the request decoder against Python's JSON parser. All events, including malformed ones, are synthetic."""

import json
import random

from tests.builders import rows, table
from waybill.operators.decoding import FIELDS, ID_FIELDS, decode_requests


def split_json_cases(block: str) -> list[str]:
    """Split a text block into JSON test cases on newlines and pipe characters."""
    return [
        text.strip() for line in block.strip().splitlines() for text in line.split("|")
    ]


JSON_VALUES = split_json_cases(r"""
    "7" | " 7 " | "" | "true" | "{}" | "1.5" | "ñ\n\"" | true | null | [7] | {}
    7 | -7 | 0 | 7.0 | 7.25 | 1e2 | -1.5E-3 | 0.12345678901234567890123
    9223372036854775808 | 111111111111111111111111111111111111111111111 | 1111111111111111111111111.0
""")
JSON_POINTS = split_json_cases(r"""
    {"lat": 1, "lon": -2.5} | {"lat": 1} | {"lat": "1", "lon": 2} | {"lat": true, "lon": 2} | {"LAT": 1, "lon": 2}
    {"lat": 1, "lon": 2, "lat": 3} | {"lat": 1, "lon": 2, "lon": null} | "{\"lat\": 1, \"lon\": 2}" | [1, 2]
""")
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    '{"route_id": "a\tb"}',
    ' \n{"route_id": "1"}\r\n',
] + split_json_cases(
    r"""
    null | [] | {} | 7 | "text" | [{"vehicle_id": "1"}] | {"vehicle_id": "1" | {"vehicle_id": "1",}
    {"vehicle_id": "1"} x | {"vehicle_id": "1"}] | {"vehicle_id": "1"}, 5 | {}{"vehicle_id": "1"}
    {'route_id': '1'} | {"route_id": 01} | {"route_id": "1", "x": NaN}
    {"body": null, "route_id": "1"} | {"body": ""} | {"body": 5} | {"body": [{}]} | {"body": "\"{}\""} | {"Body": 5}
    {"body": 5, "body": {"route_id": "1"}} | {"body": {"body": {"route_id": "1"}}}
"""
)


def parse_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def parse_number(value):
    return float(value) if type(value) in (int, float) else None


def parse_point(value):
    coordinates = (
        tuple(parse_number(value.get(axis)) for axis in ("lat", "lon"))
        if isinstance(value, dict)
        else (None,)
    )
    return (None, None) if None in coordinates else coordinates


def decode(text) -> tuple:
    payload, envelope = parse_object(text), "bare"
    if payload is not None and "body" in payload:
        body = payload["body"]
        payload, envelope = (
            (body, "object")
            if isinstance(body, dict)
            else (parse_object(body), "string")
        )
    if payload is None:
        payload, envelope = {}, "invalid"
    ids = [
        str(payload[name]) or None if type(payload.get(name)) in (str, int) else None
        for name in ID_FIELDS
    ]
    points = (
        *parse_point(payload.get("current_location")),
        *parse_point(payload.get("destination")),
    )
    return envelope, *ids, *points, parse_number(payload.get("current_speed_kmh"))


def random_payload(rng: random.Random) -> str:
    keys = rng.choices(
        [
            *ID_FIELDS,
            "current_location",
            "destination",
            "current_speed_kmh",
            "Route_id",
            "note",
        ],
        k=8,
    )
    values_by_key = {
        "current_location": JSON_POINTS,
        "destination": JSON_POINTS + JSON_VALUES[:3],
    }
    return (
        "{"
        + ", ".join(
            f'"{key}": {rng.choice(values_by_key.get(key, JSON_VALUES))}'
            for key in keys
        )
        + "}"
    )


def test_decoder_matches_strict_json_parser_on_edge_cases():
    rng = random.Random(1)
    payloads = MALFORMED_PAYLOADS + [random_payload(rng) for _ in range(300)]
    events = (
        payloads
        + [json.dumps({"body": text}) for text in payloads]
        + [f'{{"body": {text}}}' for text in payloads]
    )
    requests_df = table("app_requests", *({"event_json": event} for event in events))
    decoded_rows = rows(decode_requests(requests_df), "request_id", "envelope", *FIELDS)
    for event, row in zip(events, decoded_rows, strict=True):
        assert row[1:] == decode(event), event
