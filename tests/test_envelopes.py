"""Tests for strict payload parsing. The payloads are synthetic, and most are deliberately corrupted."""

from __future__ import annotations

import json
import random
from collections import Counter

from paceline.operators.envelopes import decode, flatten
from paceline.plans.ingest.stream_audit import profile_payload_fields
from paceline.schemas import BYTE_ORDER_MARK, TELEMETRY_HEADERS, TEXT_COLUMNS
from tests.building import at, payload, records, rows_of

STANDARD_PAYLOAD = payload(0, "7", "30", "200", "-5")
BOM_PAYLOAD = STANDARD_PAYLOAD.replace(
    '"Device ID"', json.dumps(BYTE_ORDER_MARK + "Device ID")
)
UNQUOTED_PAYLOAD = '{"data": {"Device ID": 7, "Speed (km/h)": 30.9, "Power (watts)": 1e2, "Elevation (m)": 12345678.5}}'
NESTED_PAYLOAD = r'{ "data" : {"Speed (km/h)": null, "Device ID": "8", "x": [1.5, {"y": "\":2.5"}]}, "on": true }'

EDGE_CASE_PAYLOADS = [
    STANDARD_PAYLOAD + " ",
    STANDARD_PAYLOAD + "}",
    STANDARD_PAYLOAD + STANDARD_PAYLOAD,
    f"{STANDARD_PAYLOAD},{STANDARD_PAYLOAD}",
    f"{STANDARD_PAYLOAD}]",
    f"[{STANDARD_PAYLOAD}]",
    BYTE_ORDER_MARK + STANDARD_PAYLOAD,
    STANDARD_PAYLOAD.replace('"', "'"),
    STANDARD_PAYLOAD.replace('"30"', "NaN"),
    STANDARD_PAYLOAD.replace('"-5"', '"-5", "Speed (km/h)": "31"'),
    STANDARD_PAYLOAD.replace("km/h", r"km\/h"),
    BOM_PAYLOAD.replace('"-5"', '"-5", "Device ID": "9"'),
    BOM_PAYLOAD.replace('"7"', 'null, "Device ID": "9"'),
    '{"data": 5, "data": {"Device ID": "1"}}',
    '{"data": {"Device ID": "1"}, "data": 5}',
    '{"data": "{}"}',
    '{"data": {}}',
    '{"data": {1.5: 2}}',
    '{"data": {"Note": "' + r"a\"b " * 20000 + '", "Device ID": 1.5}}',
    "null",
    "",
]


class RawNumber(str):
    """A JSON number stored as its original text."""


def strict_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=RawNumber,
            parse_float=RawNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_raw_values(text: str) -> tuple:
    envelope = strict_object(text) or {}
    data = envelope.get("data")
    if not isinstance(data, dict):
        return (False, *[None] * 5)
    device, *measurements = (data.get(name) for name in TELEMETRY_HEADERS)
    bom_device = data.get(BYTE_ORDER_MARK + "Device ID")
    return (
        True,
        envelope.get("timestamp"),
        device if bom_device is None else bom_device,
        *measurements,
    )


def make_mutated_payloads(count: int) -> list[str]:
    rng, payloads = random.Random(3), []
    for _ in range(count):
        text = rng.choice(
            [STANDARD_PAYLOAD, BOM_PAYLOAD, UNQUOTED_PAYLOAD, NESTED_PAYLOAD]
        )
        offset = rng.randrange(len(text) + 1)
        payloads.append(
            text[:offset]
            + rng.choice(["", *'{}[]",:\\ 01.e-\t\n'])
            + text[offset + rng.randrange(2) :]
        )
    return payloads


def test_raw_values_match_strict_parser(spark):
    payloads = EDGE_CASE_PAYLOADS + make_mutated_payloads(4000)
    actual = rows_of(
        flatten(records(spark, payloads)),
        "sequence_number",
        "readable",
        "time_text",
        *TEXT_COLUMNS.values(),
    )
    for text, (_, *values) in zip(payloads, actual, strict=True):
        assert tuple(values) == reference_raw_values(text), text


def test_unquoted_numbers_are_cast_from_original_text(spark):
    decoded_df = decode(records(spark, [STANDARD_PAYLOAD, UNQUOTED_PAYLOAD]))
    assert rows_of(decoded_df, "ts", *TEXT_COLUMNS) == [
        (None, 7, 30, None, 12345678),
        (at(0), 7, 30, 200, -5),
    ]


def test_fields_and_types_match_strict_parser(spark):
    json_types = {
        str: "string",
        RawNumber: "number",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    payloads = EDGE_CASE_PAYLOADS + make_mutated_payloads(2000)
    expected = Counter()
    for envelope in filter(None, map(strict_object, payloads)):
        data = envelope.get("data") if isinstance(envelope.get("data"), dict) else {}
        for section, fields in (("envelope", envelope), ("data", data)):
            expected.update(
                (section, name, json_types[type(value)])
                for name, value in fields.items()
            )
    actual = rows_of(
        profile_payload_fields(records(spark, payloads)),
        "section",
        "field",
        "json_type",
        "records",
    )
    assert {row[:3]: row[3] for row in actual} == expected
