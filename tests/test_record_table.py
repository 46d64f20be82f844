"""Compare the inferred record table with a pure-Python reference implementation. Edge-case payloads are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from paceline.plans.ingest.record_table import (
    RECORD_TABLE,
    infer_record_table,
    infer_schema,
    write_record_table,
)
from paceline.sources.tables import Tables
from tests.building import records, rows_of


class RawNumber(str):
    """A JSON number preserved as its original text."""


def parse_payload(payload: str) -> dict | None:
    try:
        value = json.loads(
            payload, parse_int=RawNumber, parse_float=RawNumber, parse_constant=int
        )
    except ValueError:
        return None
    return (
        value
        if isinstance(value, dict) and isinstance(value.get("data"), dict)
        else None
    )


def get_json_type(value: object) -> str:
    if isinstance(value, RawNumber):
        return (
            "bigint"
            if value.lstrip("-").isdigit() and -(2**63) <= int(value) < 2**63
            else "double"
        )
    return {dict: "object", list: "array", bool: "boolean", str: "string"}[type(value)]


def text_of(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{text_of(name)}:{text_of(member)}" for name, member in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(text_of, value)) + "]"
    return (
        str(value)
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def reference_leaves(values: list[tuple], path: tuple = ()):
    dtypes = {get_json_type(value) for _, value in values}
    if dtypes == {"object"}:
        values_by_field = defaultdict(list)
        for seq, value in values:
            for name, member in value.items():
                values_by_field[name.replace("\\", "\\\\").replace(".", "\\.")] += [
                    (seq, member)
                ] * (member is not None)
        for name, field_values in values_by_field.items():
            yield from reference_leaves(field_values, (*path, name))
    elif dtypes:
        dtype = (
            "double"
            if dtypes == {"bigint", "double"}
            else dtypes.pop() if len(dtypes) == 1 else "string"
        )
        yield from (
            (seq, ".".join(path), dtype, leaf if type(leaf) is str else text_of(leaf))
            for seq, leaf in values
        )


def assert_matches_reference(spark, input_dir: str) -> None:
    def normalise(rows) -> dict:
        parsers = {"bigint": int, "double": float, "array": json.loads}
        return {
            (seq, path): (dtype, parsers.get(dtype, str)(value))
            for seq, path, dtype, value in rows
        }

    payloads = rows_of(Tables(spark, input_dir).records(), "sequence_number", "payload")
    expected = [
        (seq, None, "unreadable", text)
        for seq, text in payloads
        if not parse_payload(text)
    ]
    expected += reference_leaves(
        [(seq, parse_payload(text)) for seq, text in payloads if parse_payload(text)]
    )
    actual = infer_record_table(spark, input_dir).collect()
    assert len(actual) == len(expected) and normalise(actual) == normalise(expected)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_full_stream_matches_reference(spark, request, folder):
    assert_matches_reference(spark, request.getfixturevalue(folder))


SCHEMA_DRIFT_PAYLOADS = [
    '{"data": {"n": 1, "x": 1, "big": 9223372036854775807, "mixed": "a", "flag": true, "shape": {"a": 1}}}',
    '{"data": {"n": -0, "x": 2.50, "big": 9223372036854775808, "mixed": 1E2, "flag": null, "shape": [ 1.0, "2" ]}}',
    '{"data": {"mixed": { "z": 30.90, "a": [ true, null, "1.0" ] }, "whole": 1.0, "never": null, "hollow": {"a": {}}}}',
    '{"data": {"tags": ["a", null], "some": [1, "b", {"c": null}], "sums": [1, 2.5], "none": []}}',
    '{"data": {"deep": {"er": {"still": false}}, "twice": "text", "twice": 5}, "sequence_number": "mine"}',
    '{"data": 5, "data": {"N": "upper", "a.b": 1, "a": {"b": 2}, "back\\\\slash": 3, "": 4, "`OBJECT<`": 5}}',
    '{"data": {"\\u006e": 7, "\\ufeffn": "marked", "deep": "gone", "deep": {"er": null}}, "_corrupt_record": 1}',
    '{"data": {}}',
    '{"data": {"n": "never counts"}',
    '{"data": [], "other": 1}',
]


@pytest.mark.parametrize(
    "payloads",
    [SCHEMA_DRIFT_PAYLOADS, SCHEMA_DRIFT_PAYLOADS[-3:]],
    ids=["drifting", "no leaves"],
)
def test_handles_schema_drift_and_special_field_names(spark, tmp_path, payloads):
    records(spark, payloads).write.parquet(str(tmp_path / "stream_records.parquet"))
    assert_matches_reference(spark, str(tmp_path))
    assert infer_schema(records(spark, payloads)) == infer_schema(
        records(spark, payloads[::-1]).coalesce(1)
    )


def test_new_field_is_queryable_as_typed_column(spark, store):
    payloads = [
        '{"data": {"Cadence": 90}}',
        '{"data": {"gps": {"lat": 1.5}, "laps": [1, 2]}}',
        "broken",
    ]
    schema = write_record_table(records(spark, payloads), store)
    assert (
        schema.simpleString()
        == "struct<data:struct<Cadence:bigint,gps:struct<lat:double>,laps:array<bigint>>>"
    )
    columns = (
        "sequence_number",
        "fields.data.Cadence",
        "fields.data.gps.lat",
        "unreadable_payload",
    )
    expected = [(1, 90, None, None), (2, None, 1.5, None), (3, None, None, "broken")]
    assert rows_of(store.read(RECORD_TABLE), *columns) == expected
