"""Tests that transform response parsing matches Python's strict JSON parser."""

import random

from graphwake.sources.tables import SCHEMAS
from graphwake.sources.transforms import parse_latest_responses
from tests.model import classify_body
from tests.support import timestamp_at, make_df, generate_mutations, collect_rows

# Synthetic response bodies, some intentionally malformed.
EXPECTED_VERDICTS = {
    '[{"id" : ["testUri"]}]': "ok",
    '[{"n": [12.0, 1e3, -0, 1E+2, 123456789012345678901234567890, true, false]}]': "ok",
    '[{"a": 1, "a": ["last"], "A": []}, {"later": {"is": [null]}}]': "ok",
    '[{"a": {"x": 1, "x": 2}, "\\u0061": ["=", "", "\\"1\\\\", "\\ud83d\\ude00", "it\'s [1]"], "": ["\\/"]}]': "ok",
    " \t\r\n[ { } ] ": "ok",
    '[{"id" : "testUri"}]': "bad_field",
    '[{"a": "[\\"x\\"]"}]': "bad_field",
    '[{"a": null}]': "bad_field",
    '[{"a": [null]}]': "bad_field",
    '[{"a": [["x"]]}]': "bad_field",
    '[{"a": ["x"], "a": [{}]}]': "bad_field",
    "[]": "bad_shape",
    "null": "bad_shape",
    '"[{}]"': "bad_shape",
    '["{}"]': "bad_shape",
    '{"a": ["x"]}': "bad_shape",
    "[{}, null]": "bad_shape",
    "[[{}]]": "bad_shape",
    "": "bad_json",
    "[{}] [{}]": "bad_json",
    "[{}],[{}]": "bad_json",
    "[{}]] [[{}]": "bad_json",
    "[{'a': []}]": "bad_json",
    '[{"a": [1,]}]': "bad_json",
    '[{"a": [01]}]': "bad_json",
    '[{"a": [NaN]}]': "bad_json",
    '[{"a": ["line\nbreak"]}]': "bad_json",
    '[{"a": ["\\u12"]}]': "bad_json",
    "[{1: []}]": "bad_json",
    "\N{BYTE ORDER MARK}[{}]": "bad_json",
    None: "bad_json",
}


def classify_bodies(spark, bodies: list[str | None]) -> list[tuple]:
    rows = [
        (fetch_id, f"urn:{fetch_id}", "key", 200, body, timestamp_at(0))
        for fetch_id, body in enumerate(bodies)
    ]
    results = collect_rows(
        parse_latest_responses(
            make_df(spark, rows, SCHEMAS["transform_results"])
        ).orderBy("fetch_id")
    )
    for row in results:
        assert row.fields is None or len(
            {entry["field"] for entry in row.fields}
        ) == len(row.fields)
    return [
        (
            row.verdict,
            (
                None
                if row.fields is None
                else {entry["field"]: entry["vals"] for entry in row.fields}
            ),
        )
        for row in results
    ]


def test_returns_expected_verdicts_and_fields(spark):
    results = dict(
        zip(EXPECTED_VERDICTS, classify_bodies(spark, list(EXPECTED_VERDICTS)))
    )
    assert {
        body: verdict for body, (verdict, _) in results.items()
    } == EXPECTED_VERDICTS
    assert results == {body: classify_body(body) for body in EXPECTED_VERDICTS}


def test_fuzzed_bodies_match_reference_parser(spark):
    seed_bodies = [body for body in EXPECTED_VERDICTS if body and "ud83d" not in body]
    bodies = generate_mutations(
        random.Random(0),
        seed_bodies,
        [*"[]{},:\"\\ 0-.e'\t\f", "true", "null", "\\n"],
        6000,
    )
    assert dict(zip(bodies, classify_bodies(spark, bodies))) == {
        body: classify_body(body) for body in bodies
    }


def test_long_strings_and_arrays_are_not_truncated(spark):
    body = '[{"text": ["' + "ab\\n" * 200_000 + '"], "n": [' + "1," * 50_000 + "2]}]"
    assert classify_bodies(spark, [body]) == [classify_body(body)]


def test_uses_only_latest_fetch_attempt(spark):
    rows = [
        (1, "urn:a", "key", 200, "[{}]", timestamp_at(9)),
        (2, "urn:a", "key", None, "[{}]", timestamp_at(0)),
    ]
    (row,) = collect_rows(
        parse_latest_responses(make_df(spark, rows, SCHEMAS["transform_results"]))
    )
    assert (row.fetch_id, row.verdict, row.fields) == (2, "fetch_failed", None)
