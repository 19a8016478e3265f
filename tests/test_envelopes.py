"""Envelope decoding on lines made up for the test, valid and broken."""

import datetime as dt

import pytest

from lexis.sources import envelopes as env

AT = dt.datetime(2024, 1, 1)


def lines(spark, *values):
    return spark.createDataFrame([(i, "sentiment", AT, v) for i, v in enumerate(values)], env.LINE_SCHEMA)


def test_reject_reasons(spark):
    cases = [
        (None, "null"), ("", "empty"), (" \t\n", "empty"),
        ("{}", None), ('{"0":{"a":1}}', None), ('  {"0":{"a":1}}\n', None), ('{"0":{"a":1}}\t', None), ('{"0":{},"0":{}}', None),
        ('{"0":{"a":"x \\" 12 {"}}', None),
        ('{"0":{"a":1}}{"1":{"a":1}}', "invalid_json"), ('{"0":{"a":1}} x }', "invalid_json"), ("1 2", "invalid_json"),
        ("1,2", "invalid_json"), ("{'0':{}}", "invalid_json"), ('{"0":{"a":01}}', "invalid_json"), ('{"0":{"a":1}', "invalid_json"),
        ('{"0":{"a":NaN}}', "invalid_json"), ("{}]", "invalid_json"),
        ('[{"a":1,"a":2}]', "not_envelope"), ('{"0":1}', "not_envelope"), ('{"0":null}', "not_envelope"), ('{"0":{},"1":[]}', "not_envelope"),
        ('{"0":"{}"}', "not_envelope"), ('"{}"', "not_envelope"), ("17", "not_envelope"), ("null", "not_envelope"),
    ]
    found = {r.line_id: r.reason for r in env.with_reason(lines(spark, *(v for v, _ in cases))).collect()}
    assert [(v, found[i]) for i, (v, _) in enumerate(cases)] == cases


def test_positional_values_stay_as_written(spark):
    line = ('{"k":{"a":1.50,"b":1e5,"c":-100.400680,"d":"1.50","e":"caf\\u00e9 \\"7\\"","f":true,"g":null,'
            '"h":[1.50, "n2", {"s": "s,"}],"i":"","j":9}}')
    row = env.positional_rows(env.records(lines(spark, line))).first()
    assert list(row)[3:] == ["1.50", "1e5", "-100.400680", "1.50", 'café "7"', "true", None, '[1.50,"n2",{"s":"s,"}]', ""]


@pytest.mark.parametrize("fields, label, record_id", [
    ('"sentiment":4,"id":17', 4, 17), ('"sentiment":"4","id":"17"', 4, None), ('"sentiment":"-4","id":-3', None, -3),
    ('"sentiment":4.0,"id":1e3', None, None), ('"sentiment":null', None, None), ('"sentiment":0,"sentiment":4,"id":true', 4, None)])
def test_labels_and_ids_keep_their_json_type(spark, fields, label, record_id):
    row = env.sentiment_rows(env.records(lines(spark, "{\"0\":{%s}}" % fields))).first()
    assert (row.label, row.record_id) == (label, record_id)


def test_repeated_record_key_keeps_last_record_at_first_place(spark):
    line = '{"a":{"tweet":"one"},"b":{"tweet":"two"},"a":{"tweet":"three"}}'
    rows = env.sentiment_rows(env.records(lines(spark, line))).orderBy("position").collect()
    assert [(r.position, r.record_key, r.text) for r in rows] == [(0, "a", "three"), (1, "b", "two")]
