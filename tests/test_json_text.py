"""JSON helpers: exact object test, repeated keys, kinds and typed records.

Documents here are made up for the test, including the broken ones.
"""

from __future__ import annotations

import pytest

from pitchline.functions import json_text as J


@pytest.mark.parametrize("text,ok", [
    ('{"1": {"a": 1}}', True),
    ('  {"k": 1}\n', True),
    ("{}", True),
    ('{"x": 1} junk', False),
    ('{"x": 1}{"y": 2}', False),
    ("[1, 2]", False),
    ("", False),
    (None, False),
    ('{"a": NaN}', False),
    ('{"a": 1', False),
])
def test_parse_object(text, ok):
    assert (J.parse_object(text) is not None) == ok


def test_repeated_keys_keep_positions_and_later_value():
    members = J.parse_object('{"7": {"b": 1, "a": 2}, "07": 1, "7": {"c": 3}}')
    assert [k for k, _ in members] == ["7", "07", "7"]
    assert J.canonical_json(members[0][1]) == '{"a":2,"b":1}'


def test_canonical_json_keeps_quoted_numbers_and_non_ascii():
    assert J.canonical_json(J.parse_object('{"o": "2", "n": "F\\u00e1l"}')) == '{"n":"Fál","o":"2"}'


def test_typed_record_kind_rules():
    rec = J.typed_record('{"matchweek": 7, "team1_name": "A", "event": ["x", 3, null],'
                         ' "team1_stat": {"offsides": "2", "fouls": "3", "possession": 50},'
                         ' "team2_stat": [1], "referee": "R"}')
    assert rec["matchweek"] is None
    assert rec["team1_name"] == "A"
    assert rec["event"] == ["x", None, None]
    assert rec["team1_stat"]["offsides"] == 2
    assert rec["team1_stat"]["fouls"] is None
    assert rec["team1_stat"]["possession"] == 50.0
    assert rec["team2_stat"] is None
    assert rec["competition"] is None
    assert rec["other_fields"] == {"referee": '"R"'}


def test_typed_record_rejects_non_objects():
    assert J.typed_record("[1]") is None
    assert J.typed_record('{"a": 1} x') is None


def test_json_kind():
    assert [J.json_kind(v) for v in [True, 1, 1.5, "s", {}, [], None]] == \
        ["boolean", "integer", "fraction", "string", "object", "array", None]


def test_field_kinds_keep_always_null_members():
    out = J._paths(J.parse_object('{"a": null, "b": {"c": null, "d": [null, 1, {"m": 2}]}}'))
    assert ("a", None, True) in out and ("b.c", None, True) in out
    assert ("b.d[]", "integer", False) in out and ("b.d[]", None, False) not in out
    assert ("b.d[].m", "integer", False) in out


def test_valid_documents_of_any_size_pass_unchanged():
    long_number, deep = "7" * 5000, "[" * 1500 + "]" * 1500
    members = dict(J.parse_object(f'{{"n": {long_number}, "e": 1e400, "f": 0.1000000000000000000001, "d": {deep}}}'))
    assert J.canonical_json(members["n"]) == long_number
    assert J.canonical_json(members["e"]) == "1e400"
    assert J.canonical_json(members["f"]) == "0.1000000000000000000001"
    assert J.canonical_json(members["d"]) == deep


@pytest.mark.parametrize("levels", [20_000, 200_000])
def test_documents_nested_very_deeply_are_kept(levels):
    text = '{"1":' + '{"a":[' * levels + "1e-99999999999999999999" + "]}" * levels + "}"
    assert J.canonical_json(J.parse_object(text)) == text
    assert J.parse_object(text[:-1]) is None
    assert max(len(path) for path, _, _ in J._paths(J.parse_object(text))) < 500


def test_numbers_with_extreme_exponents_keep_their_value():
    members = dict(J.parse_object('{"a": 1e-99999999999999999999, "b": -0.0E99999999999999999999, "c": 2e0}'))
    assert [J.canonical_json(v) for v in members.values()] == ["1e-99999999999999999999", "-0.0", "2.0"]


def test_lone_surrogates_are_written_as_escapes(spark):
    text = '{"k\\ud800": "a\\ud800b"}'
    row = spark.createDataFrame([(text,)], "t string").select(J.object_members("t").alias("m")).first()
    assert (row.m[0].key, row.m[0].value) == ("k\\ud800", '"a\\ud800b"')


def test_match_keys_are_digits_only(spark):
    df = spark.createDataFrame([("7",), ("7\n",), ("",), ("07",)], "k string")
    assert [r.ok for r in df.select(J.valid_match_key(df.k).alias("ok")).collect()] == [True, False, False, True]
