"""JSON text helpers that Spark's own JSON reader cannot express exactly.

Spark's JSON functions accept trailing text after an object, keep only one of
two members with the same name, and turn numbers into strings for string
columns. The feed rules need the opposite on each point: a document must be
exactly one JSON object, repeated keys keep their positions, and a value of
the wrong JSON kind is null. These helpers therefore decode with Python's
standard ``json`` module: one small function per row, with Spark doing all
partitioning, shuffling and aggregation. Documents are large and their decoded
form is larger still, so they reach Python in batches of about a hundred rows
(:func:`_per_document`), which bounds a task's memory however many there are.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import sys
from decimal import Decimal, InvalidOperation
from json.scanner import py_make_scanner

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _Members(list):
    """Object members as parsed: (name, value) pairs in document order."""


class _Whole(str):
    """A whole number as written, however long."""


class _Fraction(str):
    """Any other number as written, so that no digit or exponent is lost."""


class _Mark(str):
    """Punctuation between values on the writer's stack."""


def _reject_constant(token):
    raise ValueError(f"not JSON: {token}")


_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_constant=_reject_constant,
                            parse_int=_Whole, parse_float=_Fraction)


# The same decoder with its recursion in Python, where the depth has no fixed limit.
_DEEP_DECODER = json.JSONDecoder(object_pairs_hook=_Members, parse_constant=_reject_constant,
                                 parse_int=_Whole, parse_float=_Fraction)
_DEEP_DECODER.scan_once = py_make_scanner(_DEEP_DECODER)


def _decode_deep(text: str):
    """Decode a document nested too deeply for the fast decoder."""
    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(limit + 3 * (text.count("{") + text.count("[")))
    try:
        return _DEEP_DECODER.decode(text)
    finally:
        sys.setrecursionlimit(limit)


def _number(value) -> str:
    """The usual short form where it is the same number, else the text as read."""
    if isinstance(value, _Whole):
        return "0" if value == "-0" else str(value)
    short = repr(float(value))
    try:
        same = math.isfinite(float(value)) and Decimal(short) == Decimal(value)
    except InvalidOperation:  # an exponent that no decimal holds: only zero has a short form
        same = not value.lower().partition("e")[0].strip("-0.")
    return short if same else str(value)


def _storable(text: str) -> str:
    """Text with lone surrogates, which no UTF-8 string can hold, written as escapes."""
    return json.dumps(text)[1:-1] if _SURROGATE.search(text) else text


_SURROGATE = re.compile("[\ud800-\udfff]")


def canonical_json(value) -> str:
    """Compact JSON with members sorted at every depth and non-ASCII kept.

    Of members with the same name the last wins. A stack replaces recursion,
    so documents may be nested to any depth that parses.
    """
    out, stack = [], [value]
    while stack:
        v = stack.pop()
        if isinstance(v, _Mark):
            out.append(v)
        elif isinstance(v, (_Whole, _Fraction)):
            out.append(_number(v))
        elif isinstance(v, (_Members, dict)):
            parts = [_Mark("{")]
            for i, (name, member) in enumerate(sorted(dict(v).items())):
                parts += [_Mark("," * (i > 0) + _quoted(name) + ":"), member]
            stack += reversed([*parts, _Mark("}")])
        elif isinstance(v, list):
            parts = [_Mark("[")]
            for i, member in enumerate(v):
                parts += [_Mark(",")] * (i > 0) + [member]
            stack += reversed([*parts, _Mark("]")])
        else:
            out.append(_quoted(v) if isinstance(v, str) else json.dumps(v))
    return "".join(out)


def _quoted(text: str) -> str:
    return json.dumps(text, ensure_ascii=bool(_SURROGATE.search(text)))


def parse_object(text):
    """The top-level members of ``text`` when it is exactly one JSON object, else None."""
    if text is None:
        return None
    text = text.strip()
    try:
        try:
            parsed = _DECODER.decode(text)
        except RecursionError:
            parsed = _decode_deep(text)
    except ValueError:
        return None
    return parsed if isinstance(parsed, _Members) else None


def _per_document(kind: T.DataType):
    """Make a function of one text a UDF by rows, whose batches are a hundredth of an Arrow batch."""
    return F.udf(returnType=kind, useArrow=False)


MEMBER_TYPE = T.ArrayType(T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))


@_per_document(MEMBER_TYPE)
def object_members(text):
    """Members of each document in order, values as canonical JSON; null if not one object."""
    members = parse_object(text)
    if members is None:
        return None
    return [{"position": i, "key": _storable(k), "value": canonical_json(v)} for i, (k, v) in enumerate(members)]


# Spark would copy a deterministic function into each filter on its result and decode every document again.
object_members = object_members.asNondeterministic()


_MATCH_KEY = re.compile("[0-9]+")


def _field_digests(members) -> list[dict]:
    return [{"name": _storable(name), "digest": hashlib.blake2b(
        canonical_json(value).encode("utf-8", "surrogatepass"), digest_size=16).digest()}
        for name, value in sorted(dict(members).items())]


KEYED_RECORD_TYPE = T.ArrayType(T.StructType([
    T.StructField("match_key", T.StringType()),
    T.StructField("record", T.StringType()),
    T.StructField("fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("digest", T.BinaryType())]))),
]))


@_per_document(KEYED_RECORD_TYPE)
def keyed_records(text):
    """Match records of each document: members named by digits that hold an object; null if not one object.

    Of members with the same name the last one counts. ``fields`` has each
    top-level field's name and a digest of its value, by name, so that records
    can be compared without their text.
    """
    members = parse_object(text)
    if members is None:
        return None
    return [{"match_key": key, "record": canonical_json(value), "fields": _field_digests(value)}
            for key, value in dict(members).items() if _MATCH_KEY.fullmatch(key) and isinstance(value, _Members)]


keyed_records = keyed_records.asNondeterministic()


@_per_document(T.BooleanType())
def is_json_object(text):
    return parse_object(text) is not None


@_per_document(T.StringType())
def canonical_object(text):
    """Canonical JSON of a document that is exactly one object, else null."""
    members = parse_object(text)
    return None if members is None else canonical_json(members)


# ------------------------------------------------------------ field kinds

KIND_NAMES = ["array", "boolean", "fraction", "integer", "object", "string"]


def json_kind(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, _Whole)):
        return "integer"
    if isinstance(value, (float, _Fraction)):
        return "fraction"
    if isinstance(value, str):
        return "string"
    if isinstance(value, (_Members, dict)):
        return "object"
    return "array"


FIELD_KIND_TYPE = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("top", T.BooleanType()),
]))


#: Values below this many levels have no column type of their own: what holds them is kept as text.
TYPED_LEVELS = 100


def _paths(members) -> set:
    """(path, kind, top) of all values; ``top`` is false inside arrays."""
    out: set = set()
    stack = [(name, value, True, 1) for name, value in dict(members).items()]
    while stack:
        path, value, top, level = stack.pop()
        kind = "string" if level == TYPED_LEVELS and isinstance(value, list) else json_kind(value)
        if kind is not None or top:
            out.add((_storable(path), kind, top))
        if kind == "object":
            stack += [(f"{path}.{name}", member, top, level + 1) for name, member in dict(value).items()]
        elif kind == "array":
            stack += [(path + "[]", member, False, level + 1) for member in value]
    return out


@_per_document(FIELD_KIND_TYPE)
def field_kinds(text):
    """Distinct (path, kind) pairs of one record's values.

    Object members give ``parent.member`` paths (``top`` true); a member
    holding JSON null is reported with a null kind, so a field that is always
    null still has a path. Elements of an array at path p are reported under
    ``p[]`` (``top`` false), so element types can be inferred by the same
    rules. Null for non-objects.
    """
    members = parse_object(text)
    if members is None:
        return None
    return [{"path": p, "kind": kd, "top": t} for p, kd, t in sorted(_paths(members), key=lambda x: (x[0], x[1] or ""))]


# -------------------------------------------------------- typed match record

STAT_TYPE = T.StructType([
    T.StructField("corners", T.LongType()), T.StructField("fouls", T.LongType()),
    T.StructField("offsides", T.LongType()), T.StructField("possession", T.DoubleType()),
    T.StructField("red_cards", T.LongType()), T.StructField("shots", T.LongType()),
    T.StructField("shots_on_target", T.LongType()), T.StructField("yellow_cards", T.LongType()),
])

MATCH_RECORD_TYPE = T.StructType([
    T.StructField("competition", T.StringType()),
    T.StructField("event", T.ArrayType(T.StringType())),
    T.StructField("matchweek", T.StringType()),
    T.StructField("team1_name", T.StringType()),
    T.StructField("team1_startings", T.ArrayType(T.StringType())),
    T.StructField("team1_stat", STAT_TYPE),
    T.StructField("team2_name", T.StringType()),
    T.StructField("team2_startings", T.ArrayType(T.StringType())),
    T.StructField("team2_stat", STAT_TYPE),
])

MATCH_FIELDS = [f.name for f in MATCH_RECORD_TYPE.fields]

TYPED_RECORD_TYPE = T.StructType([
    T.StructField("is_object", T.BooleanType()),
    *MATCH_RECORD_TYPE.fields,
    T.StructField("other_fields", T.MapType(T.StringType(), T.StringType())),
])

_INT64 = (-(2 ** 63), 2 ** 63 - 1)
_QUOTED_INT = re.compile(r"-?[0-9]+")


def _as_long(v, quoted_ok=False):
    if isinstance(v, _Whole) or (quoted_ok and isinstance(v, str) and not isinstance(v, _Fraction)
                                 and _QUOTED_INT.fullmatch(v)):
        digits = v.lstrip("-").lstrip("0")
        number = int(v) if len(digits) < 20 and len(v) < 4000 else None
        return number if number is not None and _INT64[0] <= number <= _INT64[1] else None
    return None


def _as_double(v):
    return float(v) if isinstance(v, (_Whole, _Fraction)) else None


def _as_str(v):
    return _storable(v) if isinstance(v, str) and not isinstance(v, (_Whole, _Fraction)) else None


def _as_str_list(v):
    return [_as_str(x) for x in v] if isinstance(v, list) and not isinstance(v, _Members) else None


def _as_stat(v):
    if not isinstance(v, _Members):
        return None
    v, out = dict(v), {}
    for f in STAT_TYPE.fields:
        x = v.get(f.name)
        if f.name == "possession":
            out[f.name] = _as_double(x)
        else:
            out[f.name] = _as_long(x, quoted_ok=(f.name == "offsides"))
    return out


def typed_record(text):
    """The match fields of one record line by the load rules, or None."""
    members = parse_object(text)
    if members is None:
        return None
    rec = dict(members)
    out = {"is_object": True}
    for f in MATCH_RECORD_TYPE.fields:
        v = rec.get(f.name)
        if f.name.endswith("_stat"):
            out[f.name] = _as_stat(v)
        elif isinstance(f.dataType, T.ArrayType):
            out[f.name] = _as_str_list(v)
        else:
            out[f.name] = _as_str(v)
    out["other_fields"] = {_storable(k): canonical_json(v) for k, v in rec.items() if k not in MATCH_FIELDS}
    return out


@_per_document(TYPED_RECORD_TYPE)
def typed_match_record(text):
    """Decode record lines into the match columns; ``is_object`` false when not one object."""
    return typed_record(text) or {"is_object": False}


typed_match_record = typed_match_record.asNondeterministic()


def valid_match_key(key: Column) -> Column:
    """A match key is one or more ASCII digits."""
    return key.rlike(r"^[0-9]+\z")
