"""Response bodies that hold a JSON array of records, decoded on the executors in Arrow batches.

Raw fields must keep what the provider sent, which Spark's own JSON functions can't do: they render numbers
anew (``1e-07`` becomes ``1.0E-7``), ignore text after the value, and refuse objects that repeat a key in a
VARIANT. Python's scanner, written in C, keeps number literals, reads the whole text and takes the last of
repeated keys. It also needs a fraction of the time.

A body is 'unparsable' if it is NULL, not one JSON value and nothing else, or nested too deeply for the scanner
(some thousand levels); 'not_array' if it is another JSON value; 'empty' for ``[]``; else 'ok'.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of bodies whose records are held as Python objects at a time.
_AT_A_TIME = 1 << 19


class Number(str):
    """A JSON number as its literal text."""

    __slots__ = ()


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_no_constant)
_SPACE = re.compile(r"[ \t\r\n]*")
_SPACE_OR_STRING = re.compile(r'[ \t\r\n]+|("[^"\\]*(?:\\.[^"\\]*)*")')


def decode(body: str | None) -> tuple[str, list]:
    """Outcome of a body and the elements of its array (none unless 'ok')."""
    try:
        value = _DECODER.decode("" if body is None else body)
    except (ValueError, RecursionError):
        return "unparsable", []
    if not isinstance(value, list):
        return "not_array", []
    return ("ok" if value else "empty"), value


def sent_values(body: str) -> list[dict[str, str]]:
    """For every element of a valid array body, the text of each member's value as sent; {} if it isn't an object."""
    skip = lambda at: _SPACE.match(body, at).end()
    out, at = [], skip(skip(0) + 1)
    while body[at] != "]":
        members: dict[str, str] = {}
        if body[at] == "{":
            at = skip(at + 1)
            while body[at] != "}":
                key, at = _DECODER.raw_decode(body, at)
                start = skip(skip(at) + 1)
                at = _DECODER.raw_decode(body, start)[1]
                members[key] = body[start:at]
                at = skip(at)
                if body[at] == ",":
                    at = skip(at + 1)
            at += 1
        else:
            at = _DECODER.raw_decode(body, at)[1]
        out.append(members)
        at = skip(at)
        if body[at] == ",":
            at = skip(at + 1)
    return out


class _Body:
    """One body's records; texts of nested values are looked up in the body only when there are any."""

    def __init__(self, body: str | None):
        self.body, self._sent = body, None
        self.records = [(pos, e) for pos, e in enumerate(decode(body)[1]) if isinstance(e, dict)]

    def sent(self, pos: int, key: str) -> str:
        if self._sent is None:
            self._sent = sent_values(self.body)
        return self._sent[pos][key]

    def text(self, pos: int, key: str, value: object) -> str | None:
        """A string's content, a number's literal, true or false, or JSON text without white space outside strings."""
        if value is None or isinstance(value, str):
            return value
        if isinstance(value, bool):
            return "true" if value else "false"
        return _SPACE_OR_STRING.sub(lambda m: m[1] or "", self.sent(pos, key))

    def json_text(self, pos: int, key: str, value: object) -> str | None:
        """JSON text of any value but null, without repeated keys at any depth."""
        return None if value is None else json.dumps(json.loads(self.sent(pos, key)), ensure_ascii=False)


def _strings(values: Sequence[str | None]) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:  # half of a surrogate pair, escaped in the body
        return pa.array([v if v is None else v.encode("utf-8", "replace").decode("utf-8") for v in values], pa.string())


def _lists(sizes: Iterable[int], values: pa.Array) -> pa.Array:
    offsets = [0]
    for n in sizes:
        offsets.append(offsets[-1] + n)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def body_outcome(body: Column | str) -> Column:
    """STRUCT of a body's ``outcome`` and ``n_records``, the number of objects in its array."""

    @F.arrow_udf("struct<outcome:string,n_records:bigint>")
    def run(bodies: pa.Array) -> pa.Array:
        outcomes, counts = [], []
        for b in bodies:
            outcome, elements = decode(b.as_py())
            outcomes.append(outcome)
            counts.append(sum(isinstance(e, dict) for e in elements))
        return pa.StructArray.from_arrays([pa.array(outcomes, pa.string()), pa.array(counts, pa.int64())], ["outcome", "n_records"])

    return run(body)


def _slices(bodies: pa.Array) -> Iterator[pa.Array]:
    """``bodies`` in order, in slices of about ``_AT_A_TIME`` bytes or one longer body; at least one slice."""
    sizes = pc.fill_null(pc.binary_length(bodies), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while True:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + _AT_A_TIME, "right")))
        yield bodies.slice(start, stop - start)
        start = stop
        if start >= len(bodies):
            return


def _records(bodies: pa.Array, fields: Sequence[str], as_json: frozenset[str], extra: bool) -> pa.Array:
    """A list of records per body; see ``body_records``."""
    sizes, places, texts = [], [], [[] for _ in fields]
    n_extra, extra_keys, extra_values = [], [], []
    for b in bodies:
        decoded = _Body(b.as_py())
        sizes.append(len(decoded.records))
        for pos, record in decoded.records:
            places.append(pos)
            for field, column in zip(fields, texts):
                render = decoded.json_text if field in as_json else decoded.text
                column.append(render(pos, field, record.get(field)))
            if extra:
                keys = sorted(record.keys() - fields)
                n_extra.append(len(keys))
                extra_keys += keys
                extra_values += [decoded.text(pos, k, record[k]) for k in keys]
    arrays, names = [pa.array(places, pa.int64()), *map(_strings, texts)], ["pos", *[f"f{i}" for i in range(len(fields))]]
    if extra:
        members = pa.StructArray.from_arrays([_strings(extra_keys), _strings(extra_values)], ["field", "value"])
        arrays, names = [*arrays, _lists(n_extra, members)], [*names, "extra"]
    return _lists(sizes, pa.StructArray.from_arrays(arrays, names))


def body_records(body: Column | str, fields: Sequence[str], as_json: Sequence[str] = (), extra: bool = False) -> Column:
    """ARRAY of a body's records: ``pos``, then ``fields`` as text in columns named f0, f1, ...

    Fields in ``as_json`` hold JSON text instead. With ``extra``, a last column lists all other keys of the
    record with their texts, sorted by key. However many bodies arrive in a batch, few are held as Python objects
    at a time.
    """
    fields, as_json = tuple(fields), frozenset(as_json)
    columns = "".join(f",f{i}:string" for i in range(len(fields)))
    others = ",extra:array<struct<field:string,value:string>>" if extra else ""

    @F.arrow_udf(f"array<struct<pos:bigint{columns}{others}>>")
    def run(bodies: pa.Array) -> pa.Array:
        return pa.concat_arrays([_records(some, fields, as_json, extra) for some in _slices(bodies)])

    return run(body)


def _kind(value: object) -> str:
    if isinstance(value, Number):
        whole = value.lstrip("-").isdigit() and -(2**63) <= int(value[:20]) < 2**63 and len(value) <= 20
        return "integer" if whole else "number"
    return {str: "string", bool: "boolean", dict: "object", list: "array"}.get(type(value), "null")


def body_fields(body: Column | str) -> Column:
    """ARRAY of (field, kind, n): how many of a body's records have a top-level key with a value of that kind.

    Kinds are null, object, array, string, boolean, integer (a whole number that fits a BIGINT) and number.
    """

    @F.arrow_udf("array<struct<field:string,kind:string,n:bigint>>")
    def run(bodies: pa.Array) -> pa.Array:
        found = [Counter((k, _kind(v)) for _, r in _Body(b.as_py()).records for k, v in r.items()) for b in bodies]
        flat = [(*key, n) for counts in found for key, n in counts.items()]
        arrays = [_strings([f for f, _, _ in flat]), pa.array([k for _, k, _ in flat], pa.string()), pa.array([n for _, _, n in flat], pa.int64())]
        return _lists(map(len, found), pa.StructArray.from_arrays(arrays, ["field", "kind", "n"]))

    return run(body)
