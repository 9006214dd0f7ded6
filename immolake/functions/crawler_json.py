"""Strict reading of crawler files: a JSON array of listing objects, taken or refused as a whole."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import types as T

from immolake import schemas

TEXTS = (
    "url", "n_bedrooms", "n_bathrooms", "total_area", "title", "price", "city", "time", "user",
    "type", "neighborhood", "reference", "year", "month",
)
# One row per listing of a file, or one row with the problem of a file that is refused.
LISTINGS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("source", "path", "problem", *TEXTS)]
    + [T.StructField("attributes", schemas.ATTRIBUTE_PAIRS), T.StructField("equipments", schemas.LABELS)]
)
# Listings handed on at once.
BATCH_ROWS = 1000

_SPACE = re.compile(r"[ \t\n\r]*")


def _refuse(text: str):
    raise ValueError(f"{text} is no JSON value")


# Numbers stay as they are written.
_JSON = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def objects(body: str | None) -> Iterator[dict]:
    """The objects of a JSON array, one by one; ValueError if ``body`` is anything but one complete array of objects."""
    body = body or ""

    def skip(at: int) -> int:
        return _SPACE.match(body, at).end()

    at = skip(0)
    if body[at : at + 1] != "[":
        raise ValueError("not an array")
    at = skip(at + 1)
    more = body[at : at + 1] != "]"
    while more:
        found, at = _JSON.raw_decode(body, at)
        if not isinstance(found, dict):
            raise ValueError("an element is not an object")
        yield found
        at = skip(at)
        more = body[at : at + 1] == ","
        if more:
            at = skip(at + 1)
    if body[at : at + 1] != "]":
        raise ValueError("the array does not end")
    if skip(at + 1) != len(body):
        raise ValueError("text after the array")


def problem_of(body: str | None) -> str | None:
    """Why a file is refused, or None."""
    try:
        for _ in objects(body):
            pass
    except (ValueError, RecursionError) as error:
        return str(error)
    return None


def _text(value) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)
    # An escape may name half of a character pair, which no stored text can hold.
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def listing(found: dict) -> dict:
    """A listing object as a row: texts, attribute pairs and equipment labels; absent fields are None."""
    row = {c: _text(found.get(c)) for c in TEXTS}
    attributes, equipments = found.get("attributes"), found.get("equipments")
    row["attributes"] = [{"key": _text(k), "value": _text(v)} for k, v in attributes.items()] if isinstance(attributes, dict) else None
    row["equipments"] = [_text(v) for v in equipments] if isinstance(equipments, list) else None
    return row


def read_pass(batches, out_schema_arrow):
    """``mapInArrow`` body over ``source``, ``path`` and ``body``: the rows of ``LISTINGS``.

    A file is first read to its end, so a fault anywhere in it keeps all of
    its listings out.  Only a few listings are held at once beside its text.
    """
    import pyarrow as pa

    for batch in batches:
        for i in range(batch.num_rows):
            source, path, body = (batch.column(c)[i].as_py() for c in ("source", "path", "body"))
            problem = problem_of(body)
            if problem:
                yield pa.RecordBatch.from_pylist([{"source": source, "path": path, "problem": problem}], schema=out_schema_arrow)
                continue
            rows = ({"source": source, "path": path, **listing(x)} for x in objects(body))
            while part := list(islice(rows, BATCH_ROWS)):
                yield pa.RecordBatch.from_pylist(part, schema=out_schema_arrow)
