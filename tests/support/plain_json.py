"""Reference implementation of strict document schema validation, using Python's built-in JSON parser."""

import json
import re

import numpy as np

from reelindex.schemas import (
    CONTENT_COLUMNS,
    DOCUMENT_COLUMNS,
    NAME_LIST_COLUMNS,
    PEOPLE_LIST_COLUMNS,
)
from tests.support.tables import load

TEXT_ARRAY_FIELDS = ("genres", *NAME_LIST_COLUMNS.values())


def _reject_duplicate_keys(pairs: list) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse(raw: str | None) -> dict | None:
    """Parse a JSON object, keeping numbers as their original text. Return None if malformed or not an object."""
    try:
        body = json.loads(
            raw or "",
            object_pairs_hook=_reject_duplicate_keys,
            parse_int=str,
            parse_float=str,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def _as_list(value) -> list:
    return value if isinstance(value, list) else [value]


def find_unknown_keys(body: dict) -> set[tuple[str, str]]:
    unknown_keys = {("", key) for key in body if key not in DOCUMENT_COLUMNS}
    for column in PEOPLE_LIST_COLUMNS.values():
        for person in _as_list(body.get(column)):
            if isinstance(person, dict):
                unknown_keys |= {
                    (column, key) for key in person if key not in ("id", "name")
                }
    return unknown_keys


def _is_valid_rating(value) -> bool:
    if not isinstance(value, str) or not re.fullmatch(
        r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", value, re.ASCII
    ):
        return value is None
    with np.errstate(over="ignore"):
        return bool(np.isfinite(np.float32(float(value))))


def classify_raw_document(raw: str | None) -> str:
    body = parse(raw)
    if body is None:
        return "malformed"
    if parents := {parent for parent, _ in find_unknown_keys(body)}:
        return "unknown_field" if "" in parents else "unknown_nested"
    people = [
        p
        for column in PEOPLE_LIST_COLUMNS.values()
        for p in _as_list(body.get(column))
        if p is not None
    ]
    if not _is_valid_rating(body.get("imdb_rating")) or not all(
        isinstance(person, dict) for person in people
    ):
        return "bad_type"
    scalars = [body.get(column) for column in ("id", "title", "description")]
    scalars += [
        element
        for column in TEXT_ARRAY_FIELDS
        for element in _as_list(body.get(column))
    ]
    scalars += [value for person in people for value in person.values()]
    return (
        "bad_type"
        if any(isinstance(value, dict | list) for value in scalars)
        else "valid"
    )


def _coerce_value(value):
    if isinstance(value, dict):
        return {
            "id": _coerce_value(value.get("id")),
            "name": _coerce_value(value.get("name")),
        }
    return json.dumps(value) if isinstance(value, bool) else value


def content(raw: str) -> dict:
    def coerce_field(name: str, value):
        if value is None:
            return None
        if name == "imdb_rating":
            return float(value)
        return (
            _coerce_value(value)
            if name in ("title", "description")
            else [_coerce_value(v) for v in _as_list(value)]
        )

    body = parse(raw)
    return {name: coerce_field(name, body.get(name)) for name in CONTENT_COLUMNS}


def load_valid_submissions(source_dir: str) -> list[dict]:
    """Return the valid submissions in arrival order, each with its typed ``content``."""
    rows = sorted(
        load(source_dir, "raw_documents"),
        key=lambda row: (row["received_at"], row["submission_id"]),
    )
    return [
        row | {"content": content(row["raw"])}
        for row in rows
        if classify_raw_document(row["raw"]) == "valid"
    ]
