"""Strict (RFC 8259) JSON parsing of payloads, to validate extracted order ids and list leaf paths.

Spark's JSON functions accept trailing text, single quotes and raw control characters, so parsing runs
in Python, using Arrow UDFs.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*+"?|[\[\]{}])', re.DOTALL)
LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


class JsonObject(list):
    """A JSON object represented as an ordered list of key-value pairs."""


VALUE_TYPES = {
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
    JsonObject: "object",
    list: "array",
}


def classify_extraction(payload: Column, extracted_id: Column) -> Column:
    """Check `extracted_id` against a strict parse of `payload`.

    Returns not_json, no_id, missed, garbled or agree, or null for a null payload.
    """
    return F.arrow_udf(_classify_batch, "string")(payload, extracted_id)


def extract_leaf_paths(payload: Column) -> Column:
    """Return the distinct `path` and `value_type` of a payload's scalars, empty objects and empty arrays, at any depth.

    A path is "$" followed by ".key" or "[]" for each nesting level. For duplicate keys, the first occurrence is used.
    Invalid JSON yields a single leaf "$" of type "invalid", and a null payload yields null.
    """
    return F.arrow_udf(
        _extract_leaves_batch, "array<struct<path: string, value_type: string>>"
    )(payload)


def _extract_leaves_batch(payloads: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(
        object_pairs_hook=JsonObject, parse_int=float, parse_constant=_reject_constant
    )
    encoded = payloads.dictionary_encode()
    return_type = pa.list_(pa.struct({"path": pa.string(), "value_type": pa.string()}))
    return pa.array(
        [_leaves(decoder, text) for text in encoded.dictionary.to_pylist()], return_type
    ).take(encoded.indices)


def _leaves(decoder: json.JSONDecoder, text: str) -> list[tuple[str, str]]:
    try:
        stack, leaves = [("$", _decode(decoder, text))], set()
    except ValueError:
        return [("$", "invalid")]
    while stack:
        path, value = stack.pop()
        if isinstance(value, JsonObject) and value:
            stack += [
                (f"{path}.{key}", member)
                for key, member in dict(reversed(value)).items()
            ]
        elif isinstance(value, list) and value:
            stack += [(f"{path}[]", element) for element in value]
        else:
            leaves.add(
                (
                    LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", path),
                    VALUE_TYPES[type(value)],
                )
            )
    return list(leaves)


def _classify_batch(payloads: pa.Array, extracted_ids: pa.Array) -> pa.Array:
    decoder = json.JSONDecoder(
        object_pairs_hook=JsonObject,
        parse_int=lambda number: number if number.isdigit() else None,
        parse_constant=_reject_constant,
    )
    pairs = zip(payloads.to_pylist(), extracted_ids.to_pylist())
    return pa.array(
        [
            None if text is None else _classify_payload(decoder, text, extracted_id)
            for text, extracted_id in pairs
        ],
        pa.string(),
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _classify_payload(
    decoder: json.JSONDecoder, text: str, extracted_id: str | None
) -> str:
    try:
        expected_id = _find_id_value(_decode(decoder, text))
    except ValueError:
        return "not_json"
    if not isinstance(expected_id, str):
        return "no_id"
    if extracted_id is None:
        return "missed"
    return "agree" if extracted_id == expected_id else "garbled"


def _find_id_value(document: object) -> object:
    """Return the first top-level `id` value, falling back to the `id` nested in the object's first member."""
    if not isinstance(document, JsonObject) or not document:
        return None
    _, first_value = document[0]
    members = (
        document + first_value if isinstance(first_value, JsonObject) else document
    )
    return next((value for key, value in members if key == "id"), None)


def _decode(decoder: json.JSONDecoder, text: str) -> object:
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_iteratively(decoder, text)


def _decode_iteratively(decoder: json.JSONDecoder, text: str) -> object:
    """Decode JSON that exceeds the recursion limit one container at a time, with [] placeholders for nested ones."""
    stack: list[tuple[list[str], list]] = [([], [])]
    for token in STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            tokens, children = stack.pop()
            stack[-1][0].append("[]")
            stack[-1][1].append(
                _fill_placeholders(decoder.decode("".join(tokens)), iter(children))
            )
    if len(stack) > 1:
        raise ValueError("a bracket is never closed")
    ((tokens, children),) = stack
    decoder.decode("".join(tokens))
    return children[0]


def _fill_placeholders(container: list, children: Iterator[list]) -> list:
    if isinstance(container, JsonObject):
        return JsonObject(
            [
                (key, next(children) if value == [] else value)
                for key, value in container
            ]
        )
    return [next(children) if value == [] else value for value in container]
