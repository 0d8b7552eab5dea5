"""Normalize heterogeneous JSON chat records into canonical turns using schema fingerprints.

A record's *schema* is the set of its nested field paths, such as ``messages[].role``, each paired
with its value type. Its *fingerprint* is a hash of that schema and selects a :class:`Layout`, a
declarative mapping from fields to turns. Callers can pin a fingerprint to a layout; otherwise the
first compatible layout is used. No record is silently dropped or blanked: it is either converted
with its text or rejected with a reason.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, posexplode

from tripleloom.llm.batches import (
    as_strings,
    make_chunked_udf,
    list_array,
    struct_array,
)

Schema = set[tuple[str, str]]

# Rejection reasons.
NOT_JSON = "not JSON"
NO_LAYOUT = "no layout fits"
NO_TEXT = "a turn has no text field"

# Value types. Numbers are read as text, and null as empty text.
_TEXT, _LIST, _OBJECT = "text", "list", "object"
_KIND_BY_TYPE = {list: _LIST, dict: _OBJECT, bool: "flag"}
_MAX_CACHED_FINGERPRINTS = 100_000
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_RESULT_TYPE = "fingerprint string, layout string, reason string, turns array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class TurnMapping:
    """Maps a record to one turn per element of the list at ``each``, or to one turn if unset.

    A turn's text is the non-empty values at the ``text`` paths, joined by a blank line. Its role
    is the value at ``role_path``, mapped through ``aliases``, and defaults to ``role``. Paths are
    relative to the element. An ``optional`` turn is skipped if it has no text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_path: str = ""
    each: str = ""
    aliases: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False

    def fit(self, schema: Schema) -> bool:
        """Check that the schema has a text path (unless optional) and no type mismatches."""
        prefix = f"{self.each}." if self.each else ""
        paths = (prefix + path for path in (*self.text, self.role_path) if path)
        expected = {entry for path in paths for entry in _steps(path)}
        mismatched = {path for path, _ in schema - expected} & {
            path for path, _ in expected
        }
        has_text = any((prefix + path, _TEXT) in schema for path in self.text)
        return not mismatched and (has_text or self.optional)

    def lack_text(self, record: Any) -> bool:
        """Return whether a required turn has no text field, even if other turns do."""
        text_fields = {path.partition(".")[0].removesuffix("[]") for path in self.text}
        elements = [] if self.optional else self._elements(record) or [None]
        return any(
            not isinstance(item, dict) or text_fields.isdisjoint(item)
            for item in elements
        )

    def of(self, record: Any) -> Iterator[tuple[str, str]]:
        for element in self._elements(record):
            text = "\n\n".join(
                part for path in self.text for part in _texts_at_path(element, path)
            )
            role = (
                next(_texts_at_path(element, self.role_path), self.role)
                if self.role_path
                else self.role
            )
            if text or not self.optional:
                yield self.aliases.get(role, role), text

    def _elements(self, record: Any) -> list:
        return _values_at_path(record, self.each) if self.each else [record]


@dataclass(frozen=True)
class Layout:
    """A format for records that have text at all ``required`` paths and match all turn mappings."""

    name: str
    required: tuple[str, ...]
    turns: tuple[TurnMapping, ...]

    def fits(self, schema: Schema) -> bool:
        has_required = all((path, _TEXT) in schema for path in self.required)
        return has_required and all(mapping.fit(schema) for mapping in self.turns)


_SYSTEM_TURN = TurnMapping(
    ("system", "system[].text", "system_prompt"), role="system", optional=True
)
# Alternative names for the user and assistant roles in public chat datasets.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
_CONTENT_PATHS = ("content", "content[]", "content[].text", "text")


def _question_answer_layout(question: str, answer: str, *context: str) -> Layout:
    turns = (
        _SYSTEM_TURN,
        TurnMapping((question, *context), role="user"),
        TurnMapping((answer,), role="assistant"),
    )
    return Layout(f"{question}_{answer}", (question, answer), turns)


def _dialogue_layout(
    list_fields: tuple[str, ...], role_path: str, *text_paths: str
) -> Layout:
    mappings = (
        TurnMapping(
            text_paths, role_path=role_path, each=f"{name}[]", aliases=_ROLE_ALIASES
        )
        for name in list_fields
    )
    return Layout(
        "_".join(list_fields),
        tuple(f"{name}[].{role_path}" for name in list_fields),
        (_SYSTEM_TURN, *mappings),
    )


LAYOUTS = (
    _dialogue_layout(("messages",), "role", *_CONTENT_PATHS),
    _dialogue_layout(("conversations",), "from", "value"),
    _dialogue_layout(("contents",), "role", "parts[].text"),
    _dialogue_layout(("prompt", "completion"), "role", *_CONTENT_PATHS),
    _question_answer_layout("instruction", "output", "input"),
    _question_answer_layout("instruction", "response", "context"),
    _question_answer_layout("prompt", "completion"),
    _question_answer_layout("prompt", "response"),
    _question_answer_layout("question", "answer", "context", "context[]"),
    Layout("turn", ("role",), (TurnMapping(_CONTENT_PATHS, role_path="role"),)),
)


@dataclass(frozen=True)
class LayoutRegistry:
    """Resolves a fingerprint to its ``pinned`` layout, or to the first match in ``layouts``."""

    layouts: Sequence[Layout] = LAYOUTS
    pinned: Mapping[str, Layout] = field(default_factory=dict)

    def layout_for(self, key: str, schema: Schema) -> Layout | None:
        return self.pinned.get(key) or next(
            (layout for layout in self.layouts if layout.fits(schema)), None
        )


class ConversionResult(NamedTuple):
    turns: DataFrame
    """Converted turns: ``conv_id``, ``turn``, ``step``, ``role`` and ``text``."""
    rejects: DataFrame
    """Rejected records: ``conv_id``, ``turn``, ``record``, ``fingerprint`` (if JSON), ``reason``."""


def convert_records(
    records_df: DataFrame, registry: LayoutRegistry = LayoutRegistry()
) -> ConversionResult:
    """Convert each ``record`` to canonical turns, returning rejected records separately.

    A conversation may span multiple records: ``turn`` orders the records, and ``step`` orders the
    turns within a record. Null text and missing or null roles become empty strings. A null record
    is rejected as invalid JSON. Records are not deduplicated.
    """
    converted_df = records_df.select(
        "conv_id", "turn", "record", _conversion_column(registry).alias("found")
    )
    turns_df = converted_df.select(
        "conv_id", "turn", posexplode("found.turns").alias("step", "said")
    )
    rejects_df = converted_df.select(
        "conv_id", "turn", "record", "found.fingerprint", "found.reason"
    )
    return ConversionResult(
        turns_df.select("conv_id", "turn", "step", "said.*"),
        rejects_df.where("reason IS NOT NULL"),
    )


def schema_report(
    records_df: DataFrame, registry: LayoutRegistry = LayoutRegistry()
) -> DataFrame:
    """Count ``records`` by ``fingerprint``, ``layout`` and ``reason``, with ``first_conv_id``."""
    converted_df = records_df.select(
        "conv_id", _conversion_column(registry).alias("found")
    )
    return converted_df.groupBy(
        "found.fingerprint", "found.layout", "found.reason"
    ).agg(count("*").alias("records"), F.min("conv_id").alias("first_conv_id"))


def infer_record_schema(record: Any) -> Schema:
    """Return the path and type of every nested value. ``[]`` denotes the elements of a list."""
    schema, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        schema.add((path, _KIND_BY_TYPE.get(type(value), _TEXT)))
        if isinstance(value, dict):
            stack += [
                (f"{path}.{name}" if path else name, child)
                for name, child in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return schema


def fingerprint(schema: Schema) -> str:
    return hashlib.sha256(json.dumps(sorted(schema)).encode()).hexdigest()[:32]


def _conversion_column(registry: LayoutRegistry) -> Column:
    return make_chunked_udf(lambda: _Converter(registry), _RESULT_TYPE)("record")


class _Converter:
    """Converts one task's records, caching the resolved layout by fingerprint."""

    def __init__(self, registry: LayoutRegistry):
        self._registry = registry
        self._chosen: dict[str, Layout | None] = {}

    def __call__(self, records: pa.Array) -> pa.Array:
        if len(self._chosen) > _MAX_CACHED_FINGERPRINTS:
            self._chosen.clear()
        fingerprints, layout_names, reasons, turn_lists = zip(
            *map(self._convert, as_strings(records))
        )
        flat_turns = pa.array(
            [turn for turns in turn_lists for turn in turns], _TURN_TYPE
        )
        return struct_array(
            fingerprint=pa.array(fingerprints, pa.string()),
            layout=pa.array(layout_names, pa.string()),
            reason=pa.array(reasons, pa.string()),
            turns=list_array(flat_turns, [len(turns) for turns in turn_lists]),
        )

    def _convert(
        self, raw_json: str
    ) -> tuple[str | None, str | None, str | None, list]:
        try:
            record = json.loads(
                raw_json, parse_int=str, parse_float=str, parse_constant=str
            )
        except (ValueError, RecursionError):
            return None, None, NOT_JSON, []
        schema = infer_record_schema(record)
        key = fingerprint(schema)
        if key not in self._chosen:
            self._chosen[key] = self._registry.layout_for(key, schema)
        if not (layout := self._chosen[key]):
            return key, None, NO_LAYOUT, []
        if any(mapping.lack_text(record) for mapping in layout.turns):
            return key, layout.name, NO_TEXT, []
        return (
            key,
            layout.name,
            None,
            [turn for mapping in layout.turns for turn in mapping.of(record)],
        )


def _steps(path: str) -> Iterator[tuple[str, str]]:
    """Yield the ``(path, type)`` schema entries implied by a text value at ``path``."""
    for end, char in enumerate(path):
        if char in ".[":
            yield path[:end], _OBJECT if char == "." else _LIST
    yield path, _TEXT


def _values_at_path(record: Any, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        values = [
            value[name] for value in values if isinstance(value, dict) and name in value
        ]
        if name != segment:
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _texts_at_path(record: Any, path: str) -> Iterator[str]:
    """Yield non-empty text and numbers at a path. Lone surrogates, valid in JSON, become '?'."""
    for value in _values_at_path(record, path):
        if isinstance(value, str) and value:
            yield value.encode(errors="replace").decode()
