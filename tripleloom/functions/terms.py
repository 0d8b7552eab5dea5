"""Column functions for constructing and inspecting RDF terms."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, struct, translate, when

from tripleloom.grammar import LANGUAGE_TAG
from tripleloom.model import (
    BLANK,
    BLANK_PREFIX,
    IRI,
    LITERAL,
    OBJECT_COLUMNS,
    TERM_FIELDS,
    Constant,
    to_term_fields,
)
from tripleloom.vocabulary import RDF, XSD


def _term(
    text: Column | str,
    kind: Column | int,
    datatype: Column | str = "",
    lang: Column | str = "",
) -> Column:
    fields = lit(text), lit(kind).cast("tinyint"), lit(datatype), lit(lang)
    return struct(*(field.alias(name) for field, name in zip(fields, TERM_FIELDS)))


def constant(value: Constant) -> Column:
    """Return a constant term column."""
    return _term(*to_term_fields(value))


def object_term() -> Column:
    """Combine a triple's object columns into a term struct."""
    fields = ", ".join(
        f"{column} AS {name}" for column, name in zip(OBJECT_COLUMNS, TERM_FIELDS)
    )
    return expr(f"struct({fields})")


def object_columns(term: Column) -> list[Column]:
    """Flatten a term struct into the four object columns of a triple."""
    return [
        term[name].alias(column) for name, column in zip(TERM_FIELDS, OBJECT_COLUMNS)
    ]


def node(name: Column) -> Column:
    """Build an IRI or blank node term from a non-null node column."""
    return _term(name, when(name.startswith(BLANK_PREFIX), BLANK).otherwise(IRI))


def iri(text: Column, prefix: str = "") -> Column:
    """Build an IRI term by concatenating ``prefix`` and ``text``, without escaping."""
    return when(text.isNotNull(), _term(concat(lit(prefix), text.cast("string")), IRI))


def blank(label: Column) -> Column:
    return when(label.isNotNull(), _term(concat(lit(BLANK_PREFIX), label), BLANK))


def literal(text: Column, datatype: Column | str = XSD.string) -> Column:
    """Build a typed literal. The text is not validated against the datatype."""
    is_complete = text.isNotNull() & lit(datatype).isNotNull()
    return when(is_complete, _term(text, LITERAL, datatype))


def lower_case_tag(tag: Column) -> Column:
    """Lowercase an ASCII language tag, avoiding the Unicode tables that Spark's ``lower`` loads."""
    return translate(tag, ascii_uppercase, ascii_lowercase)


def lang_literal(text: Column, lang: Column | str) -> Column:
    """Build a language-tagged literal, or null (unbound) if the tag is malformed."""
    tag = lower_case_tag(lit(lang))
    is_valid = text.isNotNull() & tag.rlike(rf"\A{LANGUAGE_TAG}\z")
    return when(is_valid, _term(text, LITERAL, RDF.langString, tag))


def is_bound(term: Column) -> Column:
    return term.isNotNull()


def is_iri(term: Column) -> Column:
    return term["kind"] == IRI


def is_blank(term: Column) -> Column:
    return term["kind"] == BLANK


def is_literal(term: Column) -> Column:
    return term["kind"] == LITERAL


def same_term(term: Column, other: Column | Constant) -> Column:
    """Test for term equality, not value equality: the integers ``7`` and ``07`` differ."""
    return term == (other if isinstance(other, Column) else constant(other))


def text(term: Column) -> Column:
    """Return the text of an IRI or literal, or null for a blank node."""
    return when(term["kind"] != BLANK, term["text"])


def node_name(term: Column) -> Column:
    """Return a node's identifier as stored in the subject column, or null for a literal."""
    return when(term["kind"] != LITERAL, term["text"])


def datatype(term: Column) -> Column:
    """Return the datatype of a literal, or null for an IRI or blank node."""
    return when(is_literal(term), term["datatype"])


def lang(term: Column) -> Column:
    """Return the language tag of a literal, or an empty string if it is untagged."""
    return when(is_literal(term), term["lang"])


def lang_matches(term: Column, language_range: str) -> Column:
    """Check whether a literal's tag equals the range or adds subtags; ``*`` matches any tag."""
    if language_range == "*":
        return lang(term) != ""
    return concat(lang(term), lit("-")).startswith(language_range.lower() + "-")
