"""Serialize and parse terms in Turtle and N-Triples syntax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    decode,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    unhex,
    when,
)

from tripleloom.functions import strings
from tripleloom.grammar import (
    ABSOLUTE_IRI,
    CONTROL_ESCAPES,
    STRING_ESCAPE,
    TURTLE_TOKEN,
)
from tripleloom.model import BLANK, BLANK_PREFIX, IRI
from tripleloom.vocabulary import XSD

_STRING_ESCAPES = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}


def tokenize_turtle(text: Column) -> Column:
    """Split Turtle text into tokens. The last token is empty if tokenization fails partway."""
    return regexp_extract_all(text, lit(TURTLE_TOKEN), 1)


def is_absolute_iri(text: Column) -> Column:
    """Return whether the text has a scheme and only characters allowed between ``<`` and ``>``."""
    return text.rlike(ABSOLUTE_IRI)


def is_serializable() -> Column:
    """Return whether every IRI in a triple row, including the datatype, can be serialized."""
    subject, kind = col("s"), col("o_kind")
    object_iri = when(kind == IRI, col("o")).otherwise(col("o_dt"))
    return (
        (subject.startswith(BLANK_PREFIX) | is_absolute_iri(subject))
        & is_absolute_iri(col("p"))
        & ((kind == BLANK) | is_absolute_iri(object_iri))
    )


def quote_string(text: Column) -> Column:
    """Wrap the text in double quotes, escaping backslashes, quotes and line breaks."""
    quote = lit('"')
    return concat(quote, strings.substitute(text, _STRING_ESCAPES), quote)


def serialize_iri(text: Column) -> Column:
    return concat(lit("<"), text, lit(">"))


def serialize_node(name: Column) -> Column:
    return when(name.startswith(BLANK_PREFIX), name).otherwise(serialize_iri(name))


def serialize_term(term: Column) -> Column:
    """Serialize a term in the unabbreviated form shared by Turtle and N-Triples."""
    text = term["text"]
    kind = term["kind"]
    datatype = term["datatype"]
    lang = term["lang"]
    suffix = (
        when(lang != "", concat(lit("@"), lang))
        .when(datatype == XSD.string, "")
        .otherwise(concat(lit("^^"), serialize_iri(datatype)))
    )
    return (
        when(kind == BLANK, text)
        .when(kind == IRI, serialize_iri(text))
        .otherwise(concat(quote_string(text), suffix))
    )


def unescape_string(text: Column) -> Column:
    """Decode the escape sequences in a string. Assumes they are well formed."""

    def decode_segment(segment: Column) -> Column:
        # Prepend a byte order mark (BOM) so that an escaped U+FEFF is not mistaken for one.
        utf32 = unhex(concat(lit("0000FEFF"), lpad(segment.substr(3, 8), 8, "0")))
        control_char = translate(
            segment.substr(2, 1),
            "".join(CONTROL_ESCAPES),
            "".join(CONTROL_ESCAPES.values()),
        )
        return (
            when(~segment.startswith("\\"), segment)
            .when(length(segment) == 2, control_char)
            .otherwise(decode(utf32, "UTF-32"))
        )

    segments = regexp_extract_all(text, lit(rf"[^\\]++|{STRING_ESCAPE}"), 0)
    decoded = array_join(transform(segments, decode_segment), "")
    return when(text.contains("\\"), decoded).otherwise(text)


# Blank node labels are scoped to their file. A stored label is the file name in uppercase hex, then
# either "x" and the original label in hex, or "n" or "c" and a number for an unlabeled node.
# This makes stored labels deterministic across runs, collision-free and valid in any RDF syntax.


def blank_scope(source: Column) -> Column:
    """Return the prefix shared by the stored labels of a file's blank nodes."""
    return concat(lit(BLANK_PREFIX), F.hex(source))


def scoped_blank(source: Column, label: Column) -> Column:
    """Return the stored name of the blank node with this label in the file ``source``."""
    return concat(blank_scope(source), lit("x"), F.hex(label))


def blank_source(name: Column) -> Column:
    """Extract the source file name from a stored blank node name."""
    return unhex(regexp_extract(name, r"\A_:([0-9A-F]*)", 1)).cast("string")


def blank_label(name: Column) -> Column:
    """Extract a stored blank node's original label, or an empty string if it had none."""
    return unhex(regexp_extract(name, r"x([0-9A-F]*)\z", 1)).cast("string")


def readable_blank(name: Column, *, with_label: bool = True) -> Column:
    """Format a stored blank node as ``_:source/label``, or as ``_:source`` without a label."""
    label = [nullif(blank_label(name), lit(""))] if with_label else []
    return concat(lit(BLANK_PREFIX), concat_ws("/", blank_source(name), *label))
