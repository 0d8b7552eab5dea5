"""Schemas for the library's two core data structures: graphs and solutions.

A *graph* is a DataFrame with the six non-null triple columns. The schema is flat to allow Parquet
predicate pushdown on each column. Graphs have set semantics: operators count duplicate rows once.

*Solutions* are a DataFrame with one column per variable, where null means unbound. A variable
that can only hold a node (an IRI or a ``_:label``) is a plain string column; one that can hold
any term is a struct of text, kind, datatype and language tag.
"""

from __future__ import annotations

from dataclasses import dataclass

from tripleloom.vocabulary import RDF, XSD

BLANK, IRI, LITERAL = 1, 2, 3
BLANK_PREFIX = "_:"

OBJECT_COLUMNS = ("o", "o_kind", "o_dt", "o_lang")
TRIPLE_COLUMNS = ("s", "p", *OBJECT_COLUMNS)
TRIPLE_SCHEMA = (
    "s string, p string, o string, o_kind tinyint, o_dt string, o_lang string"
)

TERM_FIELDS = ("text", "kind", "datatype", "lang")
TERM_TYPE = "struct<text:string,kind:tinyint,datatype:string,lang:string>"


@dataclass(frozen=True)
class Literal:
    """An RDF literal constant. A plain ``str`` constant is interpreted as a node instead."""

    text: str
    datatype: str = XSD.string
    lang: str = ""


Constant = str | Literal


def to_term_fields(constant: Constant) -> tuple[str, int, str, str]:
    """Return a constant's text, kind, datatype and language tag, as stored in a graph."""
    if isinstance(constant, Literal):
        datatype = RDF.langString if constant.lang else constant.datatype
        return constant.text, LITERAL, datatype, constant.lang.lower()
    return constant, BLANK if constant.startswith(BLANK_PREFIX) else IRI, "", ""
