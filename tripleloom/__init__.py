"""Load, query, profile and export RDF knowledge graphs with Spark DataFrames."""

from tripleloom.model import TRIPLE_COLUMNS, TRIPLE_SCHEMA, Literal
from tripleloom.session import build_session
from tripleloom.vocabulary import OWL, RDF, RDFS, XSD, Namespace

__all__ = [
    "OWL",
    "RDF",
    "RDFS",
    "TRIPLE_COLUMNS",
    "TRIPLE_SCHEMA",
    "XSD",
    "Literal",
    "Namespace",
    "build_session",
]
