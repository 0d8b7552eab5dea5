"""Namespaces of the standard RDF vocabularies."""

from __future__ import annotations


class Namespace:
    """Expands local names: ``RDF.type`` and ``RDF["type"]`` both return the full IRI string."""

    def __init__(self, base: str):
        self._base = base

    def __getitem__(self, name: str) -> str:
        return self._base + name

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return self._base + name

    def __str__(self) -> str:
        return self._base


RDF = Namespace("http://www.w3.org/1999/02/22-rdf-syntax-ns#")
RDFS = Namespace("http://www.w3.org/2000/01/rdf-schema#")
OWL = Namespace("http://www.w3.org/2002/07/owl#")
XSD = Namespace("http://www.w3.org/2001/XMLSchema#")
