"""Discover the classes and properties that a graph declares or uses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, create_map, expr, lit

from tripleloom.frames import may_have_duplicates
from tripleloom.functions import terms
from tripleloom.model import IRI
from tripleloom.operators.labels import look_up_labels, with_labels
from tripleloom.operators.ordering import limit_deterministically, top_k
from tripleloom.operators.patterns import match_instances, links, match
from tripleloom.operators.routing import equi_join
from tripleloom.operators.solutions import texts
from tripleloom.operators.statistics import predicate_frequencies
from tripleloom.sizing import deduplicate_rows
from tripleloom.storage.scratch import snapshot
from tripleloom.vocabulary import OWL, RDF, RDFS

# Classes whose instances are schema elements, mapped to their display names.
CLASS_DECLARATIONS = {RDFS.Class: "rdfs:Class", OWL.Class: "owl:Class"}
PROPERTY_DECLARATIONS = {
    RDF.Property: "rdf:Property",
    OWL.ObjectProperty: "owl:ObjectProperty",
    OWL.DatatypeProperty: "owl:DatatypeProperty",
    OWL.AnnotationProperty: "owl:AnnotationProperty",
}


def _find_declarations(
    graph: DataFrame, type_names: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each ``entity`` of a class in ``type_names``, with the mapped name as ``type``."""
    is_type_triple = (col("p") == RDF.type) & (col("o_kind") == IRI)
    declarations = (
        graph.where(is_type_triple & col("o").isin(*type_names))
        .select(*by, "o", "s")
        .distinct()
    )
    lookup = create_map(*map(lit, chain.from_iterable(type_names.items())))
    return declarations.select(
        *by, lookup[col("o")].alias("type"), col("s").alias("entity")
    )


def find_schema_declarations(graph: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each declared ``entity`` and its ``type``. ``by`` groups rows into separate graphs."""
    return _find_declarations(graph, CLASS_DECLARATIONS | PROPERTY_DECLARATIONS, by)


def schema_elements(graph: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each declared ``entity``, its ``type`` and ``position``, sorted by type and entity."""
    return top_k(find_schema_declarations(graph), ["type", "entity"], limit)


def format_schema_line() -> Column:
    """Format a declaration as ``type: entity`` for display."""
    return concat_ws(": ", "type", "entity")


def _find_labelled_classes(graph: DataFrame) -> DataFrame:
    return look_up_labels(match(graph, None, RDF.type, "?class"), graph, "class")


def classes_in_use(graph: DataFrame, limit: int | None = None) -> DataFrame:
    """Return every ``class`` that has an instance, with its labels."""
    return limit_deterministically(
        texts(_find_labelled_classes(graph)).distinct(), limit
    )


def _find_declared_properties(
    graph: DataFrame, property_type: str, limit: int | None
) -> DataFrame:
    return limit_deterministically(
        look_up_labels(
            match_instances(graph, "?property", property_type), graph, "property"
        ),
        limit,
    )


def object_properties(graph: DataFrame, limit: int | None = None) -> DataFrame:
    """Return every ``property`` declared as an object property, used or not, with its labels."""
    return _find_declared_properties(graph, OWL.ObjectProperty, limit)


def data_properties(graph: DataFrame, limit: int | None = None) -> DataFrame:
    """Return every ``property`` declared as a datatype property, used or not, with its labels."""
    return _find_declared_properties(graph, OWL.DatatypeProperty, limit)


def used_properties(graph: DataFrame, limit: int | None = None) -> DataFrame:
    """Return every ``property`` used as a predicate, declared or not, with its labels."""
    return limit_deterministically(
        look_up_labels(match(graph, None, "?property", None), graph, "property"), limit
    )


def typed_entities(graph: DataFrame, limit: int | None = None) -> DataFrame:
    """Return every ``entity`` and ``class`` pair, with each combination of their labels."""
    classes = snapshot(
        _find_labelled_classes(graph).toDF("class", "class_label", "class_lang")
    )
    type_assertions = graph.where(col("p") == RDF.type).select(
        col("s").alias("entity"), terms.object_term().alias("class")
    )
    # Distinct class terms can have the same text, so deduplicate after converting them to text.
    typed_df = texts(
        equi_join(type_assertions, classes.join_side(), ["class"])
    ).distinct()
    entities = with_labels(typed_df, graph, "entity").selectExpr(
        "entity",
        "label AS entity_label",
        "label_lang AS entity_lang",
        *classes.frame.columns,
    )
    return limit_deterministically(entities, limit)


def count_schema_usage(graph: DataFrame) -> DataFrame:
    """Count the ``uses`` of each class and property that is ``declared`` or used."""
    roles = dict.fromkeys(CLASS_DECLARATIONS, "class")
    roles |= dict.fromkeys(PROPERTY_DECLARATIONS, "property")
    declarations = _find_declarations(graph, roles).selectExpr(
        "type AS role", "entity AS element", "true AS declared", "0L AS uses"
    )
    type_assertions = links(graph, "?entity", RDF.type, "?element", has_repeats=False)
    class_uses = (
        deduplicate_rows(type_assertions)
        if may_have_duplicates(graph)
        else type_assertions
    ).selectExpr("'class' AS role", "element", "false AS declared", "1L AS uses")
    property_uses = predicate_frequencies(graph).selectExpr(
        "'property' AS role",
        "predicate AS element",
        "false AS declared",
        "triples AS uses",
    )
    return (
        declarations.unionByName(class_uses)
        .unionByName(property_uses)
        .groupBy("role", "element")
        .agg(expr("max(declared) AS declared"), expr("sum(uses) AS uses"))
    )
