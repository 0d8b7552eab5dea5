"""Jobs that match triple patterns, run ASK queries and paginate results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripleloom.model import Literal
from tripleloom.operators.joins import join, not_exists
from tripleloom.operators.ordering import page
from tripleloom.operators.patterns import (
    ask,
    match_instances,
    match,
    match_named_patterns,
    filter_by_predicates,
)
from tripleloom.plans.inputs import KG, read_main_graph
from tripleloom.vocabulary import RDF, RDFS, XSD

WATCHED_PATTERNS = {
    "by_subject": (KG.product_staple, "?p", "?o"),
    "by_type": ("?s", RDF.type, KG.Customer),
    "by_object": ("?s", "?p", KG.city_capital),
    "by_literal": ("?s", "?p", Literal("7", XSD.integer)),
    "self_link": ("?node", "?p", "?node"),
}


def match_triple_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples that match each pattern in ``WATCHED_PATTERNS``."""
    return match_named_patterns(read_main_graph(spark, data_dir), WATCHED_PATTERNS)


def ask_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five ASK queries that check the integrity of the graph."""
    graph = read_main_graph(spark, data_dir)
    queries = {
        "any_triple": match(graph, None, None, None),
        "uses_fax": match(graph, None, KG.faxNumber, None),
        "employee_is_customer": join(
            match_instances(graph, "?who", KG.Employee),
            match_instances(graph, "?who", KG.Customer),
        ),
        "order_without_buyer": not_exists(
            match_instances(graph, "?order", KG.Order),
            match(graph, "?order", KG.orderedBy, None),
        ),
        "catalog_is_linked": match(graph, None, None, KG.catalog),
    }
    results = (
        ask(solutions).select(lit(query_name).alias("question"), "answer")
        for query_name, solutions in queries.items()
    )
    return reduce(DataFrame.union, results)


def page_of_labels(
    spark: SparkSession, data_dir: str, offset: int = 200, limit: int = 100
) -> DataFrame:
    """Return one page of labels, sorted by text, language and subject."""
    labels = filter_by_predicates(
        read_main_graph(spark, data_dir), RDFS.label
    ).selectExpr("s", "o AS label", "o_lang AS label_lang")
    return page(labels, ["label", "label_lang", "s"], offset, limit)
