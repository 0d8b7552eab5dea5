"""Schema discovery jobs that list a graph's classes and properties, with no limit by default.

Each job reads the main graph, or the local copy of a remote graph if ``endpoint`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleloom.operators import discovery, reports, structure, type_suggestions
from tripleloom.plans.inputs import KG, graph_at
from tripleloom.sinks.results import write_json, write_lines, write_table
from tripleloom.storage.outputs import Outputs

ENTITY_CLASSES = (
    KG.Customer,
    KG.Employee,
    KG.Product,
    KG.Order,
    KG.City,
    KG.Region,
    KG.OptOut,
)


def schema_listing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
    endpoint: str = "",
) -> DataFrame:
    """List the declared classes and properties as sorted text lines."""
    elements = discovery.schema_elements(graph_at(spark, data_dir, endpoint), limit)
    listing = elements.withColumn("line", discovery.format_schema_line())
    lines = listing.orderBy("position").select("line")
    write_lines(lines, Outputs(spark, out_dir).folder("schema"))
    return listing


def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, endpoint: str = ""
) -> DataFrame:
    """Write a Markdown overview of the classes, predicates and most frequent predicates."""
    rows = reports.build_overview_rows(graph_at(spark, data_dir, endpoint))
    lines = (
        reports.render_overview_markdown(rows)
        .orderBy("section", "position")
        .select("line")
    )
    write_lines(lines, Outputs(spark, out_dir).folder("report"))
    return rows


def classes_in_use(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
    endpoint: str = "",
) -> DataFrame:
    """List the classes that have instances, with their labels."""
    classes = discovery.classes_in_use(graph_at(spark, data_dir, endpoint), limit)
    return write_json(classes, Outputs(spark, out_dir).folder("classes"))


def object_properties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
    endpoint: str = "",
) -> DataFrame:
    """List the declared object properties, with their labels."""
    properties = discovery.object_properties(graph_at(spark, data_dir, endpoint), limit)
    return write_json(properties, Outputs(spark, out_dir).folder("object_properties"))


def data_properties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
    endpoint: str = "",
) -> DataFrame:
    """List the declared datatype properties, with their labels."""
    properties = discovery.data_properties(graph_at(spark, data_dir, endpoint), limit)
    return write_json(properties, Outputs(spark, out_dir).folder("data_properties"))


def used_properties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
    endpoint: str = "",
) -> DataFrame:
    """List the predicates in use, declared or not, with their labels."""
    properties = discovery.used_properties(graph_at(spark, data_dir, endpoint), limit)
    return write_json(properties, Outputs(spark, out_dir).folder("used_properties"))


def typed_entities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int | None = None,
    endpoint: str = "",
) -> DataFrame:
    """List entities and their classes, with labels for both."""
    entities = discovery.typed_entities(graph_at(spark, data_dir, endpoint), limit)
    return write_json(entities, Outputs(spark, out_dir).folder("entities"))


def class_link_summary(
    spark: SparkSession, data_dir: str, endpoint: str = ""
) -> DataFrame:
    """Count links by subject class, predicate, and object class or datatype."""
    return structure.count_class_links(graph_at(spark, data_dir, endpoint))


def schema_usage_gaps(
    spark: SparkSession, data_dir: str, endpoint: str = ""
) -> DataFrame:
    """Compare the declared schema with actual usage to find unused and undeclared elements."""
    return discovery.count_schema_usage(graph_at(spark, data_dir, endpoint))


def suggest_missing_types(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classes: tuple[str, ...] = ENTITY_CLASSES,
    min_examples: int = type_suggestions.DEFAULT_MIN_EXAMPLES,
    endpoint: str = "",
) -> DataFrame:
    """Suggest a class for each untyped entity and write the accuracy on held-out typed entities."""
    outputs = Outputs(spark, out_dir)
    suggestions = write_table(
        type_suggestions.suggest_types(
            graph_at(spark, data_dir, endpoint), classes, min_examples
        ),
        outputs.folder("suggested_types"),
    )
    write_json(
        type_suggestions.compute_held_out_accuracy(suggestions),
        outputs.folder("accuracy"),
    )
    return suggestions.drop("actual_class")
