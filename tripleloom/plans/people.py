"""Queries over the company's customers and employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripleloom.functions import values
from tripleloom.model import Literal
from tripleloom.operators import aggregates
from tripleloom.operators.joins import (
    join_inline_values,
    join,
    many_to_many_join,
    minus,
    optional,
)
from tripleloom.operators.labels import with_labels
from tripleloom.operators.ordering import top_k, with_int_position
from tripleloom.operators.patterns import match_instances, match_label, links, match
from tripleloom.operators.solutions import texts, union
from tripleloom.plans.inputs import KG, read_main_graph
from tripleloom.sinks.results import with_json, write_json
from tripleloom.storage.outputs import Outputs
from tripleloom.vocabulary import RDFS

# The offer for each segment and sales channel. None is a wildcard.
OFFERS = (
    ("retail", "web", "A"),
    ("trade", None, "B"),
    (None, "shop", "C"),
    ("closed", None, "D"),
)


def _get_customers(graph: DataFrame) -> DataFrame:
    return match_instances(graph, "?customer", KG.Customer)


def division_members(
    spark: SparkSession, data_dir: str, name: str = "Sales"
) -> DataFrame:
    """List the employees of divisions labeled ``name``, with each employee's label."""
    graph = read_main_graph(spark, data_dir)
    members = join(
        match_label(graph, "?division", name),
        match_instances(graph, "?division", KG.Division),
        links(graph, "?employee", KG.memberOf, "?division"),
        match_instances(graph, "?employee", KG.Employee),
    )
    return with_labels(members.select("employee", "division"), graph, "employee")


def oldest_customers(
    spark: SparkSession, data_dir: str, limit: int | None = 5
) -> DataFrame:
    """Find the customers with the earliest valid birth dates."""
    graph = read_main_graph(spark, data_dir)
    birth_dates = (
        match(graph, "?customer", KG.birthDate, "?born")
        .groupBy("customer")
        .agg(F.min(values.day(col("born"))).alias("birth_date"))
        .where("birth_date IS NOT NULL")
    )
    oldest = top_k(
        join(birth_dates, _get_customers(graph)), ["birth_date", "customer"], limit
    )
    return with_int_position(oldest)


def values_segment_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each customer to the offers that match their segment and channel."""
    graph = read_main_graph(spark, data_dir)
    customers = many_to_many_join(
        match(graph, "?customer", KG.segment, "?segment"),
        match(graph, "?customer", KG.channel, "?channel"),
    )
    offers = [[value and Literal(value) for value in row] for row in OFFERS]
    return texts(join_inline_values(customers, ["segment", "channel", "offer"], offers))


def optional_contact_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's email (falling back to phone) and street, where available."""
    graph = read_main_graph(spark, data_dir)
    streets = join(
        links(graph, "?customer", KG.address, "?address"),
        match(graph, "?address", KG.street, "?street"),
    )
    rows = optional(
        _get_customers(graph), match(graph, "?customer", KG.email, "?contact")
    )
    rows = optional(rows, match(graph, "?customer", KG.phone, "?contact"))
    return texts(optional(rows, streets), "customer", "contact", "street")


def union_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all emails, all phone numbers and opt-out emails, keeping duplicates."""
    graph = read_main_graph(spark, data_dir)
    emails = match(graph, "?s", KG.email, "?email")
    phones = match(graph, "?s", KG.phone, "?phone")
    return texts(
        union(emails, phones, join(emails, match_instances(graph, "?s", KG.OptOut)))
    )


def minus_opted_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer contact details, excluding those that match an opt-out."""
    graph = read_main_graph(spark, data_dir)

    def get_contacts(variable: str, class_iri: str) -> DataFrame:
        instances = match_instances(graph, variable, class_iri)
        with_email = optional(instances, match(graph, variable, KG.email, "?email"))
        return optional(with_email, match(graph, variable, KG.phone, "?phone"))

    return texts(
        minus(
            get_contacts("?customer", KG.Customer), get_contacts("?opt_out", KG.OptOut)
        )
    )


def group_count_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and emails per city, with a null group for customers without a city."""
    graph = read_main_graph(spark, data_dir)
    rows = optional(
        _get_customers(graph), links(graph, "?customer", KG.locatedIn, "?city")
    )
    rows = optional(rows, match(graph, "?customer", KG.email, "?email"))
    return aggregates.group_count(
        rows,
        ["city"],
        bound={"with_email": "email"},
        distinct={"customers": "customer"},
    )


def solutions_to_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each employee as a JSON object, with label and manager where available."""
    graph = read_main_graph(spark, data_dir)
    rows = match_instances(graph, "?employee", KG.Employee)
    rows = optional(rows, match(graph, "?employee", RDFS.label, "?label"))
    rows = optional(rows, match(graph, "?employee", KG.reportsTo, "?manager"))
    return with_json(
        write_json(texts(rows), Outputs(spark, out_dir).folder("employees"))
    )
