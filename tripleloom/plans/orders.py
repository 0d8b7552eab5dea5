"""Queries over the company's orders and products."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tripleloom.functions import numeric, terms, values
from tripleloom.operators import aggregates
from tripleloom.operators.joins import (
    exists,
    join,
    many_to_many_join,
    not_exists,
    optional,
    star_join,
)
from tripleloom.operators.labels import with_labels
from tripleloom.operators.patterns import construct, match_instances, links, match
from tripleloom.operators.ranges import range_join
from tripleloom.operators.routing import equi_join
from tripleloom.operators.solutions import bind, filter_solutions, project, texts
from tripleloom.plans.inputs import KG, read_main_graph
from tripleloom.storage.outputs import Outputs


def _get_order_customers(graph: DataFrame) -> DataFrame:
    return links(graph, "?order_node", KG.orderedBy, "?customer")


def _totals(graph: DataFrame) -> DataFrame:
    return match(graph, "?order_node", KG.total, "?total")


def _numeric_value(variable: str) -> Column:
    return values.sortable_number(col(variable))


def _get_orders_in_date_range(
    graph: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Filter orders by date during the scan, so only matching order identifiers are shuffled."""
    order_ts = values.instant(terms.object_term())
    in_range = (
        order_ts >= start if end is None else (order_ts >= start) & (order_ts < end)
    )
    date_triples = graph.where(col("p") == KG.orderDate).where(in_range)
    return match(date_triples, "?order_node", None, None)


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def frequent_buyers(
    spark: SparkSession, data_dir: str, month: str = "2024-06", more_than: int = 3
) -> DataFrame:
    """Find customers whose distinct product count in ``month`` (UTC) exceeds ``more_than``."""
    graph = read_main_graph(spark, data_dir)
    start = _parse_datetime(f"{month}-01")
    end = (start + timedelta(days=31)).replace(day=1)
    purchases = star_join(
        "order_node",
        links(graph, "?order_node", KG.contains, "?product"),
        _get_orders_in_date_range(graph, start, end),
        _get_order_customers(graph),
    )
    counts = aggregates.group_count(
        purchases, ["customer"], distinct={"products": "product"}
    )
    frequent_customers = counts.where(col("products") > more_than)
    labeled_customers = with_labels(frequent_customers, graph, "customer")
    return labeled_customers.select("customer", "label", "label_lang", "products")


def star_join_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize orders into rows of buyer, date, total and item."""
    graph = read_main_graph(spark, data_dir)
    rows = star_join(
        "order_node",
        match(graph, "?order_node", KG.contains, "?item"),
        match_instances(graph, "?order_node", KG.Order),
        match(graph, "?order_node", KG.orderedBy, "?buyer"),
        match(graph, "?order_node", KG.orderDate, "?order_date"),
        _totals(graph),
    )
    return texts(rows, "order_node", "buyer", "order_date", "total", "item")


def chain_join_order_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, region and country of every order."""
    graph = read_main_graph(spark, data_dir)
    # Join the small location tables first, so the large orders table is shuffled only once.
    order_regions = join(
        links(graph, "?region", KG.locatedIn, "?country"),
        links(graph, "?city", KG.locatedIn, "?region"),
        links(graph, "?customer", KG.locatedIn, "?city"),
        _get_order_customers(graph),
    )
    return project(order_regions, "customer", "region", "country")


def filter_orders(
    spark: SparkSession,
    data_dir: str,
    above: float = 500,
    since: str = "2024-07-01T00:00:00Z",
) -> DataFrame:
    """Return orders with a large total or a recent date, even if the other value is invalid."""
    graph = read_main_graph(spark, data_dir)
    orders = optional(
        _totals(graph), match(graph, "?order_node", KG.orderDate, "?order_date")
    )
    is_small = values.number(col("total")) <= above
    is_recent = values.instant(col("order_date")) >= _parse_datetime(since)
    return texts(filter_solutions(orders, ~is_small | is_recent))


def optional_orders_over_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each credit limit to the customer's orders that exceed it."""
    graph = read_main_graph(spark, data_dir)
    rows = optional(
        match(graph, "?customer", KG.creditLimit, "?credit_limit"),
        join(_get_order_customers(graph), _totals(graph)),
        _numeric_value("total") > _numeric_value("credit_limit"),
    )
    return texts(rows, "customer", "credit_limit", "order_node", "total")


def not_exists_idle_customers(
    spark: SparkSession, data_dir: str, since: str = "2024-06-01T00:00:00Z"
) -> DataFrame:
    """Find customers with no orders on or after ``since``."""
    graph = read_main_graph(spark, data_dir)
    recent_orders = join(
        _get_order_customers(graph),
        _get_orders_in_date_range(graph, _parse_datetime(since)),
    )
    return not_exists(match_instances(graph, "?customer", KG.Customer), recent_orders)


def exists_ordered_products(
    spark: SparkSession, data_dir: str, city: str = KG.city_capital
) -> DataFrame:
    """Find products that were shipped to ``city`` at least once."""
    graph = read_main_graph(spark, data_dir)
    shipped_products = join(
        links(graph, "?order_node", KG.contains, "?product"),
        match(graph, "?order_node", KG.shipTo, city),
    )
    return exists(match_instances(graph, "?product", KG.Product), shipped_products)


def compatible_join_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders where the delivery and customer cities match, or either is unbound."""
    graph = read_main_graph(spark, data_dir)
    deliveries = optional(
        _get_order_customers(graph), match(graph, "?order_node", KG.shipTo, "?city")
    )
    customer_cities = optional(
        match_instances(graph, "?customer", KG.Customer),
        match(graph, "?customer", KG.locatedIn, "?city"),
    )
    return texts(join(deliveries, customer_cities), "order_node", "customer", "city")


def subquery_largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's largest orders and their count of orders with a finite total."""
    graph = read_main_graph(spark, data_dir)
    totals = bind(
        _totals(graph), "amount", numeric.finite_or_null(values.number(col("total")))
    )
    orders = join(_get_order_customers(graph), totals.where("amount IS NOT NULL"))
    customer_stats = orders.groupBy("customer").agg(
        F.max("amount").alias("amount"), count_distinct("order_node").alias("orders")
    )
    largest_orders = equi_join(orders, customer_stats, ["customer", "amount"])
    return texts(largest_orders, "customer", "order_node", "total", "orders")


def group_stats_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, average, minimum and maximum of order totals per customer."""
    graph = read_main_graph(spark, data_dir)
    stats = aggregates.group_stats(
        join(_get_order_customers(graph), _totals(graph)), ["customer"], "total"
    )
    return stats.selectExpr(
        "customer",
        "count AS totals",
        "distinct_count AS distinct_totals",
        "sum AS total_sum",
        "avg AS total_avg",
        "distinct_sum",
        "distinct_avg",
        "min.text AS min_total",
        "max.text AS max_total",
    )


def construct_purchase_graph(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Construct and store a graph of customer purchases and category interests."""
    graph = read_main_graph(spark, data_dir)
    order_lines = many_to_many_join(
        match(graph, "?order_node", KG.orderedBy, "?buyer"),
        match(graph, "?order_node", KG.contains, "?item"),
    )
    purchases = project(order_lines, "buyer", "item").distinct()
    purchase_graph = construct(
        optional(purchases, match(graph, "?item", KG.category, "?category")),
        [
            ("?buyer", KG.bought, "?item"),
            ("?item", KG.boughtBy, "?buyer"),
            ("?buyer", KG.interestedIn, "?category"),
        ],
    )
    graph_store = Outputs(spark, out_dir).graph("purchase_graph")
    graph_store.replace(purchase_graph, has_repeats=False)
    return graph_store.read()


def bind_price_per_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's price per unit weight, or null where it is undefined."""
    graph = read_main_graph(spark, data_dir)
    products = optional(
        match(graph, "?product", KG.price, "?price"),
        match(graph, "?product", KG.weight, "?weight"),
    )
    return texts(
        bind(
            products,
            "unit_price",
            numeric.divide(_numeric_value("price"), _numeric_value("weight")),
        )
    )


def range_join_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product price to every price band whose range contains it."""
    graph = read_main_graph(spark, data_dir)
    bands = star_join(
        "band",
        match(graph, "?band", KG.minPrice, "?minimum"),
        match(graph, "?band", KG.maxPrice, "?maximum"),
        match_instances(graph, "?band", KG.PriceBand),
    )
    prices = match(graph, "?product", KG.price, "?price")
    banded_prices = range_join(
        prices,
        _numeric_value("price"),
        bands,
        _numeric_value("minimum"),
        _numeric_value("maximum"),
    )
    return texts(banded_prices, "product", "price", "band")


def group_concat_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each subject's tags into one string and select a sample tag."""
    tags = match(read_main_graph(spark, data_dir), "?s", KG.tag, "?tag")
    concatenated_tags = aggregates.group_concat(tags, ["s"], "tag")
    return concatenated_tags.toDF("s", "tags", "distinct_tags", "sample_tag")
