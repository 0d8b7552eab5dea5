"""Jobs that inspect, cast and evaluate expressions over the values in the graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    length,
    lit,
    lower,
    upper,
    when,
)

from tripleloom.functions import (
    casts,
    digests,
    fresh,
    logic,
    numeric,
    regex,
    strings,
    temporal,
    terms,
    values,
)
from tripleloom.model import Literal
from tripleloom.operators.joins import many_to_many_join, not_exists
from tripleloom.operators.ordering import order_by
from tripleloom.operators.patterns import match_instances, match, filter_by_predicates
from tripleloom.operators.solutions import bind, texts, union
from tripleloom.plans.inputs import KG, read_main_graph
from tripleloom.storage.scratch import checkpoint_to_scratch
from tripleloom.vocabulary import RDFS, XSD

_INTEGER_SEVEN = Literal("7", XSD.integer)


def _alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _get_optional_notes(graph: DataFrame) -> DataFrame:
    """Return all notes, plus a row with an unbound note for each customer without one."""
    customers_without_notes = not_exists(
        match_instances(graph, "?s", KG.Customer), match(graph, "?s", KG.note, None)
    )
    return union(match(graph, "?s", KG.note, "?note"), customers_without_notes)


def term_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the RDF term kind, datatype and language of each note."""
    note = col("note")
    return _get_optional_notes(read_main_graph(spark, data_dir)).select(
        "s",
        *terms.object_columns(note),
        *_alias_columns(
            is_bound=terms.is_bound(note),
            is_iri=terms.is_iri(note),
            is_blank=terms.is_blank(note),
            is_literal=terms.is_literal(note),
            is_numeric=values.is_numeric(note),
            is_seven=terms.same_term(note, _INTEGER_SEVEN),
            datatype=terms.datatype(note),
            lang=terms.lang(note),
            is_english=terms.lang_matches(note, "en"),
        ),
    )


def order_mixed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank notes in term order, comparing times and numbers by value and breaking ties by subject."""
    notes = _get_optional_notes(read_main_graph(spark, data_dir))
    sorted_notes = order_by(notes, "note", desc("s"), with_position=True)
    return sorted_notes.select("position", "s", *terms.object_columns(col("note")))


def term_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each note to every compatible value type."""
    note = terms.object_term()
    cast_columns = _alias_columns(
        as_string=casts.to_string(note),
        as_boolean=casts.to_boolean(note),
        as_integer=casts.to_integer(note),
        as_decimal=casts.to_decimal(note),
        as_float=casts.to_float(note),
        as_double=casts.to_double(note),
        as_instant=casts.to_instant(note),
    )
    return (
        filter_by_predicates(read_main_graph(spark, data_dir), KG.note)
        .drop("p")
        .select("*", *cast_columns)
    )


def term_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Construct an IRI, literals and generated identifiers for each plain string tag.

    The rows are checkpointed so that non-deterministic values stay the same across reads.
    """
    tag, term = col("tag"), col("term")
    derived_columns = {
        "iri": terms.iri(tag, KG.tag_),
        "typed": terms.literal(tag, XSD.token),
        "tagged": terms.lang_literal(tag, "en"),
    }
    generated_columns = {
        "blank": fresh.blank_node(),
        "uuid": fresh.uuid_iri(),
        "uuid_text": fresh.uuid_string(),
        "random": fresh.random_number(),
        "now": fresh.now(),
    }
    tags = filter_by_predicates(read_main_graph(spark, data_dir), KG.tag).where(
        col("o_dt") == XSD.string
    )
    wide_df = checkpoint_to_scratch(
        tags.selectExpr("s", "o AS tag").withColumns(generated_columns)
    ).withColumns(derived_columns)
    is_generated = col("form").isin(*generated_columns)
    return wide_df.unpivot(
        ["s", "tag"], [*derived_columns, *generated_columns], "form", "term"
    ).select(
        "s",
        "tag",
        "form",
        when(~is_generated, term["text"]).alias("o"),
        *terms.object_columns(term)[1:],
        when(is_generated, term["text"]).alias("fresh"),
    )


def value_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subject's notes pairwise by value.

    The result has one row per pair, so its size is quadratic in the number of notes per subject.
    """
    notes = match(read_main_graph(spark, data_dir), "?s", KG.note, "?note")
    operands = notes.select("s", logic.comparable(col("note")))
    a, b = col("a"), col("b")
    comparisons = many_to_many_join(
        operands.toDF("s", "a"), operands.toDF("s", "b")
    ).select(
        "s",
        *_alias_columns(
            a=a["term"]["text"],
            b=b["term"]["text"],
            eq=logic.equal(a, b),
            ne=logic.not_equal(a, b),
            lt=logic.less(a, b),
            le=logic.at_most(a, b),
            gt=logic.greater(a, b),
            ge=logic.at_least(a, b),
            in_list=logic.is_in(a, b, logic.comparable(terms.constant(_INTEGER_SEVEN))),
        ),
    )
    comparison_label = coalesce(
        logic.if_else(col("lt"), "less", "not less"), lit("error")
    )
    return comparisons.selectExpr(
        "* EXCEPT (in_list)",
        "lt OR ne AS lt_or_ne",
        "le AND ne AS le_and_ne",
        "in_list",
        "NOT in_list AS not_in_list",
    ).withColumn("verdict", comparison_label)


def string_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply length, substring, case, match, replace and encoding functions to string labels."""
    labels = filter_by_predicates(read_main_graph(spark, data_dir), RDFS.label).select(
        "s",
        values.string(terms.object_term()).alias("label"),
        col("o_lang").alias("label_lang"),
    )
    label = col("label")
    before = strings.before(label, " ")
    after = strings.after(label, " ")
    return labels.where(label.isNotNull()).select(
        "*",
        *_alias_columns(
            chars=length(label),
            head=strings.substring(label, 0, 4),
            upper_text=upper(label),
            lower_text=lower(label),
            starts_qu=label.startswith("Qu"),
            ends_a=label.endswith("a"),
            has_accent=label.contains("é"),
            before_space=before,
            after_space=after,
            swapped=concat(after, lit(", "), before),
            masked=regex.replace(label, "[aeiou]+", "_"),
            encoded=strings.percent_encode(label),
        ),
    )


def regex_flag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match descriptions and notes against regular expressions using each regex flag."""
    text = terms.text(terms.object_term())
    return filter_by_predicates(
        read_main_graph(spark, data_dir), KG.description, KG.note
    ).select(
        "*",
        *_alias_columns(
            exact_case=regex.matches(text, "quél.o"),
            any_case=regex.matches(text, "QUÉL.O", "i"),
            dot_all=regex.matches(text, "[aeiou].[BDST]", "s"),
            multi_line=regex.matches(text, "^Qu", "m"),
            spaced=regex.matches(text, "qu él mo", "x"),
        ),
    )


def numeric_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply arithmetic and rounding functions to each subject's (balance, credit limit) pairs."""
    graph = read_main_graph(spark, data_dir)
    balances = match(graph, "?s", KG.balance, "?balance")
    credit_limits = match(graph, "?s", KG.creditLimit, "?credit_limit")
    pairs = many_to_many_join(
        bind(balances, "x", values.number(col("balance"))),
        bind(credit_limits, "y", values.number(col("credit_limit"))),
    )
    x, y = col("x"), col("y")
    return texts(pairs).select(
        "s",
        "balance",
        "credit_limit",
        *_alias_columns(
            added=numeric.add(x, y),
            subtracted=numeric.subtract(x, y),
            multiplied=numeric.multiply(x, y),
            divided=numeric.divide(x, y),
            negated=numeric.negate(x),
            magnitude=numeric.magnitude(x),
            rounded_up=numeric.ceiling(x),
            rounded_down=numeric.floor(x),
            rounded=numeric.nearest_whole(x),
        ),
    )


def datetime_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, time and time zone fields from each order date's lexical form."""
    dates = filter_by_predicates(read_main_graph(spark, data_dir), KG.orderDate).drop(
        "p"
    )
    parsed_dates = dates.withColumn(
        "fields", temporal.lexical_fields(terms.object_term())
    )
    return parsed_dates.select(*dates.columns, "fields.*")


def term_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash emails and notes so that they can be matched without sharing the plaintext."""
    value = terms.object_term()
    return filter_by_predicates(
        read_main_graph(spark, data_dir), KG.email, KG.note
    ).withColumns(
        {
            f"{algorithm}_hex": digests.digest(value, algorithm)
            for algorithm in digests.ALGORITHMS
        }
    )
