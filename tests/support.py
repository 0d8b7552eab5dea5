"""Helpers for building small inputs and comparing results."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tripleloom import TRIPLE_SCHEMA, XSD, Literal, Namespace
from tripleloom.frames import create_local_df
from tripleloom.model import TERM_TYPE, to_term_fields

EX = Namespace("http://example.org/")


def typed_literal(text: str, datatype: str) -> Literal:
    return Literal(text, XSD[datatype])


def make_triple_row(subject, predicate, obj) -> tuple:
    return subject, predicate, *to_term_fields(obj)


def make_graph_df(spark, triples):
    return create_local_df(
        spark, [make_triple_row(*triple) for triple in triples], TRIPLE_SCHEMA
    )


def _to_comparable(value):
    if isinstance(value, float):
        # Round because the last digits of a floating-point sum depend on summation order.
        return f"{value + 0.0:.11g}"
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    return value


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame, Arrow table or list as a multiset for unordered comparison."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def evaluate(spark, func, *operand_lists) -> list:
    """Apply a function of RDF term columns to each row of constants. ``None`` means unbound."""
    column_names = [f"t{i}" for i in range(len(operand_lists))]
    rows = [
        tuple(c and to_term_fields(c) for c in row)
        for row in zip(*operand_lists, strict=True)
    ]
    df = create_local_df(
        spark, rows, ", ".join(f"{name} {TERM_TYPE}" for name in column_names)
    )
    return (
        df.select(func(*map(col, column_names)).alias("v")).toArrow()["v"].to_pylist()
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def latest_version_dir(folder) -> Path:
    return max(marker.parent for marker in Path(folder).glob("v*/_SUCCESS"))


def read_output_files(folder) -> list[str]:
    """Return the contents of the latest version's part files, sorted by path."""
    paths = sorted(latest_version_dir(folder).rglob("part-*"))
    return [path.read_bytes().decode() for path in paths]


def read_output_lines(folder) -> list[str]:
    return "".join(read_output_files(folder)).split("\n")[:-1]


def read_output_rows(folder) -> list[dict]:
    return pq.read_table(latest_version_dir(folder)).to_pylist()


def get_physical_plan(df) -> str:
    """Return the physical plan. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df) -> int:
    """Return the number of rows read by the file scans of an already collected DataFrame."""

    def count_in_subtree(node) -> int:
        class_name = node.getClass().getSimpleName()
        if class_name == "FileSourceScanExec":
            return node.metrics().apply("numOutputRows").value()
        if class_name == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        return sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())
