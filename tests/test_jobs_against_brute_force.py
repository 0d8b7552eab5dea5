"""Test jobs that have no reference SQL query against pure-Python reference implementations."""

import hashlib
import json
import re
from collections import Counter

from tests import slow_turtle
from tests.support import row_multiset, read_table_rows
from tripleloom.plans import (
    loading,
    schema,
    tokens,
)
from tripleloom.plans.inputs import KG
from tripleloom.sources.feeds import TITLE_PREDICATE


def expected_turtle_results(data_dir):
    for row in read_table_rows(data_dir, "turtle_docs"):
        triples = (
            None if row["text"] is None else slow_turtle.read(row["text"], str(KG))
        )
        status = (
            "missing" if row["text"] is None else "invalid" if triples is None else "ok"
        )
        yield row["doc_id"], status, triples


def test_load_turtle_graph(spark, data_dir):
    distinct_triples = set()
    for doc_id, _, triples in expected_turtle_results(data_dir):
        for s, p, o, kind, *rest in triples or []:
            subject = f"_:{doc_id}" if s.startswith("_:") else s
            obj = f"_:{doc_id}" if kind == 1 else o
            distinct_triples.add(((subject, p, obj, kind, *rest), s, o))
    row_counts = Counter(row for row, *_ in distinct_triples)
    expected = [(*row, count) for row, count in row_counts.items()]
    assert row_multiset(loading.load_turtle_graph(spark, data_dir)) == row_multiset(
        expected
    )


def test_validate_turtle_docs(spark, data_dir):
    def count_triples_and_blank_nodes(triples):
        nodes = {t[0] for t in triples} | {t[2] for t in triples if t[3] == 1}
        return len(triples), sum(node.startswith("_:") for node in nodes), None

    expected = [
        (
            doc_id,
            status,
            *(
                count_triples_and_blank_nodes(triples)
                if status == "ok"
                else (None, None, True)
            ),
        )
        for doc_id, status, triples in expected_turtle_results(data_dir)
    ]
    report = loading.validate_turtle_docs(spark, data_dir)
    assert row_multiset(
        report.withColumn("reason", report.reason != "")
    ) == row_multiset(expected)


def exact_graph_counts(graph):
    return len(graph), *(
        len({t[position] for t in graph}) for position in (0, 1, slice(2, 6))
    )
