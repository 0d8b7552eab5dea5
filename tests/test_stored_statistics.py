"""Check that incremental statistics match a full recompute and count each graph part once."""

import random
from collections import Counter

from tests.support import (
    EX,
    row_multiset,
    make_graph_df,
    make_triple_row,
    typed_literal,
)
from tripleloom import Literal
from tripleloom.storage import graphs
from tripleloom.storage.outputs import Outputs
from tripleloom.vocabulary import RDF

OBJECTS = [
    EX.a,
    Literal(EX.a),
    Literal("1"),
    Literal("1", lang="en"),
    typed_literal("1", "integer"),
    "_:b",
]


def expected_statistics(statements) -> Counter:
    triples = {make_triple_row(*statement) for statement in statements}
    distinct_values = {
        "triple_count": triples,
        "unique_subjects": {row[0] for row in triples},
        "unique_predicates": {row[1] for row in triples},
        "unique_objects": {row[2:] for row in triples},
    }
    predicate_counts = Counter(row[1] for row in triples)
    class_counts = Counter(row[2:] for row in triples if row[1] == RDF.type)
    return row_multiset(
        [
            (name, None, None, None, None, len(values))
            for name, values in distinct_values.items()
        ]
        + [
            ("predicate_triples", name, None, None, None, n)
            for name, n in predicate_counts.items()
        ]
        + [("class_instances", *term, n) for term, n in class_counts.items()]
    )


def make_batch(batch_id: int) -> list[tuple]:
    """Generate triples that mix subjects, predicates and objects of earlier batches with new ones."""
    choice = random.Random(batch_id).choice
    nodes = [EX[f"n{n}"] for n in range(4 + 3 * batch_id)]
    predicates = [RDF.type, *nodes[: batch_id + 1]]
    return [
        (choice(nodes), choice(predicates), choice(OBJECTS + nodes)) for _ in range(15)
    ]


def test_statistics_stay_correct_after_merge_compaction_and_replace(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(graphs, "MAX_ADDITIONS", 2)
    outputs, seen = Outputs(spark, tmp_path), []
    assert row_multiset(outputs.statistics().read()) == expected_statistics([])
    for batch_id in range(4):
        seen += make_batch(batch_id)
        outputs.graph().merge(make_graph_df(spark, make_batch(batch_id) + seen[:5]))
        assert row_multiset(outputs.statistics().read()) == expected_statistics(seen)
    assert "since" in outputs.graph().folder.current_paths()[-1]
    outputs.graph().replace(make_graph_df(spark, make_batch(9)))
    assert row_multiset(outputs.statistics().read()) == expected_statistics(
        make_batch(9)
    )


def test_refresh_counts_each_part_once_and_ignores_incomplete_writes(
    spark, tmp_path, as_if_large
):
    outputs = Outputs(spark, tmp_path)
    make_graph_df(spark, make_batch(0) * 2).write.parquet(str(tmp_path / "table"))
    outputs.graph().adopt(str(tmp_path / "table"))
    (first_path,) = outputs.statistics().refresh()
    outputs.graph().merge(make_graph_df(spark, make_batch(1)))
    # Simulate the partial output left by a job that fails mid-write.
    incomplete_dir = (
        tmp_path / "graph_tallies" / list(outputs.graph().parts())[-1] / "v000001-full"
    )
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1")
    paths = outputs.statistics().refresh()
    assert (
        len(paths) == 2
        and paths[0] == first_path
        and outputs.statistics().refresh() == paths
    )
    assert row_multiset(outputs.statistics().read()) == expected_statistics(
        make_batch(0) + make_batch(1)
    )
