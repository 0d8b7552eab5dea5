"""Check that incremental groups match a full recompute and process only what a batch affects."""

import random

from tests import untidy_tables
from tests.support import EX, row_multiset, make_triple_row
from tripleloom.frames import create_local_df
from tripleloom.sources import tables
from tripleloom.storage.keyed import UpsertTable
from tripleloom.storage.outputs import Outputs
from tripleloom.streaming import graphs


def make_links_df(spark, pairs):
    return create_local_df(spark, list(map(tuple, pairs)), "a string, b string")


def test_active_version_count_stays_bounded_across_upserts(spark, tmp_path):
    schema = "key int, total int"
    table = UpsertTable(
        Outputs(spark, tmp_path).folder("t"), schema, "key", progress="total"
    )
    for i in range(50):
        table.upsert(create_local_df(spark, [(i % 20, i)], schema))
        assert len(table.folder.current_paths()) <= 8
    assert row_multiset(table.read()) == row_multiset(
        (i % 20, i) for i in range(30, 50)
    )


def test_quarantine_skips_valid_batches_and_compacts_invalid_ones(spark, tmp_path):
    for arrival_id in range(12):
        row = (
            arrival_id,
            None,
            *make_triple_row(EX.s if arrival_id < 2 else None, EX.p, EX.o),
        )
        untidy_tables.write_table(
            tmp_path / f"in/{arrival_id}.parquet", "triple_arrivals", [row]
        )
    arrivals_df = tables.read_table_stream(spark, tmp_path / "in", "triple_arrivals", 1)
    outputs = Outputs(spark, tmp_path / "out")
    graphs.start_graph_merge_stream(arrivals_df, outputs).awaitTermination()
    assert len(list(tmp_path.glob("out/quarantine/arrivals/*-batch*"))) == 10
    active_paths = outputs.quarantine("arrivals").current_paths()
    assert len(active_paths) <= 8
    assert row_multiset(
        spark.read.parquet(*active_paths).select("arrival_id")
    ) == row_multiset((n,) for n in range(2, 12))
