"""Jobs that run data quality checks on a graph, diff its versions and apply changesets."""

from __future__ import annotations

import logging
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from tripleloom.model import TRIPLE_COLUMNS, TRIPLE_SCHEMA
from tripleloom.operators import difference, patching, quality
from tripleloom.operators.shapes import multiset_digest
from tripleloom.plans.inputs import graph_at
from tripleloom.session import run_concurrently
from tripleloom.sinks.results import write_json, write_table
from tripleloom.sources.tables import read_table, table_location
from tripleloom.storage import files
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import snapshot
from tripleloom.storage.versions import VersionedFolder

log = logging.getLogger(__name__)


def check_graph_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, endpoint: str = ""
) -> DataFrame:
    """Report dangling links, malformed values, misused properties and unserializable triples.

    Writes the triple count per finding to ``finding_counts``. The graph is not modified.
    """
    outputs = Outputs(spark, out_dir)
    findings = quality.run_quality_checks(graph_at(spark, data_dir, endpoint))
    stored_findings = write_table(findings, outputs.folder("findings"))
    write_json(
        quality.count_findings(stored_findings), outputs.folder("finding_counts")
    )
    return stored_findings


def graph_difference(
    spark: SparkSession, data_dir: str, old: str = "v1", new: str = "v2"
) -> DataFrame:
    """Return the triples added and removed between two versions, ignoring blank node labels.

    Versions are looked up by name in the ``graph_versions`` table. If that table does not exist,
    they refer to the stored graph's history: ``v3`` is the graph as of its third version.
    """
    versions = (_read_graph_version(spark, data_dir, name) for name in (old, new))
    return difference.diff_graphs(*versions)


def apply_graph_difference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    old: str = "v1",
    new: str = "v2",
    changes: str = "",
    strict: bool = True,
) -> DataFrame:
    """Apply a changeset to the graph stored in ``out_dir`` and return its triples.

    ``changes`` is the path to a saved result of :func:`graph_difference`. If it is omitted,
    versions ``old`` and ``new`` are diffed, and a missing stored graph is initialized from ``old``.

    Conflicting changes are quarantined; in ``strict`` mode, any conflict fails the job before
    changes are applied. The job is idempotent for a given changeset and pair of version names.
    """
    outputs = Outputs(spark, out_dir)
    store = outputs.graph()
    if changes:
        changes_df = _read_changes(spark, changes)
    else:
        init_store = partial(
            store.start_from, _read_graph_version(spark, data_dir, old)
        )
        _, changes_df = run_concurrently(
            spark, [init_store, partial(graph_difference, spark, data_dir, old, new)]
        )
    changeset = snapshot(
        changes_df, digest=multiset_digest(to_json(struct("change", *TRIPLE_COLUMNS)))
    )
    idempotency_key = f"{old} {new} {changeset.metrics['digest']}"
    if changeset.rows and not store.folder.has_done(idempotency_key):
        patch_result = patching.apply_difference(store.read(), changeset.frame)
        num_conflicts = write_table(
            patch_result.conflicts, outputs.quarantine("changes")
        ).count()
        if num_conflicts and strict:
            raise ValueError(
                f"{num_conflicts} changes do not fit the stored graph; see the quarantine"
            )
        store.replace_as(idempotency_key, patch_result.graph)
        log.info(
            "Applied %d changes, and set %d aside",
            changeset.rows - num_conflicts,
            num_conflicts,
        )
    return store.read()


def _read_changes(spark: SparkSession, location: str) -> DataFrame:
    files.require_exists(spark, location)
    paths = VersionedFolder(spark, location).current_paths() or [location]
    return spark.read.schema(f"change string, {TRIPLE_SCHEMA}").parquet(*paths)


def _read_graph_version(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = Outputs(spark, data_dir).graph()
    if (
        files.exists(spark, table_location(data_dir, "graph_versions"))
        or not store.exists()
    ):
        return read_table(spark, data_dir, "graph_versions").where(
            col("version") == name
        )
    if not re.fullmatch(r"v[0-9]+", name):
        raise ValueError(f"A version of a stored graph is named like v3, not {name!r}")
    return store.as_of(int(name[1:])).read()
