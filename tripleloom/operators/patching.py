"""Update a graph to a newer version by applying a changeset.

Blank node labels are local to their graph, so a changeset cannot reference the target graph's
blank nodes by label. Removed blocks are instead matched by structure, as in :mod:`.difference`,
and added blocks get new labels that do not collide with those in the graph.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, expr, lit, md5

from tripleloom.frames import may_have_duplicates
from tripleloom.model import BLANK, BLANK_PREFIX, TRIPLE_COLUMNS
from tripleloom.operators.difference import ADDED, REMOVED, diff_graphs
from tripleloom.operators.graphs import rename_blank_nodes
from tripleloom.operators.routing import equi_join
from tripleloom.operators.shapes import multiset_digest
from tripleloom.storage.scratch import Snapshot, snapshot

_HAS_BLANK = f"(startswith(s, '{BLANK_PREFIX}') OR o_kind = {BLANK})"
_IS_REMOVED = f"change = '{REMOVED}'"
_IS_ADDED = f"change = '{ADDED}'"
_IS_VALID_CHANGE = " AND ".join(
    [
        f"change IN ('{REMOVED}', '{ADDED}')",
        *(f"{name} IS NOT NULL" for name in TRIPLE_COLUMNS),
    ]
)


@dataclass(frozen=True)
class PatchResult:
    """The patched, deduplicated ``graph`` and the changes that could not be applied.

    ``conflicts`` holds removals of missing triples and additions of existing ground triples (those
    without blank nodes). They have no effect, and suggest the changeset targets another version.
    """

    graph: DataFrame
    conflicts: DataFrame


def apply_difference(graph: DataFrame, changes: DataFrame) -> PatchResult:
    """Apply a changeset of ``change`` and triple columns, as from :func:`.difference.diff_graphs`.

    A removed block deletes one equivalent block from the graph, never part of a larger one. All
    other blocks keep their labels. Duplicate rows count once, and a ground triple that is both
    removed and added is left unchanged. Malformed rows raise ``ValueError``.
    """
    changeset = snapshot(
        changes.select("change", *TRIPLE_COLUMNS).distinct(),
        usable=expr(f"count_if({_IS_VALID_CHANGE})"),
        blank=expr(f"count_if({_HAS_BLANK})"),
    )
    if malformed_count := changeset.rows - changeset.metrics["usable"]:
        raise ValueError(
            f"{malformed_count} changes lack a column, or are neither removed nor added"
        )

    triples = graph.select(*TRIPLE_COLUMNS)
    triples = triples.distinct() if may_have_duplicates(graph) else triples
    ground_result = _apply_ground_changes(triples.where(f"NOT {_HAS_BLANK}"), changeset)
    block_result = PatchResult(triples.where(_HAS_BLANK), changeset.frame.limit(0))
    if changeset.metrics["blank"]:
        block_result = _apply_block_changes(
            block_result.graph, changeset.frame.where(_HAS_BLANK)
        )
    return PatchResult(
        ground_result.graph.union(block_result.graph),
        ground_result.conflicts.union(block_result.conflicts),
    )


def _apply_ground_changes(triples: DataFrame, changeset: Snapshot) -> PatchResult:
    """Apply changes to ground triples. The graph is shuffled only if the changeset is large."""
    by_triple = changeset.frame.where(f"NOT {_HAS_BLANK}").groupBy(*TRIPLE_COLUMNS)
    net_changes = by_triple.agg(expr("if(count(*) = 1, min(change), NULL) AS change"))
    changes = snapshot(
        net_changes.where("change IS NOT NULL").select("change", *TRIPLE_COLUMNS)
    )
    unchanged = equi_join(
        triples, changes.join_side().drop("change"), TRIPLE_COLUMNS, "left_anti"
    )

    candidates = changes.prefilter(triples, TRIPLE_COLUMNS, TRIPLE_COLUMNS)
    joined_df = equi_join(
        changes.frame, candidates.withColumn("held", lit(1)), TRIPLE_COLUMNS, "left"
    )
    conflicts = joined_df.where(f"(held IS NULL) = ({_IS_REMOVED})").drop("held")
    return PatchResult(
        unchanged.union(changes.frame.where(_IS_ADDED).drop("change")), conflicts
    )


def _apply_block_changes(triples: DataFrame, changes: DataFrame) -> PatchResult:
    """Apply changes to blank node blocks by diffing the graph against the removed blocks.

    Blocks found only in the graph are retained. Those found only in the removals are conflicts.
    """
    diff_df = diff_graphs(triples, changes.where(_IS_REMOVED))
    diff = snapshot(diff_df, labels=multiset_digest(concat_ws(" ", "s", "o")))
    conflicts = diff.frame.where(_IS_ADDED).withColumn("change", lit(REMOVED))
    # Salt new labels with a digest of all retained ones, to avoid collisions deterministically.
    salt = lit(diff.metrics["labels"])
    added = rename_blank_nodes(
        changes.where(_IS_ADDED),
        lambda label: concat(lit(BLANK_PREFIX), md5(concat(salt, label))),
    )
    return PatchResult(
        diff.frame.where(_IS_REMOVED).union(added).drop("change"), conflicts
    )
