"""Compute the diff between two graphs, up to blank node relabelling.

A *block* is a connected component of triples linked by shared blank nodes. Two blocks are
isomorphic if a one-to-one renaming of blank nodes maps one to the other. Ground triples (those
without blank nodes) are compared individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, concat, expr

from tripleloom.model import BLANK, BLANK_PREFIX, TRIPLE_COLUMNS
from tripleloom.operators import shapes
from tripleloom.operators.components import find_canonical_nodes
from tripleloom.operators.ordering import top_k_per_group
from tripleloom.operators.routing import equi_join
from tripleloom.storage.scratch import checkpoint_to_scratch, snapshot

REMOVED, ADDED = "removed", "added"


def diff_graphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the triples present in only one graph, with ``change`` set to removed or added.

    Isomorphic blocks are matched one to one, ordered on each side by their smallest blank node
    label. An unmatched block is returned in full, with its original labels. All other terms are
    compared lexically, never by value.
    """
    graphs = {REMOVED: old, ADDED: new}
    tagged_dfs = (
        graphs[name].selectExpr(f"'{name}' AS change", *TRIPLE_COLUMNS)
        for name in graphs
    )
    combined_df = DataFrame.union(*tagged_dfs).selectExpr(
        "*",
        f"if(startswith(s, '{BLANK_PREFIX}'), change || s, NULL) AS subject",
        f"if(o_kind = {BLANK}, change || o, NULL) AS object",
    )
    ground_groups = combined_df.where("subject IS NULL AND object IS NULL").groupBy(
        *TRIPLE_COLUMNS
    )
    presence_df = ground_groups.agg(
        *(bool_or(col("change") == name).alias(name) for name in graphs)
    )
    ground_changes = presence_df.where(f"{REMOVED} != {ADDED}").selectExpr(
        f"if({ADDED}, '{ADDED}', '{REMOVED}') AS change", *TRIPLE_COLUMNS
    )

    blocks = _with_block_ids(
        combined_df.where("subject IS NOT NULL OR object IS NOT NULL").distinct()
    )
    unmatched_ids = snapshot(_find_unmatched_blocks(blocks))
    candidates = equi_join(blocks, unmatched_ids.join_side(), ["piece"], "left_anti")
    changed_ids = unmatched_ids.union(
        snapshot(
            _find_surplus_blocks(
                shapes.compute_component_digests(_build_shape_input(candidates))
            )
        )
    )
    block_changes = equi_join(blocks, changed_ids.join_side(), ["piece"], "left_semi")
    return ground_changes.union(block_changes.select(*ground_changes.columns))


def _with_block_ids(triples: DataFrame) -> DataFrame:
    """Add the block ID column ``piece``: the change type plus the smallest blank node label."""
    triples = checkpoint_to_scratch(triples)
    edge_cols = expr("coalesce(subject, object) AS node"), expr(
        "coalesce(object, subject)"
    )
    block_ids = find_canonical_nodes(triples.select(*edge_cols)).toDF("node", "piece")
    return checkpoint_to_scratch(
        equi_join(triples.select("*", edge_cols[0]), block_ids, ["node"]).drop("node")
    )


def _find_unmatched_blocks(blocks: DataFrame) -> DataFrame:
    """Return the IDs of blocks with no match in the other graph, ignoring blank node identity.

    These cannot be isomorphic to a block of the other graph, so they can skip the digest
    computation, which takes many passes for a large block.
    """
    hash_input_sql = (
        "if(subject IS NULL, s, ''), p, if(object IS NULL, o, ''), o_kind, o_dt, o_lang"
    )
    fingerprints = checkpoint_to_scratch(
        blocks.groupBy("piece", expr(f"change = '{ADDED}' AS is_added")).agg(
            expr(f"xxhash64(count(*), sum(hash({hash_input_sql}))) AS outline")
        )
    )
    presence_df = fingerprints.groupBy("outline").agg(
        expr("min(is_added) = max(is_added) AS is_lone")
    )
    return equi_join(
        fingerprints, presence_df.where("is_lone"), ["outline"], "left_semi"
    ).select("piece")


def _build_shape_input(blocks: DataFrame) -> DataFrame:
    """Convert blocks to :mod:`.shapes` input, emitting each triple from each of its blank nodes."""
    triple_json = expr(
        "to_json(array(if(subject IS NULL, s, NULL), p, if(object IS NULL, o, NULL),"
        " string(o_kind), o_dt, o_lang, string(subject = object)))"
    )
    edges = blocks.select("*", triple_json.alias("stated")).selectExpr(
        "piece",
        "stack(4, subject, object, '>', object, subject, '<',"
        " subject, NULL, '>', object, NULL, '<') AS (node, other, direction)",
        "stated",
    )
    grouped_edges = edges.where("node IS NOT NULL AND NOT node <=> other").groupBy(
        "piece", "node", "other"
    )
    return grouped_edges.agg(
        shapes.multiset_digest(concat("direction", "stated")).alias("label")
    )


def _find_surplus_blocks(digests: DataFrame) -> DataFrame:
    """Return the IDs of blocks in excess of the other graph's block count for the same digest."""
    block_digests = checkpoint_to_scratch(
        digests.withColumn("is_added", col("piece").startswith(ADDED))
    )
    digest_counts = block_digests.groupBy("digest").agg(
        expr("count_if(is_added) AS new"), expr("count_if(NOT is_added) AS old")
    )
    surplus_digests = snapshot(
        digest_counts.where("old != new").selectExpr(
            "digest", "new > old AS is_added", "least(old, new) AS paired"
        )
    )
    candidates = equi_join(
        block_digests, surplus_digests.join_side(), ["digest", "is_added"]
    )
    # Rank across partitions to handle skew: any fraction of the blocks may share one digest.
    ranked_df = top_k_per_group(candidates, ["digest"], ["piece"], None)
    return ranked_df.where("position > paired").select("piece")
