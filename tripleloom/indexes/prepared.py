"""An indexed stored graph that serves searches and lookups from a small fraction of its files.

Each graph part gets two extra copies, clustered by subject and by object text, plus a trigram index
on the object texts. Unindexed parts fall back to a full scan, so results are always correct,
regardless of which job appended to the graph or where a job was interrupted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, shiftleft, xxhash64

from tripleloom.frames import create_local_df
from tripleloom.indexes.blocks import BlockTable, block_bits_for_rows, prefix
from tripleloom.indexes.trigrams import POSTINGS_SCHEMA, TrigramIndex
from tripleloom.model import BLANK, LITERAL, TRIPLE_SCHEMA
from tripleloom.operators import search
from tripleloom.operators.routing import equi_join
from tripleloom.session import run_concurrently
from tripleloom.storage import files
from tripleloom.storage.graphs import StoredGraph
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import snapshot

# Fall back to scanning a part if a regex's candidates may exceed this fraction of its triples.
MAX_CANDIDATE_FRACTION = 0.1
# Hash bits that a text ID has beyond its block ID, which keep collisions within a block rare.
_TEXT_ID_BITS = 10


@dataclass(frozen=True)
class PreparedGraph:
    """A stored graph with indexes. Indexing, merging and querying may run in separate sessions."""

    stored: StoredGraph

    def prepare(self) -> int:
        """Index any unindexed parts and return the number of triples indexed."""
        writes = (
            partial(index.write, triples)
            for triples, index in self._parts()
            if not index.exists()
        )
        return sum(run_concurrently(self.stored.folder.spark, writes))

    def merge(self, triples: DataFrame) -> int:
        """Insert and index the triples not yet in the graph, and return the number added."""
        added_count = self.stored.merge(triples)
        self.prepare()
        return added_count

    def outgoing(self, subjects: DataFrame | str) -> DataFrame:
        """Return the triples of a subject or a single-column DataFrame of them, ignoring nulls."""
        return self._look_up(subjects, "s")

    def incoming(self, targets: DataFrame | str) -> DataFrame:
        """Return the edges into a node or a single-column DataFrame of them, excluding literals."""
        return self._look_up(targets, "o").where(col("o_kind") != LITERAL)

    def search(self, expressions: DataFrame | str) -> search.SearchResults:
        """Search case-insensitively for a regex or a single-column DataFrame of regexes.

        ``matches`` pairs each distinct ``expression`` with every triple whose literal or IRI object
        it matches. ``refused`` lists the invalid regexes with a ``reason``. Nulls are ignored.
        """
        return search.run_searches_in_batches(
            self._asked(expressions, "expression"), self._search_once
        )

    def _search_once(self, rows: Sequence[Row]) -> search.SearchResults:
        spark = self.stored.folder.spark
        errors = {
            row.expression: search.get_regex_error(spark, row.expression)
            for row in rows
        }
        valid = [expression for expression, error in errors.items() if not error]
        match_dfs = (
            df
            for triples, index in self._parts()
            for df in index.search(valid, triples)
        )
        rejected = [pair for pair in errors.items() if pair[1]]
        return search.SearchResults(
            self._union(match_dfs, f"expression string, {TRIPLE_SCHEMA}"),
            create_local_df(spark, rejected, "expression string, reason string"),
        )

    def _look_up(self, nodes: DataFrame | str, column: str) -> DataFrame:
        keys = snapshot(self._asked(nodes, column))
        key_hash = xxhash64(column)
        candidate_dfs = (
            (
                index.triples_by(column).near(keys.frame, key_hash)
                if index.exists()
                else triples
            )
            for triples, index in self._parts()
        )
        candidates = self._union(candidate_dfs, TRIPLE_SCHEMA)
        return equi_join(candidates, keys.join_side(), [column], "left_semi")

    def _asked(self, values: DataFrame | str, name: str) -> DataFrame:
        if isinstance(values, str):
            return create_local_df(
                self.stored.folder.spark, [(values,)], f"{name} string"
            )
        return values.toDF(name).dropna().distinct()

    def _union(self, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
        return reduce(
            DataFrame.union, dfs, create_local_df(self.stored.folder.spark, [], schema)
        )

    def _parts(self) -> Iterator[tuple[DataFrame, _PartIndex]]:
        for name, triples in self.stored.parts().items():
            yield triples, _PartIndex(index_outputs(self.stored, name))


def index_outputs(stored: StoredGraph, part: str) -> Outputs:
    """Return the output store that holds the indexes of one graph part."""
    return Outputs(
        stored.folder.spark, files.join_path(stored.folder.location, f"indexes/{part}")
    )


class _PartIndex:
    """The index tables of one part, committed by writing a marker file with their size metadata."""

    def __init__(self, outputs: Outputs):
        self._outputs = outputs
        self._note = outputs.path("_INDEXED")
        self._sizes = json.loads(files.read_marker(outputs.spark, self._note) or "{}")

    def exists(self) -> bool:
        return bool(self._sizes)

    def write(self, triples: DataFrame) -> int:
        count = triples.count()
        bits = block_bits_for_rows(count)
        self._sizes = {
            "triples": count,
            "block_bits": bits,
            "text_id_bits": bits + _TEXT_ID_BITS,
        }
        writes = partial(self._write_blocks, triples, "spo"), partial(
            self._write_texts, triples
        )
        run_concurrently(self._outputs.spark, writes)
        files.write_marker(self._outputs.spark, self._note, json.dumps(self._sizes))
        return count

    def triples_by(self, column: str) -> BlockTable:
        return self._table({"s": "by_subject", "o": "by_object"}[column], TRIPLE_SCHEMA)

    def search(
        self, expressions: Sequence[str], triples: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield matches, using the trigram index where possible and a full scan otherwise."""
        indexable = []
        if self.exists():
            max_candidates = MAX_CANDIDATE_FRACTION * self._sizes["triples"]
            candidates = self._trigrams().propose(expressions, max_candidates)
            if indexable := candidates.expressions:
                yield search.find_matching_triples(
                    self._with_texts(candidates.text_ids), indexable
                )
        if remaining := [
            expression for expression in expressions if expression not in indexable
        ]:
            yield search.find_matching_triples(triples, remaining)

    def _write_blocks(self, triples: DataFrame, order: str) -> None:
        self.triples_by(order[0]).write(triples, xxhash64(order[0]), order)

    def _write_texts(self, triples: DataFrame) -> None:
        """Write the by-object table, then build trigrams from it, as it co-locates equal texts."""
        self._write_blocks(triples, "ops")
        searchable = self.triples_by("o").read().where(col("o_kind") != BLANK)
        self._trigrams().write(
            searchable.select(self._text_id(), col("o").alias("text"))
        )

    def _with_texts(self, text_ids: DataFrame) -> DataFrame:
        keys = snapshot(text_ids)
        text_hash = shiftleft("text_id", 64 - self._sizes["text_id_bits"])
        candidates = (
            self.triples_by("o")
            .near(keys.frame, text_hash)
            .select("*", self._text_id())
        )
        return equi_join(candidates, keys.join_side(), ["text_id"], "left_semi")

    def _text_id(self) -> Column:
        return prefix(xxhash64("o"), self._sizes["text_id_bits"]).alias("text_id")

    def _trigrams(self) -> TrigramIndex:
        return TrigramIndex(self._table("trigrams", POSTINGS_SCHEMA))

    def _table(self, name: str, schema: str) -> BlockTable:
        return BlockTable(self._outputs.folder(name), schema, self._sizes["block_bits"])
