"""Evaluate arbitrarily nested property paths from a set of start nodes.

A path is plain data, so it can be loaded from JSON: either a predicate IRI or a combination of
paths built by the functions here. It compiles to an automaton with at most one state per predicate
(Glushkov, "The Abstract Theory of Automata", 1961), and the search runs over (state, node) pairs.
A nested repetition is just a cycle in the automaton, so its closure is never materialized.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    inline,
    lit,
    substring_index,
    when,
)

from tripleloom.frames import create_local_df
from tripleloom.model import LITERAL
from tripleloom.operators.paths import find_reachable
from tripleloom.session import run_concurrently
from tripleloom.storage.scratch import materialize_if_complex

Path = str | Mapping[str, object]


def then(*paths: Path) -> Path:
    return {"then": list(paths)}


def either(*paths: Path) -> Path:
    return {"either": list(paths)}


def backwards(path: Path) -> Path:
    return {"backwards": path}


def zero_or_one(path: Path) -> Path:
    return {"zero_or_one": path}


def zero_or_more(path: Path) -> Path:
    return {"zero_or_more": path}


def one_or_more(path: Path) -> Path:
    return {"one_or_more": path}


def none_of(*predicates: str) -> Path:
    """Build a negated property set: one link with any predicate except those given."""
    return {"none_of": list(predicates)}


def evaluate_path(graph: DataFrame, subjects: DataFrame, path: Path) -> DataFrame:
    """Pair each ``subject`` in a single-column DataFrame with every ``node`` the path reaches.

    Only links are traversed, never literals, and nodes may be revisited. A path that allows zero
    steps pairs every subject with itself, even if it is not in the graph. Null subjects are ignored.
    """
    return _search_product_graph(graph, subjects, Automaton(path))


def evaluate_paths(
    graph: DataFrame, subjects: DataFrame, paths: Mapping[str, Path]
) -> DataFrame:
    """Run :func:`evaluate_path` for each named path, with its name in a leading ``path`` column.

    Each path is searched over its own links, so the many iterations of a deep path never scan the
    many links of a broad one.
    """
    spark, subjects = graph.sparkSession, materialize_if_complex(subjects)
    searches = [
        partial(_search_product_graph, graph, subjects, Automaton(path))
        for path in paths.values()
    ]
    results = zip(paths, run_concurrently(spark, searches))
    named_dfs = (pairs.select(lit(name), "*") for name, pairs in results)
    empty_df = create_local_df(spark, [], "path string, subject string, node string")
    return reduce(DataFrame.union, named_dfs, empty_df)


def _search_product_graph(
    graph: DataFrame, subjects: DataFrame, automaton: Automaton
) -> DataFrame:
    seeds = subjects.toDF("subject").select(
        concat(lit(f"{automaton.start} "), "subject")
    )
    reachable_df = find_reachable(seeds, _build_product_graph(graph, automaton))
    is_accepting = substring_index("target", " ", 1).isin(*map(str, automaton.endings))
    pairs = reachable_df.where(is_accepting).selectExpr(
        "substr(source, instr(source, ' ') + 1) AS subject",
        "substr(target, instr(target, ' ') + 1) AS node",
    )
    return pairs.distinct() if len(automaton.endings) > 1 else pairs


@dataclass(frozen=True)
class Step:
    """A single link whose predicate is in ``predicates`` or, if ``negated``, is not."""

    predicates: tuple[str, ...]
    negated: bool
    is_backwards: bool

    def allows(self, predicate: Column) -> Column:
        is_listed = predicate.isin(*self.predicates)
        return ~is_listed if self.negated else is_listed


@dataclass(frozen=True)
class _PathEnds:
    """The Glushkov first and last sets: positions of the steps that can start and end a path."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    may_be_empty: bool = False


class Automaton:
    """The Glushkov automaton of a path. Steps with the same continuations share a target state."""

    def __init__(self, path: Path):
        self._steps: list[Step] = []
        self._following: list[frozenset[int]] = []
        self._states: dict[tuple[frozenset[int], bool], int] = {}
        self.moves: list[tuple[int, Step, int]] = []
        ends = self._add(path, is_backwards=False)
        self.start = self._state(ends.first, ends.may_be_empty, ends.last)
        self.endings = [
            state for (_, is_accepting), state in self._states.items() if is_accepting
        ]

    def _state(
        self, follow_set: frozenset[int], is_accepting: bool, last_set: frozenset[int]
    ) -> int:
        if (key := (follow_set, is_accepting)) not in self._states:
            self._states[key] = len(self._states)
            for position in sorted(follow_set):
                next_state = self._state(
                    self._following[position], position in last_set, last_set
                )
                self.moves.append(
                    (self._states[key], self._steps[position], next_state)
                )
        return self._states[key]

    def _add(self, path: Path, is_backwards: bool) -> _PathEnds:
        match list(path.items()) if isinstance(path, Mapping) else path:
            case str():
                return self._add_step(Step((path,), False, is_backwards))
            case [("none_of", [*predicates])] if all(
                isinstance(iri, str) for iri in predicates
            ):
                return self._add_step(Step(tuple(predicates), True, is_backwards))
            case [("backwards", inner)]:
                return self._add(inner, not is_backwards)
            case [("then", [_, *_] as parts)]:
                ordered_parts = parts[::-1] if is_backwards else parts
                return reduce(
                    self._chain,
                    [self._add(part, is_backwards) for part in ordered_parts],
                )
            case [("either", [_, *_] as parts)]:
                return _merge_alternatives(
                    [self._add(part, is_backwards) for part in parts]
                )
            case [("zero_or_one", inner)]:
                return _merge_alternatives(
                    [self._add(inner, is_backwards), _PathEnds(may_be_empty=True)]
                )
            case [("zero_or_more", inner)]:
                return self._add(zero_or_one(one_or_more(inner)), is_backwards)
            case [("one_or_more", inner)]:
                ends = self._add(inner, is_backwards)
                self._chain(ends, ends)
                return ends
        raise ValueError(f"Not a path: {path!r}")

    def _add_step(self, step: Step) -> _PathEnds:
        position = frozenset({len(self._steps)})
        self._steps.append(step)
        self._following.append(frozenset())
        return _PathEnds(position, position)

    def _chain(self, left: _PathEnds, right: _PathEnds) -> _PathEnds:
        for position in left.last:
            self._following[position] |= right.first
        return _PathEnds(
            left.first | right.first if left.may_be_empty else left.first,
            left.last | right.last if right.may_be_empty else right.last,
            left.may_be_empty and right.may_be_empty,
        )


def _merge_alternatives(alternatives: Iterable[_PathEnds]) -> _PathEnds:
    fields = zip(*((ends.first, ends.last, ends.may_be_empty) for ends in alternatives))
    return _PathEnds(*(reduce(operator.or_, values) for values in fields))


def _build_product_graph(graph: DataFrame, automaton: Automaton) -> DataFrame:
    """Build an edge for each link and each transition it matches, in a single scan.

    A vertex is encoded as a state and a node separated by a space. Links are deduplicated before
    the states are added, so each is shuffled once regardless of how many transitions use it.
    """
    steps = list(dict.fromkeys(step for _, step, _ in automaton.moves))
    flags_by_transition = defaultdict(list)
    for from_state, step, to_state in automaton.moves:
        flags_by_transition[from_state, to_state].append(f"by{steps.index(step)}")
    step_flags = (
        expr(f"bool_or(step = {index}) AS by{index}") for index in range(len(steps))
    )
    pairs = (
        _match_links_to_steps(graph, steps).groupBy("source", "target").agg(*step_flags)
    )
    edges = []
    for (from_state, to_state), flag_columns in flags_by_transition.items():
        edge_sql = f"struct('{from_state} ' || source AS source, '{to_state} ' || target AS target)"
        edges.append(when(expr(" OR ".join(flag_columns)), expr(edge_sql)))
    return pairs.select(inline(array(*edges))).where("source IS NOT NULL")


def _match_links_to_steps(graph: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Return the index of each ``step`` a link matches, with its ``source`` and ``target``."""
    step_matches, matches_any_step = [], lit(False)
    for index, step in enumerate(steps):
        source, target = "os" if step.is_backwards else "so"
        match_sql = f"struct({index} AS step, {source} AS source, {target} AS target)"
        step_matches.append(when(step.allows(col("p")), expr(match_sql)))
        matches_any_step |= step.allows(col("p"))
    links = graph.where(matches_any_step & (col("o_kind") != LITERAL))
    return links.select(inline(array(*step_matches))).where("source IS NOT NULL")
