"""Extracts the main content of web pages using composite text density.

Each node has a density (characters per tag, penalised by its link ratio) and a density sum (the sum
of its children's densities). The node with the largest density sum is the core of the content. The
minimum density on the path from the body to the core is the threshold for any additional content
region (Sun, Song and Liao, "DOM Based Content Extraction via Text Density", 2011).

Density alone classifies any long prose as content, so markup hints are used too. Nodes explicitly
marked as menus, adverts, comments and so on are *boilerplate*: their text counts as link text,
giving them zero density. Ancestors of the core are never boilerplate. A name that merely contains a
boilerplate keyword only lowers the node's density, and has no effect inside an ``article`` or
``main`` element. If the core is inside such an element, the search for additional regions is
limited to it. There is no minimum region size.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from tripleloom.llm.batches import as_strings, make_chunked_udf
from tripleloom.llm.html_blocks import (
    HEADING_TAGS,
    TEXT,
    BoilerplateHint,
    parse_block_tree,
)

# Density multiplier for nodes whose name contains a boilerplate keyword.
MENTION_WEIGHT = 0.5
# Minimum link count and link text ratio for a node inside the content to be treated as a menu.
MENU_LINKS, MENU_LINK_SHARE = 3, 0.8

_CONTENT_TAGS = ("article", "main")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text`` and ``n_chars``, overwriting existing columns of those names.

    Rows are processed independently during the scan, with no shuffle. See :func:`main_text`.
    """
    extracted_df = pages.withColumn("text", main_text("html")).drop("html")
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def main_text(html: Column | str) -> Column:
    """Extract a full page's main content blocks, in document order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Malformed markup is repaired where possible. A null page, or one with no main content, yields an
    empty string.
    """
    return make_chunked_udf(lambda: _extract_text_batch, "string")(html)


def _extract_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([Page(html).main_text() for html in as_strings(pages)], pa.string())


def composite_density(
    n_chars: int, n_tags: int, n_link_chars: int, n_links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that grows as link density falls."""
    if not n_chars or n_link_chars >= n_chars:
        return 0.0
    n_tags = max(n_tags, 1)
    # Adding 1 keeps the logarithm's base above one on a page without links.
    base = math.log(
        n_chars / (n_chars - n_link_chars) * n_link_chars
        + page_link_ratio * n_chars
        + math.e
        + 1
    )
    return (
        n_chars
        / n_tags
        * math.log(1 + n_chars / max(n_link_chars, 1) * n_tags / max(n_links, 1), base)
    )


class Page:
    """A parsed page, with per-node metrics stored in lists parallel to ``nodes``."""

    def __init__(self, html: str):
        self.nodes = nodes = parse_block_tree(html)
        self._chars = self._totals([len(node.text) for node in nodes])
        self._links = self._totals([node.links for node in nodes])
        self._tags = self._totals([node.links + (node.tag != TEXT) for node in nodes])
        boilerplate_roots = self._marked_furniture()
        self._measure(boilerplate_roots - self._misnamed(boilerplate_roots))

    def main_text(self) -> str:
        is_content = self._inherited(self._content_roots())
        menus = {
            idx for idx in range(len(self.nodes)) if self._is_menu(idx, is_content)
        }
        is_menu = self._inherited(menus)
        return "\n\n".join(
            node.text
            for idx, node in enumerate(self.nodes)
            if node.text
            and is_content[idx]
            and not is_menu[idx]
            and not self._is_furniture[idx]
        )

    def _measure(self, boilerplate_roots: set[int]) -> None:
        """Compute each node's density and density sum, given the boilerplate subtree roots."""
        nodes = self.nodes
        self._is_furniture = self._inherited(boilerplate_roots)
        self._link_chars = self._totals(
            [
                len(n.text) if excluded else n.link_chars
                for n, excluded in zip(nodes, self._is_furniture)
            ]
        )
        link_ratio = self._link_chars[0] / max(self._chars[0], 1)
        node_stats = zip(self._chars, self._tags, self._link_chars, self._links)
        self.density = [composite_density(*stats, link_ratio) for stats in node_stats]
        self.density_sum = [0.0] * len(nodes)
        in_scope = self._inherited(
            {idx for idx, node in enumerate(nodes) if node.tag in _CONTENT_TAGS}
        )
        for idx, node in enumerate(nodes[1:], 1):
            if node.hint == BoilerplateHint.MENTIONED and not in_scope[idx]:
                self.density[idx] *= MENTION_WEIGHT
            self.density_sum[node.parent] += self.density[idx]

    def _content_roots(self) -> set[int]:
        """Return the maximum-sum subtree of each node that meets the threshold, plus the title."""
        nodes = self.nodes
        sums = self.density_sum
        best = self._best_subtrees()
        core = best[0]
        if not sums[core]:
            return set()
        path = self._path_to_body(core)
        threshold = min(self.density[idx] for idx in path)
        scope = next((idx for idx in path if nodes[idx].tag in _CONTENT_TAGS), 0)
        regions = {best[idx] for idx in self._dense_below(scope, threshold)}
        if nodes[scope].tag == "article":
            # An article is contiguous, so keep short blocks between its title and dense regions.
            headings = {
                idx for idx in range(scope, core) if nodes[idx].tag in HEADING_TAGS
            }
            return {self._common_ancestor(regions | headings)}
        # Even a dominant paragraph is only part of its parent's text, so include the parent.
        core_parent = {nodes[core].parent} if nodes[core].tag == "p" else set()
        return (regions - self._notices()) | {core} | core_parent | self._title(path)

    def _best_subtrees(self) -> list[int]:
        """Return the node with the largest density sum in each subtree; ancestors win ties."""
        best = list(range(len(self.nodes)))
        for idx in reversed(range(1, len(self.nodes))):
            parent = self.nodes[idx].parent
            if self.density_sum[best[idx]] > self.density_sum[best[parent]]:
                best[parent] = best[idx]
        return best

    def _dense_below(self, scope: int, threshold: float) -> set[int]:
        """Return ``scope`` and the descendants reachable through nodes that meet the threshold."""
        reachable = {scope}
        for idx in range(scope + 1, len(self.nodes)):
            if self.nodes[idx].parent in reachable and self.density[idx] >= threshold:
                reachable.add(idx)
        return reachable

    def _common_ancestor(self, indices: set[int]) -> int:
        """Return the lowest common ancestor. Relies on subtrees being contiguous in ``nodes``."""
        first = min(indices)
        return next(idx for idx in self._path_to_body(max(indices)) if idx <= first)

    def _notices(self) -> set[int]:
        """Return the nodes of text-only divs directly under the body.

        Unlike these notices, a real section has child blocks.
        """
        top_level_divs = (
            idx
            for idx, node in enumerate(self.nodes)
            if node.tag == "div" and node.parent == 0
        )
        is_notice = self._inherited(
            {idx for idx in top_level_divs if self._tags[idx] == 1}
        )
        return {idx for idx, in_notice in enumerate(is_notice) if in_notice}

    def _title(self, path: list[int]) -> set[int]:
        """Return ``h1`` nodes that precede the core and whose parent is on the path, below the body.

        Titles are too short to meet the density threshold, so they are selected separately.
        """
        ancestors = set(path[:-1])
        return {
            idx
            for idx in range(path[0])
            if self.nodes[idx].tag == "h1" and self.nodes[idx].parent in ancestors
        }

    def _marked_furniture(self) -> set[int]:
        """Return the nodes marked as boilerplate, excluding page wrappers.

        A node containing a ``main`` or ``h1`` and most of the text is a wrapper, whatever its name.
        """
        marked = {
            idx
            for idx, node in enumerate(self.nodes)
            if node.hint >= BoilerplateHint.NAMED
        }
        landmarks = self._totals([node.tag in ("main", "h1") for node in self.nodes])
        return {
            idx
            for idx in marked
            if not (landmarks[idx] and 2 * self._chars[idx] > self._chars[0])
        }

    def _misnamed(self, boilerplate_roots: set[int]) -> set[int]:
        """Return ancestors of the densest subtree that were wrongly marked as boilerplate by name.

        They count as false positives when the page has no other ``article`` element and no other
        region scores even half as much as an average block of that subtree. A single text-only
        block is never treated as an article.
        """
        named = {
            idx
            for idx in boilerplate_roots
            if self.nodes[idx].hint == BoilerplateHint.NAMED
        }
        is_boilerplate = self._inherited(boilerplate_roots)
        if not named or any(
            n.tag == "article" and not excluded
            for n, excluded in zip(self.nodes, is_boilerplate)
        ):
            return set()
        self._measure(boilerplate_roots - named)
        core = self._best_subtrees()[0]
        named_ancestors = named.intersection(self._path_to_body(core))
        core_density = self.density[core]
        if not named_ancestors or self._tags[min(named_ancestors)] == 1:
            return set()
        self._measure(boilerplate_roots)
        return named_ancestors if 2 * max(self.density_sum) < core_density else set()

    def _is_menu(self, idx: int, is_content: list[bool]) -> bool:
        node = self.nodes[idx]
        return (
            self._links[idx] >= MENU_LINKS
            and idx > 0
            and is_content[node.parent]
            and node.tag not in ("p", TEXT)
            and self._link_chars[idx] >= MENU_LINK_SHARE * self._chars[idx]
        )

    def _path_to_body(self, idx: int) -> list[int]:
        path = [idx]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def _totals(self, values: list[int]) -> list[int]:
        """Accumulate per-node ``values`` in place into subtree sums, and return them."""
        for idx in range(len(values) - 1, 0, -1):
            values[self.nodes[idx].parent] += values[idx]
        return values

    def _inherited(self, roots: set[int]) -> list[bool]:
        """Return a mask of the nodes in the subtrees of ``roots``."""
        mask = [0 in roots]
        for idx, node in enumerate(self.nodes[1:], 1):
            mask.append(mask[node.parent] or idx in roots)
        return mask
