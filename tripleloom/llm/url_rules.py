"""Classify URLs against allow and block rules, using only built-in DataFrame functions.

Each URL is expanded into *expressions*: combinations of a host suffix and a path prefix. As in Safe
Browsing, these are joined to the rules on the first 32 bits of their SHA-256 digests, and matches
are then confirmed on the full digest. The work per URL therefore does not grow with the number of
rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode_outer,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    right,
    sha2,
    shiftleft,
    substring,
    translate,
    unhex,
    when,
)

from tripleloom.operators.routing import equi_join
from tripleloom.storage.scratch import Snapshot, snapshot

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Return each distinct id and ``url`` with its ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. A null id is treated like any other id.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or
    any subdomain whose path starts with the rule's path; a null path matches every path. The
    longest rule takes precedence, with ties broken by the longer host, then by block over allow.
    Rules with no host, or with a verdict other than 'allow' or 'block', are ignored. If no rule
    matches, ``rule`` is null and the verdict is ``default``.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be '{ALLOW}' or '{BLOCK}'")
    rule_index = _build_rule_index(rules)
    urls_df = pages.select(col(id_column).alias("id"), "url")
    url_parts = {
        "host": _ascii_lower(
            regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 1)
        ),
        "path": regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, 2),
    }
    # Expand only to label counts and path lengths used by a rule. explode_outer keeps URLs with none.
    expanded_df = urls_df.withColumns(url_parts)
    for name, max_size in (
        ("labels", _count_host_labels(col("host"))),
        ("length", length("path")),
    ):
        sizes = lit(sorted(rule_index.metrics[name])).cast("array<int>")
        expanded_df = expanded_df.withColumn(
            name, explode_outer(_filter_sizes_up_to(sizes, max_size))
        )
    host_suffix = expr("substring_index(host, '.', -labels)")
    expressions_df = expanded_df.select(
        "id",
        "url",
        _hash_host_and_path(host_suffix, left("path", "length")).alias("digest"),
    )

    candidates_df = equi_join(
        _with_short_hash(expressions_df, "digest"),
        rule_index.join_side(),
        ["short_hash"],
        "left",
    )
    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    best_match_df = (
        candidates_df.groupBy("id", "url")
        .agg(F.max(match_precedence).alias("winner"))
        .withColumns(url_parts)
    )
    host_length = expr("winner >> 1 & 2147483647")
    total_length = expr("winner >> 32")
    rule = concat(right("host", host_length), left("path", total_length - host_length))
    return best_match_df.select(
        col("id").alias(id_column),
        "url",
        "host",
        "path",
        rule.alias("rule"),
        expr(f"decode(winner & 1, 1, '{BLOCK}', 0, '{ALLOW}', '{default}') AS verdict"),
    )


def _build_rule_index(rules: DataFrame) -> Snapshot:
    """Encode valid rules as fixed-width rows and collect their distinct label counts and path lengths.

    Both sets stay small: n distinct values require about n * n / 2 characters of rule text.
    """
    valid_df = rules.where(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    # Bit-pack total length, host length and verdict. The rule can be rebuilt from this and the URL.
    precedence = (
        shiftleft((length(host) + length(path)).cast("long"), 32)
        + length(host) * 2
        + (col("verdict") == BLOCK).cast("int")
    )
    encoded_df = valid_df.select(
        _hash_host_and_path(host, path).alias("rule_digest"),
        _count_host_labels(host).alias("rule_labels"),
        length(path).alias("rule_length"),
        precedence.alias("precedence"),
    )
    return snapshot(
        _with_short_hash(encoded_df.distinct(), "rule_digest"),
        labels=collect_set("rule_labels"),
        length=collect_set("rule_length"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _filter_sizes_up_to(sizes: Column, max_size: Column) -> Column:
    return F.filter(sizes, lambda size: size <= max_size)


def _hash_host_and_path(host: Column, path: Column) -> Column:
    # A URL's host and path never contain "?", so it is an unambiguous delimiter.
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _with_short_hash(df: DataFrame, digest_column: str) -> DataFrame:
    return df.withColumn(
        "short_hash", conv(F.hex(substring(digest_column, 1, 4)), 16, 10).cast("long")
    )
