"""The equi-join that all other joins build on, optimized for long, skewed join keys.

Both sides are joined on a 64-bit hash of the key, the *routing hash*, and then on the key itself.

* Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly from
  a shuffle and no downstream step relies on the join's partitioning. Grouping on the key right
  before or after the join would silently disable this optimization. Nothing before or after the
  join is partitioned by the routing hash, so the split is always possible.
* IRIs share common prefixes, which makes Spark's eight-byte sort prefix ineffective. The routing
  hash resolves nearly every comparison in a sort-merge join without reading the strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from tripleloom.session import get_conf_bytes
from tripleloom.storage.scratch import (
    Snapshot,
    materialize_if_complex,
    row_size_sql,
    snapshot,
)

ROUTING_HASH_COLUMN = "_route"
PAIRS_PER_SALT = 250_000
_SKEW_THRESHOLD_CONF = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Approximate number of bytes sampled from a key whose size is right at the skew threshold.
_SAMPLED_BYTES = 256 * 1024
_MAX_SALTS_PER_PARTITION = 4


def _routing_hash_sql(keys: Sequence[str]) -> str:
    return "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))


def with_routing_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the routing hash of ``keys`` as ``ROUTING_HASH_COLUMN``."""
    return df.selectExpr("*", f"{_routing_hash_sql(keys)} AS {ROUTING_HASH_COLUMN}")


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``keys`` and an optional extra ``condition``. Null keys never match.

    Non-key column names must differ between the sides. Hot keys are split on either side of an
    inner join, and on the left side for other join types.
    """
    right_aliases = {
        name: f"_right{index}"
        for index, name in enumerate([ROUTING_HASH_COLUMN, *keys])
    }
    right = right.selectExpr(
        f"{_routing_hash_sql(keys)} AS {right_aliases[ROUTING_HASH_COLUMN]}",
        *(f"`{name}` AS `{right_aliases.get(name, name)}`" for name in right.columns),
    )
    keys_match = expr(
        " AND ".join(f"`{name}` = {alias}" for name, alias in right_aliases.items())
    )
    joined = with_routing_hash(left, keys).join(
        right, keys_match if condition is None else keys_match & condition, how
    )
    return joined.drop(ROUTING_HASH_COLUMN, *right_aliases.values())


def may_hold_hot_key(side: DataFrame) -> bool:
    """Return whether a join side's estimated size exceeds Spark's skewed partition threshold."""
    skew_threshold = get_conf_bytes(side.sparkSession, _SKEW_THRESHOLD_CONF)
    return (
        side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > skew_threshold
    )


def find_skewed_keys(side: DataFrame, keys: Sequence[str]) -> Snapshot:
    """Find the keys with too much data for one task, and the number of ``_salts`` each needs.

    Key sizes are estimated from a hash-based row sample, so very little data is shuffled. An
    inaccurate estimate only affects load balancing. Every returned key exists in ``side``.
    """
    spark = side.sparkSession
    target_partition_bytes = get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_CONF)
    skew_threshold = max(
        target_partition_bytes, get_conf_bytes(spark, _SKEW_THRESHOLD_CONF)
    )
    max_salts = _MAX_SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    stride = max(1, skew_threshold // _SAMPLED_BYTES)
    sample = side.where(xxhash64(lit("sample"), *side.columns) % stride == 0)
    key_sizes = sample.groupBy(*keys).agg(
        expr(f"sum({row_size_sql(side)}) * {stride} AS _bytes")
    )
    num_salts = expr(
        f"least(ceil(_bytes / {target_partition_bytes}), {max_salts}) AS _salts"
    )
    return snapshot(
        key_sizes.where(col("_bytes") > skew_threshold).select(*keys, num_salts)
    )


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
) -> DataFrame:
    """Run a left outer :func:`equi_join` that handles skew on either side.

    Spark cannot split the right side of an outer join, so a large right side is checked for skewed
    keys first, and only those are salted. The left side is referenced once, which keeps the plan of
    chained joins linear in size. Only skewed keys combined with a ``condition`` need a second pass.
    """
    skewed_keys = find_skewed_keys(right, keys) if may_hold_hot_key(right) else None
    if skewed_keys is None or not skewed_keys.rows:
        return equi_join(left, right, keys, "left", condition)
    if condition is not None:
        left = materialize_if_complex(left)
    joined = _salted_left_join(left, right, keys, skewed_keys, condition, "left")
    # Drop unmatched salted copies, since the row may still match under another salt. Without a
    # condition, at least one salt always matches.
    resolved = joined.where("_salts IS NULL OR _matched").drop(
        "_salts", "_salt", "_matched"
    )
    if condition is None:
        return resolved
    skewed_rows = _salted_left_join(left, right, keys, skewed_keys, condition, "inner")
    match_counts = skewed_rows.groupBy(*left.columns).agg(
        expr("count(_matched) AS _partners"), expr("count_if(_salt = 0) AS _copies")
    )
    unmatched = match_counts.where("_partners = 0").selectExpr(
        "*", "explode(sequence(1, _copies)) AS _n"
    )
    return resolved.unionByName(
        unmatched.select(*left.columns), allowMissingColumns=True
    )


def _salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: Snapshot,
    condition: Column | None,
    skew_join_type: str,
) -> DataFrame:
    """Left join after salting each skewed key's right rows and replicating its left rows."""
    left, right = (
        equi_join(side, skewed_keys.join_side(), keys, skew_join_type)
        for side in (left, right)
    )
    salt_count = expr("coalesce(_salts, 1)")
    replicated_left = left.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    helper_columns = {
        "_salt": pmod(xxhash64(*right.columns), salt_count),
        "_matched": lit(True),
    }
    salted_right = right.withColumns(helper_columns).drop("_salts")
    return equi_join(replicated_left, salted_right, [*keys, "_salt"], "left", condition)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides.

    AQE detects skew by input size, so it misses a key whose few thousand rows produce millions of
    pairs. This join counts the pairs per key first. The left rows of a skewed key are distributed
    across enough salts, and its right rows are replicated to each salt.
    """
    left_counts, right_counts = (
        side.groupBy(*keys).agg(expr(f"count(*) AS {name}"))
        for side, name in ((left, "_lefts"), (right, "_rights"))
    )
    num_salts = expr(
        f"least(_lefts, ceil(_lefts / {PAIRS_PER_SALT} * _rights)) AS _salts"
    )
    key_counts = equi_join(left_counts, right_counts, keys)
    skewed_keys = snapshot(key_counts.select(*keys, num_salts).where("_salts > 1"))
    if skewed_keys.rows == 0:
        return equi_join(left, right, keys)

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        salted = equi_join(side, skewed_keys.join_side(), keys, "left").withColumn(
            "_salt", salt
        )
        return with_routing_hash(salted.drop("_salts"), [*keys, "_salt"])

    salt_count = expr("coalesce(_salts, 1)")
    salted_left = with_salt(left, pmod(xxhash64(*left.columns), salt_count))
    replicated_right = with_salt(right, explode(sequence(lit(0), salt_count - 1)))
    # An explicit partition count stops AQE from coalescing the small inputs back into one task.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [ROUTING_HASH_COLUMN, *keys, "_salt"]
    joined = salted_left.repartition(num_partitions, *join_keys).join(
        replicated_right.hint("shuffle_merge"), join_keys
    )
    return joined.select(
        *left.columns, *(name for name in right.columns if name not in keys)
    )
