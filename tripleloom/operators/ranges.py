"""Join values to the ranges that contain them, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    floor,
    least,
    lit,
    log1p,
    signum,
)

from tripleloom.operators.routing import equi_join

_COMPARISONS = {
    "[)": ("<=", "<"),
    "[]": ("<=", "<="),
    "(]": ("<", "<="),
    "()": ("<", "<"),
}
# log1p of the largest double is just under 710, so the whole scale fits in 52 bits.
_LOG_SCALE_LIMIT = 710.0
_TICKS_PER_UNIT = float(2**40)


def _quantize(value: Column) -> Column:
    """Map a value monotonically to an integer on a log scale, for uniform relative precision."""
    log_magnitude = least(log1p(F.abs(value)), lit(_LOG_SCALE_LIMIT))
    return floor((signum(value) * log_magnitude + _LOG_SCALE_LIMIT) * _TICKS_PER_UNIT)


def range_join(
    points: DataFrame,
    value: Column,
    ranges: DataFrame,
    low: Column,
    high: Column,
    ends: str = "[)",
) -> DataFrame:
    """Join each point to every range that contains its value.

    ``ends`` sets which bounds are inclusive; the default means ``low <= value < high``. All three
    are numeric. Null and NaN never match, and an infinite bound gives a one-sided inequality.
    Ranges may overlap and be of any width, and both sides may be large.

    Values are binned on a hierarchy of grids, each four times as coarse as the previous one. A
    range is exploded into the few cells it overlaps in the grid that suits its width. A point joins
    on its own cell in each grid in use, so it is only compared with nearby ranges.
    """
    if ends not in _COMPARISONS:
        raise ValueError(
            f"A range's ends must be one of {', '.join(_COMPARISONS)}, not {ends!r}"
        )
    ranges = (
        ranges.withColumns({"_low": low.cast("double"), "_high": high.cast("double")})
        .where("_low <= _high AND NOT isnan(_high)")
        .withColumns(
            {"_first": _quantize(col("_low")), "_last": _quantize(col("_high"))}
        )
        .selectExpr("*", "2 * CAST(log(4, _last - _first + 1) AS int) AS _grid")
    )
    binned_ranges = ranges.selectExpr(
        "*",
        "explode(sequence(shiftright(_first, _grid), shiftright(_last, _grid))) AS _cell",
    )
    grids_in_use = ranges.agg(collect_set("_grid")).scalar()
    binned_points = (
        points.withColumn("_value", value.cast("double"))
        .where("_value IS NOT NULL AND NOT isnan(_value)")
        .withColumns({"_tick": _quantize(col("_value")), "_grids": grids_in_use})
        .selectExpr("*", "explode(_grids) AS _grid")
        .selectExpr("*", "shiftright(_tick, _grid) AS _cell")
    )
    is_in_range = expr("_low {} _value AND _value {} _high".format(*_COMPARISONS[ends]))
    output_columns = [
        name for name in points.columns + ranges.columns if not name.startswith("_")
    ]
    return equi_join(
        binned_points, binned_ranges, ["_grid", "_cell"], condition=is_in_range
    ).select(*output_columns)
