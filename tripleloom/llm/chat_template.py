r"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. Every control token begins with
``<|``, which never occurs in a rendered role or text: escaping adds one backslash to any run of
zero or more backslashes between ``<`` and ``|``. This prevents text from injecting a turn, and
removing that backslash restores the original exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    instr,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tripleloom.llm.corpus import semi_join_keys, compute_num_tasks, anti_join_keys
from tripleloom.storage.scratch import checkpoint_to_scratch, snapshot

START, END = "<|im_start|>", "<|im_end|>\n"
SECTION_CHARS = 32 * 1024**2

_TURN_SORT_COLUMNS = ("turn", "step", "role", "text")
# Range-partition on a text prefix only, since Spark holds a sample of the range keys in memory.
_RANGE_KEY_CHARS = 64


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*\|)", "<$1")


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", continue_after: int | None = None
) -> DataFrame:
    """Format canonical turns as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` are the zero-based, end-exclusive code point ranges covering the escaped text of
    ``loss_role``. Turns are ordered by ``turn`` with nulls first, then by ``step``, role and text;
    duplicate rows are kept. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form a single conversation.

    By default each conversation becomes one row with a null ``part``, so it must fit in one task.
    If it might not, set ``continue_after``. Only conversations longer than that many characters are
    then split across tasks and rows: part ``n`` holds the complete turns that start in the ``n``-th
    interval of that length. Nothing is truncated. In this mode the turns are checkpointed first to
    measure conversation sizes.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    cleaned_df = turns_df.select("conv_id", "turn", "step", role, text)
    if continue_after is None:
        return _format_unsplit(cleaned_df, loss_role)
    cleaned_df = checkpoint_to_scratch(cleaned_df)
    join_key = xxhash64("conv_id")
    sizes_df = (
        _render_turns(cleaned_df)
        .groupBy(join_key.alias("key"))
        .agg(F.sum("chars").alias("chars"))
    )
    oversized = snapshot(
        sizes_df.where(col("chars") > continue_after), chars=F.sum("chars")
    )
    if not oversized.rows:
        return _format_unsplit(cleaned_df, loss_role)
    oversized_keys = oversized.part(oversized.frame.select("key"), oversized.rows)
    num_sections = compute_num_tasks(
        turns_df.sparkSession, oversized.metrics["chars"], SECTION_CHARS
    )
    offsets_df = _compute_offsets_by_section(
        semi_join_keys(cleaned_df, join_key, oversized_keys), num_sections
    )
    part = expr(f"coalesce(offset DIV {int(continue_after)}, 0)")
    return _format_unsplit(
        anti_join_keys(cleaned_df, join_key, oversized_keys), loss_role
    ).union(_assemble_conversations(offsets_df, part, loss_role))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""

    def parse_turn(rendered: Column) -> Column:
        line_end = instr(rendered, "\n")
        role = _decode_role(unescape(left(rendered, line_end - 1)))
        text = rendered.substr(line_end + 1, length(rendered) - line_end - len(END))
        return struct(role.alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted, rf"\Q{START}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )


def _encode_role(role: Column) -> Column:
    return replace(replace(role, lit("%"), lit("%25")), lit("\n"), lit("%0A"))


def _decode_role(role: Column) -> Column:
    return replace(replace(role, lit("%0A"), lit("\n")), lit("%25"), lit("%"))


def _render_turns(turns_df: DataFrame) -> DataFrame:
    header = concat(lit(START), escape(_encode_role(col("role"))), lit("\n"))
    rendered_df = turns_df.withColumns({"head": header, "body": escape(col("text"))})
    return rendered_df.withColumn("chars", length("head") + length("body") + len(END))


def _char_offset(partition_cols: list[str], *order_cols: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return F.sum("chars").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "chars"
    )


def _format_unsplit(turns_df: DataFrame, loss_role: str) -> DataFrame:
    rendered_df = _render_turns(turns_df.repartition("conv_id"))
    offsets_df = rendered_df.withColumn(
        "offset", _char_offset(["conv_id"], *_TURN_SORT_COLUMNS)
    )
    return _assemble_conversations(offsets_df, lit(None).cast("long"), loss_role)


def _compute_offsets_by_section(turns_df: DataFrame, num_sections: int) -> DataFrame:
    """Add each turn's ``offset`` in its conversation, range-partitioning to bound task size."""
    range_keys = (
        "conv_id",
        *_TURN_SORT_COLUMNS[:-1],
        substring("text", 1, _RANGE_KEY_CHARS),
    )
    partitioned_df = turns_df.repartitionByRange(num_sections, *range_keys).withColumn(
        "section", spark_partition_id()
    )
    checkpointed_df = checkpoint_to_scratch(partitioned_df)
    section_cols = ["conv_id", "section"]
    section_sizes_df = (
        _render_turns(checkpointed_df)
        .groupBy(section_cols)
        .agg(F.sum("chars").alias("chars"))
    )
    section_offsets_df = section_sizes_df.select(
        struct(section_cols).alias("range"),
        _char_offset(["conv_id"], "section").alias("shift"),
    )
    joined_df = _render_turns(
        checkpointed_df.withColumn("range", struct(section_cols)).join(
            section_offsets_df, "range"
        )
    )
    return joined_df.withColumn(
        "offset", col("shift") + _char_offset(["range"], *_TURN_SORT_COLUMNS)
    )


def _assemble_conversations(
    offsets_df: DataFrame, part: Column, loss_role: str
) -> DataFrame:
    turn = struct("offset", concat("head", "body", lit(END)).alias("text"))
    start = col("offset") + length("head")
    span = struct(start.alias("start"), (start + length("body")).alias("end"))
    grouped = offsets_df.withColumn("part", part).groupBy("conv_id", "part")
    aggregated_df = grouped.agg(
        array_join(sort_array(collect_list(turn))["text"], "").alias("formatted"),
        sort_array(collect_list(when(col("role") == loss_role, span))).alias("spans"),
        F.min("offset").alias("origin"),
    )
    relative_spans_sql = "transform(spans, s -> named_struct('start', s.start - origin, 'end', s.end - origin))"
    return aggregated_df.selectExpr(
        "conv_id", "part", "formatted", f"{relative_spans_sql} AS loss_spans"
    )
