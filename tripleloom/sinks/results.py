"""Format and write query results as JSON Lines, text or Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, md5, regexp_replace, struct, to_json

from tripleloom.functions import strings
from tripleloom.operators.solutions import texts
from tripleloom.storage.scratch import snapshot
from tripleloom.storage.versions import VersionedFolder

_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}
_LINE_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}


def with_json(solutions_df: DataFrame) -> DataFrame:
    """Convert solutions to text and add a ``json`` column holding each row's bound variables."""
    return texts(solutions_df).withColumn(
        "json", to_json(struct("*"), _IGNORE_NULLS_OPTIONS)
    )


def to_text_lines(solutions_df: DataFrame, separator: str = "\t") -> DataFrame:
    """Format each solution as a delimited ``line``.

    Backslashes, tabs and line breaks are escaped. Unbound variables become empty strings.
    """
    return texts(solutions_df).select(
        format_text_line(solutions_df.columns, separator).alias("line")
    )


def format_text_line(columns: Sequence[str], separator: str = "\t") -> Column:
    escaped_columns = (
        strings.substitute(
            expr(f"coalesce(CAST(`{name}` AS string), '')"), _LINE_ESCAPES
        )
        for name in columns
    )
    return concat_ws(separator, *escaped_columns)


def write_json(df: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Write one JSON object per row, omitting null fields, and read the output back."""
    folder.replace(df.write.format("json").options(**_IGNORE_NULLS_OPTIONS))
    return folder.read(df.schema, "json")


def write_lines(lines_df: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Write a single-column DataFrame as UTF-8 text and read the output back.

    If the DataFrame is sorted, reading the part files in name order preserves that order.
    """
    folder.replace(lines_df.write.format("text"))
    return folder.read(lines_df.schema, "text")


def write_documents(
    lines_df: DataFrame,
    key_column: str,
    sort_columns: Sequence[str],
    folder: VersionedFolder,
) -> None:
    """Write the ``line`` column as text, with one partition folder per value of ``key_column``.

    A long document spans several part files, which must be read in name order.
    """
    slug = regexp_replace(key_column, "[^A-Za-z0-9]+", "-").substr(1, 100)
    documents_df = lines_df.withColumn(
        "document", concat_ws("-", slug, md5(key_column))
    )
    sorted_df = documents_df.orderBy("document", *sort_columns).select(
        "document", "line"
    )
    folder.replace(sorted_df.write.format("text").partitionBy("document"))


def write_table(df: DataFrame, folder: VersionedFolder) -> DataFrame:
    """Write the DataFrame as Parquet and read the output back."""
    folder.replace(df.write.format("parquet"))
    return folder.read(df.schema)


def append_missing_rows(df: DataFrame, folder: VersionedFolder) -> None:
    """Append the distinct rows not already in a Parquet table, so that reruns are idempotent."""
    if not folder.current_paths():
        folder.append(df.distinct().write.format("parquet"))
    elif (missing := snapshot(df.subtract(folder.read(df.schema)))).rows:
        folder.append(missing.frame.write.format("parquet"))
        folder.combine_additions(df.schema)
