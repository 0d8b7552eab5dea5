"""Jobs that count language-model tokens in documents and logged requests.

Tokens are counted before requests are deduplicated, so reports shuffle counts rather than text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripleloom.functions.tokens import token_count
from tripleloom.operators import accounting
from tripleloom.operators.accounting import DEFAULT_MAX_TOKENS
from tripleloom.sinks.results import write_table
from tripleloom.sources.tables import read_table
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import cached


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prompt_requests", spread=True)


def text_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the full text of each document."""
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    return documents_df.select("doc_id", token_count("text").alias("tokens"))


def request_token_budget(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_tokens: int = DEFAULT_MAX_TOKENS,
) -> DataFrame:
    """Split requests by the input token limit and write accepted and rejected tables."""
    budget_df = accounting.with_budget(
        _read_requests(spark, data_dir), max_tokens
    ).distinct()
    outputs = Outputs(spark, out_dir)
    with cached(budget_df) as requests_df:
        over_limit_df = requests_df.where("NOT accepted").withColumn(
            "max_tokens", lit(max_tokens)
        )
        accepted_df = write_table(
            requests_df.where("accepted"), outputs.folder("accepted_requests")
        )
        rejected_df = write_table(over_limit_df, outputs.folder("rejected_requests"))
    result_columns = ("request_id", "input_tokens", "accepted")
    return accepted_df.select(*result_columns).union(
        rejected_df.select(*result_columns)
    )


def request_token_usage(
    spark: SparkSession, data_dir: str, max_tokens: int = DEFAULT_MAX_TOKENS
) -> DataFrame:
    """Return the input, output and total token counts of each request within the limit."""
    usage_df = accounting.with_usage(_read_requests(spark, data_dir), max_tokens).where(
        "accepted"
    )
    return usage_df.select(
        "request_id", "session_id", *accounting.TOKEN_COLUMNS
    ).distinct()


def endpoint_token_usage(
    spark: SparkSession, data_dir: str, max_tokens: int = DEFAULT_MAX_TOKENS
) -> DataFrame:
    """Aggregate request and token counts per endpoint. A null endpoint is the main graph."""
    usage_df = accounting.with_usage(_read_requests(spark, data_dir), max_tokens)
    requests_df = usage_df.select(
        "request_id", "endpoint", *accounting.USAGE_COLUMNS
    ).distinct()
    return accounting.aggregate_usage(requests_df, ["endpoint"])
