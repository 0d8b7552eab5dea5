"""Pre-training corpus pipeline that turns raw documents into token ids.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input schema. Null text
is treated as empty, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripleloom.llm import jobs
from tripleloom.llm.batches import small_batches
from tripleloom.llm.byte_bpe import ByteBpe
from tripleloom.llm.decontamination import drop_contaminated
from tripleloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tripleloom.llm.repeated_passages import remove_repeats
from tripleloom.llm.toxicity import drop_toxic
from tripleloom.session import build_session
from tripleloom.sinks.results import write_table
from tripleloom.sources.tables import read_table
from tripleloom.sources.vocabularies import resolve_vocabulary_path
from tripleloom.storage.outputs import Outputs


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table.

    Each row is scored on its text alone, so null ids and duplicate rows do not affect the result.
    """
    with small_batches(spark):
        return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster.

    Rows with a null id or no words are not clustered and are retained. Rows with the same retained
    id and the same text are deduplicated to one row.
    """
    with small_batches(spark):
        return drop_near_duplicates(
            docs, SimilarityConfig(threshold=0.8, shingle_words=5)
        )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document.

    Documents emptied by the removal are dropped. Shorter repeats are mostly common phrases, and
    removing them would only fragment good text. Rows that share an id are not deduplicated against
    each other, and rows with a null id pass through unchanged.
    """
    with small_batches(spark):
        return remove_repeats(docs, min_words=50, block_words=128)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Each row is checked on its text alone, so null ids and duplicate rows do not affect the result.
    """
    with small_batches(spark):
        return drop_contaminated(
            docs, read_table(spark, sf_dir, "benchmark"), min_words=10
        )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true when the token ids decode to the original text. Each input row produces
    one output row, regardless of its id.
    """
    tokenizer = ByteBpe(resolve_vocabulary_path(jobs.MULTILINGUAL_RANKS_FILE))
    return docs.select(
        "doc_id", "text", tokenizer.round_trip("text").alias("coded")
    ).selectExpr(
        "doc_id",
        "coded.ids",
        "CAST(size(coded.ids) AS long) AS n_tokens",
        "coded.decoded = CAST(coalesce(text, '') AS binary) AS round_trips",
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written as Parquet under the stage name and read back as the next stage's input.
    Outputs go to ``out_dir``, which defaults to the session's shared directory.
    """
    outputs = Outputs(spark, out_dir)
    docs = jobs.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), outputs.folder(name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="where each stage's result goes")
    args = parser.parse_args(argv)
    spark = build_session()
    run_pipeline(spark, args.data_dir, args.out_dir)
    outputs = Outputs(spark, args.out_dir)
    print("documents", read_table(spark, args.data_dir, "documents").count())
    for name, _ in STAGES:
        print(name, spark.read.parquet(*outputs.folder(name).current_paths()).count())


if __name__ == "__main__":
    main()
