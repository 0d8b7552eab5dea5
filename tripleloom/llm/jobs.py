"""Jobs that apply each operator to a full table in a data directory.

The jobs return compact digests so that two runs or implementations can be compared row by row.
Call the operators directly to get the texts, spans, ids and files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    explode,
    expr,
    get,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    xxhash64,
    zip_with,
)

from tripleloom.llm.byte_bpe import ByteBpe
from tripleloom.llm.chat_layouts import convert_records
from tripleloom.llm.chat_template import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from tripleloom.llm.corpus import semi_join_keys, anti_join_keys
from tripleloom.llm.decontamination import find_contamination
from tripleloom.llm.kd_search import find_nearest_neighbours
from tripleloom.llm.main_text import extract_main_text
from tripleloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tripleloom.llm.periodic_runs import RepetitionConfig, collapse_runs
from tripleloom.llm.repeated_passages import find_repeats
from tripleloom.llm.token_counts import with_token_counts
from tripleloom.llm.token_store import TokenStore
from tripleloom.llm.toxicity import ToxicityModel, fit_toxicity
from tripleloom.llm.url_rules import ALLOW, BLOCK, judge_urls
from tripleloom.llm.whitening import (
    WhiteningModel,
    fit_whitening,
    is_valid_vector,
    infer_dimensions,
)
from tripleloom.sources.tables import read_table
from tripleloom.sources.vocabularies import resolve_vocabulary_path
from tripleloom.storage.outputs import Outputs
from tripleloom.storage.scratch import checkpoint_to_scratch, snapshot
from tripleloom.workers import Rows, map_rows

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
STORE_TOKENIZER_FILE = "byte_bpe_50k.json"

# Default crawl policy, as (host, path, verdict) rules.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    return extract_main_text(pages.select("page_id", "url", "html"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    codec = ByteBpe(resolve_vocabulary_path(MULTILINGUAL_RANKS_FILE, tokenizer_dir))
    round_trip_df = documents(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return round_trip_df.selectExpr(
        "doc_id",
        "CAST(size(coded.ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(coded.ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Sequence[str]] = URL_RULES
) -> DataFrame:
    """Allow or block each page URL by the longest matching rule. Unmatched URLs are allowed."""
    rules_array = array(*(array(*map(lit, rule)) for rule in rules)).cast(
        "array<array<string>>"
    )
    exploded_df = spark.range(1, numPartitions=1).select(
        explode(rules_array).alias("rule")
    )
    rules_df = exploded_df.selectExpr(
        "rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict"
    )
    return judge_urls(read_table(spark, data_dir, "pages"), rules_df).drop("url")


def benchmark_overlap(
    spark: SparkSession, data_dir: str, min_words: int = 10
) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        documents(spark, data_dir), benchmark, min_words
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS long) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicates(documents(spark, data_dir), SimilarityConfig(threshold))


def repeated_words(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining words."""
    return find_repeats(documents(spark, data_dir), min_words).select(
        "doc_id", "n_words", "n_removed", _digest_words("text").alias("kept_sha256")
    )


def _digest_words(text: str) -> Column:
    """Return the SHA-256 digest of a text column after normalising its whitespace."""
    whitespace_pattern = r"[\x09-\x0D][\x20\x09-\x0D]*+| [\x20\x09-\x0D]++"
    return sha2(trim(regexp_replace(text, whitespace_pattern, " ")), 256)


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = STORE_TOKENIZER_FILE,
    tokenizer_dir: str = "",
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those over the context limit."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return with_token_counts(
        docs, resolve_vocabulary_path(tokenizer, tokenizer_dir), limit
    ).drop("text")


def collapsed_documents(
    spark: SparkSession, data_dir: str, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Return each document's periodic runs and its text with every run collapsed to one period."""
    return collapse_runs(
        documents(spark, data_dir), RepetitionConfig(min_words, min_repeats)
    )


def compute_run_digests(
    docs: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return each document's most repeated run, with digests of all runs and the collapsed text.

    Ties on the exponent go to the first run. The four run columns are null if there are no runs.
    """
    most_repeated_expr = """aggregate(runs, get(runs, 0), (best, run) ->
        if(run.length * best.period > best.length * run.period, run, best))"""
    run_lines_expr = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    collapsed_df = collapse_runs(docs.select("doc_id", "text"), repetition)
    return collapsed_df.withColumn("best", expr(most_repeated_expr)).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period AS exponent_milli"),
        expr(f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256"),
        _digest_words("text").alias("collapsed_sha256"),
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str = "",
) -> DataFrame:
    """Write all documents to token files and list their contents, with a checksum per document.

    Rerunning with the same output directory writes a new version.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = Outputs(spark, out_dir).folder("tokens")
    store = TokenStore.publish(
        folder, docs, resolve_vocabulary_path(STORE_TOKENIZER_FILE, tokenizer_dir)
    )
    return store.read(packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def compute_chat_digests(
    records: DataFrame, continue_after: int = 128 * 1024
) -> DataFrame:
    """Format the convertible chat records, parse them back and compute digests per conversation.

    A conversation is normally hashed in the task that formats it. Only those whose records exceed
    ``continue_after`` characters may be split across rows, which need one more shuffle to
    co-locate them.
    """
    key = xxhash64("conv_id")
    sizes_df = records.groupBy(key.alias("key")).agg(
        F.sum(length("record")).alias("chars")
    )
    oversized_keys = snapshot(
        sizes_df.where(col("chars") > continue_after).select("key")
    )
    digests_df = _round_trip_chats(
        anti_join_keys(records, key, oversized_keys), None
    ).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        "sha2(array_join(turns, ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(chars) AS formatted_chars",
    )
    if not oversized_keys.rows:
        return digests_df
    parts_df = _round_trip_chats(
        semi_join_keys(records, key, oversized_keys), continue_after
    )
    sorted_parts_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return digests_df.union(
        map_rows(sorted_parts_df, _digest_conversations, digests_df.schema)
    )


def _round_trip_chats(records: DataFrame, continue_after: int | None) -> DataFrame:
    """Format the records, then extract the turns and the text under the loss mask from each row."""
    formatted_df = format_conversations(
        convert_records(records).turns, continue_after=continue_after
    )
    text = col("formatted")
    turns = transform(
        parse_turns(text), lambda t: concat_ws("\n", t.role, t.text, lit(""))
    )
    return formatted_df.select(
        "conv_id",
        "part",
        turns.alias("turns"),
        array_join(extract_loss_texts(text, col("loss_spans")), "").alias("loss"),
        length(text).alias("chars"),
    )


def _digest_conversations(parts: Rows) -> Rows:
    """Hash each conversation incrementally. Its parts must arrive in order within one task."""
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in conv_parts:
            turns_hash.update("".join(part["turns"]).encode())
            loss_hash.update(part["loss"].encode())
            row["n_turns"] += len(part["turns"])
            row["loss_chars"] += len(part["loss"])
            row["formatted_chars"] += part["chars"]
        yield row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def top_inner_products(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top-k fixed-point inner products for ids that are multiples of ``query_every``."""
    # Non-finite components become null, which excludes their vectors from the search.
    fixed_point_expr = f"transform(embedding, x -> if(x - x = 0, floor({int(scale)} * double(x)), NULL))"
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.selectExpr("vec_id", f"{fixed_point_expr} AS embedding")
    return find_nearest_neighbours(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = 16,
    out_dir: str | None = None,
    fitted_in: str = "",
) -> DataFrame:
    """Add the leading whitened components to each embedding.

    The fitted model is saved to ``out_dir``. Pass that directory as ``fitted_in`` to reuse the
    model and its components, which projects queries or new embeddings into the same space.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    if fitted_in:
        model = WhiteningModel.load(Outputs(spark, fitted_in).folder("whitening"))
    else:
        model = fit_whitening(vectors, components)
        model.save(Outputs(spark, out_dir).folder("whitening"))
    return vectors.withColumn("whitened", model.transform("embedding"))


def build_whitening_report(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Whiten integer vectors and return one row per vector and component.

    The model is fitted on the ``n`` distinct vectors. Invalid vectors are dropped. ``deviation`` is
    the exact squared distance from the mean times ``n`` squared, or null if it overflows a long.
    """
    dimensions = infer_dimensions(vectors)
    valid_df = vectors.where(is_valid_vector("embedding", dimensions)).select(
        "vec_id", "embedding"
    )
    distinct_df = checkpoint_to_scratch(valid_df.select("embedding").distinct())
    model = fit_whitening(distinct_df, components, dimensions)

    by_dimension = distinct_df.select(posexplode("embedding")).groupBy("pos")
    sums = [total for _, total in sorted(by_dimension.agg(try_sum("col")).collect())]
    n = lit(model.count).cast("long")
    offsets = zip_with(
        "embedding",
        lit(sums).cast("array<long>"),
        lambda value, total: try_subtract(try_multiply(n, value), total),
    )
    deviation = aggregate(
        offsets, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    whitened_df = valid_df.select(
        "vec_id",
        deviation.alias("deviation"),
        model.transform("embedding").alias("components"),
    )
    explained = lit(model.explained.tolist()).cast("array<double>")
    return whitened_df.select("vec_id", "deviation", posexplode("components")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(explained, col("pos")).alias("explained"),
        lit(model.identity_error(distinct_df)).alias("identity_error"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier on the labels table, holding out 20% for evaluation."""
    labels = read_table(spark, data_dir, "labels").where(~_is_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    score = train_toxicity_model(spark, data_dir).score("text")
    scored_df = documents(spark, data_dir).select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
