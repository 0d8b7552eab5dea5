import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import collect_by_id, documents, generate_unique_words
from tests.support import row_multiset, read_table_rows, read_output_rows
from tripleloom.llm import jobs


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    # Synthetic data: 'zork' is a placeholder for a toxic word.
    passage = generate_unique_words("passage", 60)
    item = generate_unique_words("item", 20)
    texts = {doc_id: generate_unique_words(doc_id, 100) for doc_id in range(200)}
    toxic_ids = set(range(100, 200, 3))
    for doc_id in toxic_ids:
        texts[doc_id][random.Random(doc_id).randrange(100)] = "zork"
    texts[0] = ["zork", *texts[1]]
    texts[3], texts[4] = texts[2], texts[2][:-3]
    texts[5], texts[6] = texts[5] + passage, texts[6][:50] + passage + texts[6][50:]
    texts[7] = texts[7] + item[5:15]
    texts = {doc_id: " ".join(words) for doc_id, words in texts.items()} | {
        200: None,
        201: "",
    }
    tables = {
        "documents": [
            {"doc_id": key, "text": t, "n_chars": len(t or "")}
            for key, t in texts.items()
        ],
        "labels": [
            {"doc_id": key, "toxic": int(key in toxic_ids)} for key in range(100, 200)
        ],
        "benchmark": [{"item_id": 0, "text": " ".join(item)}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    result = collect_by_id(
        corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path / "out"))
    )

    dropped_by_stage = [toxic_ids | {0}, {3, 4}, set(), {7}]
    for (stage, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        texts = {key: text for key, text in texts.items() if key not in dropped_ids}
        if stage == "substring_dedup":
            texts[6] = " ".join(generate_unique_words(6, 100))
        rows = read_output_rows(tmp_path / "out" / stage)
        assert {row["doc_id"]: row["text"] for row in rows} == texts
        assert all(row["n_chars"] == len(row["text"] or "") for row in rows)
    encode = brute_force.tiktoken_encoding(jobs.MULTILINGUAL_RANKS_FILE).encode_ordinary
    encoded = {key: encode(text or "") for key, text in texts.items()}
    assert result == {
        key: {"ids": ids, "n_tokens": len(ids), "round_trips": True}
        for key, ids in encoded.items()
    }


def test_stages_preserve_schema_of_dirty_and_empty_tables(spark, corpus_dir, tmp_path):
    result = collect_by_id(
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    )
    input_dtypes = jobs.documents(spark, corpus_dir).dtypes
    for stage, _ in corpus_pipeline.STAGES[:-1]:
        assert spark.read.parquet(f"{tmp_path}/{stage}/v*").dtypes == input_dtypes
    assert len(result) >= len(read_table_rows(corpus_dir, "documents")) * 0.6
    assert all(row["round_trips"] for row in result.values())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_duplicate_rows_null_ids_and_long_text(
    spark, tmp_path, name, stage
):
    # Synthetic data: 'zork' is a placeholder for a toxic word.
    train_docs = [
        [*generate_unique_words(i, 50), *["zork"] * (i % 2)] for i in range(60)
    ]
    item = generate_unique_words("item", 20)
    long_doc = generate_unique_words("long", 400_000)
    short_doc = generate_unique_words("plain", 80)
    tables = {
        "documents": [
            {"doc_id": key, "text": " ".join(words)}
            for key, words in enumerate(train_docs)
        ],
        "labels": [{"doc_id": key, "toxic": key % 2} for key in range(len(train_docs))],
        "benchmark": [{"item_id": 0, "text": " ".join(item)}],
    }
    for table, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{table}.parquet")
    retained_rows = [
        (1, short_doc),
        (1, short_doc),
        (None, short_doc),
        (None, short_doc),
        (2, long_doc),
        (3, None),
        (4, ""),
    ]
    dropped_by_stage = {
        "toxicity": [
            (5, [*long_doc, "zork"]),
            (None, "zork"),
            (6, "zork"),
            (6, "zork"),
        ],
        "near_dedup": [(5, long_doc[9:]), (6, short_doc), (6, short_doc)],
        "substring_dedup": [(5, long_doc[-50:]), (6, short_doc), (6, short_doc)],
        "decontamination": [(5, long_doc + item), (None, item), (6, item), (6, item)],
    }
    result = stage(
        spark,
        documents(spark, retained_rows + dropped_by_stage.get(name, [])),
        str(tmp_path),
    )
    if name in dropped_by_stage:
        assert row_multiset(result) == row_multiset(
            documents(spark, retained_rows[name == "near_dedup" :])
        )
    else:
        assert row_multiset(result.select("doc_id", "round_trips")) == row_multiset(
            (key, True) for key, _ in retained_rows
        )


def test_stage_leaves_session_config_unchanged(spark, configure):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({conf_key: "1"})
    spark.conf.unset(conf_key)
    original_conf = spark.conf.getAll
    corpus_pipeline.cut_repeated_passages(spark, documents(spark, ["a"]), "")
    assert spark.conf.getAll == original_conf
