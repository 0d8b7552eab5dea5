"""Test every job on the sample corpus with edge-case rows added, and on empty tables."""

import html
import re
import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.samples import TABLES, collect_by_id
from tests.support import row_multiset, get_physical_plan, read_table_rows
from tripleloom.llm import jobs, sql


@pytest.mark.parametrize("job", [getattr(jobs, name) for name in sql.names()])
def test_job_matches_reference_sql(spark, corpus_dir, job):
    conn = duckdb.connect()
    for name in TABLES:
        conn.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    expected = conn.sql(sql.load_statement(job.__name__))
    result = job(spark, corpus_dir)
    assert result.columns == expected.columns
    assert row_multiset(result) == row_multiset(expected.fetchall())
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(result))


def test_page_texts_extracts_article_blocks(spark, corpus_dir):
    pages = read_table_rows(corpus_dir, "pages")
    result = collect_by_id(jobs.page_texts(spark, corpus_dir), "page_id")
    assert len(result) == len(pages)
    for page in pages:
        article = re.sub(
            "(?s).*<article>|</article>.*", "", page["html"] or "", count=2
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split(r"</?\w+>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert result[page["page_id"]] == {
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }


def test_bpe_round_trip_digests_match_tiktoken(spark, corpus_dir):
    expected = []
    for row in read_table_rows(corpus_dir, "documents"):
        text = row["text"] or ""
        ids = brute_force.tiktoken_encoding(
            jobs.MULTILINGUAL_RANKS_FILE
        ).encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert row_multiset(jobs.bpe_round_trip(spark, corpus_dir)) == row_multiset(
        expected
    )


def test_token_files_match_reference_tokenizer(spark, corpus_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    )
    encoded = [np.array([*brute_force.token_ids(text), 0], "<u4") for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, ids, offset in zip(rows, encoded, offsets)
    ]
    assert row_multiset(jobs.token_files(spark, corpus_dir)) == row_multiset(expected)


def test_toxicity_scores_cover_every_document(spark, corpus_dir):
    result = collect_by_id(jobs.toxicity_scores(spark, corpus_dir))
    assert set(result) == {
        row["doc_id"] for row in read_table_rows(corpus_dir, "documents")
    }
    for doc_id, row in result.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.5)
