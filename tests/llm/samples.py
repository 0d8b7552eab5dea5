"""Synthetic test data and helpers."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tripleloom.frames import create_local_df

TABLES = ("documents", "pages", "embeddings", "labels", "benchmark", "conversations")
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words n_tokens score rank host path rule verdict spans ids kept document bucket block shard "
    "label_ toxic_ digest start coded cut _key _blocks _cut _route reference_id id held_out"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "ONE",
    "<|endoftext|> é 漢字 😀\x00\x1c",
    "la " * 3000,
]


def generate_unique_words(seed, n_words: int) -> list[str]:
    """Generate random words such that different seeds effectively never share a word sequence."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n_words)]


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) pairs, or from texts with their index as id."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    pairs = [
        (key, " ".join(text) if isinstance(text, list) else text) for key, text in pairs
    ]
    return create_local_df(spark, pairs, "doc_id long, text string")


def with_clashes(frame):
    return frame.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_by_id(frame, key: str = "doc_id") -> dict:
    return {row.pop(key): row for row in frame.toArrow().to_pylist()}


def write_dirty_tables(sample_dir: str, folder: Path) -> str:
    tables = {name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in TABLES}
    vector = tables["embeddings"]["embedding"][0].as_py()
    item = tables["benchmark"]["text"][0].as_py()
    vectors = [vector, vector, None, [None, *vector[1:]], [float("nan"), *vector[1:]]]
    urls = [
        None,
        "",
        "org/",
        "ftp://EXAMPLE.org/en/1?x",
        "http://example.org",
        "x://com/de/#://",
    ]
    extra_rows = {
        "documents": [
            {"text": text}
            for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, item.swapcase()]
        ],
        "pages": [
            {"url": url, "html": html} for url, html in zip(urls, EDGE_CASE_TEXTS)
        ],
        "embeddings": [
            {"embedding": vec} for vec in [*vectors, [float("-inf"), *vector[1:]]]
        ],
        "labels": [{"toxic": toxic} for toxic in (1, 0, None)],
        "benchmark": [{"text": text} for text in (None, "", "?!", "La la", item)],
    }
    for name, table in tables.items():
        id_column = table.column_names[0]
        rows = [
            {id_column: -50 * i} | row
            for i, row in enumerate(extra_rows.get(name, []), 1)
        ]
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(column, pa.array([column] * len(table)))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_empty_tables(sample_dir: str, folder: Path) -> str:
    for name in TABLES:
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, folder / f"{name}.parquet")
    return str(folder)
