"""Helpers for building small test corpora with edge-case rows."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "id size content digest count key start group row copies band at label lot tokens twin body "
    "score kept shingles license component feature place"
).split()


def prose(seed, words, syllables="ba ne ri so tu la me di ko pa") -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


def table(rows, schema=DOCUMENTS) -> pa.Table:
    """Build an Arrow table from tuples of values for the schema's leading columns."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema=DOCUMENTS):
    """Build a multi-partition DataFrame with a dummy column for each of ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(table(rows, schema))
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def write_corpus(folder, documents=(), labels=(), pages=()) -> str:
    pq.write_table(table(documents), Path(folder, "documents.parquet"))
    pq.write_table(table(labels, LABELS), Path(folder, "labels.parquet"))
    pq.write_table(table(pages, PAGES), Path(folder, "pages.parquet"))
    return str(folder)


def read_rows(corpus_dir, table_name) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(corpus_dir, query) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        return connection.sql(query).to_arrow_table()
