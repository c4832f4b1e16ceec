"""Builders for small test corpora, and reference implementations of tokenization and shingling."""

import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.results import normalize_and_sort_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "word",
    "bits",
    "digest",
    "row",
    "count",
    "size",
    "score",
    "member",
    "kept",
    "lines",
    "payload",
    "turns",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, column_types, rows):
    """Build a DataFrame of up to three partitions from tuples, with extra columns to test for name collisions."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(extra_columns | columns)).coalesce(3)


def documents(spark, rows):
    return table(spark, {"doc_id": pa.int64(), "text": pa.string()}, list(rows))


def read_parquet_rows(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def query_documents(data_dir, query, **tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        for name, rows in tables.items():
            connection.register(name, rows)
        return normalize_and_sort_rows(connection.sql(query).fetchall())


def tokenize(text):
    return re.findall(
        "[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def shingle_set(text, shingle_size):
    words = tokenize(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def are_similar(left, right, threshold_percent):
    return bool(left) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def random_words(rng, length, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng, words, num_edits, vocabulary=5000):
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = random_words(
            rng, num_added, vocabulary
        )
    return words
