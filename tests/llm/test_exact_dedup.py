"""Tests for single-batch and incremental exact deduplication with the digest index."""

from hashlib import sha256

import pytest

from shoptrail.definitions import get_sql_definition
from shoptrail.errors import FolderInUseError
from shoptrail.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from shoptrail.llm.queries import exact_copy_verdicts
from shoptrail.operators import skew
from tests.llm.support import documents, query_documents
from tests.support.results import get_executed_plan, rows

LONG_TEXT = "long " * 500_000
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (4, "A"),
    (5, "a "),
    (6, LONG_TEXT),
    (6, LONG_TEXT),
    (None, "a"),
    (None, "b"),
    (1, "c"),
]


def test_query_matches_sql_definition(spark, corpus):
    assert rows(exact_copy_verdicts(spark, corpus)) == query_documents(
        corpus, get_sql_definition("exact_copy_verdicts")
    )


@pytest.mark.usefixtures("many_tasks")
def test_handles_edge_cases(spark):
    actual = rows(find_exact_duplicates(documents(spark, EDGE_CASE_DOCUMENTS)))
    assert [row[:4] for row in actual] == [
        *[
            (1, 1, 1, True),
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 3, 2, True),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
        *[(6, 6, 2, True), (6, 6, 2, True), (None, 3, 2, False), (None, None, 1, True)],
    ]
    assert actual[1][4] == sha256(b"").hexdigest()


def test_keeps_one_row_per_text_when_bitmap_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(skew, "BITMAP_BITS", 2)
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == [
        (1, "c"),
        (2, ""),
        *EDGE_CASE_DOCUMENTS[2:6],
        (None, "b"),
    ]


def test_index_persists_across_runs_and_is_not_shuffled(spark, tmp_path):
    def add_batch(texts, **options):
        index = DigestIndex(spark, f"{tmp_path}/it's an index", **options)
        return rows(
            index.add(documents(spark, texts)).select("doc_id", "keep_id", "kept")
        )

    assert add_batch([(1, "old"), (2, "old")], buckets=3) == [
        (1, 2, False),
        (2, 2, True),
    ]
    second_batch = [(8, "new"), (9, "old")]
    assert (
        add_batch(second_batch)
        == add_batch(second_batch)
        == [(8, 8, True), (9, 2, False)]
    )
    index = DigestIndex(spark, f"{tmp_path}/it's an index")
    with index.table() as (table_name, num_buckets):
        assert (spark.table(table_name).count(), num_buckets) == (2, 3)
        plan = get_executed_plan(
            index.unseen(
                spark.range(9).selectExpr("binary(string(id)) AS digest"), table_name
            )
        )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_index_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FolderInUseError), DigestIndex(spark, str(tmp_path)).table():
        pass
