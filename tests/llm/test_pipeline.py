"""End-to-end pipeline tests, including every query on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.workspace import materialize
from tests.llm.support import documents, read_parquet_rows
from tests.support.results import rows


def test_each_stage_drops_expected_injected_rows(spark, corpus):
    texts = dict(read_parquet_rows(corpus, "documents", "doc_id", "text"))
    labels = dict(read_parquet_rows(corpus, "labels", "doc_id", "quality"))
    high_quality_texts = sorted(
        {
            text
            for doc_id, text in texts.items()
            if labels.get(doc_id) and 2000 < len(text) < 5000
        }
    )
    # Reversing the word order preserves text statistics without duplicating an existing document.
    clean_text, exact_dup_text, near_dup_text, leak_text, null_id_text = (
        " ".join(text.split(" ")[::-1]) for text in high_quality_texts[::9][:5]
    )
    [benchmark_text], *_ = read_parquet_rows(corpus, "benchmark", "text")
    injected_rows = [
        (-1, None),
        (-2, ""),
        (-3, exact_dup_text),
        (-4, exact_dup_text),
        (-5, f"{near_dup_text} Ending."),
        (-6, near_dup_text),
    ]
    injected_rows += [
        (-7, f"{leak_text}\n{benchmark_text}"),
        (-8, clean_text),
        (-8, clean_text),
        (None, null_id_text),
    ]
    injected_rows.append((-9, clean_text.replace(" ", "$$$ ")))
    docs_df = documents(spark, [*texts.items(), *injected_rows])
    input_columns = docs_df.columns
    remaining_ids_per_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, corpus), "stage")
        remaining_ids_per_stage.append(
            [
                doc_id
                for (doc_id,) in rows(docs_df.select("doc_id"))
                if doc_id not in texts
            ]
        )
    assert remaining_ids_per_stage == [
        [-8, -8, -7, -6, -5, -4, -3, None],
        [-8, -7, -6, -5, -3, None],
        [-8, -7, -6, -3, None],
        [-8, -6, -3, None],
        [-8, -6, -3, None],
    ]
    assert docs_df.where("n_tokens > 0").count() > 0.7 * len(texts)


def test_queries_return_no_rows_for_empty_tables(spark, corpus, tmp_path):
    for table_name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.read_schema(f"{corpus}/{table_name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([], schema), tmp_path / f"{table_name}.parquet"
        )
    jobs = [
        corpus_pipeline.run,
        queries.document_licences,
        queries.documents_without_repeated_lines,
        queries.exact_copy_verdicts,
        queries.quality_scores,
        queries.document_pieces,
        queries.archived_pages,
        queries.near_copy_components,
        queries.benchmark_contamination,
        queries.language_model_scores,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda job: rows(job(spark.newSession(), str(tmp_path))), jobs)
        ) == [[]] * len(jobs)
