"""Queries that run the corpus operators on the tables in a data directory with production settings.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html), each stored as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.llm.corpus import assign_fold, select_texts
from shoptrail.llm.decontamination import flag_contamination
from shoptrail.llm.exact_dedup import find_exact_duplicates
from shoptrail.llm.jaccard_join import group_near_duplicates
from shoptrail.llm.licences import scan_licences
from shoptrail.llm.line_dedup import drop_duplicate_lines
from shoptrail.llm.quality import MIN_SCORE, QualityModel, fit_quality_model
from shoptrail.llm.sentence_pieces import tokenize
from shoptrail.llm.suffix_tree import fit_suffix_tree, score_texts
from shoptrail.llm.warc import (
    pages_to_captures,
    read_archives,
    resolve_revisits,
    write_archives,
)
from shoptrail.sources.datasets import dataset_path
from shoptrail.workspace import create_work_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables, including any extra columns."""
    return spark.read.parquet(dataset_path(data_dir, name))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least 0.8 with an earlier line in the corpus."""
    return drop_duplicate_lines(read_table(spark, data_dir, "documents"))


def exact_copy_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one with the largest id among those with identical text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on the labels in ``data_dir``, excluding the 20% holdout set."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").where(~_is_holdout())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    score = train_quality_model(docs, data_dir).score(col("text"))
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    return tokenize(read_table(spark, data_dir, "documents"), verify=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read them back and list the records."""
    archive_dir = create_work_folder(spark, "archives")
    write_archives(pages_to_captures(read_table(spark, data_dir, "pages")), archive_dir)
    resolved = resolve_revisits(read_archives(spark, archive_dir))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking pairs with 4-word shingle Jaccard similarity >= 0.85."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), width=4, similarity=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words changed, and identify the item."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree model trained on six of seven folds."""
    docs = select_texts(read_table(spark, data_dir, "documents"))
    held_out = assign_fold(7) == 2
    tree = fit_suffix_tree(docs.where(~held_out))
    return score_texts(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _is_holdout() -> Column:
    return assign_fold(5) == 0
