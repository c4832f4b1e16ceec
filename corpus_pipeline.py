"""From raw documents to token ids: quality filter, exact and near deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
only filter rows and preserve the input schema. Empty input produces empty output.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoptrail import workspace
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.exact_dedup import drop_exact_duplicates
from shoptrail.llm.jaccard_join import drop_near_duplicates
from shoptrail.llm.quality import drop_low_quality
from shoptrail.llm.queries import train_quality_model, read_table
from shoptrail.llm.sentence_pieces import tokenize
from shoptrail.session import create_session
from shoptrail.sources.files import write_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels in ``sf_dir``. Null and zero-word texts are dropped."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% word 5-gram Jaccard), plus rows with no id or no words."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and SentencePiece ``token_ids`` per row. Null and empty texts have no tokens."""
    return tokenize(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    intermediate = None
    for name, stage in PIPELINE_STAGES:
        intermediate = workspace.write_intermediate(
            stage(spark, docs, sf_dir), name, replaces=intermediate
        )
        docs = intermediate.rows
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the token ids, as Parquet")
    args = parser.parse_args()
    spark = create_session("corpus-pipeline")
    with workspace.scope(spark):
        print(f"Wrote {write_folder(run(spark, args.data), args.output)} documents")


if __name__ == "__main__":
    main()
