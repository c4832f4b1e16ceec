"""Helpers for selecting document text and filtering by id without shuffling the full corpus."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from shoptrail.operators.skew import split_by_bitmap
from shoptrail.workspace import write_intermediate

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )


def select_unicode_texts(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and replace invalid UTF-8 with U+FFFD.

    Use this for character-level operators, since Spark strings may contain invalid UTF-8.
    """
    return select_texts(docs).withColumn("text", make_valid_utf8("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and deduplicate by ``doc_id``, for operators that need a unique key.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is kept.
    """
    keyed_docs = select_texts(docs).where("doc_id IS NOT NULL")
    duplicate_ids = write_intermediate(
        keyed_docs.groupBy("doc_id").count().where("count > 1").select("doc_id"),
        "repeated-ids",
    )
    if not duplicate_ids.size:
        return keyed_docs
    deduplicated = (
        semi_join(keyed_docs, duplicate_ids.rows)
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return anti_join(keyed_docs, duplicate_ids.rows).unionByName(deduplicated)


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def semi_join(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Perform a null-safe left semi-join, shuffling only the rows that pass the :func:`split_by_bitmap` prefilter."""
    (join_key,) = ids.columns
    candidates, _ = split_by_bitmap(df, ids)
    return candidates.join(ids, df[join_key].eqNullSafe(ids[join_key]), "left_semi")


def anti_join(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Perform a null-safe left anti-join, the complement of :func:`semi_join`."""
    (join_key,) = ids.columns
    candidates, unmatched = split_by_bitmap(df, ids)
    return unmatched.union(
        candidates.join(ids, df[join_key].eqNullSafe(ids[join_key]), "left_anti")
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when each query ends instead of waiting for garbage collection.

    Use this for steps that write their output to the shared folder and so never reuse their shuffle files.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
