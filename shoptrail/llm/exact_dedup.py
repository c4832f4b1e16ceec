"""Exact document deduplication backed by a persistent index of text digests."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, sha2, struct, unhex

from shoptrail.errors import FolderInUseError
from shoptrail.llm.corpus import short_lived_shuffles
from shoptrail.operators.skew import estimate_size_bytes, skew_join, split_by_bitmap
from shoptrail.sources.paths import StoragePath
from shoptrail.workspace import materialize, create_work_folder, write_intermediate

_MIN_BUCKETS = 16
_DIGEST_BYTES_PER_BUCKET = 32 << 20


class DigestIndex:
    """Persistent mapping from the SHA-256 of every text seen so far to its canonical document id.

    The index is a Parquet table bucketed and sorted by digest. Only the digests of new data are shuffled, never the
    index itself. Concurrent writers are not supported. ``buckets`` applies only when the index is created, so choose
    it for the expected final size. If omitted, it is derived from the size of the first batch.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self._folder = StoragePath(spark, path)
        self._buckets = buckets

    def add(self, docs: DataFrame) -> DataFrame:
        """Add new texts to the index and return the deduplication result for each row.

        The output columns are ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in ``docs`` with this text),
        ``kept`` and ``text_sha256``. Texts must match exactly, with null treated as empty. A text that is already
        indexed keeps its canonical id. For a new text, the largest id is kept, with null ordered lowest.
        Duplicate rows get the same result, and re-adding a batch is idempotent.
        """
        with short_lived_shuffles(self.spark):
            digests = materialize(
                docs.select(col("doc_id").cast("bigint"), _digest(docs["text"])),
                "digests",
            )
            groups = digests.groupBy("digest").agg(
                F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
            )
            stored_groups = write_intermediate(groups, "texts")
            with self.table(estimate_size_bytes(stored_groups.rows)) as (
                table_name,
                buckets,
            ):
                unseen = self.unseen(
                    stored_groups.rows.select("digest", "keep_id"), table_name
                )
                new_digests = write_intermediate(unseen, "new-texts")
                new_digests.rows.repartition(buckets, "digest").write.insertInto(
                    table_name
                )
                new_digests.discard()
                canonical_ids = stored_groups.rows.drop("keep_id").join(
                    self.spark.table(table_name).hint("merge"), "digest"
                )
                canonical_ids = write_intermediate(
                    canonical_ids, "keepers", replaces=stored_groups
                )
        return skew_join(digests, canonical_ids.rows, ["digest"], "group_size").select(
            "doc_id",
            "keep_id",
            "group_size",
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def unseen(self, digests: DataFrame, table_name: str) -> DataFrame:
        """Return the rows whose ``digest`` is not indexed, using a sort-merge anti-join on the index's buckets."""
        return digests.join(
            self.spark.table(table_name).hint("merge"), "digest", "left_anti"
        )

    @contextmanager
    def table(self, initial_size_bytes: int = 0) -> Iterator[tuple[str, int]]:
        """Register the index in the catalog and yield its table name and bucket count.

        Spark only recognises bucketing through the catalog. The table is dropped on exit, but it is external,
        so its files are preserved.
        """
        layout_file = self._folder / "_layout.json"
        if not layout_file.exists():
            if self._folder.holds_anything():
                raise FolderInUseError(
                    f"{self._folder.path} holds something other than a digest index"
                )
            buckets = self._buckets or max(
                _MIN_BUCKETS, initial_size_bytes // _DIGEST_BYTES_PER_BUCKET
            )
            layout_file.create_text(json.dumps({"buckets": buckets}))
        table_name = f"digest_index_{uuid.uuid4().hex}"
        buckets = int(json.loads(layout_file.read_text())["buckets"])
        location = self._folder.url().replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name, buckets
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")


def find_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Run :meth:`DigestIndex.add` on ``docs``, creating a new index in the shared folder if none is given."""
    spark = docs.sparkSession
    return (index or DigestIndex(spark, create_work_folder(spark, "digest-index"))).add(
        docs
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex | None = None
) -> DataFrame:
    """Deduplicate ``docs`` by text, also dropping texts that are already indexed under another id.

    If several rows have the same id and text, an arbitrary one is kept.
    """
    dedup_results = find_exact_duplicates(docs, index).where(
        "group_size > 1 OR NOT kept"
    )
    duplicates = materialize(
        dedup_results.select("doc_id", unhex("text_sha256").alias("digest"), "kept"),
        "contested",
    )
    candidates, unique_docs = split_by_bitmap(docs, duplicates.select("doc_id"))
    hashed = candidates.select(
        "doc_id", _digest(docs["text"]), struct("*").alias("row")
    )
    to_drop = duplicates.where("NOT kept")
    join_condition = hashed["doc_id"].eqNullSafe(to_drop["doc_id"]) & (
        hashed["digest"] == to_drop["digest"]
    )
    return unique_docs.union(
        hashed.join(to_drop, join_condition, "left_anti")
        .dropDuplicates(["doc_id", "digest"])
        .select("row.*")
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 256)).alias("digest")
