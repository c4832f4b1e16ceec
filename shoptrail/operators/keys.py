"""Primary key validation and upserts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from shoptrail.errors import KeyConflictError

_MAX_ERROR_EXAMPLES = 5


def find_key_conflicts(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the keys that cannot be appended, with a ``problem`` of null_key, duplicate_key or existing_key."""
    keys = incoming.selectExpr(key, "true AS is_new").union(
        existing.selectExpr(key, "false")
    )
    counts = keys.groupBy(key).agg(
        count_if("is_new").alias("new_rows"), count("*").alias("all_rows")
    )
    problem_sql = f"CASE WHEN {key} IS NULL THEN 'null_key' WHEN new_rows > 1 THEN 'duplicate_key' ELSE 'existing_key' END"
    return counts.where(f"new_rows > 0 AND (all_rows > 1 OR {key} IS NULL)").selectExpr(
        key, f"{problem_sql} AS problem"
    )


def check_key_conflicts(incoming: DataFrame, existing: DataFrame, key: str) -> None:
    """Raise ``KeyConflictError`` with example keys if appending ``incoming`` would violate the primary key."""
    examples = find_key_conflicts(incoming, existing, key).take(_MAX_ERROR_EXAMPLES)
    if examples:
        details = ", ".join(f"{row[key]} ({row.problem})" for row in examples)
        raise KeyConflictError(
            f"Nothing was written, because {key} would not be a key; for example: {details}"
        )


def with_upsert_action(changes: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Add ``action`` to each change: ``updated`` if its key already exists, otherwise ``inserted``."""
    existing_keys = existing.selectExpr(key, "'updated' AS action")
    return changes.join(existing_keys, key, "left").fillna({"action": "inserted"})


def upsert_by_key(existing: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Upsert ``changes`` into ``existing``, replacing the entire row when the key matches.

    ``changes`` is read twice, so materialize it first. If it is then small enough to broadcast,
    ``existing`` is not shuffled.
    """
    return existing.join(changes.select(key), key, "left_anti").unionByName(
        changes.select(*existing.columns)
    )


def with_merge_outcome(
    merged: DataFrame, changes: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    """Join ``action`` and ``extra_cols`` from ``changes`` onto ``merged``. Unchanged rows get the action ``kept``."""
    return merged.join(changes.select(key, "action", *extra_cols), key, "left").fillna(
        {"action": "kept"}
    )
