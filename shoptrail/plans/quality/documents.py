"""Rule validation and schema profiling for raw documents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shoptrail.functions.json_values import (
    elements,
    as_map,
    type_name,
    with_parsed_object,
)
from shoptrail.operators.documents import (
    deduplicate_feed,
    find_nested_violations,
    find_top_level_violations,
)
from shoptrail.sources.datasets import read_raw_documents
from shoptrail.workspace import write_intermediate

# Deep enough to reach a cart item's option fields. More deeply nested documents need additional passes.
_LEVELS_PER_PASS = 5


def profile_types(lines: DataFrame) -> DataFrame:
    """Count occurrences and documents for each JSON path and value type, at any nesting depth.

    Each document stays in a single row while it is flattened level by level, so its paths can be
    deduplicated without shuffling by document.
    """
    documents = (
        with_parsed_object(lines, "fields", "doc_json")
        .where("fields IS NOT NULL")
        .selectExpr(
            "line_id",
            "CAST(array() AS array<struct<path string, value_type string>>) AS found",
            "transform(map_entries(fields), field -> named_struct('path', field.key, 'value', field.value)) AS unopened",
        )
    )
    completed_dfs = []
    while True:
        flattened = reduce(
            lambda df, _: _flatten_level(df), range(_LEVELS_PER_PASS), documents
        )
        intermediate = write_intermediate(
            flattened, "document-paths", unfinished=expr("count_if(size(unopened) > 0)")
        )
        completed_dfs.append(
            intermediate.rows.where("size(unopened) = 0").select("line_id", "found")
        )
        if not intermediate.measures["unfinished"]:
            break
        documents = intermediate.rows.where("size(unopened) > 0")

    # Explode all entries (for the occurrence count), followed by the distinct entries (for the document count).
    exploded = reduce(DataFrame.union, completed_dfs).selectExpr(
        "line_id",
        "size(found) AS occurrences",
        "posexplode(concat(found, array_distinct(found))) AS (at, entry)",
    )
    return exploded.groupBy("entry.path", "entry.value_type").agg(
        expr("count_if(at < occurrences) AS occurrences"),
        expr("count_if(at >= occurrences) AS documents"),
        F.min("line_id").alias("first_line_id"),
    )


def _flatten_level(documents: DataFrame) -> DataFrame:
    """Append each ``unopened`` node's path and type to ``found``, then replace the nodes with their children."""
    typed_node_sql = f"named_struct('path', node.path, 'value_type', {type_name('node.value')}, 'value', node.value)"
    children_sql = f"""CASE node.value_type
        WHEN 'array' THEN transform({elements('node.value')},
            element -> named_struct('path', node.path || '[]', 'value', element))
        WHEN 'object' THEN transform(map_entries({as_map('node.value')}),
            field -> named_struct('path', node.path || '.' || field.key, 'value', field.value))
        ELSE array() END"""
    return documents.selectExpr(
        "line_id", "found", f"transform(unopened, node -> {typed_node_sql}) AS nodes"
    ).selectExpr(
        "line_id",
        "concat(found, transform(nodes, node -> struct(node.path, node.value_type))) AS found",
        f"flatten(transform(nodes, node -> {children_sql})) AS unopened",
    )


def _read_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_documents(spark, data_dir).select("line_id", "doc_json")


def document_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level rule violations in the raw documents, each with the actual type."""
    return (
        find_top_level_violations(_read_document_lines(spark, data_dir), "line_id")
        .withColumnRenamed("path", "field")
        .distinct()
    )


def nested_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule violations in the raw documents' cart items and options, each with its path."""
    return find_nested_violations(
        _read_document_lines(spark, data_dir), "line_id"
    ).distinct()


def document_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and first occurrence of each path and type in the raw documents to detect schema drift."""
    return profile_types(deduplicate_feed(_read_document_lines(spark, data_dir)))
