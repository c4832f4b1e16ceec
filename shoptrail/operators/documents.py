"""Parse and validate raw JSON documents, and convert them to events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, concat, isnotnull, left, lit, when

from shoptrail.functions import evaluate_once
from shoptrail.functions.json_values import (
    as_id,
    as_long,
    type_name,
    with_parsed_object,
)
from shoptrail.functions.rules import EVENT_RULES, RuleCheck, Rules
from shoptrail.operators.messages import encode_payload
from shoptrail.operators.skew import split_by_bitmap
from shoptrail.schemas import EVENT_FIELDS, MESSAGE_FIELDS
from shoptrail.workspace import materialize

MALFORMED = "malformed"
INVALID = "invalid"
VALID = "valid"


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Remove duplicate lines from an at-least-once feed.

    Duplicate IDs are found by scanning only ``line_id``, and only candidate duplicates are shuffled.
    Duplicates are identical rows, so map-side aggregation collapses them before the shuffle.
    """
    duplicate_ids = materialize(
        feed.groupBy("line_id").count().where("count > 1").select("line_id"),
        "repeated-lines",
    )
    candidates, unique_lines = split_by_bitmap(feed, duplicate_ids)
    return unique_lines.union(candidates.distinct())


def parse_documents(lines: DataFrame, rules: Rules = EVENT_RULES) -> DataFrame:
    """Add ``doc``: the declared fields of ``doc_json`` as variants; null unless it is one whole JSON object."""
    return with_parsed_object(lines, "doc", "doc_json", dict.fromkeys(rules, "variant"))


def validate_documents(
    lines: DataFrame, *, tagged_longs: bool = False, **extra_cols: Column
) -> DataFrame:
    """Add each document's ``_id`` (null if unusable) and validation ``status``: malformed, invalid or valid.

    ``extra_cols``, such as :func:`as_event` and :func:`as_message`, reuse the parsed document and are null
    unless it is valid.
    """
    is_valid_sql = RuleCheck(EVENT_RULES, "doc", tagged_longs).passes()
    status_sql = f"CASE WHEN doc IS NULL THEN '{MALFORMED}' WHEN {is_valid_sql} THEN '{VALID}' ELSE '{INVALID}' END"
    validated = parse_documents(lines).select(
        "*", evaluate_once(F.expr(status_sql)).alias("status")
    )
    derived_cols = [
        when(is_valid(), value).alias(name) for name, value in extra_cols.items()
    ]
    return validated.select(
        *lines.columns, F.expr(as_id("doc._id")).alias("_id"), "status", *derived_cols
    )


def as_event() -> Column:
    """Convert a valid ``doc`` to a struct with the collection schema. Mixed-type fields are cast to strings."""
    field_exprs = {
        name: f"try_cast(doc.{name} AS {data_type})"
        for name, data_type in EVENT_FIELDS.items()
    }
    return _struct_of(
        field_exprs | {"_id": as_id("doc._id"), "time_stamp": as_long("doc.time_stamp")}
    )


def as_message() -> Column:
    """Encode a valid ``doc`` as a message payload. ``_id`` becomes a string; other fields keep their JSON types."""
    return encode_payload(
        _struct_of(
            {name: f"doc.{name}" for name in MESSAGE_FIELDS} | {"_id": as_id("doc._id")}
        )
    )


def _struct_of(field_exprs: dict[str, str]) -> Column:
    return F.expr(
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())})"
    )


def is_valid() -> Column:
    """Return a predicate matching lines that passed validation."""
    return col("status") == VALID


def find_top_level_violations(
    lines: DataFrame, *keep_cols: str, tagged_longs: bool = False
) -> DataFrame:
    """Return one row per invalid top-level field, or one with path '$' for a line that is not a JSON object."""
    malformed_sql = "array(named_struct('path', '$', 'value', CAST(NULL AS variant)))"
    violations_sql = f"if(doc IS NULL, {malformed_sql}, {RuleCheck(EVENT_RULES, 'doc', tagged_longs).field_faults()})"
    return _explode_violations(
        parse_documents(lines), violations_sql, keep_cols, tagged_longs
    )


def find_nested_violations(
    lines: DataFrame, *keep_cols: str, tagged_longs: bool = False
) -> DataFrame:
    """One row per fault in a cart item or an option, with a path like ``cart_products[0].option[1].value_id``."""
    array_rules = {name: rule for name, rule in EVENT_RULES.items() if rule.elements}
    violations_sql = RuleCheck(array_rules, "doc", tagged_longs).element_faults()
    return _explode_violations(
        parse_documents(lines, array_rules), violations_sql, keep_cols, tagged_longs
    )


def to_events(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse lines into the collection schema without rule validation. Fails if a line is not a JSON object."""
    parsed = with_parsed_object(
        lines,
        "doc",
        "doc_json",
        EVENT_FIELDS | {"_id": "variant", "time_stamp": "variant"},
    )
    error_message = concat(
        lit("A line is not one whole JSON object: "), left("doc_json", lit(40))
    )
    well_formed = parsed.where(assert_true(isnotnull("doc"), error_message).isNull())
    events = well_formed.selectExpr(
        *keep_cols, *[f"doc.{name}" for name in EVENT_FIELDS]
    )
    return events.withColumns(
        {"_id": F.expr(as_id("_id")), "time_stamp": F.expr(as_long("time_stamp"))}
    )


def _explode_violations(
    parsed: DataFrame,
    violations_sql: str,
    keep_cols: tuple[str, ...],
    tagged_longs: bool,
) -> DataFrame:
    return parsed.selectExpr(*keep_cols, f"inline({violations_sql})").selectExpr(
        *keep_cols,
        "path",
        f"CASE WHEN path = '$' THEN '{MALFORMED}' WHEN value IS NULL THEN 'missing' ELSE 'type' END AS problem",
        f"{type_name('value', tagged_longs)} AS found_type",
    )
