"""Predicates and normalization for string columns, where both null and '' represent a missing value."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    sha2,
    struct,
    to_json,
    trim,
    unhex,
)

from shoptrail.functions import ColumnOrName, to_column


def is_non_empty(col: ColumnOrName) -> Column:
    """Return a filter condition that excludes nulls and empty strings."""
    return to_column(col) != ""


def null_to_empty(col: ColumnOrName) -> Column:
    """Replace nulls with empty strings."""
    return coalesce(col, lit(""))


def empty_to_null(col: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(to_column(col), lit(""))


def normalize_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email address; null if the result is empty."""
    return lower(empty_to_null(trim(email)))


def pseudonymize(col: ColumnOrName, salt: str) -> Column:
    """Return the hex SHA-256 of ``salt:value`` as a deterministic token; null for null or empty input."""
    return sha2(concat(lit(f"{salt}:"), empty_to_null(col)), 256)


def fingerprint(*cols: ColumnOrName) -> Column:
    """Hash the columns into a 32-byte shuffle key that distinguishes null, '' and an empty array."""
    return unhex(sha2(to_json(struct(*cols)), 256))
