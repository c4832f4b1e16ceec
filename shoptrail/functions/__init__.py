"""Column expressions that use only built-in Spark functions and run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row. Can be used at most once per ``select``.

    The optimizer inlines an expression into every filter and nested field that references it. It does
    not inline through generators, so a single-row ``explode`` acts as an optimization barrier.
    """
    return explode(array(expr))
