"""Parsers for the shop's formatted price strings. Both return null for unparseable input."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, translate

from shoptrail.functions import ColumnOrName
from shoptrail.schemas import PRICE_TYPE

PriceParser = Callable[[ColumnOrName], Column]


def stripped_price(text: ColumnOrName) -> Column:
    """Parse a price after stripping everything except digits and '.'.

    The revenue table is defined in terms of this parser. It ignores decimal commas and signs:
    ``30,00`` becomes 3000, ``-5.00`` becomes 5 and ``1.234.567`` becomes null.
    """
    return regexp_replace(text, "[^0-9.]", "").try_cast(PRICE_TYPE)


def locale_price(text: ColumnOrName) -> Column:
    """Parse a price formatted in any of the stores' locales.

    A leading '-' makes it negative. A '.' or ',' before the last one or two digits is the decimal separator,
    and all others are grouping separators: ``1.234,56`` becomes 1234.56 and ``12.345`` becomes 12345.
    """
    cleaned = regexp_replace(text, "[^0-9.,-]", "")
    ungrouped = regexp_replace(cleaned, "(?<!^)-|[.,](?![0-9]{1,2}$)", "")
    return translate(ungrouped, ",", ".").try_cast(PRICE_TYPE)
