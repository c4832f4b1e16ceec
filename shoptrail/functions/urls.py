"""URL component extraction. Tracked URLs are often malformed, so string operations are used instead of a parser."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    regexp_extract,
    substring_index,
    try_url_decode,
    when,
)

from shoptrail.functions import ColumnOrName, to_column
from shoptrail.functions.text import empty_to_null


def strip_query(url: ColumnOrName) -> Column:
    """Remove the query string and fragment, starting at the first '?' or '#'."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def page_of(url: ColumnOrName) -> Column:
    """Return the lowercased URL without its query string or fragment; null if the result is empty."""
    return lower(empty_to_null(strip_query(url)))


def host_of(url: ColumnOrName) -> Column:
    """Extract the lowercased host between ``scheme://`` and the port or path; null if missing."""
    return lower(empty_to_null(regexp_extract(url, r"\A[A-Za-z]+://([^/:?#]*)", 1)))


def get_query_parameter(url: ColumnOrName, name: str) -> Column:
    """Extract the first value of the query parameter ``name`` without URL-decoding it; '' if missing."""
    return regexp_extract(url, rf"\A[^?#]*\?(?:[^#]*?&)??\Q{name}\E=([^&#]*)", 1)


def decode_parameter(value: ColumnOrName) -> Column:
    """URL-decode a parameter value once; null for malformed percent-encoding or invalid UTF-8."""
    value = to_column(value)
    decoded = try_url_decode(value)
    return when(
        ~value.rlike("%(?![0-9A-Fa-f]{2})")
        & ~decoded.contains("\N{REPLACEMENT CHARACTER}"),
        decoded,
    )
