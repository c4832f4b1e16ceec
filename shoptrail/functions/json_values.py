"""Strict JSON parsing and BSON type handling on top of Spark variants.

Spark casts are lenient: both ``"7"`` and ``7.5`` become 7. Validation rules and message fields
depend on a value's original type, so these helpers check the type before casting.

The variant helpers take and return SQL strings. Hundreds of calls are nested into one expression,
which Spark parses in a single step instead of needing a Py4J round trip per call.
"""

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    explode,
    from_json,
    get,
    lit,
    transform,
    try_parse_json,
    when,
)

from shoptrail.functions import ColumnOrName
from shoptrail.schemas import Fields, to_ddl

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Randomized so that input data cannot spoof or collide with this field name.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}

# BSON types that map directly to a single variant type.
_PRIMITIVE_TYPES = {"string": "STRING", "bool": "BOOLEAN", "null": "VOID"}


def with_parsed_object(
    df: DataFrame, output_col: str, text: ColumnOrName, fields: Fields | None = None
) -> DataFrame:
    """Add the text as a struct of ``fields``, or else as a map to variants; null unless it is one whole JSON object.

    Spark's parser is lenient in two ways. It ignores what follows the first value, so the text is put
    in an array before a seal, which is the second and last element only if the text ends where its object
    ends. And it treats broken syntax inside a field like a mistyped value, so the few texts about which it
    has any complaint are read again by the strict variant parser.

    JSON lets an object repeat a name, and the last value counts. Variants refuse that unless the session
    says otherwise, and there is no option per call, so this turns that setting on.
    """

    def unwrap_envelope(envelope: Column) -> Column:
        values = envelope[_SENTINEL]
        corrupt_record = envelope["suspect"]
        is_single_value = (array_size(values) == 2) & get(values, 1)[
            _SENTINEL
        ].isNotNull()
        is_valid_json = (
            corrupt_record.isNull() | try_parse_json(corrupt_record).isNotNull()
        )
        return when(is_single_value & is_valid_json, values[0])

    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    object_type = (
        f"struct<{to_ddl({**fields, _SENTINEL: 'boolean'})}>"
        if fields
        else "map<string, variant>"
    )
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = from_json(
        envelope, f"{_SENTINEL} array<{object_type}>, suspect string", _PARSER_OPTIONS
    )
    # As in `evaluate_once`, a single-row generator stops the optimizer from repeating the parse for each field.
    return df.select(
        "*", explode(transform(array(parsed), unwrap_envelope)).alias(output_col)
    )


def get_field(value: str, name: str) -> str:
    """Extract a field as a variant; SQL null if the field is missing or the value is not an object."""
    return f"try_variant_get({value}, '$.{name}')"


def elements(value: str) -> str:
    """Cast a JSON array to an array of variants; null for any other value."""
    return f"try_cast({value} AS array<variant>)"


def as_map(value: str) -> str:
    """Cast a JSON object to a map of field names to variants; null for any other value."""
    return f"try_cast({value} AS map<string, variant>)"


def is_json_object(value: str) -> str:
    """Check whether a value is a JSON object, including Extended JSON objectIds and dates."""
    return f"try_cast({value} AS struct<>) IS NOT NULL"


def as_text(value: str) -> str:
    """Cast to string. Strings and nulls are unchanged; other values become JSON without trailing fractional zeros."""
    return f"try_cast({value} AS string)"


def as_json_text(value: str) -> str:
    """Cast like :func:`as_text`, but keep ``.0`` on whole-number decimals to distinguish ``2.0`` from ``2``."""
    is_whole_decimal = f"schema_of_variant({value}) LIKE 'DECIMAL(%,0)' AND try_cast({value} AS bigint) IS NOT NULL"
    return f"concat({as_text(value)}, if({is_whole_decimal}, '.0', ''))"


def as_int(value: str) -> str:
    """Extract a 32-bit integer written without a fraction or exponent; null for any other value."""
    return f"if({_has_variant_type(value, 'BIGINT')}, try_cast({value} AS int), NULL)"


def digits_as_int(text: str) -> str:
    """Parse a string of one to nine digits, which always fits in a 32-bit int; null for any other string."""
    return rf"if({text} RLIKE '\\A[0-9]{{1,9}}\\z', try_cast({text} AS int), NULL)"


def as_id(value: str) -> str:
    """Return an objectId as 24 lowercase hex digits, or a string unchanged; null for any other value."""
    return f"coalesce({_parse_object_id(value)}, if({_has_variant_type(value, 'STRING')}, {as_text(value)}, NULL))"


def as_long(value: str) -> str:
    """Cast a plain or ``$numberLong``-tagged value to bigint. Assumes the value is an int or a long."""
    return f"try_cast(coalesce({get_field(value, '$numberLong')}, {value}) AS bigint)"


def has_type(value: str, types: Collection[str], tagged_longs: bool = False) -> str:
    """Check whether a value has one of the given BSON ``types``. Assumes the value is present.

    In plain JSON, magnitude determines whether a number is an int or a long. Documents converted from BSON
    tag longs explicitly as ``{"$numberLong": "5"}``; ``tagged_longs`` treats these as longs, not objects.
    """
    primitive_types = [
        _PRIMITIVE_TYPES[name] for name in types if name in _PRIMITIVE_TYPES
    ]
    checks = [_has_variant_type(value, *primitive_types)] if primitive_types else []
    checks += [
        check
        for name, check in _derived_type_checks(value, tagged_longs).items()
        if name in types
    ]
    return f"({' OR '.join(checks)})"


def type_name(value: str, tagged_longs: bool = False) -> str:
    """Return the BSON type (objectId, date, object, array, string, bool, null, int, long, double); null if missing."""
    tagged_cases = " ".join(
        f"WHEN {check} THEN '{name}'"
        for name, check in _tagged_type_checks(value, tagged_longs).items()
    )
    primitive_cases = " ".join(
        f"WHEN {_has_variant_type(value, variant_type)} THEN '{name}'"
        for name, variant_type in _PRIMITIVE_TYPES.items()
    )
    return f"""CASE WHEN {is_json_object(value)} THEN CASE {tagged_cases} ELSE 'object' END
                    WHEN {elements(value)} IS NOT NULL THEN 'array'
                    {primitive_cases}
                    WHEN {_has_variant_type(value, 'BIGINT')} THEN if(try_cast({value} AS int) IS NULL, 'long', 'int')
                    WHEN {value} IS NOT NULL THEN 'double' END"""


def _derived_type_checks(value: str, tagged_longs: bool) -> dict[str, str]:
    tagged_checks = _tagged_type_checks(value, tagged_longs)
    return tagged_checks | {
        "int": f"{as_int(value)} IS NOT NULL",
        "long": f"({_has_variant_type(value, 'BIGINT')} AND try_cast({value} AS int) IS NULL OR {tagged_checks['long']})",
        "double": f"schema_of_variant({value}) RLIKE '^(DOUBLE|DECIMAL)'",
        "array": f"{elements(value)} IS NOT NULL",
        "object": f"({is_json_object(value)} AND NOT ({' OR '.join(tagged_checks.values())}))",
    }


def _tagged_type_checks(value: str, tagged_longs: bool) -> dict[str, str]:
    return {
        "objectId": f"{_parse_object_id(value)} IS NOT NULL",
        "date": f"{_get_tagged_value(value, '$date')} IS NOT NULL",
        "long": (
            f"{_get_tagged_value(value, '$numberLong')} IS NOT NULL"
            if tagged_longs
            else "false"
        ),
    }


def _has_variant_type(value: str, *variant_types: str) -> str:
    return f"schema_of_variant({value}) IN ({', '.join(map(repr, variant_types))})"


def _get_tagged_value(value: str, tag: str) -> str:
    """Extract the string field ``tag`` from an object with no other fields; null otherwise."""
    content = get_field(value, tag)
    return f"if({_has_variant_type(content, 'STRING')} AND size({as_map(value)}) = 1, {as_text(content)}, NULL)"


def _parse_object_id(value: str) -> str:
    return rf"translate(regexp_substr({_get_tagged_value(value, '$oid')}, '\\A[0-9A-Fa-f]{{24}}\\z'), 'ABCDEF', 'abcdef')"
