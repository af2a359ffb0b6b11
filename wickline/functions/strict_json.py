"""Spark SQL expressions for strict JSON parsing on top of ``from_json``.

Input is valid if it is exactly one JSON object that matches the schema: declared fields may be missing or null but not
of another type, arrays may not contain nulls, and undeclared fields are ignored.

On its own, ``from_json`` ignores trailing content and coerces any value to a string for a string field. Both cases
are detected without leaving the JVM: the input is wrapped in an envelope as the first element of a two-element array,
and string fields are read as variants so their type can be checked. The array and its trailing sentinel element use a
random field name, so the input cannot escape the envelope by closing the array or opening another.
"""

from __future__ import annotations

import secrets

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_SENTINEL_FIELD = f"seal_{secrets.token_hex(12)}"

_FROM_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"

_IS_STRING = "schema_of_variant(%s) IN ('STRING', 'VOID')"
_IS_UNAMBIGUOUS_STRING = (
    r"""%s NOT RLIKE r'\A(?:[\[{"\s]|(?:true|false|[-+.eE0-9]+)\s*\z)'"""
)


def parse_object(text: str, schema: StructType) -> str:
    """Parse ``text`` as a struct, or null if invalid. Strings remain variants, so only those in use need a cast."""
    # Bind the envelope to a lambda argument so it is parsed once, however often the checks reference it.
    value = f"get(parsed.{_SENTINEL_FIELD}, 0)"
    checks = [_is_well_formed("parsed"), *_field_checks(value, schema, _IS_STRING)]
    envelope = parse_envelope(text, schema, strings_as="variant")
    return f"transform(array({envelope}), parsed -> IF({' AND '.join(checks)}, {value}, NULL))[0]"


def is_object(text: str) -> str:
    """Check whether ``text`` is exactly one JSON object, regardless of its fields."""
    return f"{parse_object(text, StructType())} IS NOT NULL"


def parse_envelope(text: str, schema: StructType, strings_as: str = "string") -> str:
    """Parse ``text`` into an unvalidated envelope. Store the result in its own column for :func:`unwrap_envelope`."""
    wrapped = f"""concat('{{"{_SENTINEL_FIELD}":[', {text}, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    item_ddl = _to_ddl(
        StructType([*schema, StructField(_SENTINEL_FIELD, BooleanType())]), strings_as
    )
    return f"from_json({wrapped}, '{_SENTINEL_FIELD} array<{item_ddl}>, corrupt string', {_FROM_JSON_OPTIONS})"


def unwrap_envelope(envelope: str, text: str, schema: StructType) -> str:
    """Extract the struct from ``envelope``, or null if ``text`` is invalid. A fast path for strings that hold names.

    A string that resembles no other JSON type cannot have been coerced. This avoids variants and a lambda, which has
    no Spark codegen. If any string looks like another type, e.g. a number or array, :func:`parse_object` validates it.
    """
    value = f"get({envelope}.{_SENTINEL_FIELD}, 0)"
    is_unambiguous = (
        " AND ".join(_field_checks(value, schema, _IS_UNAMBIGUOUS_STRING)) or "true"
    )
    return f"IF({_is_well_formed(envelope)} AND ({is_unambiguous} OR {parse_object(text, schema)} IS NOT NULL), {value}, NULL)"


def _is_well_formed(envelope: str) -> str:
    items = f"{envelope}.{_SENTINEL_FIELD}"
    return f"{envelope}.corrupt IS NULL AND size({items}) = 2 AND get({items}, 1).{_SENTINEL_FIELD}"


def _to_ddl(data_type: DataType, strings_as: str) -> str:
    if isinstance(data_type, StructType):
        fields_ddl = ", ".join(
            f"`{field.name}`: {_to_ddl(field.dataType, strings_as)}"
            for field in data_type
        )
        return f"struct<{fields_ddl}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_to_ddl(data_type.elementType, strings_as)}>"
    return strings_as if isinstance(data_type, StringType) else data_type.simpleString()


def _field_checks(value: str, data_type: DataType, string_check: str) -> list[str]:
    if isinstance(data_type, StructType):
        members = [(f"{value}.`{field.name}`", field.dataType) for field in data_type]
        return [
            check
            for member in members
            for check in _field_checks(*member, string_check)
        ]
    if isinstance(data_type, ArrayType):
        item_check = " AND ".join(
            [
                "item IS NOT NULL",
                *_field_checks("item", data_type.elementType, string_check),
            ]
        )
        return [f"({value} IS NULL OR forall({value}, item -> {item_check}))"]
    if isinstance(data_type, StringType):
        return [f"({value} IS NULL OR {string_check % value})"]
    return []
