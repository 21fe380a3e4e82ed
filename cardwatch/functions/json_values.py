"""Typed access to JSON with no enforced schema, using Spark's variant type.

`from_json` is several times faster, but returns the same nulls for malformed JSON, `{}`, a missing field and a
type mismatch, and all four are handled differently. It is safe only for text that passes `is_canonical_json`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Numeric strings: a decimal with an optional exponent, or a NaN or infinity literal.
_NUMERIC_PATTERN = (
    r"(?i)\A\s*[+-]?((\d++\.?\d*+|\.\d++)(e[+-]?\d++)?|nan|inf|infinity)\s*\z"
)

# Maps each type of a parsed variant to its JSON type. The first three letters of each key are unique.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}

# The canonical JSON form of each type: strings without escapes, and numbers without exponents.
_SIMPLE_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]++"',
    "long": r"-?(?:0|[1-9]\d{0,17}+)",
    "double": r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,30}+)?",
    "boolean": "true|false",
}


def is_canonical_json(text: Column, schema: StructType) -> Column:
    """Return whether the text is one JSON object with exactly the schema's fields, in order and in canonical form."""

    def build_pattern(data_type: DataType, nullable: bool = False) -> str:
        if isinstance(data_type, StructType):
            field_patterns = (
                f'"{field.name}": ?{build_pattern(field.dataType, field.nullable)}'
                for field in data_type
            )
            value = r"\{" + ", ?".join(field_patterns) + r"\}"
        elif isinstance(data_type, ArrayType):
            element_pattern = build_pattern(data_type.elementType)
            value = rf"\[(?:{element_pattern}(?:, ?{element_pattern}){{0,9}})?\]"
        else:
            value = _SIMPLE_VALUE_PATTERNS[data_type.typeName()]
        return f"(?:{value}|null)" if nullable else f"(?:{value})"

    return text.isNotNull() & text.rlike(rf"\A{build_pattern(schema)}\z")


def parse_json_strict(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores the rest, so it would accept two concatenated
    messages. The text is therefore parsed as the first element of an array, followed by the text's hash as a
    sentinel. The sentinel is parsed intact as the second element only if the value has no trailing content.
    """
    sentinel = F.xxhash64(text).cast("string")
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    ).try_cast("array<variant>")

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1).try_cast("string") == sentinel),
            F.get(items, 0),
        )

    # Bind the array to a lambda argument so it is parsed once rather than on each use.
    return F.get(F.transform(F.array(parsed_array), unwrap_if_valid), 0)


def extract_fields(value: Column, names: Iterable[str]) -> Column:
    """Return the named fields of an object as a struct of variants, or null if the value is not an object.

    A missing field is a SQL null, whereas an explicit JSON `null` is a variant.
    """
    return value.try_cast(
        "struct<{}>".format(", ".join(f"{name}: variant" for name in names))
    )


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object', or SQL null for a missing value."""
    entries = ", ".join(
        f"'{variant_type[:3]}', '{json_type_name}'"
        for variant_type, json_type_name in _JSON_TYPES.items()
    )
    return F.try_element_at(
        F.expr(f"map({entries})"), F.substring(F.schema_of_variant(value), 1, 3)
    )


def cast_if_json_type(expected_type: str, value: Column, data_type: str) -> Column:
    """Cast to `data_type` if the JSON type is `expected_type`, else return null. Integer casts truncate toward zero."""
    return F.when(json_type(value) == expected_type, value.try_cast(data_type))


def as_string_array(value: Column) -> Column:
    """Return the value if it is an array containing only strings, else null."""
    all_strings = F.forall(
        value.try_cast("array<variant>"), lambda item: json_type(item) == "string"
    )
    return F.when(all_strings, value.try_cast("array<string>"))


def as_number(value: Column) -> Column:
    """Cast a number, boolean (1 or 0) or numeric string to a double. Anything else becomes null."""
    is_non_numeric_string = (F.schema_of_variant(value) == "STRING") & ~value.try_cast(
        "string"
    ).rlike(_NUMERIC_PATTERN)
    return F.when(~is_non_numeric_string, value.try_cast("double"))


def is_truthy_non_object(value: Column) -> Column:
    """Return whether the value is true, a non-zero number, or a non-empty string or array."""
    value_type = json_type(value)
    return (
        F.when(value_type.isin("boolean", "number"), value.try_cast("double") != 0)
        .when(value_type == "string", value.try_cast("string") != "")
        .when(value_type == "array", value.try_cast("string") != "[]")
        .otherwise(False)
    )


def encode_json(columns: Iterable[str]) -> Column:
    """Serialize the columns, in order, as one JSON object with explicit nulls. Non-finite numbers become strings."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
