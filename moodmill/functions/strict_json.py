"""Strict JSON parsing that matches the behaviour of a validating service.

By default, Spark accepts single quotes and trailing content, and coerces numbers to strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    try_variant_get,
    when,
)

_CORRUPT_RECORD_COLUMN = "_broken_document"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_object_fields(document: Column, *field_names: str) -> Column:
    """Parse the named fields into a struct of variants, or null unless the document is a single JSON object."""
    schema = ", ".join(
        [
            *(f"`{name}` variant" for name in field_names),
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )
    parsed = array(from_json(document, schema, _OPTIONS))
    valid_record = get(
        F.filter(parsed, lambda record: record[_CORRUPT_RECORD_COLUMN].isNull()), 0
    )
    return when(_is_single_json_value(document), valid_record)


def as_string(variant: Column) -> Column:
    """Return the variant as a string, or null if it is not a JSON string."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def as_string_array(variant: Column) -> Column:
    """Return the variant as a string array, or null unless it is a JSON array containing only strings."""
    items = try_variant_get(variant, "$", "array<variant>")
    all_strings = forall(items, lambda item: schema_of_variant(item) == "STRING")
    return when(all_strings, try_variant_get(variant, "$", "array<string>"))


def _is_single_json_value(document: Column) -> Column:
    """Check that the document has no trailing content: wrapped in an array, it must be exactly one element."""

    def get_wrapped_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), document, lit(suffix)))

    return (get_wrapped_length("]") == 1) & (get_wrapped_length(",0]") == 2)
