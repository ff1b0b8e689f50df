"""Parse and inspect semi-structured JSON whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel appended after wrapped JSON text to verify that the entire input was parsed.
END_SENTINEL = "end of document"


def parse_wrapped_json(text: Column, fields_ddl: str) -> Column:
    """Parse JSON text as the first element of an array, for :func:`unwrap_json_object` to extract.

    Fields outside ``fields_ddl`` are skipped, which makes this twice as fast as parsing a variant.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"whole":"{END_SENTINEL}"}}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(
        wrapped, f"array<struct<{fields_ddl}, whole: string>>", strict_options
    )


def unwrap_json_object(parsed: Column) -> Column:
    """Extract the object from the result of :func:`parse_wrapped_json`.

    Return null if the input was truncated or had trailing content.
    """
    is_complete = (F.array_size(parsed) == 2) & (
        F.get(parsed, 1)["whole"] == END_SENTINEL
    )
    return F.when(is_complete, F.get(parsed, 0))


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object without decoding its fields."""
    return value.try_cast("struct<>").isNotNull()


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def key_count(value: Column) -> Column:
    """Count the top-level keys of a JSON object."""
    return F.array_size(F.map_keys(value.try_cast("map<string,struct<>>")))


def member(value: Column, key: str, target_type: str = "variant") -> Column:
    """Return the field ``key`` cast to ``target_type``, or null if it is missing."""
    return F.try_variant_get(value, f"$.{key}", target_type)


def first_non_null(*values: Column) -> Column:
    """Return the first value that is neither SQL null nor JSON null."""
    return F.coalesce(*[F.when(~F.is_variant_null(value), value) for value in values])


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(type_name == "void", "null")
        .when(type_name.isin("boolean", "string", "array", "object"), type_name)
        .otherwise("number")
    )
