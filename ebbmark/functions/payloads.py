"""Strict parsing of JSON response bodies.

``from_json`` coerces unquoted numbers to strings and tolerates malformed syntax, so bodies are parsed to
VARIANT, which preserves JSON types, and then cast to a declared schema. Any value can be cast to STRING,
but only a JSON string can be cast to BINARY, so a BINARY leaf field is null for every other type.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    to_variant_object,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# JSON allows duplicate keys, in which case the last value is used. Spark rejects them unless this is enabled.
PARSER_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def parse_body(body: str) -> Column:
    """Parse the body to a VARIANT for use with :func:`body_field` and :func:`is_valid_json`.

    Spark's parser ignores anything after the first JSON value. Wrapping the body in an array,
    followed by its checksum, makes trailing content detectable.
    """
    return try_parse_json(
        concat(lit("["), col(body), lit(","), xxhash64(body).cast("string"), lit("]"))
    )


def parse_listed_fields(body: str, path: str, fields: Sequence[str]) -> Column:
    """Parse like :func:`parse_body`, keeping only the given ``fields`` of the objects in the array at ``path``.

    Use this for bodies that exceed the VARIANT parser's limits on strings, numbers, nesting or size. The
    rest of the body is syntax-checked and skipped, regardless of size.
    """
    item_schema = ", ".join(f"{name}: variant" for name in fields)
    text = concat(
        lit('{"parts":['),
        body,
        lit(',{"_checksum":'),
        xxhash64(body).cast("string"),
        lit("}]}"),
    )
    schema = f"parts array<struct<{path}: array<struct<{item_schema}>>, _checksum: bigint>>, fault string"

    def to_variant(parsed: Column) -> Column:
        document = get(parsed.parts, 0)
        checksum = get(parsed.parts, 1)["_checksum"]
        pair = array(to_variant_object(document), checksum.cast("variant"))
        return when(parsed.fault.isNull(), pair.cast("variant"))

    # Using a higher-order function parses the text once, and only where this column is evaluated.
    return transform(array(from_json(text, schema, _STRICT_JSON_OPTIONS)), to_variant)[
        0
    ]


def is_valid_json(parsed: str, body: str) -> Column:
    """Check whether ``body`` is a single valid JSON value with no trailing content. Never returns null."""
    return try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(xxhash64(body))


def body_field(parsed: str, path: str, schema: str) -> Column:
    """Extract the field at ``path`` and cast it to ``schema``. Parts that don't match the schema become null."""
    return try_variant_get(parsed, f"$[0].{path}", schema)


def is_json_null(value: Column) -> Column:
    """Check whether a field is missing or a JSON null."""
    return value.isNull() | is_variant_null(value)


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format; return null otherwise."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))
