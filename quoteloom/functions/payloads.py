"""Strict parsing of JSON response bodies."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    get,
    lit,
    schema_of_variant,
    size,
    substring_index,
    try_element_at,
    try_parse_json,
    xxhash64,
)

from quoteloom.functions.numbers import as_column


def parse_json_variant(body: Column | str) -> Column:
    """Parse the body as a variant, returning null unless it is exactly one well-formed JSON value.

    Spark's parsers ignore anything after the first value. The body is therefore wrapped in an array
    with its hash appended as a sentinel, which the parser reaches only if there is no trailing content.
    """
    body = as_column(body)
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), body, lit(',"'), sentinel, lit('"]'))
    # Filter a single-element array to validate and return the result without parsing twice.
    parsed = array(try_parse_json(wrapped).try_cast("array<variant>"))
    validated = F.filter(
        parsed,
        lambda elements: (size(elements) == 2)
        & (get(elements, 1).cast("string") == sentinel),
    )
    return get(get(validated, 0), 0)


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: object, array, string, boolean, null or number."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_mapping = expr(
        "map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string',"
        " 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    return coalesce(try_element_at(type_mapping, variant_type), lit("number"))
