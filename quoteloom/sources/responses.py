"""Classify the feeds' HTTP responses and parse their JSON bodies into rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    map_keys,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from quoteloom.functions.payloads import parse_json_variant
from quoteloom.operators.ranking import first_per_group
from quoteloom.operators.reshape import with_column_no_pushdown
from quoteloom.schemas import DOUBLE, MARKET_RECORD, RATE_RECORD, build_schema

HTTP_OK = 200
USABLE = "ok"


def with_outcome(responses: DataFrame, lone_object: Column | bool = False) -> DataFrame:
    """Add each response's ``outcome`` and, if it is usable, its record count (``records``).

    A usable response has status 200 and contains a non-empty array of objects or, if ``lone_object``
    is true, a single non-empty object. For any other response, ``outcome`` is the failure reason.
    """
    status = col("status")
    document = col("_document")
    parsed_df = with_column_no_pushdown(
        responses, "_document", when(status == HTTP_OK, parse_json_variant("body"))
    )
    # Casting to a struct succeeds for any JSON object, regardless of its keys, and yields null otherwise.
    elements = document.try_cast("array<struct<id: variant>>")
    members = document.try_cast("map<string, variant>")
    shape = struct(
        array_size(elements).alias("elements"),
        array_size(array_compact(elements)).alias("objects"),
        array_size(map_keys(members)).alias("keys"),
    )
    element_count, object_count, key_count = (
        col(f"_shape.{name}") for name in ("elements", "objects", "keys")
    )
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "http_error")
        .when(document.isNull(), "malformed")
        .when(coalesce(element_count, key_count) == 0, "empty")
        .when(
            (element_count == object_count) | ((key_count > 0) & lit(lone_object)),
            USABLE,
        )
        .otherwise("wrong_shape")
    )
    classified_df = with_column_no_pushdown(parsed_df, "_shape", shape).withColumn(
        "outcome", outcome
    )
    record_count = when(is_usable(), coalesce(element_count, lit(1)))
    return classified_df.withColumn("records", record_count).drop("_document", "_shape")


def is_usable() -> Column:
    return col("outcome") == USABLE


def get_first_usable_responses(
    classified_df: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate responses, keeping the earliest usable one for each request."""
    return first_per_group(
        classified_df.filter(is_usable()), request_keys, "response_id"
    )


def get_usable_pages(pages: DataFrame) -> DataFrame:
    """Return the earliest usable response for each run and page."""
    return get_first_usable_responses(with_outcome(pages), ["run_id", "page"])


def parse_market_records(
    pages: DataFrame, fields: Sequence[str] = MARKET_RECORD.names
) -> DataFrame:
    """Parse usable pages into one row per asset, with the page columns, ``position``, rank and ``fields``."""
    projected_schema = StructType([MARKET_RECORD[name] for name in fields])
    records = _parse_records(
        pages, build_schema(projected_schema, market_cap_rank=DOUBLE)
    )
    return records.withColumn("market_cap_rank", _cast_to_integer("market_cap_rank"))


def rate_records(responses: DataFrame) -> DataFrame:
    """Parse usable rate responses into one flattened row per JSON object."""
    flattened_df = _parse_records(responses, RATE_RECORD).withColumns(
        {
            "origen_mesa": col("origen.mesa"),
            "origen_plazo": _cast_to_integer("origen.plazo"),
        }
    )
    return flattened_df.withColumnRenamed(
        "fechaActualizacion", "fecha_actualizacion"
    ).drop("origen")


def _parse_records(responses: DataFrame, schema: StructType) -> DataFrame:
    """Parse and explode JSON bodies. A missing key or type mismatch makes only that field null."""
    metadata_columns = [name for name in responses.columns if name != "body"]
    objects = from_json("body", ArrayType(schema), {"allowNonNumericNumbers": "false"})
    exploded_df = responses.select(
        *metadata_columns, posexplode(objects).alias("_index", "_record")
    )
    return exploded_df.select(
        *metadata_columns, (col("_index") + 1).alias("position"), "_record.*"
    )


def _cast_to_integer(column_name: str) -> Column:
    """Cast whole-number doubles to int, returning null for other values.

    Integer fields are parsed as doubles because JSON may encode 3 as ``3.0`` or ``3e0``.
    """
    return when(col(column_name) % 1 == 0, col(column_name).try_cast("int"))
