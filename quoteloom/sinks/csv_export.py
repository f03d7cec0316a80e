"""Export of raw snapshots to date-partitioned, spreadsheet-compatible CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, nanvl, to_date, to_json
from pyspark.sql.types import DateType, StructType

from quoteloom.schemas import DOUBLE, TEXT, conform_to_schema, build_schema
from quoteloom.session import new_scratch_path
from quoteloom.sinks.files import Files
from quoteloom.sources.inputs import read_input

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# RFC 4180 quoting. Whitespace is preserved; nulls and empty strings both become empty fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(snapshots: DataFrame, location: str, currency: str = "usd") -> bool:
    """Write ``currency=<code>/export_day=<day>`` CSV partitions to a new ``location``.

    Struct columns are serialized as JSON. Returns False without writing if the input is empty.
    """
    # Unlike isEmpty, which starts a task on every partition, take stops once it has found a row.
    if not snapshots.select().take(1):
        return False
    export_columns = {"currency": lit(currency), "export_day": to_date("run_ts")}
    for field in snapshots.schema:
        if isinstance(field.dataType, StructType):
            export_columns[field.name] = to_json(field.name)
        elif field.dataType == DOUBLE:
            export_columns[field.name] = nanvl(field.name, lit(None))
    # Spark cannot write a byte order mark (BOM), so prepend it to the first column name in the header.
    first_column = snapshots.columns[0]
    export_df = snapshots.withColumns(export_columns).withColumnRenamed(
        first_column, BYTE_ORDER_MARK + first_column
    )
    export_df.write.options(**CSV_OPTIONS).partitionBy("currency", "export_day").csv(
        location
    )
    return True


def read_csv_export(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a CSV export using its original ``schema`` plus the ``export_day`` partition column."""
    struct_fields = [
        field for field in schema if isinstance(field.dataType, StructType)
    ]
    csv_schema = build_schema(
        schema, **{field.name: TEXT for field in struct_fields}, export_day=DateType()
    )
    if Files(spark, location).exists(""):
        df = (
            spark.read.schema(csv_schema)
            .options(**CSV_OPTIONS, multiLine="true")
            .csv(location)
        )
    else:
        df = conform_to_schema(spark.range(0), csv_schema)
    return df.withColumns(
        {field.name: from_json(field.name, field.dataType) for field in struct_fields}
    )


def export_snapshot_csv(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export raw snapshots as date-partitioned, spreadsheet-compatible CSV files.

    Writes to a new ``location`` and returns the main columns as read back from the files.
    """
    snapshots = read_input(spark, data_dir, "market_quotes")
    location = location or new_scratch_path(spark, "export")
    export_csv(snapshots, location)
    return read_csv_export(spark, location, snapshots.schema).select(
        "quote_id",
        "run_id",
        "export_day",
        "id",
        "symbol",
        "name",
        "image",
        "current_price",
        "market_cap",
        "market_cap_rank",
        "last_updated",
        nanvl("roi.times", lit(None)).alias("roi_times"),
    )
