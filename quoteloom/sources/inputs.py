"""Readers for input tables, each a file or folder named ``<table>.parquet`` in one data directory."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.session import configure_session
from quoteloom.sinks.files import Files
from quoteloom.sinks.table import Table

INPUT_SCHEMAS = {
    "poll_runs": schemas.POLL_RUNS,
    "market_pages": schemas.MARKET_PAGES,
    "market_quotes": schemas.RAW_QUOTES,
    "archived_quotes": schemas.ARCHIVED_QUOTES,
    "text_quotes": schemas.TEXT_QUOTES,
    "fx_responses": schemas.RATE_RESPONSES,
    "fx_quotes": schemas.RAW_RATES,
    "stored_quotes": schemas.STORED_QUOTES,
    "stored_rates": schemas.STORED_RATES,
    "stored_assets": schemas.ASSET,
    "stored_currencies": schemas.DIM_CURRENCY,
}

# Maps input tables to their equivalent landing tables.
LANDED_TABLES = {"market_quotes": "raw_quotes", "fx_quotes": "raw_rates"}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Configure the session and read an input table with its declared schema.

    If the input table is missing, falls back to its landing table in ``data_dir``, if there is one.
    """
    configure_session(spark)
    if table_name in LANDED_TABLES and not Files(spark, data_dir).exists(
        f"{table_name}.parquet"
    ):
        landing_table = Table(
            spark, f"{data_dir}/{LANDED_TABLES[table_name]}", INPUT_SCHEMAS[table_name]
        )
        if landing_table.exists():
            return landing_table.read()
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_input_or_empty(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Like ``read_input``, but return an empty DataFrame if the path does not exist."""
    try:
        return read_input(spark, data_dir, table_name)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return schemas.conform_to_schema(spark.range(0), INPUT_SCHEMAS[table_name])


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [read_input(spark, data_dir, table_name) for table_name in table_names]


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    reader = configure_session(spark).readStream.schema(INPUT_SCHEMAS[table_name])
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{table_name}}}.parquet"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)
