"""Helpers for building small test inputs and comparing results."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom.sources.inputs import INPUT_SCHEMAS
from quoteloom.statements import statement

START = datetime(2025, 1, 1)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def format_iso_utc(timestamp: datetime) -> str:
    return timestamp.isoformat() + "Z"


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling omitted columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(
    data_dir: str, query_name: str, tables: Iterable[str] = INPUT_SCHEMAS
) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement(query_name)).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame) -> list:
    return df.toArrow().column(0).to_pylist()


def with_row_counter(df: DataFrame, accumulator: Accumulator) -> DataFrame:
    """Pass rows through unchanged, adding the row count to ``accumulator`` on every evaluation."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def rows_scanned(collected_df: DataFrame) -> int:
    """Return the number of rows output by file scans. The DataFrame must already be collected."""
    return sum(
        _sum_plan_metric(collected_df, scan, "numOutputRows")
        for scan in ("Scan parquet", "BatchScan")
    )


def count_shuffled_rows(collected_df: DataFrame) -> int:
    """Return the number of shuffle records written. The DataFrame must already be collected."""
    return _sum_plan_metric(collected_df, "Exchange", "shuffleRecordsWritten")


def _sum_plan_metric(collected_df: DataFrame, node_prefix: str, metric: str) -> int:
    total = 0
    nodes = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith(node_prefix):
            total += node.metrics().apply(metric).value()
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return total


def group_rows(rows: Iterable[dict], *keys: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[
            tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]
        ].append(row)
    return groups


def assert_rows_equal(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert multiset equality on the columns of ``actual``, with a rounding tolerance for doubles only."""
    actual, expected = (
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    ), list(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    is_double = {
        column: any(isinstance(row[column], float) for row in actual)
        for column in actual[0]
    }
    columns = sorted(is_double, key=is_double.get)

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: [(row[column] is None, row[column]) for column in columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for column in columns:
            assert _values_match(
                actual_row[column], expected_row[column]
            ), f"{column} differs: {actual_row} is not {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-13)
    return actual == expected
