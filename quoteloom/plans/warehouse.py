"""The star schema: staging, two dimensions and three fact tables."""

import threading
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.functions.times import now
from quoteloom.session import run_concurrently
from quoteloom.sinks.table import Table, TableGroup
from quoteloom.sources.inputs import read_input

STAR_TABLES = (
    "stg_quotes",
    "dim_asset",
    "fact_quotes",
    "fact_cap_tiers",
    "fact_fx",
    "dim_currency",
)

# Maps each warehouse table to the input table that holds its legacy rows.
STORED_INPUTS = {
    "dim_asset": "stored_assets",
    "fact_quotes": "stored_quotes",
    "fact_fx": "stored_rates",
    "dim_currency": "stored_currencies",
}

_FACT_DAY = "coalesce(run_ts, load_date)"
# View names are shared across a session, so only one warehouse may register them at a time.
_VIEW_NAMES_LOCK = threading.Lock()


class Warehouse(TableGroup):
    """The warehouse's tables.

    Facts record the run that loaded them, so a run can be replaced. Facts imported from a
    legacy warehouse have no run ID and are treated as older than every run.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        self.stg_quotes = self.table("stg_quotes", schemas.STG_QUOTES)
        self.dim_asset = self.table("dim_asset", schemas.DIM_ASSET)
        self.dim_currency = self.table("dim_currency", schemas.DIM_CURRENCY)
        self.fact_quotes = self.table("fact_quotes", schemas.FACT_QUOTES, _FACT_DAY)
        self.fact_fx = self.table("fact_fx", schemas.FACT_FX, _FACT_DAY)
        self.fact_cap_tiers = self.table(
            "fact_cap_tiers", schemas.FACT_CAP_TIERS, _FACT_DAY
        )
        self.latest_quotes = self.table("latest_quotes", schemas.LATEST_QUOTES)
        self.unidentified_quotes = self.table("unidentified_quotes", schemas.STG_QUOTES)
        self.finished_runs = self.table("finished_runs", schemas.FINISHED_RUNS)
        self.collected_runs = self.table("collected_runs", schemas.COLLECTED_RUNS)

    def star_tables(self) -> dict[str, Table]:
        return {name: getattr(self, name) for name in STAR_TABLES}

    def create(self) -> None:
        """Create the star schema tables if they do not exist."""
        for table in self.star_tables().values():
            table.create()

    def expose(self) -> None:
        """Register the star schema tables as views in the session; see ``Table.expose``."""
        for table in self.star_tables().values():
            table.expose()

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL on the current star schema tables, including changes from other sessions."""
        with _VIEW_NAMES_LOCK:
            self.expose()
            return self.spark.sql(statement)

    def take_over(self, data_dir: str, *table_names: str) -> Self:
        """Import legacy warehouse rows into the given tables, skipping tables already imported."""

        def import_table(name: str) -> None:
            table = self.tables[name]
            if not table.note("taken_over"):
                table.append(
                    read_input(self.spark, data_dir, STORED_INPUTS[name]),
                    taken_over=True,
                )

        run_concurrently(
            self.spark, *(partial(import_table, name) for name in table_names)
        )
        return self

    def reset(self) -> None:
        """Truncate the run, asset, quote, staging and tier tables; drop the rate and currency tables."""
        for table in (
            self.collected_runs,
            self.finished_runs,
            self.stg_quotes,
            self.dim_asset,
            self.fact_quotes,
            self.fact_cap_tiers,
            self.latest_quotes,
            self.unidentified_quotes,
        ):
            table.truncate()
        self.fact_fx.drop()
        self.dim_currency.drop()


def with_load_timestamp(df: DataFrame, column: str = "load_date") -> DataFrame:
    """Add a load timestamp column set to the current time."""
    return df.withColumn(column, now())
