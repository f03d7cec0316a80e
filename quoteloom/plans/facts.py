"""Quote facts: one row per run and asset, with its price change and its converted price.

Any number of runs can be processed in one pass, each using only the data available as of that run.
The result is therefore the same whether runs are loaded incrementally or in a single batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quoteloom.functions.money import convert_price, percent_change, price_change
from quoteloom.functions.times import abs_micros_between, to_micros
from quoteloom.operators.joins import join_by_day
from quoteloom.operators.nearest import join_nearest
from quoteloom.operators.series import Series, running_max
from quoteloom.plans.latest import recency_struct
from quoteloom.plans.rates import build_rate_timeline
from quoteloom.plans.staging import read_staged
from quoteloom.plans.warehouse import Warehouse, with_load_timestamp
from quoteloom.runs import RunRange
from quoteloom.schemas import TARGET_CURRENCY, TIME
from quoteloom.session import configure_session, run_concurrently

CHANGE = "price_change_since_last_update"
CHANGE_PERCENTAGE = "price_change_percentage_since_last_update"
CONVERTED_PRICE = "current_price_other_currency"

MAIN_FACT_COLUMNS = (
    "run_id",
    "id",
    "last_updated",
    "current_price_usd",
    CHANGE,
    CHANGE_PERCENTAGE,
    CONVERTED_PRICE,
    "other_currency",
    "market_cap",
    "market_cap_short_number",
    "market_cap_rank",
)

_QUOTE_COLUMNS = ("quote_id", "last_updated", "current_price_usd")
_RATE_COLUMNS = ("exchange_rate_date", "exchange_rate")


def join_quotes_to_rates(
    staged: DataFrame,
    rates: DataFrame,
    *passthrough_columns: str,
    gather: Callable[[DataFrame], DataFrame] = lambda quotes: quotes,
) -> DataFrame:
    """Return one quote per run and asset, joined to the nearest rate available as of that run.

    Duplicates within a run are resolved by preferring the quote closest in time to its rate, then the
    latest, then the first received. Runs produce no facts until a timestamped rate is available.

    ``gather`` runs before deduplication and may repartition by columns it adds, for a downstream step.
    """
    value_columns = (*_QUOTE_COLUMNS, *passthrough_columns)
    quotes = staged.filter(col("id").isNotNull()).select("run_id", "id", *value_columns)
    quotes_with_rates = join_nearest(
        quotes,
        build_rate_timeline(rates),
        "last_updated",
        "exchange_rate_date",
        known_by="run_id",
    )
    value_columns += _RATE_COLUMNS
    sort_key = struct(
        col("last_updated").isNull(),
        abs_micros_between("last_updated", "exchange_rate_date"),
        -to_micros("last_updated"),
        *value_columns,
    )
    candidates = gather(quotes_with_rates.filter(col("exchange_rate_date").isNotNull()))
    group_keys = [name for name in candidates.columns if name not in value_columns]
    deduplicated = candidates.groupBy(*group_keys).agg(F.min(sort_key).alias("best"))
    return deduplicated.select(*group_keys, *(f"best.{name}" for name in value_columns))


def derive_price_columns(
    staged: DataFrame,
    rates: DataFrame,
    *passthrough_columns: str,
    history: DataFrame | None = None,
    runs: RunRange | None = None,
) -> DataFrame:
    """Return each fact's derived price columns and the ``passthrough_columns`` from staging.

    The price change baseline is the asset's latest fact among earlier runs and ``history``, even if
    it is newer than the quote itself. ``runs`` is the range of the staged runs, if known.
    Like all facts, ``history`` must be unique per run and asset.
    """
    configure_session(staged.sparkSession)
    series = Series.by_run(["id"], runs or RunRange.of(rates))

    def partition_with_history(quotes: DataFrame) -> DataFrame:
        quotes = quotes.withColumn("load_date", lit(None).cast(TIME))
        if history is not None:
            quotes = quotes.unionByName(
                history.filter(col("id").isNotNull()), allowMissingColumns=True
            )
        return series.in_blocks(quotes)

    quotes_with_rates = join_quotes_to_rates(
        staged, rates, *passthrough_columns, gather=partition_with_history
    )
    quotes_with_baseline = series.with_earlier(
        quotes_with_rates, base=running_max(recency_struct())
    )
    price = col("current_price_usd")
    baseline_price = col("base.current_price_usd")
    is_new = col("exchange_rate_date").isNotNull()
    return quotes_with_baseline.filter(is_new).select(
        "run_id",
        "id",
        *_QUOTE_COLUMNS,
        *passthrough_columns,
        *_RATE_COLUMNS,
        price_change(price, baseline_price).alias(CHANGE),
        percent_change(price, baseline_price).alias(CHANGE_PERCENTAGE),
        convert_price(price, col("exchange_rate")).alias(CONVERTED_PRICE),
        lit(TARGET_CURRENCY).alias("other_currency"),
    )


def build_quote_facts(
    staged: DataFrame,
    rates: DataFrame,
    history: DataFrame | None = None,
    runs: RunRange | None = None,
) -> DataFrame:
    """Build complete fact rows, partitioned by run date to reduce the number of output files.

    The derivation uses only a few columns. The rest are shuffled once, in the final join.
    """
    derived = derive_price_columns(staged, rates, "run_ts", history=history, runs=runs)
    attributes = staged.drop(
        "id", "last_updated", "current_price_usd", "symbol", "name", "image"
    )
    return with_load_timestamp(
        join_by_day(attributes, derived, ["run_id", "quote_id"], "run_ts")
    )


def rebuild_quote_facts(
    warehouse: Warehouse, staged: DataFrame, rates: DataFrame
) -> int:
    """Overwrite the quote facts with those built from ``staged``, quarantining rows with a null id."""
    facts = warehouse.fact_quotes
    quarantine = warehouse.unidentified_quotes
    row_count, _ = run_concurrently(
        warehouse.spark,
        lambda: facts.overwrite(build_quote_facts(staged, rates)),
        lambda: quarantine.overwrite(
            with_load_timestamp(staged.filter(col("id").isNull()))
        ),
    )
    return row_count


def build_fact_report(facts: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the main fact columns and ``extra_columns``, casting the percentage change to double."""
    report = facts.select(*MAIN_FACT_COLUMNS, *extra_columns)
    return report.withColumn(CHANGE_PERCENTAGE, col(CHANGE_PERCENTAGE).cast("double"))


def rebuild_quote_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild all quote facts from the raw layer in one pass, with the same result as incremental loads.

    Overwrites the quote facts in the warehouse at ``location`` and returns them.
    """
    warehouse = Warehouse(spark, location)
    rebuild_quote_facts(warehouse, *read_staged(spark, data_dir))
    return build_fact_report(warehouse.fact_quotes.read())
