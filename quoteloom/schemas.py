"""Explicit schemas for the feeds, data layers and warehouse. Schema inference is never used."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
PRICE = DecimalType(38, 18)
MONEY = DecimalType(38, 2)
RATE = DecimalType(16, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order. Duplicate names use the last type given."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling those missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    casts = []
    for field in schema:
        source = f"`{field.name}`" if field.name in existing_columns else "NULL"
        casts.append(
            f"CAST({source} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*casts)


# Feeds

# Currency pair of the exchange rate feed. Assets are quoted in the source currency.
SOURCE_CURRENCY, TARGET_CURRENCY = "USD", "ARS"

RUN = build_schema(run_id=LONG, run_ts=TIME)
POLL_RUNS = build_schema(
    RUN, run_type=TEXT, total_extract=INT, source_currency=TEXT, target_currency=TEXT
)
MARKET_PAGES = build_schema(RUN, response_id=LONG, page=INT, status=INT, body=TEXT)
RATE_RESPONSES = build_schema(RUN, response_id=LONG, status=INT, body=TEXT)

ASSET = build_schema(id=TEXT, symbol=TEXT, name=TEXT, image=TEXT)
MARKET_RECORD = build_schema(
    ASSET,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    market_cap_rank=INT,
    fully_diluted_valuation=DOUBLE,
    total_volume=DOUBLE,
    high_24h=DOUBLE,
    low_24h=DOUBLE,
    price_change_24h=DOUBLE,
    price_change_percentage_24h=DOUBLE,
    market_cap_change_24h=DOUBLE,
    market_cap_change_percentage_24h=DOUBLE,
    circulating_supply=DOUBLE,
    total_supply=DOUBLE,
    max_supply=DOUBLE,
    ath=DOUBLE,
    ath_change_percentage=DOUBLE,
    ath_date=TEXT,
    atl=DOUBLE,
    atl_change_percentage=DOUBLE,
    atl_date=TEXT,
    last_updated=TEXT,
    price_change_percentage_1h_in_currency=DOUBLE,
    price_change_percentage_7d_in_currency=DOUBLE,
    roi=build_schema(times=DOUBLE, currency=TEXT, percentage=DOUBLE),
)
RATE_RECORD = build_schema(
    moneda=TEXT,
    compra=DOUBLE,
    venta=DOUBLE,
    fechaActualizacion=TEXT,
    origen=build_schema(mesa=TEXT, plazo=DOUBLE),
)

# Market feed fields that cleaning normalizes to decimals, integers and timestamps, respectively.
DECIMAL_FIELDS = (
    "current_price",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "market_cap_change_24h",
    "market_cap_change_percentage_24h",
    "ath",
    "ath_change_percentage",
    "atl",
    "atl_change_percentage",
)
WHOLE_FIELDS = (
    "market_cap",
    "fully_diluted_valuation",
    "total_volume",
    "circulating_supply",
    "total_supply",
    "max_supply",
)
TIME_FIELDS = ("ath_date", "atl_date", "last_updated")

# Raw and cleaned layers

QUOTE_KEY = build_schema(RUN, quote_id=LONG)
RAW_QUOTES = build_schema(QUOTE_KEY, MARKET_RECORD)
LANDED_QUOTES = build_schema(RAW_QUOTES, page=INT, position=INT)
CLEANED_QUOTES = build_schema(
    LANDED_QUOTES,
    **dict.fromkeys(DECIMAL_FIELDS, PRICE),
    **dict.fromkeys(WHOLE_FIELDS, LONG),
)
ARCHIVED_QUOTES = build_schema(
    QUOTE_KEY,
    id=TEXT,
    current_price=DOUBLE,
    market_cap=DOUBLE,
    market_cap_rank=INT,
    total_volume=DOUBLE,
    last_updated=TEXT,
)
TEXT_QUOTES = build_schema(
    QUOTE_KEY,
    id=TEXT,
    current_price=TEXT,
    price_change_24h=TEXT,
    market_cap=TEXT,
    total_volume=TEXT,
    circulating_supply=TEXT,
    last_updated=TEXT,
)

RAW_RATES = build_schema(
    RUN, moneda=TEXT, compra=DOUBLE, venta=DOUBLE, fecha_actualizacion=TEXT
)
LANDED_RATES = build_schema(RAW_RATES, position=INT, origen_mesa=TEXT, origen_plazo=INT)
EXCHANGE_RATE = build_schema(
    source_currency_id=TEXT,
    target_currency_id=TEXT,
    exchange_rate=RATE,
    exchange_rate_date=TIME,
)
CLEANED_RATES = build_schema(
    RUN, EXCHANGE_RATE, source_currency_name=TEXT, target_currency_name=TEXT
)

# Warehouse

QUOTE_MEASURES = build_schema(
    current_price_usd=PRICE,
    market_cap=MONEY,
    market_cap_short_number=TEXT,
    market_cap_rank=INT,
    fully_diluted_valuation=LONG,
    total_volume=LONG,
    high_24h=PRICE,
    low_24h=PRICE,
    price_change_24h=PRICE,
    price_change_percentage_24h=PRICE,
    market_cap_change_24h=MONEY,
    market_cap_change_percentage_24h=MONEY,
    circulating_supply=LONG,
    total_supply=LONG,
    max_supply=LONG,
    ath=PRICE,
    ath_change_percentage=PRICE,
    ath_date=TIME,
    atl=PRICE,
    atl_change_percentage=PRICE,
    atl_date=TIME,
    last_updated=TIME,
)
STG_QUOTES = build_schema(QUOTE_KEY, ASSET, QUOTE_MEASURES, load_date=TIME)
FACT_QUOTES = build_schema(
    build_schema(QUOTE_KEY, id=TEXT),
    QUOTE_MEASURES,
    price_change_since_last_update=PRICE,
    price_change_percentage_since_last_update=PRICE,
    current_price_other_currency=PRICE,
    other_currency=TEXT,
    exchange_rate=RATE,
    exchange_rate_date=TIME,
    load_date=TIME,
)
FACT_FX = build_schema(RUN, EXCHANGE_RATE, load_date=TIME)
FACT_CAP_TIERS = build_schema(
    RUN, ranking=TEXT, rank_date=TIME, total_market_cap=MONEY, load_date=TIME
)
DIM_ASSET = build_schema(ASSET, first_run_id=LONG)
DIM_CURRENCY = build_schema(currency_id=TEXT, currency_name=TEXT, created_date=TIME)
LATEST_QUOTES = build_schema(
    id=TEXT,
    run_id=LONG,
    quote_id=LONG,
    last_updated=TIME,
    current_price_usd=PRICE,
    load_date=TIME,
)
FINISHED_RUNS = build_schema(run_id=LONG)
COLLECTED_RUNS = build_schema(
    run_id=LONG, poll_runs=LONG, market_pages=LONG, fx_responses=LONG
)

# Legacy warehouse extracts, whose fact tables have no run ID

STORED_QUOTES = build_schema(
    id=TEXT,
    current_price_usd=PRICE,
    market_cap=MONEY,
    market_cap_rank=INT,
    total_volume=LONG,
    last_updated=TIME,
    load_date=TIME,
)
STORED_RATES = build_schema(EXCHANGE_RATE, load_date=TIME)
