"""The landing area: the raw and cleaned layers of both feeds, and their data quality reports."""

from pyspark.sql import SparkSession

from quoteloom import schemas
from quoteloom.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from quoteloom.sinks.table import TableGroup

FAILED_RESPONSES = build_schema(
    schemas.RUN, response_id=LONG, page=INT, status=INT, outcome=TEXT
)
RECORDED_RESPONSES = build_schema(schemas.MARKET_PAGES, feed=TEXT, attempt=INT)
OVERSIZED_VALUES = build_schema(run_id=LONG, quote_id=LONG, field=TEXT, value=DOUBLE)
INVALID_VALUES = build_schema(run_id=LONG, quote_id=LONG, field=TEXT, text=TEXT)
REJECTED_RATES = build_schema(schemas.RUN, outcome=TEXT)


class LandingArea(TableGroup):
    """The tables that store run data before it is loaded into the warehouse."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        self.responses = self.table("responses", RECORDED_RESPONSES)
        self.raw_quotes = self.table(
            "raw_quotes", schemas.LANDED_QUOTES, day_of="run_ts"
        )
        self.raw_rates = self.table("raw_rates", schemas.LANDED_RATES)
        self.cleaned_quotes = self.table(
            "cleaned_quotes", schemas.CLEANED_QUOTES, day_of="run_ts"
        )
        self.cleaned_rates = self.table("cleaned_rates", schemas.CLEANED_RATES)
        self.failed_pages = self.table("failed_pages", FAILED_RESPONSES)
        self.failed_rate_responses = self.table(
            "failed_rate_responses", FAILED_RESPONSES
        )
        self.oversized_values = self.table("oversized_values", OVERSIZED_VALUES)
        self.junk_values = self.table("junk_values", INVALID_VALUES)
        self.rejected_rates = self.table("rejected_rates", REJECTED_RATES)
