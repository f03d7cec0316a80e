"""Pure Python reference implementations for verifying Spark results, one value, tick or run at a time."""

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

from quoteloom.schemas import DECIMAL_FIELDS, TIME_FIELDS, WHOLE_FIELDS
from tests.support import group_rows

HIGH_PRECISION_CONTEXT = Context(prec=120)


def quantize_or_none(
    value: Decimal | None, scale: int, rounding: str = ROUND_HALF_UP, digits: int = 38
):
    if value is None or not value.is_finite() or (value and value.adjusted() > digits):
        return None
    rounded = value.quantize(
        Decimal(1).scaleb(-scale), rounding, HIGH_PRECISION_CONTEXT
    )
    return rounded if rounded.copy_abs() < 10 ** (digits - scale) else None


def to_shortest_decimal(value: float | None) -> Decimal | None:
    return None if value is None else Decimal(repr(value))


def whole(value: float | None) -> int | None:
    return int(value) if value is not None and -(2**63) <= value < 2**63 else None


def number_in(text: str | None) -> Decimal | None:
    is_number = text and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return Decimal(text) if is_number else None


def label(amount: float | None) -> str:
    if amount is None or not math.isfinite(amount):
        return "-"
    magnitude = sum(abs(amount) >= 1000.0**power for power in (1, 2, 3, 4))
    return f"{float(amount) / 1000.0**magnitude:.2f}{' KMBT'[magnitude]}".strip()


def parse_utc_timestamp(text: str | None) -> datetime | None:
    if not text or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", text
    ):
        return None
    try:
        return (
            datetime.fromisoformat(text).astimezone(timezone.utc).replace(tzinfo=None)
        )
    except ValueError:
        return None


def price_change(price: Decimal | None, base_price: Decimal | None) -> Decimal | None:
    return (
        None
        if None in (price, base_price)
        else quantize_or_none(HIGH_PRECISION_CONTEXT.subtract(price, base_price), 18)
    )


def price_change_percentage(
    price: Decimal | None, base_price: Decimal | None
) -> Decimal | None:
    change = price_change(price, base_price)
    return (
        None
        if change is None or not base_price
        else quantize_or_none(
            HIGH_PRECISION_CONTEXT.divide(
                change.scaleb(2, HIGH_PRECISION_CONTEXT), base_price
            ),
            18,
        )
    )


def convert_price(price: Decimal | None, rate: Decimal | None) -> Decimal | None:
    return (
        None
        if None in (price, rate)
        else quantize_or_none(HIGH_PRECISION_CONTEXT.multiply(price, rate), 18)
    )


def staged(quote: dict) -> dict:
    row = quote | {
        name: quantize_or_none(
            to_shortest_decimal(quote.get(name)), 18, ROUND_HALF_EVEN
        )
        for name in DECIMAL_FIELDS
    }
    row |= {name: whole(quote.get(name)) for name in WHOLE_FIELDS}
    row |= {name: parse_utc_timestamp(quote.get(name)) for name in TIME_FIELDS}
    row |= {
        name: quantize_or_none(row[name], 2)
        for name in DECIMAL_FIELDS
        if name.startswith("market_cap")
    }
    return row | {
        "current_price_usd": row["current_price"],
        "market_cap_short_number": label(row["market_cap"]),
    }


def load_runs_sequentially(
    quotes, raw_rates, stored_quotes=(), stored_rates=()
) -> list[dict]:
    """Return the quote facts added to a warehouse by loading each run in order."""
    rates_by_time = {}
    history_by_asset = defaultdict(list)
    facts = []
    for rate in sorted(stored_rates, key=_stored_rate_sort_key):
        if (rate["source_currency_id"], rate["target_currency_id"]) == ("USD", "ARS"):
            rates_by_time.setdefault(rate["exchange_rate_date"], rate["exchange_rate"])
    for quote in sorted(stored_quotes, key=_stored_quote_sort_key):
        history_by_asset[quote["id"]].append(quote)

    quotes_by_run = group_rows(quotes, "run_id")
    for run_id, (rate, *extra_rates) in sorted(group_rows(raw_rates, "run_id").items()):
        if extra_rates or rate["moneda"] != "USD":
            continue
        rates_by_time.setdefault(
            parse_utc_timestamp(rate["fecha_actualizacion"]),
            quantize_or_none(to_shortest_decimal(rate["venta"]), 2, digits=16),
        )
        rates_by_time.pop(None, None)
        for asset_id, rows in group_rows(
            map(staged, quotes_by_run[run_id]), "id"
        ).items():
            if asset_id is not None and rates_by_time:
                facts.append(
                    _build_fact_row(rows, rates_by_time, history_by_asset[asset_id])
                )
                history_by_asset[asset_id].append(facts[-1])
    return facts


def _build_fact_row(rows: list[dict], rates_by_time: dict, history: list[dict]) -> dict:
    def get_nearest_rate_time(row: dict) -> datetime:
        quote_time = row["last_updated"] or datetime.max
        return min(
            rates_by_time,
            key=lambda rate_time: (abs(rate_time - quote_time), rate_time),
        )

    def dedup_sort_key(row: dict) -> tuple:
        quote_time = row["last_updated"]
        time_gap = (
            abs(quote_time - get_nearest_rate_time(row))
            if quote_time
            else timedelta.max
        )
        return time_gap, datetime.max - (quote_time or datetime.min), row["quote_id"]

    row = min(rows, key=dedup_sort_key)
    latest_fact = max(
        reversed(history),
        key=lambda fact: fact["last_updated"] or datetime.min,
        default={},
    )
    price = row["current_price_usd"]
    base_price = latest_fact.get("current_price_usd")
    return row | {
        "price_change_since_last_update": price_change(price, base_price),
        "price_change_percentage_since_last_update": price_change_percentage(
            price, base_price
        ),
        "current_price_other_currency": convert_price(
            price, rates_by_time[get_nearest_rate_time(row)]
        ),
        "other_currency": "ARS",
        "exchange_rate": rates_by_time[get_nearest_rate_time(row)],
        "exchange_rate_date": get_nearest_rate_time(row),
    }


def _stored_rate_sort_key(rate: dict) -> tuple:
    return rate["load_date"], rate["exchange_rate"] is None, rate["exchange_rate"]


def _stored_quote_sort_key(quote: dict) -> tuple:
    return (
        quote["load_date"],
        quote["current_price_usd"] is not None,
        quote["current_price_usd"],
    )


def group_sorted_ticks_by_asset(ticks: list[dict]) -> list[list[dict]]:
    return list(
        group_rows(sorted(ticks, key=lambda tick: tick["last_updated"]), "id").values()
    )


def smooth_prices(ticks: list[dict]) -> list[dict]:
    rows = []
    for series in group_sorted_ticks_by_asset(ticks):
        smoothed_price = series[0]["price"]
        previous_time = series[0]["last_updated"]
        for tick in series:
            decay = 0.5 ** ((tick["last_updated"] - previous_time) / timedelta(hours=1))
            smoothed_price = decay * smoothed_price + (1 - decay) * tick["price"]
            previous_time = tick["last_updated"]
            rows.append(tick | {"smoothed_price": smoothed_price})
    return rows


def swings(ticks: list[dict]) -> list[dict]:
    rows = []
    for anchor, *remaining_ticks in group_sorted_ticks_by_asset(ticks):
        swing_number = 0
        for tick in remaining_ticks:
            is_upswing = tick["price"] >= 1.05 * anchor["price"]
            if is_upswing or tick["price"] <= 0.95 * anchor["price"]:
                swing_number += 1
                rows.append(
                    {
                        "id": tick["id"],
                        "swing": swing_number,
                        "direction": "up" if is_upswing else "down",
                    }
                    | {
                        "start_at": anchor["last_updated"],
                        "start_price": anchor["price"],
                    }
                    | {"end_at": tick["last_updated"], "end_price": tick["price"]}
                )
                anchor = tick
    return rows
