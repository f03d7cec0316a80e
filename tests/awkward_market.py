"""Generate a small synthetic market dataset with many ties, boundary values and invalid values.

Timestamps are aligned to five-minute intervals, so quotes fall exactly between two rates, exactly a
day apart and exactly on window boundaries. Run ids are sparse and start below zero, and quote ids
are not ordered by run. The malformed strings and response bodies are also synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from quoteloom.schemas import DOUBLE, MARKET_RECORD
from tests.support import at, format_iso_utc

NAN, INF = float("nan"), float("inf")
ASSETS = [
    "hot",
    "Hot",
    " hot",
    "twin",
    "triplet",
    "steps",
    "flat",
    "frozen",
    "tiny",
    "é",
    "😀",
    "\uffee",
    "",
]
BAD_NUMBERS = [None, NAN, INF, -INF, 0.0, -2.9, 2.5e-18, 2.0**63, -(2.0**63), 1e25]
BAD_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30T00:00:00Z",
    "2025-01-05T10:00:00",
    "2025-01-05T10:00:00Z\n",
]
EDGE_CASE_NAMES = [
    None,
    "",
    ' a, "b" ',
    "line\nbreak",
    "two\r\nbreaks\r",
    "back\\slash\\",
    "#1",
    "ñ" * 501,
]
BAD_BODIES = [
    None,
    "",
    " ",
    "[]",
    "{}",
    "null",
    "7",
    "<html>",
    '[{"id": "cut',
    "[{}] x",
    "[{}, 3]",
    "[[]]",
]
NUMERIC_STRINGS = [
    None,
    "NaN",
    "0",
    "-0.004",
    ".5",
    "12.",
    " +1.5e3 ",
    "-6.045",
    "999996",
    "4.2e15",
    "1e-999999999",
    "9007199254740995",
    "2.5e-18",
    "-3.5E-18",
    "0.00000000000000000250000000000000000000000001",
    "9223372036854775807",
    "99999999999999999999.9999999999999999995",
    "1e40",
    "-1.7e308",
    "1e999",
    "0e99",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    runs = _runs(rng)
    quotes = _make_quotes(rng, runs)
    rates = _make_rates(rng, runs)
    fetched_runs = runs[-50:]
    landed_run_ids = {run["run_id"] for run in runs[:-40]}
    return {
        "poll_runs": [run for run in runs if rng.random() < 0.97],
        "market_quotes": [
            quote for quote in quotes if quote["run_id"] in landed_run_ids
        ],
        "fx_quotes": [rate for rate in rates if rate["run_id"] in landed_run_ids],
        "market_pages": _pages(rng, fetched_runs, quotes),
        "fx_responses": _make_rate_responses(rng, fetched_runs, rates),
        "text_quotes": _make_text_quotes(rng),
        **_make_stored_tables(rng),
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.04
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _make_timestamp_string(rng: random.Random, instant: datetime) -> str | None:
    zone = timezone(timedelta(minutes=rng.choice([-180, 0, 330])))
    with_offset = (
        instant.replace(tzinfo=timezone.utc)
        .astimezone(zone)
        .isoformat(timespec="milliseconds")
    )
    return _maybe_edge_case(
        rng, rng.choice([format_iso_utc(instant), with_offset]), BAD_TIMESTAMPS
    )


def _runs(rng: random.Random) -> list[dict]:
    minutes = [0, 10, 20, 30, 60, 70, 90, 125, 600, 630, 1380, 1420, 1430]
    runs, run_id = [], -(10**15)
    for day in [day for day in range(34) if day != 9]:
        for minute in sorted(rng.choices(minutes, k=8)):
            run_id += rng.choice([1, 2, 10**6, 10**14])
            runs.append(
                {
                    "run_id": run_id,
                    "run_ts": at(days=day, minutes=minute),
                    "run_type": _maybe_edge_case(
                        rng, "scheduled", ["manual", "Scheduled"], 0.3
                    ),
                    "total_extract": rng.choice([None, 0, 1, 3, 100, 253]),
                    "source_currency": _maybe_edge_case(
                        rng, "USD", [None, "usd", "\u00a0eur\t", ""], 0.08
                    ),
                    "target_currency": _maybe_edge_case(
                        rng, "ARS", [None, "BRL", "pesos"]
                    ),
                }
            )
    return runs


def _make_quotes(rng: random.Random, runs: list[dict]) -> list[dict]:
    random_walks = dict.fromkeys(ASSETS, 100.0)
    id_blocks = rng.sample(range(len(runs)), len(runs))
    quotes = []
    for run, id_block in zip(runs, id_blocks):
        random_walks = {
            asset: price * math.exp(rng.gauss(0, 0.02))
            for asset, price in random_walks.items()
        }
        prices = random_walks | {
            "twin": random_walks["hot"] * 3,
            "triplet": random_walks["hot"] * rng.uniform(0.995, 1.005),
            "steps": rng.choice([1.0, 2.0, 4.0, 4.0]),
            "flat": 1.0,
            "tiny": random_walks["tiny"] * 1e-19,
        }
        listed_assets = rng.sample(
            ASSETS, rng.choice([0, 3, 12, 13, 13])
        ) + rng.choices(["hot", None, "steps"], k=2)
        for position, asset in enumerate(listed_assets):
            record = _make_record(rng, asset, prices.get(asset, 5.0), run["run_ts"])
            keys = {
                "quote_id": id_block * 100 + position,
                "run_id": run["run_id"],
                "run_ts": run["run_ts"],
            }
            quotes.append(keys | record)
    rng.shuffle(quotes)
    return quotes


def _make_record(
    rng: random.Random, asset: str | None, price: float, run_ts: datetime
) -> dict:
    age_minutes = _maybe_edge_case(
        rng, rng.choice([0, 0, 5, 10]), [-20, 60, 1440, 2880], 0.1
    )
    quote_ts = run_ts - timedelta(minutes=age_minutes)
    rank = rng.choice([None, -1, 0, 1, 1, 10, 11, 20, 21, 50, 51, 100] + [101] * 9)
    if asset in ("Hot", "é", "frozen"):
        price = _maybe_edge_case(rng, price, [*BAD_NUMBERS[:6], price * 1000], 0.1)
    if asset == "frozen":
        # Exclude this asset from the index: a regression on returns of 1e23 yields only rounding noise.
        quote_ts = quote_ts.replace(hour=0, minute=0)
        rank = 101
        price = _maybe_edge_case(rng, price, BAD_NUMBERS[6:], 0.1)
    numeric_fields = {
        field.name: rng.uniform(-9, 9)
        for field in MARKET_RECORD
        if field.dataType == DOUBLE
    }
    numeric_fields |= {
        "market_cap": rng.choice([999.9, 1625.0, 999997.0, 4e9, 4e9, 4e9, 2.5e12]),
        "total_volume": rng.choice([100.0, 100.0, 150.0, 200.0, 400.0]),
        "circulating_supply": rng.choice([1000.0] * 9 + [1005.0, 1250.0]),
        "high_24h": rng.uniform(101, 110),
        "low_24h": rng.uniform(95, 102),
        "ath": rng.choice([2.0, 100.0]),
        "atl": rng.choice([2.0, 100.0]),
        "market_cap_change_24h": rng.choice(
            [1.005, -2.675, 0.004999999999999999, 2.82879384806159e17]
        ),
    }
    return {
        name: _maybe_edge_case(rng, value, BAD_NUMBERS)
        for name, value in numeric_fields.items()
    } | {
        "id": asset,
        "symbol": _maybe_edge_case(
            rng, f"{asset} "[:1] or "x", [None, "T", " t ", "É"], 0.1
        ),
        "name": _maybe_edge_case(rng, f"{asset} coin", EDGE_CASE_NAMES, 0.1),
        "image": _maybe_edge_case(
            rng, f"https://images.invalid/{asset}.png", [None, "x"]
        ),
        "current_price": price,
        "market_cap_rank": rank,
        "last_updated": _make_timestamp_string(rng, quote_ts),
        "ath_date": _make_timestamp_string(rng, at(days=-400, microseconds=5000)),
        "atl_date": _make_timestamp_string(rng, at(days=-900)),
        "roi": _maybe_edge_case(
            rng, None, [{"times": 1.25, "currency": 'b"tc'}, {"times": NAN}], 0.2
        ),
    }


def _make_rates(rng: random.Random, runs: list[dict]) -> list[dict]:
    rates = []
    for run_index, run in enumerate(runs):
        for _ in range(_maybe_edge_case(rng, 1, [0, 2], 0.08)):
            age_minutes = _maybe_edge_case(
                rng, rng.choice([0, 10, 20]), [-4000, 600, 1450, 2900], 0.2
            )
            updated_at = _make_timestamp_string(
                rng, run["run_ts"] - timedelta(minutes=age_minutes)
            )
            rates.append(
                {
                    "run_id": run["run_id"],
                    "run_ts": _maybe_edge_case(rng, run["run_ts"], [at(days=3)]),
                    "moneda": _maybe_edge_case(rng, "USD", [None, "usd", "USD "]),
                    "compra": 990.0,
                    "venta": _maybe_edge_case(
                        rng, rng.choice([1000.0, 1010.005, 1020.5]), BAD_NUMBERS, 0.1
                    ),
                    "fecha_actualizacion": None if run_index < 3 else updated_at,
                }
            )
    return rates


def _append_attempts(
    rng: random.Random, request: dict, bodies: list[str], responses: list[dict]
) -> None:
    for body in bodies:
        response = request | {
            "response_id": len(responses),
            "status": _maybe_edge_case(rng, 200, [None, 500], 0.15),
            "body": _maybe_edge_case(rng, body, BAD_BODIES, 0.2),
        }
        responses.extend([response] * _maybe_edge_case(rng, 1, [2, 3], 0.2))


def _pages(rng: random.Random, runs: list[dict], quotes: list[dict]) -> list[dict]:
    def to_api_record(quote: dict) -> dict:
        record = {
            name: quote[name]
            for name in MARKET_RECORD.names[:-1]
            if rng.random() < 0.97
        }
        for name, value in record.items():
            if isinstance(value, float) and (
                not math.isfinite(value) or rng.random() < 0.02
            ):
                record[name] = rng.choice(
                    [str(value), "NaN", True, [1], {"id": "inner"}]
                )
        return _maybe_edge_case(rng, record, [{}, record | {"ID": 1, "extra": [{}]}])

    responses = []
    for run in runs:
        run_quotes = [quote for quote in quotes if quote["run_id"] == run["run_id"]]
        for page, page_quotes in enumerate([run_quotes[:8], run_quotes[8:]], start=1):
            bodies = [
                json.dumps(list(map(to_api_record, page_quotes)), indent=indent)
                for indent in (None, 1)
            ]
            _append_attempts(rng, run | {"page": page}, bodies, responses)
    rng.shuffle(responses)
    return responses


def _make_rate_responses(
    rng: random.Random, runs: list[dict], rates: list[dict]
) -> list[dict]:
    responses = []
    for run in runs:
        records = [
            {
                "moneda": rate["moneda"],
                "venta": (
                    rate["venta"]
                    if rate["venta"] and math.isfinite(rate["venta"])
                    else "1000"
                ),
                "fechaActualizacion": rate["fecha_actualizacion"],
                "origen": rng.choice(
                    [None, "desk", {"mesa": "ñ", "plazo": 24}, {"plazo": "48"}]
                ),
            }
            for rate in rates
            if rate["run_id"] == run["run_id"]
        ]
        payloads = [records, records[0] if records else {}]
        _append_attempts(
            rng,
            run,
            [json.dumps(payload) for payload in rng.sample(payloads, 2)],
            responses,
        )
    return responses


def _make_text_quotes(rng: random.Random) -> list[dict]:
    fields = (
        "current_price",
        "price_change_24h",
        "market_cap",
        "total_volume",
        "circulating_supply",
    )
    invalid_values = [
        "",
        "n/a",
        "1,204.75",
        "7e",
        "nan",
        "Infinity",
        "0x10",
        "1d",
        "\t1",
        "1\n",
        "١",
    ]
    return [
        {
            "quote_id": quote_id,
            "run_id": quote_id // 3,
            "run_ts": at(hours=quote_id // 3),
            "id": "hot",
        }
        | {
            name: _maybe_edge_case(
                rng, rng.choice(NUMERIC_STRINGS), invalid_values, 0.03
            )
            for name in fields
        }
        for quote_id in range(300)
    ]


def _make_stored_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_past_timestamp() -> datetime:
        return at(days=-rng.randint(1, 2))

    quotes = [
        {
            "id": rng.choice([None, "gone", *ASSETS[:6]]),
            "current_price_usd": rng.choice(
                [None, Decimal(0), Decimal("99.5"), Decimal(101)]
            ),
            "market_cap_rank": rng.choice([None, 1]),
            "last_updated": _maybe_edge_case(
                rng, make_past_timestamp(), [None, at(days=2)], 0.1
            ),
            "load_date": make_past_timestamp(),
        }
        for _ in range(90)
    ]
    rates = [
        {
            "source_currency_id": _maybe_edge_case(rng, "USD", ["EUR", "usd"], 0.3),
            "target_currency_id": "ARS",
            "exchange_rate": rng.choice([None, Decimal(900), Decimal("910.25")]),
            "exchange_rate_date": rng.choice(
                [None, at(), at(minutes=-10), at(minutes=30)]
            ),
            "load_date": make_past_timestamp(),
        }
        for _ in range(30)
    ]
    assets = [
        {"id": asset, "name": name}
        for asset in ("hot", "gone")
        for name in ("old", "older")
    ]
    currencies = [
        {
            "currency_id": "USD",
            "currency_name": "Dollar",
            "created_date": make_past_timestamp(),
        }
    ]
    return {
        "stored_quotes": quotes,
        "stored_rates": rates,
        "stored_assets": assets,
        "stored_currencies": currencies,
    }
