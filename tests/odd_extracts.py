"""Small extracts in which nearly every row is an edge case. All data, including malformed text, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from martwright.functions.missing import MISSING_MARKERS
from martwright.schemas import DELTA_DATE, EXTRACTS, ORDER_TIMES, POSITION

DAYS = [None, None, None, date(2024, 2, 29), date(2024, 3, 1), date(2025, 1, 6)]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -12.5,
    100.0,
    300.0,
    400.0,
    450.25,
]
EDGE_CASE_TEXTS = [
    None,
    *MISSING_MARKERS,
    " ",
    " NA",
    "na",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf ",
    "\ttab\\",
    "😀",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "NA",
    "2024-02-30 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "0000-01-01 00:00:00",
    "2024-01-01",
    "2024-1-01 10:00:00",
    "2024-01-01T10:00:00",
    " 2024-01-01 10:00:00",
    "2024-01-01 10:00:00\n",
    "2024-01-01 10:00:00.5",
    "２０２４-01-01 10:00:00",
    "1582-10-10 00:00:00",
    "1969-12-31 23:59:59",
    "2018-11-04 00:30:00",
]
CITIES = [
    "são paulo",
    "SAO PAULO",
    "sao  paulo ",
    "são paulo",
    "sao pablo",
    "sao pablos",
    "san pablos",
    "mogi-guacu",
    "Mogi Guaçu",
    "santa bárbara d'oeste",
    "4o centenario",
    "a,b\nc",
    "x" * 300,
    "-",
    "?",
    "",
    "NA",
    None,
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every extract, with positions independent of batch and storage order."""
    rng = random.Random(seed)

    def one_of(*values):
        return lambda: rng.choice(values)

    def with_edge_cases(generator, edge_cases):
        return lambda: generator() if rng.random() < 0.8 else rng.choice(edge_cases)

    def make_id_generator(prefix, count):
        return with_edge_cases(
            lambda: f"{prefix}{rng.randrange(count)}",
            [None, "", "NA", f"{prefix}1 ", *[f"{prefix}0"] * 6],
        )

    def make_timestamp_generator(offset_hours, range_hours):
        def generate_timestamp():
            return str(
                datetime(2024, 1, 1)
                + timedelta(
                    hours=offset_hours, seconds=rng.randrange(range_hours * 3600)
                )
            )

        return with_edge_cases(generate_timestamp, EDGE_CASE_TIMESTAMPS)

    by_name = {
        "order_id": make_id_generator("o", 150),
        "customer_id": make_id_generator("c", 120),
        "customer_unique_id": make_id_generator("u", 30),
        "seller_id": make_id_generator("s", 25),
        "product_id": make_id_generator("p", 60),
        "order_status": with_edge_cases(
            lambda: "delivered",
            [None, "Delivered", "canceled", "unavailable", "unknown", ""],
        ),
        "payment_type": one_of(
            "boleto", "voucher", "credit_card", "boleto ", "Boleto", "unknown", None
        ),
        "product_category_name": one_of(
            "casa", "CASA", "jogos", "livros", "sin_categoria", "", None
        ),
        "product_category_name_english": one_of(
            "home", "games", "books", "toys", "NoCategory", "unknown", None
        ),
        "geolocation_lat": with_edge_cases(
            lambda: round(rng.uniform(-30, 4), 1),
            [*EDGE_CASE_NUMBERS[:6], 5.0, -33.0, 23.5, 40.0],
        ),
        "geolocation_lng": with_edge_cases(
            lambda: round(rng.uniform(-70, -35)),
            [*EDGE_CASE_NUMBERS[:6], -73.0, -34.0, 46.5, 8.0],
        ),
        DELTA_DATE: one_of(*DAYS),
    }
    by_name |= {
        name: make_timestamp_generator(600 * index, 900)
        for index, name in enumerate(ORDER_TIMES)
    }
    by_suffix = {
        "_prefix": with_edge_cases(
            lambda: rng.randrange(1000, 1030), [None, 0, -5, 99_999, 2**40]
        ),
        "_city": one_of(*CITIES),
        "_state": one_of("SP", "SP", "SP", "RJ", "NA", "sp", "unknown", None),
    }
    by_type = {
        "string": one_of(*EDGE_CASE_TEXTS),
        "double": with_edge_cases(
            lambda: round(rng.lognormvariate(3, 1) * 4) / 4, EDGE_CASE_NUMBERS
        ),
        "int": with_edge_cases(lambda: rng.randint(1, 5), [None, 0, -1, 2**31 - 1]),
        "boolean": one_of(True, False, None),
    }

    def get_column_generator(extract, name):
        if name in by_name:
            return by_name[name]
        if name in extract.times:
            return make_timestamp_generator(0, 2000)
        return by_suffix.get(name[name.rfind("_") :]) or by_type[extract.columns[name]]

    row_counts = {
        "raw_categories": 9,
        "raw_sellers": 40,
        "raw_closed_deals": 60,
        "raw_products": 90,
    }
    tables = {}
    for extract in EXTRACTS:
        if extract.ordered:
            generators = {
                name: get_column_generator(extract, name)
                for name in extract.columns
                if name != POSITION
            }
            rows = [
                {name: generate() for name, generate in generators.items()}
                for _ in range(row_counts.get(extract.name, 300))
            ]
            rows += rng.choices(rows, k=len(rows) // 5)
            offsets = rng.sample(range(10 * len(rows)), len(rows))
            positions = [
                rng.choice([-(2**62), 0, 2**62]) + offset for offset in offsets
            ]
            tables[extract.name] = [
                row | {POSITION: position}
                for row, position in zip(rows, positions, strict=True)
            ]

    states = {"SP": "São Paulo", "RJ": "Rio, Estado", "NA": "Norte"}
    gazetteer_cities = ["São Paulo", "Sao Pablo", "Mogi-Guacu", "4O Centenario", "Ab"]
    places = [
        f"{state},{city}" for state in states.values() for city in gazetteer_cities
    ]
    return tables | {
        "raw_states": [{"sigla": code, "nome": name} for code, name in states.items()],
        "gazetteer": [
            {"place": place, "latitude": -1.0 - i, "longitude": -40.0 - i}
            for i, place in enumerate(places)
        ],
    }
