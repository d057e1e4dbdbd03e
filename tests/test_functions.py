"""Column functions on the values where look-alike built-ins give other answers."""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from datetime import date, datetime

import pytest

from martwright.functions import batches, geo, missing, numbers, text, times
from tests.odd_extracts import CITIES


@pytest.fixture
def evaluate(frame):
    """Apply a column function to rows and return the results in order."""

    def apply(function, ddl, rows):
        df = frame(ddl, rows)
        return df.select(function(*df.columns)).toArrow().column(0).to_pylist()

    return apply


def test_title_case_agrees_with_python(evaluate):
    assert evaluate(text.title_case, "city string", CITIES) == [
        city and city.title() for city in CITIES
    ]


def test_spelling_key_agrees_with_unicode_decomposition(evaluate):
    def expected(name):
        decomposed = unicodedata.normalize("NFD", name.lower())
        unmarked = "".join(
            letter
            for letter in decomposed
            if not unicodedata.category(letter).startswith("M")
        )
        return re.sub("[^a-z0-9]+", " ", unmarked).strip()

    composed = [
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.decomposition(chr(code))
    ]
    names = [f"a{letter}b" for letter in composed] + [
        city for city in CITIES if city is not None
    ]
    assert evaluate(text.spelling_key, "name string", names) == [
        expected(name) for name in names
    ]


def test_place_key_needs_both_parts(evaluate):
    assert evaluate(
        text.place_key, "a string, b string", [("X", "Y"), ("X", None)]
    ) == ["X,Y", None]


def test_only_exact_markers_become_null(evaluate):
    kept = ["na", "none", " NA", "-", " "]
    texts = [*missing.MISSING_MARKERS, *kept]
    assert evaluate(missing.marker_to_null, "text string", texts) == [None] * 11 + kept


def test_times_are_parsed_strictly(evaluate):
    cases = {
        "2024-02-29 23:59:59": (datetime(2024, 2, 29, 23, 59, 59), None),
        "2018-11-04 00:30:00": (datetime(2018, 11, 4, 0, 30), None),
        "0001-01-01 00:00:00": (datetime(1, 1, 1), None),
        "2023-02-29 00:00:00": (None, "impossible"),
        "0000-01-01 00:00:00": (None, "impossible"),
        "2024-01-01 24:00:00": (None, "impossible"),
        "2024-01-01": (None, "format"),
        "2024-01-01 00:00:00\n": (None, "format"),
        "２０２４-01-01 00:00:00": (None, "format"),
        "NA": (None, None),
        None: (None, None),
    }
    parsed, defects = (
        evaluate(check, "text string", list(cases))
        for check in (times.parse_time, times.time_defect)
    )
    assert list(zip(parsed, defects, strict=True)) == list(cases.values())


def test_days_are_rounded_down(evaluate):
    day = times.MICROS_PER_DAY
    micros = [-1, 0, day - 1, day, 3_000_000 * day - 1, None]
    assert evaluate(times.floor_days, "micros bigint", micros) == [
        -1,
        0,
        0,
        1,
        2_999_999,
        None,
    ]


def test_half_seconds_go_to_the_even_second(evaluate):
    rounded = evaluate(
        times.to_nearest_second,
        "micros bigint",
        [500_000, 1_500_000, 2_700_000, -1_500_000, -500_001],
    )
    assert [(time - datetime(1970, 1, 1)).total_seconds() for time in rounded] == [
        0,
        2,
        3,
        -2,
        -1,
    ]


def test_durations_ignore_daylight_saving(evaluate):
    span = (datetime(2018, 11, 3, 12), datetime(2018, 11, 4, 12))
    assert evaluate(
        times.seconds_between, "a timestamp_ntz, b timestamp_ntz", [span]
    ) == [86_400]


def test_dirty_numbers(evaluate):
    assert evaluate(
        numbers.finite, "x double", [math.nan, math.inf, -math.inf, -1.5]
    ) == [None, None, None, -1.5]
    assert evaluate(
        numbers.percent_of, "a double, b double", [(5.0, 20.0), (5.0, 0.0)]
    ) == [25, None]
    assert evaluate(numbers.whole_cents, "x double", [0.125, -0.125]) == [13, -13]
    written = evaluate(numbers.two_decimals, "x double", [-0.001, 0.125, 2.5e10, None])
    assert written == ["0.00", "0.13", "25000000000.00", None]


def test_signs_and_bounds(evaluate):
    assert evaluate(geo.signed_latitude, "x double", [23.5, 5.0, -40.0, None]) == [
        -23.5,
        5,
        -40,
        None,
    ]
    assert evaluate(geo.signed_longitude, "x double", [46.6, -60.0]) == [-46.6, -60]
    points = [(-33.0, -73.0), (5.0, -34.0), (-40.0, -50.0), (None, -8.0), (None, -50.0)]
    assert evaluate(geo.out_of_bounds, "lat double, lng double", points) == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_great_circle_distance(evaluate):
    routes = [
        (0.0, 0.0, 0.0, 90.0),
        (10.0, 20.0, -10.0, -160.0),
        (-5.0, -40.0, -5.0, -40.0),
        (None, 0.0, 0.0, 0.0),
    ]
    half_turn = math.pi * geo.EARTH_RADIUS_KM
    distances = evaluate(
        geo.great_circle_km, "a double, b double, c double, d double", routes
    )
    assert distances == pytest.approx([half_turn / 2, half_turn, 0, None])


def test_the_initial_batch_comes_first(evaluate):
    days = [None, date(1, 1, 1), date(2024, 1, 2)]
    ranks = evaluate(batches.batch_rank, "day date", days)
    assert ranks == sorted(set(ranks))
    assert evaluate(batches.rank_day, "rank int", ranks) == days
    assert evaluate(batches.batch_label, "day date", days) == [
        batches.format_batch_name(day) for day in days
    ]
