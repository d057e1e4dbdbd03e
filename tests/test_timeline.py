"""Tests for delivery timeline repair, using hand-calculated examples expressed in hours after purchase."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from martwright.operators.timeline import repair_timeline
from tests.support import collect_sorted_rows

PURCHASE_TIME = datetime(2018, 11, 3, 22)
HOUR = timedelta(hours=1)


def run_timeline_repair(frame, orders):
    rows = [
        (
            index,
            delivered,
            PURCHASE_TIME,
            *[None if hour is None else PURCHASE_TIME + hour * HOUR for hour in hours],
        )
        for index, (delivered, hours) in enumerate(orders)
    ]
    df = frame(
        "id int, delivered boolean, "
        + ", ".join(f"{name} timestamp_ntz" for name in "pacd"),
        rows,
    )
    repaired = collect_sorted_rows(
        repair_timeline(df, list("pacd"), F.col("delivered"))
    )
    return [
        tuple(timestamp and (timestamp - PURCHASE_TIME) / HOUR for timestamp in row[3:])
        for row in repaired
    ]


def test_repairs_stages_sequentially_using_mean_durations(frame):
    # The mean stage durations are 4, 28 and 45.5 hours.
    cases = [
        (True, (2, 26, 74), (2, 26, 74)),
        (True, (4, 52, 124), (4, 52, 124)),
        (True, (6, 30, 126), (6, 30, 126)),
        (True, (480, 24, 72), (4, 24, 72)),
        (True, (4, 1, 49), (4, 32, 49)),
        (True, (4, 28, 20), (4, 28, 73.5)),
        (True, (None, None, None), (4, 32, 77.5)),
        (False, (None, None, None), (None, None, None)),
        (True, (4, None, 10), (4, 32, 10)),
    ]
    assert run_timeline_repair(frame, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]


def test_approval_before_purchase_is_unchanged(frame):
    assert run_timeline_repair(frame, [(True, (-3, 10, 20))]) == [(-3, 10, 20)]


def test_stage_without_observations_is_not_imputed(frame):
    assert run_timeline_repair(
        frame, [(True, (2, None, None)), (True, (None, None, 9))]
    ) == [(2, None, None), (2, None, 9)]
