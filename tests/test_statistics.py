"""Validate quantiles, outliers and distributions against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from martwright.operators import distributions, outliers, quantiles
from martwright.plans.statistics import trim_outliers_until_stable
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

RNG = np.random.default_rng(3)
GROUPS = {
    "four": np.array([1.0, 2, 3, 10]),
    "single": np.array([7.0]),
    "constant": np.full(50, 2.5),
    "mostly zero": np.concatenate(
        [np.zeros(300), -np.zeros(100), RNG.normal(size=200).round()]
    ),
    "long tail": RNG.lognormal(8, 1.5, 3000).round(),
    "both tails": (RNG.standard_cauchy(1500) * 100).round(),
    "one band": 1e9 + RNG.integers(0, 1000, 500),
}


@pytest.fixture
def counts(frame):
    def build_value_counts(groups):
        rows = [
            (name, float(value)) for name, values in groups.items() for value in values
        ]
        return quantiles.value_counts(
            frame("name string, value double", [*rows, ("four", None)]), ["name"]
        )

    return build_value_counts


def trim_by_brute_force(values):
    remaining, n_passes = np.asarray(values), 0
    while True:
        q1, q3 = np.percentile(remaining, [25, 75])
        inliers = remaining[
            (remaining >= q1 - 1.5 * (q3 - q1)) & (remaining <= q3 + 1.5 * (q3 - q1))
        ]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                n_passes,
                remaining.min(),
                remaining.max(),
                remaining.mean(),
            )
        remaining, n_passes = inliers, n_passes + 1


def test_quantiles_are_exact(counts):
    groups = GROUPS | {
        "all magnitudes": RNG.choice([-1, 1], 800) * 10.0 ** RNG.uniform(-320, 300, 800)
    }
    percentiles = [0, 0.1, 25, 33.3, 50, 75, 99, 100]
    result_df = quantiles.exact_quantiles(
        counts(groups), ["name"], {f"p{i}": p for i, p in enumerate(percentiles)}
    )
    expected = [
        (name, len(values), *np.percentile(values, percentiles))
        for name, values in sorted(groups.items())
    ]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_rank_based_trimming_matches_brute_force(counts):
    trimmed_df = outliers.trim_outliers_iteratively(counts(GROUPS), "name")
    expected = [
        (name, *trim_by_brute_force(values)) for name, values in sorted(GROUPS.items())
    ]
    assert_same_rows(collect_sorted_rows(trimmed_df), expected)


def test_trimming_per_payment_type_matches_brute_force(spark, source):
    sql = """
        SELECT if(payment_type = 'boleto', 'voucher', coalesce(payment_type, 'unknown')),
               list(round(payment_value * 100))
        FROM raw_payments WHERE isfinite(payment_value) GROUP BY 1
    """
    expected = [
        (payment_type, *trim_by_brute_force(cents))
        for payment_type, cents in collect_sorted_rows(run_sql(sql, source))
    ]
    assert_same_rows(
        collect_sorted_rows(trim_outliers_until_stable(spark, source)), expected
    )


def test_boxplots_and_outlier_flags_handle_all_null_column(frame):
    df = frame(
        "x double, y double", [(x, None) for x in (1.0, 2.0, 3.0, 10.0, None, math.nan)]
    )
    boxplots_df = outliers.boxplots(
        quantiles.column_value_counts(df, ["x", "y"]), ["x", "y"]
    )
    assert collect_sorted_rows(boxplots_df) == [
        ("x", 4, 1.75, 2.5, 4.75, -2.75, 9.25, 1, 3, 0, 1),
        ("y", 0, *[None] * 7, 0, 0),
    ]
    flagged_df = outliers.flag_outliers(df, {"odd_x": "x", "odd_y": "y"})
    assert collect_sorted_rows(flagged_df.filter("odd_x OR odd_y")) == [
        (10, None, True, False)
    ]


def test_imputed_median_is_computed_from_selected_rows_only(frame):
    df = frame(
        "id int, x double, y double",
        [(1, 10.0, None), (2, 20.0, None), (3, None, None), (4, 1000.0, None)],
    )
    assert collect_sorted_rows(
        quantiles.impute_median(df, ["x", "y"], among=df.id < 4)
    )[2] == (3, 15, None)


def test_histogram_edge_cases(frame):
    def compute_bins(values):
        return collect_sorted_rows(
            distributions.histogram(frame("x double", values), "x", 3)
        )

    assert compute_bins([0.0, 0.5, 3.0, math.inf]) == [
        (0, 0, 1, 2),
        (1, 1, 2, 0),
        (2, 2, 3, 1),
    ]
    assert compute_bins([4.0, 4.0]) == [(0, 4, 4, 2)]
    assert compute_bins([None, math.nan]) == []


def test_truncated_kernel_density_matches_full_computation(frame):
    values = np.append(RNG.normal(size=20_000).round(2), 500.0)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min(), values.max(), 50)
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2)
    expected = kernels.mean(axis=1) / (bandwidth * math.sqrt(math.tau))
    curve = collect_sorted_rows(
        distributions.kernel_density(frame("x double", values.tolist()), "x", 50)
    )
    assert [density for _, _, density, _ in curve] == pytest.approx(
        expected, rel=1e-8, abs=1e-300
    )
    assert distributions.kernel_density(
        frame("x double", [1.0, 1.0]), "x", 50
    ).isEmpty()


def test_kernel_density_scales_with_extreme_values(frame):
    def compute_density(scale):
        return collect_sorted_rows(
            distributions.kernel_density(
                frame("x double", [0.0, scale, 3 * scale]), "x", 4
            )
        )

    rescaled = [
        (point, value / 1e200, density * 1e200, bandwidth / 1e200)
        for point, value, density, bandwidth in compute_density(1e200)
    ]
    assert_same_rows(rescaled, compute_density(1.0))
